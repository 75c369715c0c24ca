"""Publish the loaded tables to the relational database that serves the dashboards."""

from collections.abc import Sequence
from datetime import date

from heliolog.plant.samples import first_samples
from heliolog.schemas import METER, TableSpec
from heliolog.sinks.database import Connection, DatabaseTable
from heliolog.sources.feeds import ALL_FEEDS
from heliolog.warehouse import Warehouse

LOADED_TABLES = (*(feed.table for feed in ALL_FEEDS), METER)


def publish_tables(
    warehouse: Warehouse,
    connection: Connection,
    tables: Sequence[TableSpec] = LOADED_TABLES,
    since: date | None = None,
) -> None:
    """Insert new rows into the database, one table at a time to limit open connections.

    If `since` is set, earlier dates are skipped in both source and target. Sensor columns added
    to a table are published only if its spec in `tables` includes them, because database tables
    are never altered.
    """
    for spec in tables:
        table = warehouse.table(spec)
        df = table.read(first=since or date.min)
        deduplicated = first_samples(df) if "row_id" in df.columns else df
        extra_columns = set(table.schema.names) - {
            f.name for f in spec.fields + spec.load_fields
        }
        DatabaseTable(warehouse.spark, connection, spec).append_new(
            deduplicated.drop(*extra_columns)
        )
