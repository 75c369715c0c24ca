"""Import a site's legacy tables into the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.text import WEATHER_NAMING
from heliolog.functions.times import floor_wall_time
from heliolog.operators.columns import conform_to_schema, normalize_names
from heliolog.operators.keyed import first_per_key
from heliolog.schemas import KEY, TableSpec
from heliolog.warehouse import Warehouse


def import_site_table(
    warehouse: Warehouse,
    spec: TableSpec,
    site_id: int,
    source_df: DataFrame,
    renames: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append and return rows with new timestamps from a single-site database or CSV table.

    After applying `renames`, columns are matched ignoring case and punctuation; `Time` is the wall
    time. Rows within the same second are deduplicated, keeping the earliest. An unknown column or a
    missing or unparseable timestamp fails the import before anything is appended. When reading from
    a database, set Spark's `preferTimestampNTZ` option so that timestamps have no time zone.
    """
    table = warehouse.table(spec)
    renamed_df = normalize_names(
        source_df.withColumnsRenamed(dict(renames or {})), WEATHER_NAMING
    )
    typed_df = conform_to_schema(
        renamed_df.withColumn("site_id", F.lit(site_id)), table.schema
    )
    exact_time = F.coalesce("wall_time", F.raise_error("A row has no readable time."))
    timestamped_df = typed_df.withColumns(
        {"exact_time": exact_time, "wall_time": floor_wall_time(exact_time, 1)}
    )
    deduplicated_df = first_per_key(
        timestamped_df, KEY, ["exact_time", *spec.measurements.names]
    )
    return table.append_new(deduplicated_df.drop("exact_time"))
