"""JDBC sink for the relational tables that back dashboards."""

import uuid
from collections.abc import Mapping
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date
from math import ceil

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from heliolog.operators.columns import conform_to_schema
from heliolog.operators.keyed import filter_new_rows
from heliolog.schemas import KEY, LOAD_NO, TableSpec
from heliolog.session import is_local_mode
from heliolog.sinks.parquet import empty_table
from heliolog.workspace import materialize

JDBC_URL = "spark.heliolog.jdbc.url"
MAX_WRITE_ATTEMPTS = 3

_METADATA_COLUMNS = ("row_id", "file_id", "line_no", LOAD_NO)

# Maps Spark types to standard SQL types. JDBC converts timestamps through the JVM time zone, which
# shifts wall times in a DST gap, so they are stored as ISO strings, which sort chronologically.
STANDARD_TYPES = {
    "bigint": "BIGINT",
    "int": "INTEGER",
    "double": "DOUBLE PRECISION",
    "string": "CLOB",
    "timestamp_ntz": "CHAR(19)",
}


@dataclass(frozen=True)
class Connection:
    """JDBC connection settings: the URL, properties such as credentials, and the SQL dialect.

    The dialect consists of the column types, the SQL template that parses an ISO string into a
    timestamp without time zone, and the templates that extract its fields, from year to second.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 8
    column_types: Mapping[str, str] = field(default_factory=lambda: STANDARD_TYPES)
    time_from_text: str | None = None
    time_fields: tuple[str, ...] = tuple(
        f"{part}({{}})" for part in ("YEAR", "MONTH", "DAY", "HOUR", "MINUTE", "SECOND")
    )

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")

    def timestamp(self, expr: str) -> str:
        """Return SQL that parses the string expression `expr` as a timestamp."""
        # In Derby, both CAST and TIMESTAMP() on a constant convert through the JVM time zone.
        default_template = (
            "TIMESTAMP(TRIM({}))" if self._is_derby else "CAST({} AS TIMESTAMP)"
        )
        return (self.time_from_text or default_template).format(expr)

    def date_text(self, expr: str) -> str:
        """Return SQL that extracts the date part of the ISO timestamp string expression `expr`."""
        # Derby adds a warning for each value a cast truncates, scanning all earlier ones each time.
        return (
            f"SUBSTR({expr}, 1, 10)" if self._is_derby else f"CAST({expr} AS CHAR(10))"
        )

    def read(
        self, spark: SparkSession, source: str, predicates: list[str] | None = None
    ) -> DataFrame:
        """Read a table or subquery, with one partition per entry in `predicates`."""
        return spark.read.jdbc(
            self.url, source, predicates=predicates, properties=dict(self.properties)
        )

    def open(self, spark: SparkSession) -> closing:
        """Open a raw JDBC connection for statements that Spark does not support."""
        properties = getattr(spark._jvm, "java.util.Properties")()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        driver_manager = getattr(spark._jvm, "java.sql.DriverManager")
        return closing(driver_manager.getConnection(self.url, properties))

    def execute(self, spark: SparkSession, statement: str) -> None:
        with self.open(spark) as conn:
            conn.createStatement().executeUpdate(statement)

    def query(self, spark: SparkSession, statement: str) -> list[list[str]]:
        """Run a query and return its values as strings. Intended for small result sets."""
        with self.open(spark) as conn:
            result = conn.createStatement().executeQuery(statement)
            column_indexes = range(1, result.getMetaData().getColumnCount() + 1)
            return [
                [result.getString(i) for i in column_indexes]
                for _ in iter(result.next, False)
            ]


def quote_identifier(column: str) -> str:
    return column if column[0].isalpha() else f'"{column}"'


def split_date_ranges(
    rows_per_day: Mapping[date, int], rows_per_range: int
) -> list[tuple[date, date]]:
    """Group dates into inclusive ranges, closing each once it reaches `rows_per_range` rows."""
    ranges, range_rows = [], rows_per_range
    for day, count in sorted(rows_per_day.items()):
        if range_rows >= rows_per_range:
            ranges.append((day, day))
            range_rows = 0
        ranges[-1], range_rows = (ranges[-1][0], day), range_rows + count
    return ranges


def configured_database(spark: SparkSession) -> Connection:
    """Return the connection configured by `spark.heliolog.jdbc.url`.

    If it is unset, a local session falls back to a new embedded database, which needs no server
    and is visible only to its own process.
    """
    url = spark.conf.get(JDBC_URL, None)
    if url:
        return Connection(url)
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {JDBC_URL} to a database that all executors can reach."
        )
    return Connection(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", max_connections=4
    )


@dataclass(frozen=True)
class DatabaseTable:
    """A database table of a feed's measurements, whose primary key is site and wall time."""

    spark: SparkSession
    connection: Connection
    spec: TableSpec

    @property
    def schema(self) -> StructType:
        fields = self.spec.fields + self.spec.load_fields
        return StructType(
            [column for column in fields if column.name not in _METADATA_COLUMNS]
        )

    def read(self) -> DataFrame:
        """Read all rows over parallel connections."""
        return self._read_between(date.min, date.max)

    def append_new(self, df: DataFrame) -> None:
        """Insert the rows of `df` with new keys, deduplicated by key. Create the table if needed.

        A task lost after its commit violates the primary key when Spark retries it. The new rows
        are then recomputed, which excludes those already committed.
        """
        self.create_if_missing()
        batch = materialize(
            conform_to_schema(df.drop(*_METADATA_COLUMNS), self.schema), "delivery"
        )
        wall_time_str = F.col("wall_time").cast("string")
        date_range = batch.selectExpr(
            "date(min(wall_time))", "date(max(wall_time))"
        ).first()
        for attempts_left in reversed(range(MAX_WRITE_ATTEMPTS)):
            # Materialize first, so that no task reads the table while another inserts into it.
            new_rows = materialize(
                filter_new_rows(batch, self._read_between(*date_range), KEY), "unseen"
            )
            try:
                self._insert(new_rows.withColumn("wall_time", wall_time_str))
                return
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise

    def _insert(self, df: DataFrame) -> None:
        # Range-partition so that each connection writes a disjoint range of the primary key index.
        key_columns = ("wall_time", "site_id")
        partitioned_df = df.repartitionByRange(
            self.connection.max_connections, *key_columns
        )
        partitioned_df.sortWithinPartitions(*key_columns).write.option(
            "batchsize", 10_000
        ).jdbc(
            self.connection.url,
            self.spec.name,
            "append",
            dict(self.connection.properties),
        )

    def _read_between(self, first: date | None, last: date | None) -> DataFrame:
        """Read an inclusive date range, using daily row counts to balance the partitions."""
        range_predicate = "wall_time BETWEEN '{} 00:00:00' AND '{} 23:59:59'".format
        dates_query = f"SELECT {self.connection.date_text('wall_time')} AS wall_date FROM {self.spec.name}"
        count_query = (
            f"SELECT wall_date, COUNT(*) FROM ({dates_query} WHERE {range_predicate(first, last)}) dated "
            "GROUP BY wall_date"
        )
        counts = self.connection.query(self.spark, count_query) if first else []
        if not counts:
            return empty_table(self.spark, self.schema)
        rows_per_day = {date.fromisoformat(day): int(count) for day, count in counts}
        rows_per_range = ceil(
            sum(rows_per_day.values()) / self.connection.max_connections
        )
        predicates = [
            range_predicate(*bounds)
            for bounds in split_date_ranges(rows_per_day, rows_per_range)
        ]
        df = self.connection.read(self.spark, self.spec.name, predicates)
        return conform_to_schema(df.toDF(*map(str.lower, df.columns)), self.schema)

    def create_if_missing(self) -> None:
        """Create the table if missing, using raw JDBC because Spark cannot declare a primary key."""
        columns = ", ".join(map(self.column_definition, self.schema))
        with self.connection.open(self.spark) as conn:
            metadata = conn.getMetaData()
            name = self.spec.name
            stored_name = (
                name.upper() if metadata.storesUpperCaseIdentifiers() else name
            )
            if not metadata.getTables(
                conn.getCatalog(), conn.getSchema(), stored_name, None
            ).next():
                conn.createStatement().executeUpdate(
                    f"CREATE TABLE {name} ({columns}, PRIMARY KEY (wall_time, site_id))"
                )

    def column_definition(self, column: StructField) -> str:
        name = quote_identifier(column.name)
        data_type = self.connection.column_types[column.dataType.simpleString()]
        if column.name in self.spec.max_lengths:
            data_type = f"VARCHAR({self.spec.max_lengths[column.name]})"
        return (
            f"{name} {data_type}" if column.nullable else f"{name} {data_type} NOT NULL"
        )
