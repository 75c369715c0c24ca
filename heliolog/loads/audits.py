"""Read-only dry runs that report data a load would reject, skip or fail on."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.text import string_array_literal
from heliolog.operators.columns import null_required_columns, overlong_columns
from heliolog.operators.keyed import first_per_key, union_all
from heliolog.plant.samples import first_samples
from heliolog.schemas import KEY, TableSpec
from heliolog.sources import feeds
from heliolog.sources.logs import LINE_ORDER, LogLayout, read_headers
from heliolog.workspace import materialize

_LINE_KEY = ["file_id", "line_no"]


def build_header_inventory(files_df: DataFrame) -> DataFrame:
    """List each feed's headers with their column name, schema membership and collision count."""
    families = {
        "engine": ([feeds.ENGINE], feeds.ENGINE_LAYOUT),
        "weather": ([feeds.WEATHER], feeds.WEATHER_LAYOUT),
        "thermocouple": (
            list(feeds.THERMOCOUPLES.values()),
            feeds.thermocouple_layout(),
        ),
    }

    def describe_header(header: Column, name: Column) -> Column:
        n_duplicates = F.size("names") - F.size(F.array_remove("names", name)) - 1
        return F.struct(
            header.alias("header_text"),
            name.alias("column_name"),
            (n_duplicates > 0).alias("clashes"),
        )

    def dispatch_by_family(
        get_value: Callable[[list[feeds.Feed], LogLayout], object],
    ) -> Column:
        cases = (
            F.when(F.col("feed") == name, get_value(*family))
            for name, family in families.items()
        )
        return F.coalesce(*cases)

    def is_known_column(family_feeds: list[feeds.Feed], _: LogLayout) -> Column:
        known_columns = (
            name for feed in family_feeds for name in feed.table.measurements.names
        )
        return F.array_contains(
            string_array_literal(["wall_time", *known_columns]), F.col("column_name")
        )

    # Dispatch on each log's feed family so that a single scan covers all layouts.
    combined_layout = LogLayout(
        header_line=dispatch_by_family(lambda _, layout: layout.header_line),
        split=lambda line: dispatch_by_family(lambda _, layout: layout.split(line)),
        name=lambda cell: dispatch_by_family(lambda _, layout: layout.name(cell)),
    )
    logs_df = feeds.route_files(
        files_df,
        [feed for family_feeds, _ in families.values() for feed in family_feeds],
    )
    logs_df = logs_df.withColumn("feed", F.substring_index("folder", "/", 1))
    return (
        read_headers(logs_df, combined_layout, "feed")
        .select(
            "feed",
            F.inline(F.array_distinct(F.zip_with("headers", "names", describe_header))),
        )
        .withColumn("is_known", dispatch_by_family(is_known_column))
        .groupBy("feed", "header_text", "column_name", "is_known")
        .agg(F.count("*").alias("logs"), F.count_if("clashes").alias("clashing_logs"))
    )


def find_constraint_violations(
    parsed_df: DataFrame, table: TableSpec, stored_df: DataFrame
) -> DataFrame:
    """Return one row per data line and `broken_rule` that would make a database reject the insert.

    Lines of a rejected log report only `bad_header`. Other lines may violate `not_null` and `too_long`,
    with details in `bad_columns`. Valid lines are checked for `repeated_key` and `stored_key`.
    """
    has_bad_header = F.col("defect").eqNullSafe("bad_header")
    null_cols = null_required_columns(table)
    overlong_cols = overlong_columns(table)
    value_checks = F.array(
        F.when(has_bad_header, _violation_struct("bad_header")),
        F.when(
            ~has_bad_header & (null_cols != ""),
            _violation_struct("not_null", null_cols),
        ),
        F.when(
            ~has_bad_header & (overlong_cols != ""),
            _violation_struct("too_long", overlong_cols),
        ),
    )
    violations = F.when(F.isnotnull("defect"), F.array_compact(value_checks)).alias(
        "violations"
    )
    lines_df = materialize(
        parsed_df.select(*KEY, *LINE_ORDER, violations), "checked-lines"
    )

    valid_df = lines_df.filter(F.isnull("violations")).drop("violations")
    duplicates_df = valid_df.join(
        first_per_key(valid_df, KEY, LINE_ORDER), _LINE_KEY, "left_anti"
    )
    already_stored_df = valid_df.join(stored_df, list(KEY), "left_semi")
    violations_df = union_all(
        df.select(*_LINE_KEY, "site_id", violation.alias("violation"))
        for df, violation in (
            (lines_df, F.explode("violations")),
            (duplicates_df, _violation_struct("repeated_key")),
            (already_stored_df, _violation_struct("stored_key")),
        )
    )
    return violations_df.select(
        *_LINE_KEY, "violation.broken_rule", "site_id", "violation.bad_columns"
    )


def find_conflicting_redeliveries(
    lines_df: DataFrame, stored_df: DataFrame, value_col: str
) -> DataFrame:
    """Return valid lines that a load skips even though `value_col` differs from the stored value."""
    delivered_df = lines_df.filter(F.isnull("defect")).select(
        *_LINE_KEY, *KEY, F.col(value_col).alias("delivered_value")
    )
    stored_values_df = first_samples(stored_df).select(
        *KEY, F.col(value_col).alias("stored_value"), "row_id"
    )
    return (
        # Spark can split a skewed join key only if the other side is a plain table scan.
        delivered_df.join(materialize(stored_values_df, "stored-values"), list(KEY))
        .filter(~F.col("delivered_value").eqNullSafe(F.col("stored_value")))
        .select(*delivered_df.columns, "stored_value", "row_id")
    )


def _violation_struct(rule: str, columns: Column | None = None) -> Column:
    return F.struct(
        F.lit(rule).alias("broken_rule"),
        F.lit(columns).cast("string").alias("bad_columns"),
    )
