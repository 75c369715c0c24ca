"""Instrument feed definitions: file-to-table routing and log parsers.

Every parser takes a DataFrame of files and returns one row per data line, with the table's
columns plus:
- `modified_at`, `file_id` and `line_no`, which identify the source line;
- `defect`, the rejection reason, or null for a valid line;
- `bad_line`, the raw text of a rejected line.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from heliolog import schemas
from heliolog.functions.text import (
    LOGGER_NAMING,
    WEATHER_NAMING,
    is_not_blank,
    split_quoted,
    string_array_literal,
    to_number_or_infinity,
    trimmed,
)
from heliolog.functions.time_text import parse_date_time, parse_long_date, parse_stamp
from heliolog.operators.columns import (
    evaluate_once,
    null_required_columns,
    overlong_columns,
)
from heliolog.schemas import KEY, TableSpec
from heliolog.sources.logs import LINE_ORDER, LogLayout, read_cells, read_lines

# File name prefix for each thermocouple logger. The missing space in "DAQ1" is intentional.
LOGGER_PREFIXES = {1: "DAQ1", 2: "DAQ 2", 3: "DAQ 3"}
BATCH_FOLDER = "thermocouple/"

# Numeric fields that follow the timestamp on each dish log line.
_DISH_FIELDS = (
    "current_elevation_angle",
    "current_azimuth_angle",
    "yaw",
    "sun_elevation_angle",
    "sun_azimuth_angle",
)
_IRRADIANCE_CELL_SCHEMA = (
    StructType()
    .add("Date", StringType())
    .add("Time", StringType())
    .add("Data", DoubleType())
)


@dataclass(frozen=True)
class FilePattern:
    """A file filter made up of a set of folders and a regex to search for in the file name.

    A folder with a trailing slash matches all of its subfolders.
    """

    folders: tuple[str, ...]
    name: str = ""

    @property
    def top_folders(self) -> list[str]:
        return [folder.rstrip("/") for folder in self.folders]

    def matches(self) -> Column:
        """Return the filter predicate. The folder condition supports Parquet predicate pushdown."""
        folder = F.col("folder")
        predicates = (
            folder.startswith(f) if f.endswith("/") else folder == f
            for f in self.folders
        )
        in_folder = reduce(or_, predicates)
        return in_folder & F.col("file_name").rlike(self.name)


@dataclass(frozen=True)
class Feed:
    """A target table and its source logs. If `can_widen` is set, `parse` accepts a `table`."""

    name: str
    table: TableSpec
    logs: FilePattern
    parse: Callable[..., DataFrame]
    can_widen: bool = False

    def filling(self, table: TableSpec) -> "Feed":
        """Return a feed that also parses the sensor columns added to `table`, if supported."""
        if table == self.table or not self.can_widen:
            return self
        return replace(self, table=table, parse=partial(self.parse, table=table))


def _contains_all(names: Column, wanted: Sequence[str]) -> Column:
    return F.size(F.array_except(string_array_literal(wanted), names)) == 0


def _restrict_to_table_columns(table: TableSpec, layout: LogLayout) -> LogLayout:
    """Return a copy of `layout` that rejects logs with duplicate columns or ones not in `table`."""

    def all_known_and_distinct(names: Column) -> Column:
        return F.size(
            F.array_intersect(names, string_array_literal(table.schema.names))
        ) == F.size(names)

    return replace(layout, accepts=all_known_and_distinct)


ENGINE_LAYOUT = LogLayout(
    header_line=9, split=lambda line: F.split(line, "\t"), name=LOGGER_NAMING.of_column
)
WEATHER_LAYOUT = LogLayout(
    header_line=1, split=split_quoted, name=WEATHER_NAMING.of_column
)
IRRADIANCE_LAYOUT = LogLayout(
    header_line=1,
    split=lambda line: F.split(line, ","),
    name=trimmed,
    accepts=partial(_contains_all, wanted=_IRRADIANCE_CELL_SCHEMA.names),
)


def thermocouple_layout(channels: Sequence[str] = ()) -> LogLayout:
    """Return the layout of a thermocouple log: a sample number followed by nine fields.

    The header must include the time column and all `channels`.
    """
    return LogLayout(
        header_line=7,
        split=lambda line: F.slice(F.split(line, ","), 2, 9),
        name=LOGGER_NAMING.of_column,
        accepts=partial(_contains_all, wanted=["wall_time", *channels]),
    )


def parse_engine_logs(logs: DataFrame, table: TableSpec = schemas.ENGINE) -> DataFrame:
    """Parse tab-separated engine logs with day-first dates. Only `comments` is nullable."""
    layout = _restrict_to_table_columns(table, ENGINE_LAYOUT)
    lines = _read_timestamped_cells(
        logs, layout, table, partial(parse_date_time, day_first=True)
    )
    defect = (
        _header_or_time_defect()
        .when(null_required_columns(table) != "", "not_null")
        .when(overlong_columns(table) != "", "too_long")
    )
    return _select_with_defect(lines, table, defect)


def parse_weather_logs(
    logs: DataFrame, table: TableSpec = schemas.WEATHER, skip_unknown: bool = False
) -> DataFrame:
    """Parse weather exports, skipping the units row and treating `---` as null.

    A log with an unknown or duplicate column is rejected, so that it can be loaded in full once the
    column is added to the table. With `skip_unknown`, such columns are ignored instead.
    """
    lines = _read_timestamped_cells(
        logs,
        (
            WEATHER_LAYOUT
            if skip_unknown
            else _restrict_to_table_columns(table, WEATHER_LAYOUT)
        ),
        table,
        lambda text: F.coalesce(parse_long_date(text), parse_date_time(text)),
    )
    is_units_row = (F.col("line_no") == 2) & F.col("log_line").rlike(r'\A("")?(,|\z)')
    return _select_with_defect(
        lines.filter(~is_units_row), table, _header_or_time_defect()
    )


def parse_irradiance_logs(logs: DataFrame) -> DataFrame:
    """Parse irradiance logs, which store the date and time in separate columns."""
    cells = read_cells(logs, IRRADIANCE_LAYOUT, _IRRADIANCE_CELL_SCHEMA)
    date_time = F.concat_ws(" ", trimmed(F.col("Date")), trimmed(F.col("Time")))
    lines = evaluate_once(
        cells, wall_time=parse_date_time(date_time), irradiance=F.col("Data")
    )
    return _select_with_defect(lines, schemas.IRRADIANCE, _header_or_time_defect())


def parse_thermocouple_logs(logs: DataFrame, logger: int) -> DataFrame:
    """Parse one logger's exports. Samples within the same second share a `wall_time`."""
    table = schemas.THERMOCOUPLES[logger]
    layout = thermocouple_layout(table.measurements.names)
    lines = _read_timestamped_cells(logs, layout, table, parse_date_time)
    return _select_with_defect(lines, table, _header_or_time_defect())


def parse_all_thermocouple_logs(files: DataFrame) -> DataFrame:
    """Parse all loggers' exports in one pass, returning `logger` and one column per channel."""

    def select_by_logger(build_expr: Callable[[int], Column]) -> Column:
        return F.coalesce(
            *(F.when(f.logs.matches(), build_expr(n)) for n, f in THERMOCOUPLES.items())
        )

    def is_valid_header(names: Column) -> Column:
        return select_by_logger(
            lambda n: thermocouple_layout(channels[n]).accepts(names)
        )

    channels = {
        n: table.measurements.names for n, table in schemas.THERMOCOUPLES.items()
    }
    table = TableSpec("thermocouples", []).widened(
        *(c for cols in channels.values() for c in cols)
    )
    logs = files.withColumn("logger", select_by_logger(F.lit)).filter(
        F.isnotnull("logger")
    )
    layout = replace(thermocouple_layout(), accepts=is_valid_header)
    lines = _read_timestamped_cells(logs, layout, table, parse_date_time, "logger")
    return _select_with_defect(lines, table, _header_or_time_defect(), "logger")


def parse_dish_logs(logs: DataFrame) -> DataFrame:
    """Parse headerless dish logs: a timestamp and five numbers, delimited by `,`, `;` or `:`."""
    lines = read_lines(logs).filter(is_not_blank(F.col("log_line")))
    before_tab = F.substring_index("log_line", "\t", 1)
    lines = evaluate_once(lines, pieces=F.split(before_tab, "[,;:]+"))
    numeric_columns = {
        name: to_number_or_infinity(F.get("pieces", index))
        for index, name in enumerate(_DISH_FIELDS, start=1)
    }
    lines = evaluate_once(
        lines, wall_time=parse_stamp(F.get("pieces", 0)), **numeric_columns
    )
    defect = F.when(F.isnull("wall_time"), "bad_time")
    for name in _DISH_FIELDS:
        defect = defect.when(F.isnull(name), "not_a_number")
    return _select_with_defect(lines, schemas.DISH, defect)


def _read_timestamped_cells(
    logs: DataFrame,
    layout: LogLayout,
    table: TableSpec,
    parse_time: Callable[[Column], Column],
    *extra_cols: str,
) -> DataFrame:
    schema = StructType([StructField("wall_time", StringType()), *table.measurements])
    cells = read_cells(logs, layout, schema, *extra_cols).withColumnRenamed(
        "wall_time", "time_text"
    )
    return evaluate_once(cells, wall_time=parse_time(F.col("time_text")))


def _header_or_time_defect() -> Column:
    return F.when(~F.col("header_ok"), "bad_header").when(
        F.isnull("wall_time"), "bad_time"
    )


def _select_with_defect(
    lines: DataFrame, table: TableSpec, defect: Column, *extra_cols: str
) -> DataFrame:
    return lines.withColumn("defect", defect).selectExpr(
        *KEY,
        *table.measurements.names,
        *LINE_ORDER,
        *extra_cols,
        "defect",
        "if(defect IS NULL, NULL, log_line) AS bad_line",
    )


ENGINE = Feed(
    "engine",
    schemas.ENGINE,
    FilePattern(("engine",), r"(?i)\.tsv"),
    parse_engine_logs,
    can_widen=True,
)
WEATHER = Feed(
    "weather",
    schemas.WEATHER,
    FilePattern(("weather",), r"(?is)\A(?=.*_).*\.csv"),
    parse_weather_logs,
    can_widen=True,
)
# For live views, where loading the known columns promptly matters more than keeping unknown ones.
LENIENT_WEATHER = replace(WEATHER, parse=partial(parse_weather_logs, skip_unknown=True))
IRRADIANCE = Feed(
    "irradiance",
    schemas.IRRADIANCE,
    FilePattern(("irradiance",), r"(?i)\.txt"),
    parse_irradiance_logs,
)
THERMOCOUPLES = {
    logger: Feed(
        f"thermocouples_{logger}",
        schemas.THERMOCOUPLES[logger],
        FilePattern((BATCH_FOLDER,), rf"\A{prefix}"),
        partial(parse_thermocouple_logs, logger=logger),
    )
    for logger, prefix in LOGGER_PREFIXES.items()
}
DISH = Feed(
    "dish_status", schemas.DISH, FilePattern(("dish",), r"(?i)\.txt"), parse_dish_logs
)

ALL_FEEDS = (ENGINE, WEATHER, IRRADIANCE, *THERMOCOUPLES.values(), DISH)


def build_folder_pattern(feeds: Sequence[Feed]) -> FilePattern:
    """Return a pattern that matches every file in the folders of `feeds`, including non-logs."""
    return FilePattern(
        tuple(dict.fromkeys(f for feed in feeds for f in feed.logs.folders))
    )


def route_files(files: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS) -> DataFrame:
    """Filter `files` to those that match a feed, and add the feed's name as `target_table`."""
    target = F.coalesce(*(F.when(feed.logs.matches(), feed.name) for feed in feeds))
    routed = files.filter(build_folder_pattern(feeds).matches()).withColumn(
        "target_table", target
    )
    return routed.filter(F.isnotnull("target_table"))
