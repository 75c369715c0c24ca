"""Parse files into numbered lines and typed cells without a shuffle.

Spark's CSV reader cannot skip a preamble, number lines or handle headers that vary between files.
A log only covers about a day, so each file is held in a single row and split into lines there.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from heliolog.functions.text import (
    is_not_blank,
    split_lines,
    string_array_literal,
    to_number,
    to_whole_number,
)
from heliolog.operators.columns import evaluate_once

# Deduplication order: of the lines with the same site and time, the first is kept.
LINE_ORDER = ("modified_at", "file_id", "line_no")

_FILE_KEY = ("site_id", "modified_at", "file_id")
_CELL_PARSERS: Mapping[str, Callable[[Column], Column]] = {
    "double": to_number,
    "int": to_whole_number,
    "string": lambda cell: F.when(cell != "", cell),
}


@dataclass(frozen=True)
class LogLayout:
    """The format of a log file with a header.

    `split` splits a line into cells and `name` maps a header cell to a column name. `accepts`
    validates the array of column names; if validation fails, the entire log is rejected.
    """

    header_line: int | Column
    split: Callable[[Column], Column]
    name: Callable[[Column], Column]
    accepts: Callable[[Column], Column] = lambda names: F.lit(True)


def read_lines(files: DataFrame) -> DataFrame:
    """Return one row per line, including blanks, with 1-based `line_no` and untrimmed `log_line`."""
    lines = F.posexplode(split_lines(F.col("file_bytes"))).alias("index", "log_line")
    return files.select(*_FILE_KEY, lines).select(
        *_FILE_KEY, (F.col("index") + 1).alias("line_no"), "log_line"
    )


def read_headers(files: DataFrame, layout: LogLayout, *extra_cols: str) -> DataFrame:
    """Return the raw `headers` and their column `names` for each log with a non-blank header."""
    header = F.get(split_lines(F.col("file_bytes")), layout.header_line - 1)
    with_header = evaluate_once(files, header=header).filter(
        is_not_blank(F.col("header"))
    )
    headers = layout.split(F.col("header"))
    names = F.transform(headers, lambda cell: layout.name(cell))
    with_names = evaluate_once(with_header, headers=headers, names=names)
    return with_names.select(*_FILE_KEY, *extra_cols, "headers", "names")


def read_cells(
    files: DataFrame, layout: LogLayout, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Return one row per non-blank line after the header, with the columns of `schema`.

    Columns are resolved by name against each log's header. Missing, empty and unparseable cells
    are null, and `header_ok` indicates whether the header passed the layout's validation.
    """
    columns_by_type: dict[str, list[str]] = {}
    for column in schema:
        columns_by_type.setdefault(column.dataType.simpleString(), []).append(
            column.name
        )

    logs = evaluate_once(files, lines=split_lines(F.col("file_bytes")))
    header = layout.split(F.get("lines", layout.header_line - 1))
    logs = evaluate_once(
        logs, names=F.transform(header, lambda cell: layout.name(cell))
    )
    logs = logs.withColumns(
        {
            "header_ok": layout.accepts(F.col("names")),
            **{
                f"{dtype}_slots": _find_column_indexes(names)
                for dtype, names in columns_by_type.items()
            },
        }
    )

    body = F.slice("lines", layout.header_line + 1, F.size("lines"))
    lines = logs.select("*", F.posexplode(body).alias("index", "log_line")).filter(
        is_not_blank(F.col("log_line"))
    )
    cells = evaluate_once(lines, cells=layout.split(F.col("log_line")))
    # One array per type keeps the generated code small regardless of the number of columns.
    values = evaluate_once(
        cells,
        **{f"{dtype}_values": _parse_cell_values(dtype) for dtype in columns_by_type},
    )
    select_exprs = {
        name: f"{dtype}_values[{index}] AS `{name}`"
        for dtype, names in columns_by_type.items()
        for index, name in enumerate(names)
    }
    return values.selectExpr(
        *_FILE_KEY,
        *extra_cols,
        f"index + {layout.header_line + 1} AS line_no",
        "log_line",
        "header_ok",
        *(select_exprs[name] for name in schema.names),
    )


def _find_column_indexes(wanted: Sequence[str]) -> Column:
    """Return the first 0-based header index of each `wanted` column, or -1 if it is missing."""
    return F.transform(
        string_array_literal(wanted),
        lambda name: F.array_position("names", name).cast("int") - 1,
    )


def _parse_cell_values(dtype: str) -> Column:
    return F.transform(
        f"{dtype}_slots", lambda index: _CELL_PARSERS[dtype](F.get("cells", index))
    )
