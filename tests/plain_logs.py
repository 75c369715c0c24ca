"""Pure-Python, row-by-row reference implementation of the log parsing and loading rules."""

import csv
import math
import re
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass
from datetime import datetime

from heliolog import schemas

TABLES = {
    "engine": schemas.ENGINE,
    "weather": schemas.WEATHER,
    "irradiance": schemas.IRRADIANCE,
    "dish_status": schemas.DISH,
    **{f"thermocouples_{n}": table for n, table in schemas.THERMOCOUPLES.items()},
}


@dataclass
class Line:
    file_id: int
    line_no: int
    site_id: int
    wall_time: datetime | None
    values: dict
    valid: bool
    refused: bool = False
    outcome: str = "invalid"

    @property
    def key(self) -> tuple:
        return self.site_id, self.wall_time

    @property
    def row(self) -> tuple:
        return *self.key, *self.values.values()

    @property
    def place(self) -> tuple:
        return self.file_id, self.line_no


def read_lines(file: dict) -> list[str]:
    text = file["file_bytes"].decode("utf-8", "ignore").removeprefix("\N{BOM}")
    lines = re.split(r"\r\n|\r|\n", text)
    return lines if lines[-1] else lines[:-1]


def trim(text: str) -> str:
    return text.strip(" \t")


def number(text: str) -> float | None:
    if re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trim(text), re.ASCII):
        return float(text) if math.isfinite(float(text)) else None
    return None


def date_time(text: str, day_first: bool = False) -> datetime | None:
    pattern = r"(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})[ T](\d\d?:\d\d)(?:(:[0-5]\d)(?:\.\d+)?)?( [AP]M)?"
    match = re.fullmatch(pattern, trim(text), re.ASCII)
    if not match:
        return None
    date, hour_minute, second, am_pm = match.groups("")
    date_formats = (
        ("%Y-%m-%d", "%d/%m/%Y") if day_first else ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y")
    )
    formats = (
        f"{date_format} {'%I:%M:%S %p' if am_pm else '%H:%M:%S'}"
        for date_format in date_formats
    )
    return _parse_with_formats(
        f"{date} {hour_minute}{second or ':00'}{am_pm}", *formats
    )


def parse_timestamp(text: str, seconds_optional: bool = False) -> datetime | None:
    text = trim(text)
    text += "-00" if seconds_optional and len(text) == 16 else ""
    return _parse_with_formats(text, "%Y-%m-%d-%H-%M-%S") if len(text) == 19 else None


def get_table_name(file: dict) -> str | None:
    folder, name = file["folder"], file["file_name"]
    if folder.startswith("thermocouple/"):
        prefixes = enumerate(("DAQ1", "DAQ 2", "DAQ 3"), start=1)
        return next(
            (f"thermocouples_{n}" for n, prefix in prefixes if name.startswith(prefix)),
            None,
        )
    extension = {"engine": ".tsv", "weather": ".csv"}.get(folder, ".txt")
    if extension not in name.lower() or (folder == "weather" and "_" not in name):
        return None
    return {"dish": "dish_status"}.get(folder, folder)


def headers_of(file: dict) -> list[tuple[str, str]]:
    """Return the raw text and normalized column name of each header cell."""
    table = get_table_name(file)
    lines = read_lines(file)
    header = "".join(lines[_get_header_line_no(table) - 1 : _get_header_line_no(table)])
    cells = _split_cells(table, header) if trim(header) else []
    return [(cell, _normalize_column_name(table, cell)) for cell in cells]


def parse_data_lines(file: dict) -> Iterator[Line]:
    table = get_table_name(file)
    columns = [] if table == "dish_status" else [name for _, name in headers_of(file)]
    for line_no, text in enumerate(read_lines(file), start=1):
        is_units_row = table == "weather" and line_no == 2 and text.startswith(",")
        if line_no > _get_header_line_no(table) and trim(text) and not is_units_row:
            parsed = (
                _parse_dish_line(text)
                if table == "dish_status"
                else _parse_table_line(table, columns, text)
            )
            yield Line(file["file_id"], line_no, file["site_id"], *parsed)


def parse_session_messages(file: dict) -> Iterator[tuple[int, datetime | None, str]]:
    wall_time = None
    for line_no, text in enumerate(read_lines(file), start=1):
        if timestamp := parse_timestamp(text, seconds_optional=True):
            wall_time = timestamp
        elif trim(text):
            yield line_no, wall_time, text


def parse_session_positions(file: dict) -> Iterator[Line]:
    for line_no, wall_time, text in parse_session_messages(file):
        for frame in text.split("gyro:")[1:]:
            numbers = [number(cell) for cell in frame.split(",")]
            if wall_time and len(numbers) == 5 and None not in numbers:
                angles = dict(enumerate(numbers[:2] + numbers[3:]))
                yield Line(
                    file["file_id"], line_no, file["site_id"], wall_time, angles, True
                )


def assign_outcomes(lines: list[Line], stored_keys: set[tuple]) -> list[Line]:
    """Set the outcome of each valid line in place. `lines` must be in load order."""
    seen_keys = set()
    for line in (line for line in lines if line.valid):
        line.outcome = "already_stored" if line.key in stored_keys else "appended"
        if line.key in seen_keys:
            line.outcome = "repeated"
        seen_keys.add(line.key)
    return lines


def _parse_with_formats(text: str, *formats: str) -> datetime | None:
    for fmt in formats:
        with suppress(ValueError):
            return datetime.strptime(text, fmt)
    return None


def _get_header_line_no(table: str) -> int:
    return {"engine": 9, "weather": 1, "irradiance": 1, "dish_status": 0}.get(table, 7)


def _split_cells(table: str, text: str) -> list[str]:
    if table == "weather":
        return next(csv.reader([text])) if text.count('"') % 2 == 0 else text.split(",")
    cells = text.split("\t" if table == "engine" else ",")
    return cells[1:10] if table.startswith("thermocouples") else cells


def _normalize_column_name(table: str, header: str) -> str:
    if table == "irradiance":
        return trim(header)
    if table == "weather":
        name = "_".join(re.split(r"[^A-Za-z0-9]+", header)).removesuffix("_").lower()
        name = f"_{name}" if name[:1].isdigit() else name
    else:
        underscored = "_".join(
            header.replace("-", " ").replace("/", " ").split()
        ).strip("_")
        name = "".join(
            c for c in underscored if c.isascii() and (c.isalnum() or c == "_")
        )
        name = name.rstrip("_").lower()
    return "wall_time" if name in ("time", "date_time") else name


def _cast_cell(data_type: str, cell: str) -> object:
    if data_type == "int":
        is_int32 = (
            re.fullmatch(r"[+-]?[0-9]+", trim(cell)) and -(2**31) <= int(cell) < 2**31
        )
        return int(cell) if is_int32 else None
    return number(cell) if data_type == "double" else cell or None


def _parse_table_line(table: str, columns: list[str], text: str) -> tuple:
    cells = _split_cells(table, text) + [""] * len(columns)
    fields = TABLES[table].measurements

    def get_cell(name: str) -> str:
        return cells[columns.index(name)] if name in columns else ""

    values = {
        f.name: _cast_cell(f.dataType.simpleString(), get_cell(f.name)) for f in fields
    }
    wall_time = date_time(get_cell("wall_time"), day_first=table == "engine")
    meets_constraints = True
    invalid_header = len(set(columns)) < len(columns) or not set(columns) <= {
        "wall_time",
        *fields.names,
    }
    if table == "engine":
        required_values = (values[f.name] for f in fields if not f.nullable)
        meets_constraints = None not in required_values and not find_overlong_columns(
            values
        )
    elif table == "weather":
        without_timezone = get_cell("wall_time").rpartition(" ")[0]
        wall_time = wall_time or _parse_with_formats(
            without_timezone, "%A, %B %d, %Y %I:%M %p"
        )
    elif table == "irradiance":
        invalid_header, values = not {"Date", "Time", "Data"} <= set(columns), {
            table: number(get_cell("Data"))
        }
        wall_time = date_time(f"{trim(get_cell('Date'))} {trim(get_cell('Time'))}")
    else:
        invalid_header = sorted(columns) != sorted(["wall_time", *fields.names])
    return (
        wall_time,
        values,
        bool(wall_time) and meets_constraints and not invalid_header,
        invalid_header,
    )


def find_overlong_columns(values: dict) -> list[str]:
    return [
        name
        for name, value in values.items()
        if name.endswith("software_id") and len(value or "") > 50
    ]


def _parse_dish_line(text: str) -> tuple:
    time_text, *cells = re.split(r"[,;:]+", text.split("\t")[0]) + [""] * 5
    numbers = [
        (
            float(cell)
            if re.fullmatch(r"(?i)[+-]?inf(inity)?", trim(cell))
            else number(cell)
        )
        for cell in cells[:5]
    ]
    angles = dict(zip(schemas.DISH_ANGLES, numbers[:2] + numbers[3:], strict=True))
    return (
        parse_timestamp(time_text),
        angles,
        bool(parse_timestamp(time_text)) and None not in numbers,
    )
