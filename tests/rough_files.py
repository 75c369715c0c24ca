"""Generate synthetic instrument logs with deliberate data quality issues for the tests."""

import random
from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta

from heliolog import schemas

_EDGE_CASE_TIMES = (
    "",
    "Time",
    "31/02/2024 10:00",
    "2024-03-10 24:00",
    "2024-3-10 10:00",
    "13/13/2024 10:00",
    "3/10/24 10:00",
    "2024-03-10 0:30 AM",
    "2024-03-10 1:30 pm",
    "2024-03-10  10:00",
    "2024-03-10 10:00:60",
    "0000-01-01 10:00",
    "0202-05-01 10:00",
    "10/10/1582 10:00",
    "9999-12-31 23:59:59",
)
_BAD_CELLS = ("", " ", "OPEN", "nan", "---", "inf", "1d", "1e999")

Clock = Callable[[], datetime]


def generate_dirty_files(
    rng: random.Random, stored_tables: dict[str, list[dict]]
) -> list[dict]:
    """Return file archive rows whose log timestamps overlap each other and `stored_tables`."""
    files = []
    for site_id in (1, 2, 200_007):

        def make_clock(table: schemas.TableSpec, site_id: int = site_id) -> Clock:
            times = [
                row["wall_time"]
                for row in stored_tables[table.name]
                if row["site_id"] == site_id
            ]
            sampled_times = rng.sample(times, 25)
            return lambda: rng.choice(sampled_times) + timedelta(
                hours=rng.choice((0, 0, 12, 13 * 24))
            )

        for folder, name, lines in _generate_logs(rng, make_clock):
            files.append(
                {
                    "site_id": site_id,
                    "folder": folder,
                    "file_name": name,
                    "modified_at": datetime(2024, rng.randint(1, 3), 1, tzinfo=UTC),
                    "file_bytes": _encode_lines(rng, lines),
                }
            )
    rng.shuffle(files)
    return [file | {"file_id": 100 + 7 * index} for index, file in enumerate(files)]


def _generate_logs(
    rng: random.Random, make_clock: Callable[..., Clock]
) -> Iterator[tuple[str, str, list[str]]]:
    engine_clock = make_clock(schemas.ENGINE)
    yield "engine", "log 1.tsv", _generate_engine_log(rng, engine_clock)
    yield "engine", "_LOG 100% #2.TSV.bak", _generate_engine_log(
        rng, engine_clock, without="comments"
    )
    yield "engine", "short.tsv", _generate_engine_log(
        rng, engine_clock, without="power_w"
    )
    yield "engine", "more.tsv", _generate_engine_log(
        rng, engine_clock, extra=rng.choice(("Oil (bar)", "Power  [W]"))
    )
    yield "engine", rng.choice(("cut.tsv", "z cut.tsv", "é.tsv")), _generate_engine_log(
        rng, engine_clock
    )[:5]
    yield "engine", "notes.md", _generate_engine_log(rng, engine_clock)

    weather_clock = make_clock(schemas.WEATHER)
    for name in ("a_b.csv", "a_b (1).CSV", ".csv_c", "manual.csv", "photo_1.bin"):
        yield "weather", name, _generate_weather_log(rng, weather_clock)

    irradiance_clock = make_clock(schemas.IRRADIANCE)
    yield "irradiance", "day:1+2.txt", _generate_irradiance_log(
        rng, irradiance_clock, "Date,Time,Data"
    )
    yield "irradiance", "😀 %20.TXT", _generate_irradiance_log(
        rng, irradiance_clock, "No., Data ,Time,Data,Date"
    )
    yield "irradiance", "Ａ.txt", _generate_irradiance_log(
        rng, irradiance_clock, "Date,time,Data"
    )

    thermocouple_clock = make_clock(schemas.DISH)
    logger_by_file = {
        "DAQ1 a.csv": 1,
        "DAQ1.csv": 1,
        "DAQ 2.csv": 2,
        "DAQ 3.csv": 3,
        "DAQ 3 wrong": 2,
    }
    for batch in ("thermocouple/b 2", "thermocouple/_B 10"):
        for name in rng.sample(sorted(logger_by_file), 4):
            yield batch, name, _generate_thermocouple_log(
                rng, thermocouple_clock, logger_by_file[name]
            )
        yield batch, "DAQ 1.csv", _generate_thermocouple_log(rng, thermocouple_clock, 1)

    dish_clock = make_clock(schemas.DISH)
    for name in ("dish.txt", "dish (1).txt", "dish.log"):
        yield "dish", name, _generate_dish_log(rng, dish_clock)
    yield "dish", rng.choice(("a empty.txt", "empty.txt")), []
    yield "session", "one.txt", _generate_session_log(rng, dish_clock)
    yield "session", "two.txt", _generate_session_log(rng, dish_clock)


def _encode_lines(rng: random.Random, lines: list[str]) -> bytes:
    if not lines:
        return b""
    newline = rng.choice(("\r", "\n", "\r\n"))
    text = (
        rng.choice(("", "\N{BOM}"))
        + newline.join(lines)
        + rng.choice(("", newline, newline * 2))
    )
    return text.encode().replace("°".encode(), rng.choice((b"\xb0", "°".encode())))


def _random_datetime_text(
    rng: random.Random, timestamp: datetime, day_first: bool = False
) -> str:
    if rng.random() < 0.12:
        return rng.choice(_EDGE_CASE_TIMES)
    date_format = "%-d/%m/%Y" if day_first or rng.random() < 0.2 else "%-m/%-d/%Y"
    time_formats = (
        "%-H:%M:%S",
        "%H:%M:%S.750",
        "%-I:%M:%S %p",
        "%I:%M:%S.1234567 %p",
        "%H:%M",
    )
    return timestamp.strftime(
        "".join(
            map(
                rng.choice,
                ((date_format, date_format, "%Y-%m-%d"), "  T", time_formats),
            )
        )
    )


def _random_number_text(rng: random.Random, dirt: float = 0.1) -> str:
    valid_cells = (f"{rng.uniform(-5, 900):.2f}", "12.50", " 7 ", "+.5", "1.2E1", "3.")
    return rng.choice(_BAD_CELLS if rng.random() < dirt else valid_cells)


def _corrupt_lines(rng: random.Random, lines: list[str]) -> list[str]:
    for line in rng.sample(lines, 4):
        lines.insert(
            rng.randrange(len(lines)), rng.choice((line, line[:-30], "", " \t"))
        )
    return lines


def _generate_engine_log(
    rng: random.Random, clock: Clock, without: str = "", extra: str = ""
) -> list[str]:
    fields = [field for field in schemas.ENGINE.fields[1:] if field.name != without]
    rng.shuffle(fields)

    def generate_header(name: str) -> str:
        label = (
            "Time"
            if name == "wall_time"
            else name.replace("_", rng.choice((" ", "-", " / ")))
        )
        return rng.choice((label.title(), f" {label.upper()} (°) "))

    def generate_cell(data_type: str) -> str:
        if data_type == "timestamp_ntz":
            return _random_datetime_text(rng, clock(), day_first=True)
        if data_type == "string":
            return rng.choice((*['"ecu" 3.1 '] * 12, " ", "", "é" * 50, "x" * 51))
        if data_type == "int":
            return rng.choice(
                ("1.0", "2147483648") if rng.random() < 0.01 else ("0", " +1", "-7")
            )
        return _random_number_text(rng, dirt=0.005)

    rows = [
        [generate_cell(field.dataType.simpleString()) for field in fields]
        for _ in range(25)
    ]
    headers = [generate_header(field.name) for field in fields] + (
        [extra] if extra else []
    )
    body = ["\t".join(row) + rng.choice(("", "\tsurplus")) for row in rows]
    return [
        "Engine log",
        "",
        *["Port\tCOM4"] * 6,
        "\t".join(headers),
        *_corrupt_lines(rng, body),
    ]


def _generate_weather_log(rng: random.Random, clock: Clock) -> list[str]:
    headers = [
        "Outdoor temperature",
        "Wind speed",
        "Light intensity",
        "10 min AVG",
        "PM2.5 CH1",
    ]
    headers += rng.sample(
        ["CO₂", "HCHO+VOC Sensor battery", '"Soil, wet"', "WIND-SPEED", ""], 3
    )

    def generate_time() -> str:
        long_date = clock().strftime('"%A, %B %-d, %Y %-I:%M %p ') + rng.choice(
            ('EDT"', 'ACST"')
        )
        invalid_dates = (
            '"Monday, June 31, 2024 1:05 PM EDT"',
            '"Monday, June 3, 2024 1:05 PM"',
        )
        return rng.choice(
            (
                *[long_date] * 6,
                _random_datetime_text(rng, clock()),
                rng.choice(invalid_dates),
            )
        )

    rows = [
        ",".join((generate_time(), *(_random_number_text(rng) for _ in headers)))
        for _ in range(20)
    ]
    units_rows = rng.choice(([], [",°F,mph"], [",°F,mph", ",again"]))
    # Only logs with a duplicate column name keep their malformed headers. The others use known
    # columns, or a sensor column that is not yet in the table schema.
    if "WIND-SPEED" not in headers:
        headers = [
            {"": "Wind gust", '"Soil, wet"': "Soil moisture CH1"}.get(h, h)
            for h in headers
        ]
    return [",".join(("Time", *headers)), *units_rows, *_corrupt_lines(rng, rows)]


def _generate_irradiance_log(
    rng: random.Random, clock: Clock, header: str
) -> list[str]:
    def generate_row() -> str:
        date, _, time = _random_datetime_text(rng, clock()).partition(" ")
        cells = {"date": f" {date}", "time": f"{time}\t"}
        return ",".join(
            cells.get(name.lower()) or _random_number_text(rng)
            for name in header.split(",")
        )

    return [header, *_corrupt_lines(rng, [generate_row() for _ in range(40)]), header]


def _generate_thermocouple_log(
    rng: random.Random, clock: Clock, logger: int
) -> list[str]:
    channels = rng.sample(schemas.THERMOCOUPLES[logger].measurements.names, 8)
    headers = [
        "Sample",
        "Date/Time",
        *(f"{name[:-2].upper()} (°C)" for name in channels),
        "Events",
    ]
    rows = [
        ",".join(
            (
                str(n),
                _random_datetime_text(rng, clock()),
                *(_random_number_text(rng) for _ in channels),
                "",
            )
        )
        for n in range(20)
    ]
    return [*["Probe,type K"] * 5, "", ",".join(headers), *_corrupt_lines(rng, rows)]


def _random_timestamp_text(rng: random.Random, clock: Clock) -> str:
    timestamp = clock().strftime("%Y-%m-%d-%H-%M-%S")
    invalid_timestamps = (
        "77-77-77-77-77-77",
        "2024-02-30-10-00-00",
        "2024-03-10-24-00-00",
        f"{timestamp}x",
    )
    return rng.choice(
        (
            *[timestamp] * 8,
            f" {timestamp}",
            timestamp[:-3],
            rng.choice(invalid_timestamps),
        )
    )


def _generate_dish_log(rng: random.Random, clock: Clock) -> list[str]:
    def generate_line() -> str:
        special_values = (
            "-999.00",
            "-INF",
            "+Infinity",
            "1°.5",
            "1\N{REPLACEMENT CHARACTER}.5",
        )
        cells = [
            (
                rng.choice(special_values)
                if rng.random() < 0.08
                else _random_number_text(rng, dirt=0.03)
            )
            for _ in range(rng.choice((5, 5, 5, 5, 4, 6)))
        ]
        numbers = rng.choice((",", ", ", ";", ",,", ",", ",", ",\t")).join(cells)
        return f"{_random_timestamp_text(rng, clock)} : {numbers}" + rng.choice(
            ("", "", "\tchecked")
        )

    return _corrupt_lines(
        rng,
        [
            "Start tracking \x1b1°",
            *(generate_line() for _ in range(40)),
            f",{generate_line()}",
        ],
    )


def _generate_session_log(rng: random.Random, clock: Clock) -> list[str]:
    def generate_frame() -> str:
        return "gyro: " + ",".join(
            _random_number_text(rng, dirt=0.06) for _ in range(5)
        )

    banner = [
        "2024-03-10-02-30Measured\t\t\t\t\tTarget",
        f"Pitch,   Roll,    Yaw{generate_frame()}",
    ]
    lines = [generate_frame(), "program start"]
    for _ in range(25):
        lines += [
            _random_timestamp_text(rng, clock),
            *rng.sample(
                [
                    generate_frame(),
                    generate_frame() + generate_frame(),
                    " mm ",
                    *banner,
                ],
                2,
            ),
        ]
    return _corrupt_lines(rng, [*lines, "closing..."])
