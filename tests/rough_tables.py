"""Generate small synthetic test tables that are dense in edge cases.

Timestamps cluster around midnight, hour boundaries and DST transitions, where the jobs partition
time series.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from heliolog import schemas
from heliolog.tracker.device import FAULTS, MODE_BY_ANNOUNCEMENT
from tests.rough_files import generate_dirty_files

SITE_IDS = (1, 2, 3, 4, 5, 200_007)

_BOUNDARY_TIMES = (
    datetime(2023, 12, 31, 23, 57),
    datetime(2024, 3, 10, 1, 58),
    datetime(2024, 3, 10, 6, 58),
    datetime(2024, 3, 10, 23, 58),
    datetime(2024, 3, 14, 3, 58),
    datetime(2024, 11, 3, 0, 58),
    datetime(2024, 11, 3, 4, 59),
    datetime(2024, 11, 3, 5, 59),
)
_ANGLES = (
    "41.25",
    "86.5",
    "88",
    "-5",
    " 12. ",
    ".5",
    "1.2E1",
    "360",
    "360.01",
    "0",
    "180",
)
_INVALID_NUMBERS = ("nan", "inf", "45d", "90°", "١٢", "1e999", "0x10", "", "1 2")


def write_dirty_tables(folder: Path, seed: int = 7) -> None:
    rng = random.Random(seed)
    weather = _generate_weather_rows(rng)
    paired_rows = [
        row | {"row_id": 10**9 + n} | _random_irradiance(rng)
        for n, row in enumerate(weather)
    ]
    tables = (
        (schemas.ENGINE, _generate_engine_rows(rng)),
        (schemas.WEATHER, weather),
        (
            schemas.IRRADIANCE,
            _generate_rows_with_ids(rng, _random_irradiance) + paired_rows[::2],
        ),
        (schemas.DISH, _generate_rows_with_ids(rng, _random_dish_angles)),
        (schemas.METER, _generate_rows_with_ids(rng, _random_meter_reading)),
    )
    rows_by_table = {spec.name: rows for spec, rows in tables}
    for spec, rows in (
        *tables,
        (schemas.SITES, _build_site_rows()),
        (schemas.DROP_FILES, generate_dirty_files(rng, rows_by_table)),
        (
            schemas.METER_RESPONSES,
            _generate_event_rows(rng, "response_id", _random_response),
        ),
        (schemas.TRACKER_POLLS, _generate_event_rows(rng, "poll_id", _random_poll)),
        (
            schemas.TRACKER_COMMANDS,
            _generate_event_rows(rng, "command_id", _random_command),
        ),
        (schemas.PULSE_TICKS, _generate_event_rows(rng, "tick_id", _random_tick)),
        (
            schemas.PIN_SAMPLES,
            _generate_event_rows(rng, "sample_id", _random_pin_sample),
        ),
    ):
        write_rows(folder, spec, rng.sample(rows, len(rows)))


def write_rows(folder: Path, spec: schemas.TableSpec, rows: list[dict]) -> None:
    table = pa.Table.from_pylist(rows, to_arrow_schema(spec.schema))
    pq.write_table(table, folder / f"{spec.name}.parquet")


def _build_site_rows() -> list[dict]:
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    corrections = [
        {
            "entered_at": noon + timedelta(seconds=7_200.5),
            "latitude": None,
            "longitude": 75.5,
        },
        {"entered_at": noon, "latitude": -38.25, "longitude": None},
        {"entered_at": noon, "latitude": 39.0, "longitude": None},
        {"entered_at": None, "latitude": 1.0, "longitude": 1.0},
        None,
    ]
    rows = [
        (1, "America/New_York", "wifi", 38.25, -75.5, corrections),
        (2, "Australia/Adelaide", "serial", -34.9, 138.6, []),
        (3, "Asia/Kolkata", "serial", None, 77.2, corrections[:3]),
        (4, None, "wifi", 40.4, -3.7, None),
        (5, "Mars/Olympus", "other", None, None, None),
    ]
    return [dict(zip(schemas.SITES.schema.names, row, strict=True)) for row in rows]


def _generate_timestamps(rng: random.Random, steps_s: tuple[float, ...], length: int):
    for site_id in SITE_IDS:
        for timestamp in rng.sample(_BOUNDARY_TIMES, 7 if site_id == 1 else 3):
            for _ in range(length * (3 if site_id == 1 else 1)):
                yield site_id, timestamp
                timestamp += timedelta(seconds=rng.choice(steps_s))


def _generate_keys(
    rng: random.Random, steps_s: tuple[int, ...], length: int
) -> list[dict]:
    keys = sorted(set(_generate_timestamps(rng, steps_s, length)))
    return [{"site_id": site_id, "wall_time": wall_time} for site_id, wall_time in keys]


def _generate_engine_rows(rng: random.Random) -> list[dict]:
    comments = (
        None,
        None,
        "",
        "NULL",
        ' a, "b" \\ ',
        "x\ry\nz\r\n",
        "\r",
        "#é漢😀",
        '\\"',
        '""',
    )
    rows = _generate_keys(rng, (4, 30, 60, 60, 60, 300, 301), 14)
    running = 1
    error_code = 0
    for row in rows:
        if rng.random() < 0.25:
            running = rng.choice((0, 1, 1, 1, 2))
            error_code = rng.choice((0, 0, 0, 12, 27))
        for field in schemas.ENGINE.measurements:
            value_by_type = {
                "double": rng.uniform(0, 900),
                "int": int(rng.random() < 0.1),
                "string": "v1",
            }
            row[field.name] = value_by_type[field.dataType.simpleString()]
        row.update(
            engine_running=running,
            active_error_code=error_code,
            comments=rng.choice(comments),
        )
    return rows


def _generate_weather_rows(rng: random.Random) -> list[dict]:
    choices = {
        "barometric_pressure_absolute": (924.0,),
        "outdoor_temperature": (None, 70.5, 81.25, -3.0),
        "wind_direction": (None, 0.0, 22.5, 22.4, 337.5, 360.0, -10.0, 200.0, 725.0),
        "wind_speed": (None, 0.0, 3.5, 9.0),
        "wind_gust": (None, 0.0, 4.99, 5.0, 17.0, -1.0),
        "daily_rainfall": (None, 0.0, 0.4),
        "lightning_total_in_5_minutes": (None, None, 2.0),
        "light_intensity": (None, 0.0, 90.0, 310.5, 480.0, 777.0, 1020.0),
    }
    return [
        key | {name: rng.choice(values) for name, values in choices.items()}
        for key in _generate_keys(rng, (60, 60, 120, 300, 450, 451, 750), 12)
    ]


def _generate_rows_with_ids(rng: random.Random, generate_values) -> list[dict]:
    keys = sorted(
        _generate_timestamps(rng, (0, 1, 59, 60, 60, 60, 120, 121, 180, 181), 25)
    )
    arrival_order = sorted(range(len(keys)), key=lambda index: index + rng.gauss(0, 2))
    return [
        dict(
            zip(schemas.KEY, keys[index], strict=True),
            row_id=row_id,
            **generate_values(rng),
        )
        for row_id, index in zip(count(-5_000, 997), arrival_order, strict=False)
    ]


def _random_irradiance(rng: random.Random) -> dict:
    return {
        "irradiance": rng.choice(
            (None, -1.5, 12.5, *(rng.uniform(0, 1100) for _ in range(9)))
        )
    }


def _random_dish_angles(rng: random.Random) -> dict:
    measured = (None, *[0.0] * 8, 0.04, 0.08, 0.1, -0.06, 0.15, 359.0)
    targets = (None, -999.0, 0.1, 0.1, -0.1, 1.0, 1.0, -2.0, -2.0, 86.5, 86.5)
    choices = (measured, measured, targets, targets)
    return {
        name: rng.choice(values)
        for name, values in zip(schemas.DISH_ANGLES, choices, strict=True)
    }


def _random_meter_reading(rng: random.Random) -> dict:
    return {
        "power_produced": rng.choice((None, 100, 130, 2**40, rng.randrange(10_000)))
    }


def _generate_event_rows(
    rng: random.Random, id_column: str, generate_values
) -> list[dict]:
    keys = list(
        _generate_timestamps(
            rng, (0, 0, 0.005, 0.1, 0.5, 1, 2, 5, 25, 26, 45, 45.000001), 40
        )
    )
    rng.shuffle(keys)
    rows = [
        {id_column: event_id, "site_id": site_id, "ts": ts, **generate_values(rng, ts)}
        for event_id, (site_id, naive_ts) in zip(count(10, 3), keys, strict=False)
        for ts in [naive_ts.replace(tzinfo=UTC)]
    ]
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_response(rng: random.Random, ts: datetime) -> dict:
    def random_entry() -> object:
        read_at = int(ts.timestamp()) // 60 * 60 + rng.choice((0, 0, 0, -86_400, 3_600))
        valid = {
            "value": rng.choice((120, 2**35, rng.randrange(999))),
            "read_at": read_at,
            "x": [1],
        }
        invalid_values = [
            {**valid, "value": v} for v in (None, "12", 1.0, True, 2**63, {"a": 1})
        ]
        invalid_times = [
            {**valid, "read_at": t} for t in (-1, 4_102_444_800, 1e9, 2**62)
        ]
        invalid = [*invalid_values, *invalid_times, {}, None, 7, []]
        return valid if rng.random() < 0.8 else rng.choice(invalid)

    entries = [random_entry() for _ in range(rng.choice((0, 1, 1, 2, 3)))]
    payload = {"id": 1, "meter_readings": entries, "meta": {}}
    body = json.dumps(payload, indent=rng.choice((None, 2)))
    malformed = (
        None,
        "",
        "<html>",
        body[:-1],
        body[:-12],
        f"{body} x",
        f"[{body}]",
        f"{body},{body}",
    )
    return {
        "http_status": rng.choice((None, 401, *[200] * 10)),
        "response_body": body if rng.random() < 0.85 else rng.choice(malformed),
    }


def _random_poll(rng: random.Random, _: datetime) -> dict:
    def random_frame() -> str:
        fields = rng.choices((*_ANGLES, "-999.00"), k=rng.choice((5, 5, 5, 5, 5, 4, 6)))
        if rng.random() < 0.15:
            fields[rng.randrange(len(fields))] = rng.choice(_INVALID_NUMBERS)
        return (
            "gyro:"
            + rng.choice(("", " "))
            + rng.choice((",", ", ", ",\t")).join(fields)
        )

    other_messages = (
        "pulses: 1584, output degrees: 182.00",
        "pulses:-3 ,\toutput degrees:1e2",
        "pulses: 1.5, output degrees: 2",
        "pulses: 99999999999999999999, output degrees: 2",
        "no_data",
        "MM",
        "st tx",
        "x HB failure",
        "GYRO: 1,2,3,4,5",
        "gyro:",
        " \t",
    )
    candidates = (
        random_frame(),
        random_frame(),
        f"mm{random_frame()} {random_frame()}",
        rng.choice(other_messages),
    )
    messages = [
        rng.choice((*candidates, rng.choice((*MODE_BY_ANNOUNCEMENT, *FAULTS))))
        + rng.choice(("\r", "\r\n", " \n"))
        for _ in range(rng.choice((1, 1, 2, 3)))
    ]
    reply = "".join(messages)
    return {
        "reply": rng.choice(
            (None, "", "no_data", " no_data", reply[:-1], *[reply] * 12)
        )
    }


def _random_command(rng: random.Random, _: datetime) -> dict:
    class_no = rng.choice((0, 0, 1, 1, 1, 2, 3, 4, 4, 4, 4, 5, 9))
    angles = rng.choices(
        (*_ANGLES * 3, *_INVALID_NUMBERS), k=rng.choice((0, 1, 2, 2, 2, 3))
    )
    arguments = (
        [rng.choice((*"tsswwmzabcdeTh😀", " stop", ""))] if class_no == 1 else angles
    )
    text = ",".join((rng.choice(("", "", " ", "0", ",")) + str(class_no), *arguments))
    payload = (
        ",".join(arguments).encode().replace(b".", rng.choice((b".", b".", b"\xff.")))
    )
    frame = b"abab" + bytes((class_no, len(payload))) + payload
    malformed_frames = (
        b"",
        b"abab",
        frame[:5],
        frame[:-1],
        b"ab" + frame,
        b"\x06\x16\x26\x16\x20",
    )
    long_frame = b"abab" + bytes((class_no, 200)) + payload.ljust(200)
    if rng.random() < 0.5:
        invalid_texts = ("", ",,", "favicon.ico", "-1,t", "1234567890,t")
        return {
            "wire_text": rng.choice((*[text] * 30, *invalid_texts)),
            "wire_bytes": frame[::-1],
        }
    noisy_frame = b"\xfe\xc3a" + frame + b"\r\n"
    return {
        "wire_bytes": rng.choice(
            (*[frame, noisy_frame] * 12, long_frame, None, *malformed_frames)
        )
    }


def _random_tick(rng: random.Random, _: datetime) -> dict:
    return {
        "axis": rng.choice(("azimuth", "elevation")),
        "pulses": rng.choice((None, 0, 0, 20, 79, 80, 1_584, 300_001)),
        "direction": rng.choice((None, 0, 0, 1, 1, 2)),
        "set_angle": rng.choice((*[None] * 16, 0.0, 180.0, 180.0, 270.0, 360.0, -10.0)),
    }


def _random_pin_sample(rng: random.Random, _: datetime) -> dict:
    return {
        "axis": rng.choice(("azimuth", "azimuth", "azimuth", "elevation")),
        "sensor": rng.choice((1, 1, 2)),
        "pin_level": rng.choice((None, 0, 1, 1, 1, 1)),
    }
