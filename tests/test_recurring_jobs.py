"""Test that incremental jobs match a single-pass reference implementation in Python or SQL."""

from collections import Counter, defaultdict

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from heliolog.plans import loads, streams
from heliolog.plans.dishes_sql import ACCURACY_PER_DAY
from heliolog.plans.loads_sql import NEW_METER_READINGS
from heliolog.plans.meters_sql import DAILY_YIELD
from heliolog.schemas import KEY
from tests import plain_logs as plain
from tests.compare import collect_rows
from tests.datasets import parametrize_job
from tests.test_file_jobs import (
    LOGGERS,
    appended,
    assert_job_returns,
    get_expected_outcomes,
    logs,
    get_stored_keys,
)


def reference_live_positions(ticks):
    """Yield the position after each distinct tick by applying the batch logic to all ticks so far.

    Ticks are processed in the given arrival order.
    """
    history_by_key = defaultdict(list)
    for tick_id, site_id, ts, axis, pulses, direction, set_angle in dict.fromkeys(
        ticks
    ):
        history = history_by_key[site_id, axis]
        later_angles = [
            angle
            for time, other_id, _, angle in history
            if (time, other_id) > (ts, tick_id)
        ]
        arrival = (
            "superseded"
            if set(later_angles) - {None}
            else "late" if later_angles else "on_time"
        )
        signed_pulses = (
            0 if None in (pulses, direction) else pulses if direction == 1 else -pulses
        )
        history.append((ts, tick_id, signed_pulses, set_angle))
        history.sort()
        net_pulses, origin = 0, None
        for _, _, signed_pulses, origin in reversed(history):
            net_pulses += signed_pulses
            if origin is not None:
                break
        yield tick_id, site_id, axis, ts, arrival, net_pulses, (
            (origin or 0) + net_pulses / 792.22
        ) % 360


@parametrize_job(streams.stream_live_position)
def test_live_positions_match_batch_reference(dataset, job):
    ticks = collect_rows(dataset.sql("SELECT * FROM pulse_ticks ORDER BY tick_id"))
    assert_job_returns(dataset, job, reference_live_positions(ticks))


@parametrize_job(loads.adopt_new_sensors)
def test_rejected_logs_are_reprocessed_after_schema_evolution(
    dataset, job, monkeypatch
):
    expected = []
    for table, value_col in (("engine", "power_w"), ("weather", "outdoor_temperature")):
        spec, sensor, first_load = (
            plain.TABLES[table],
            loads.NEW_SENSORS[table],
            get_expected_outcomes(dataset, table),
        )
        rows = collect_rows(
            dataset.sql(f"SELECT site_id, wall_time, {value_col} FROM {spec.name}")
        )
        rows += [(*line.key, line.values[value_col]) for line in appended(first_load)]
        expected += [(table, *row, None, False) for row in rows]

        monkeypatch.setitem(plain.TABLES, table, spec.widened(sensor))
        rejected_file_ids = {line.file_id for line in first_load if line.refused}
        rejected_logs = (
            log for log in logs(dataset, table) if log["file_id"] in rejected_file_ids
        )
        lines = [line for log in rejected_logs for line in plain.parse_data_lines(log)]
        existing_keys = get_stored_keys(dataset, table) | {
            line.key for line in appended(first_load)
        }
        for line in appended(plain.assign_outcomes(lines, existing_keys)):
            expected.append(
                (table, *line.key, line.values[value_col], line.values[sensor], True)
            )
    assert any(recovered for *_, recovered in expected)
    assert_job_returns(dataset, job, expected)


@parametrize_job(loads.load_and_report)
def test_report_includes_stored_and_appended_rows(dataset, job):
    db = duckdb.connect()
    appended_by_table = {"stored_meter": dataset.sql(NEW_METER_READINGS)}
    for table, spec in plain.TABLES.items():
        rows = [
            dict(zip(KEY, line.key)) | line.values
            for line in appended(get_expected_outcomes(dataset, table))
        ]
        appended_by_table[spec.name] = pa.Table.from_pylist(
            rows, to_arrow_schema(spec.schema)
        )
    counts = Counter()
    readings_by_day = defaultdict(lambda: ([], [], []))
    for name, new_rows in appended_by_table.items():
        is_logger = name.removeprefix("stored_") in LOGGERS.values()
        stored = [] if is_logger else [dataset.sql(f"SELECT * FROM {name}")]
        combined = pa.concat_tables([*stored, new_rows], promote_options="permissive")
        db.register(name, combined)
        counts.update(
            (site_id, time.date()) for site_id, time in collect_rows(new_rows, *KEY)
        )
        for row in combined.to_pylist():
            powers, gusts, temperatures = readings_by_day[
                row["site_id"], row["wall_time"].date()
            ]
            powers.append(row.get("power_w"))
            gusts.append(row.get("wind_gust"))
            temperatures.extend(
                value for column, value in row.items() if column.startswith("tc")
            )

    key_cols = ("site_id", "wall_date")
    yields = collect_rows(
        db.sql(DAILY_YIELD).to_arrow_table(), *key_cols, "energy_wh", "insolation_wh_m2"
    )
    shares = collect_rows(
        db.sql(ACCURACY_PER_DAY).to_arrow_table(), *key_cols, "on_target_share"
    )
    yields, shares = ({row[:2]: row[2:] for row in rows} for rows in (yields, shares))
    expected = (
        (*key, counts[key], *yields.get(key, [None] * 2), *shares.get(key, [None]))
        + tuple(
            max(set(values) - {None}, default=None) for values in readings_by_day[key]
        )
        for key in readings_by_day
    )
    assert_job_returns(dataset, job, expected)
