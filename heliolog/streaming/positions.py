"""Track the live angle of each axis from encoder ticks that may arrive out of order.

A tick's `arrival` is `superseded` if a calibration with a later event time arrived before it, in
which case it does not affect the position; `late` if any other later tick arrived before it; and
`on_time` otherwise. After every tick, the position matches the batch computation over all ticks
received so far. Duplicates are counted once, and there is no limit on lateness.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.operators.keyed import join_lookup, filter_new_rows, union_all
from heliolog.operators.series import (
    Series,
    forward_fill,
    running_max,
    running_sum_with_reset,
    with_running_columns,
)
from heliolog.streaming.site_state import MicroBatch, SiteStateJob
from heliolog.tracker.encoder import TICK_COLUMNS, pulses_to_angle, signed_pulses
from heliolog.workspace import materialize

_AXIS_KEY = ("site_id", "axis")
# State rows have a null tick ID and timestamp, so they sort first in both orderings.
_BY_ARRIVAL = Series(_AXIS_KEY, ("tick_id",), slice_width=100_000)
_BY_TIME = Series(_AXIS_KEY, ("ts", "tick_id"))

_ORDER_KEY_SCHEMA = "struct<ts: timestamp, tick_id: long>"
_OUTPUT_SCHEMA = (
    "tick_id long, site_id long, axis string, ts timestamp, arrival string, net_pulses long, "
    "angle double, set_angle double, pulses long"
)
_STATE_SCHEMA = (
    f"site_id long, axis string, last_id long, latest {_ORDER_KEY_SCHEMA}, calibration {_ORDER_KEY_SCHEMA}, "
    "set_angle double, pulses long"
)


def to_signed_ticks(ticks: DataFrame) -> DataFrame:
    """Convert ticks to the input schema of `LIVE_POSITION`, with signed `pulses`."""
    return ticks.select(
        *TICK_COLUMNS, "set_angle", F.zeroifnull(signed_pulses()).alias("pulses")
    )


def _compute_live_positions(batch: MicroBatch) -> DataFrame:
    """Compute the net pulse count and angle after each new tick in the micro-batch.

    A tick's pulses count from its arrival until the next calibration in event time arrives. The net
    count is therefore a running sum, from which each calibration subtracts the pulses preceding it.
    """
    state = batch.held.drop("last_id")
    classified = materialize(
        _with_arrival_status(_drop_seen_ticks(batch), state), "judged-ticks"
    )
    is_active = F.col("arrival") != "superseded"
    prior_sum = running_sum_with_reset(F.col("pulses"), F.col("set_angle")).before_row()
    timeline = union_all(
        [classified.filter(is_active), *_get_prior_counts(batch, classified)]
    )
    with_prior_sum = with_running_columns(
        timeline, _BY_TIME.fitted_to(timeline), before=prior_sum
    )
    reset_pulses = F.when(F.isnotnull("set_angle"), F.col("before.total"))
    deltas = [
        state.selectExpr(*_AXIS_KEY, "pulses AS step", "set_angle AS origin"),
        classified.filter(~is_active),
        with_prior_sum.filter(F.isnotnull("arrival")).withColumns(
            {
                "step": F.col("pulses") - F.zeroifnull(reset_pulses),
                "origin": F.col("set_angle"),
            }
        ),
    ]
    positions = with_running_columns(
        union_all(deltas).drop("before"),
        _BY_ARRIVAL,
        net=running_sum_with_reset(F.col("step"), F.lit(None).cast("double")),
        start=forward_fill(F.col("origin")),
    )
    return positions.filter(F.isnotnull("tick_id")).select(
        *TICK_COLUMNS,
        "arrival",
        F.col("net.total").alias("net_pulses"),
        pulses_to_angle(F.col("start"), F.col("net.total")).alias("angle"),
        "set_angle",
        "pulses",
    )


def _drop_seen_ticks(batch: MicroBatch) -> DataFrame:
    """Deduplicate ticks within the batch and against prior output.

    Only a tick at or before both the last ID and the latest event time in the state can be a
    duplicate from an earlier batch.
    """
    ticks = batch.rows.distinct()
    with_state = join_lookup(
        batch.rows,
        _collect_axis_map(batch.held, "last_id", "latest"),
        "site_id",
        "inner",
    )
    axis_state = F.col("by_axis")[F.col("axis")]
    possible_duplicates = with_state.filter(
        (F.col("tick_id") <= axis_state.last_id)
        & (_tick_order_key() <= axis_state.latest)
    )
    min_tick_id = possible_duplicates.agg(F.min("tick_id")).first()[0]
    if min_tick_id is None:
        return ticks
    return filter_new_rows(
        ticks,
        _read_prior_output(batch).filter(F.col("tick_id") >= min_tick_id),
        ["tick_id"],
    )


def _with_arrival_status(ticks: DataFrame, held: DataFrame) -> DataFrame:
    calibration = F.when(F.isnotnull("set_angle"), _tick_order_key())
    with_order_keys = ticks.withColumns(
        {"latest": _tick_order_key(), "calibration": calibration}
    )
    with_running_max = with_running_columns(
        union_all([with_order_keys, held]),
        _BY_ARRIVAL,
        any_before=running_max(F.col("latest")),
        calibration_before=running_max(F.col("calibration")),
    )
    arrival = (
        F.when(F.col("calibration_before") > _tick_order_key(), "superseded")
        .when(F.col("any_before") > _tick_order_key(), "late")
        .otherwise("on_time")
    )
    return with_running_max.filter(F.isnotnull("tick_id")).select(
        *ticks.columns, arrival.alias("arrival")
    )


def _get_prior_counts(batch: MicroBatch, classified: DataFrame) -> list[DataFrame]:
    """Return the pulse counts carried over from earlier batches, as one total per axis.

    Previously processed ticks that follow a late calibration in event time must not be reset by it,
    so they are returned as individual rows and subtracted from the total.
    """
    state_totals = batch.held.select(*_AXIS_KEY, "pulses")
    late_calibrations = classified.filter(
        (F.col("arrival") == "late") & F.isnotnull("set_angle")
    )
    min_ts_micros = late_calibrations.agg(F.unix_micros(F.min("ts"))).first()[0]
    if min_ts_micros is None:
        return [state_totals]
    cutoffs = _collect_axis_map(
        late_calibrations.groupBy(*_AXIS_KEY).agg(
            F.min(_tick_order_key()).alias("place")
        ),
        "place",
    )
    recent_ticks = _read_prior_output(batch).filter(
        F.col("ts") >= F.timestamp_micros(F.lit(min_ts_micros))
    )
    retained_ticks = (
        join_lookup(recent_ticks, cutoffs, "site_id", "inner")
        .filter(_tick_order_key() > F.col("by_axis")[F.col("axis")].place)
        .select(*TICK_COLUMNS, "pulses")
    )
    return [
        state_totals,
        retained_ticks,
        retained_ticks.groupBy(*_AXIS_KEY).agg((-F.sum("pulses")).alias("pulses")),
    ]


def _build_next_state(output: DataFrame, held: DataFrame) -> DataFrame:
    ticks = output.select(
        *_AXIS_KEY,
        "tick_id",
        F.col("tick_id").alias("last_id"),
        _tick_order_key().alias("latest"),
        F.when(F.isnotnull("set_angle"), _tick_order_key()).alias("calibration"),
        "set_angle",
        "net_pulses",
    )
    states = (
        union_all([ticks, held])
        .groupBy(*_AXIS_KEY)
        .agg(
            *(F.max(name).alias(name) for name in ("last_id", "latest", "calibration")),
            F.max_by("set_angle", "calibration").alias("set_angle"),
            F.max_by("net_pulses", "tick_id").alias("pulses"),
        )
    )
    return states.filter(F.isnotnull("pulses"))


def _read_prior_output(batch: MicroBatch) -> DataFrame:
    output = LIVE_POSITION.read_output(batch.rows.sparkSession, batch.path)
    return output.filter(F.col("batch") < batch.number)


def _collect_axis_map(df: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per site, with a map from each axis to a struct of `value_cols`."""
    entries = F.collect_list(F.struct("axis", F.struct(*value_cols)))
    return df.groupBy("site_id").agg(F.map_from_entries(entries).alias("by_axis"))


def _tick_order_key() -> Column:
    return F.struct("ts", "tick_id")


LIVE_POSITION = SiteStateJob(
    step=_compute_live_positions,
    remember=_build_next_state,
    output_schema=_OUTPUT_SCHEMA,
    output_key="tick_id",
    state_schema=_STATE_SCHEMA,
    state_key=_AXIS_KEY,
)
