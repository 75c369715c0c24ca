"""Compute deltas between consecutive meter readings in a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.operators.keyed import last_per_key, union_all
from heliolog.operators.series import Series, running_max, with_running_columns
from heliolog.schemas import KEY, LOAD_NO
from heliolog.streaming.site_state import SiteStateJob

_READING_COLUMNS = (*KEY, "power_produced")
_BY_ARRIVAL = Series(("site_id",), (LOAD_NO, "row_id"), slice_width=1)


def classify_readings(readings: DataFrame, state: DataFrame) -> DataFrame:
    """Process readings in arrival order, computing `change_wh` or flagging them as `is_late`.

    A reading is late unless its wall time is after that of the site's latest reading, which is the
    first to arrive with the maximum wall time so far. `state` holds that reading from earlier
    batches. Rows not written by a load are ordered before all loaded rows; see `with_row_ids` for
    how loaded rows get their IDs.
    """
    state_rows = state.withColumns(
        {"is_held": F.lit(True), LOAD_NO: F.lit(None).cast("long")}
    )
    rows = union_all([readings.filter(F.isnotnull("power_produced")), state_rows])
    rows = rows.select(LOAD_NO, "row_id", *_READING_COLUMNS, "is_held")
    arrival_desc = F.struct(-F.zeroifnull(LOAD_NO), F.bitwise_not("row_id"))
    sort_key = F.struct("wall_time", F.col("is_held"), arrival_desc, "power_produced")
    with_previous = with_running_columns(
        rows, _BY_ARRIVAL.fitted_to(rows), holding=running_max(sort_key).before_row()
    )
    is_late = F.coalesce(F.col("wall_time") <= F.col("holding.wall_time"), F.lit(False))
    delta = F.when(~is_late, F.try_subtract("power_produced", "holding.power_produced"))
    return with_previous.filter(F.isnull("is_held")).select(
        "row_id", *_READING_COLUMNS, delta.alias("change_wh"), is_late.alias("is_late")
    )


def _get_last_accepted(judged: DataFrame, _: DataFrame) -> DataFrame:
    accepted = judged.filter(~F.col("is_late")).select(*_READING_COLUMNS)
    return last_per_key(accepted, ["site_id"], ["wall_time"])


_STATE_SCHEMA = "site_id long, wall_time timestamp_ntz, power_produced long"

COUNTER_CHANGES = SiteStateJob(
    step=lambda batch: classify_readings(batch.rows, batch.held),
    remember=_get_last_accepted,
    output_schema=f"row_id long, {_STATE_SCHEMA}, change_wh long, is_late boolean",
    output_key="row_id",
    state_schema=_STATE_SCHEMA,
)
