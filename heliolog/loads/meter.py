"""Load saved meter responses into tables of readings and their deltas."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import to_wall_time
from heliolog.operators.keyed import (
    first_per_key,
    join_lookup,
    last_per_key,
    filter_new_rows,
    union_all,
)
from heliolog.operators.series import forward_fill, lag_value, with_running_columns
from heliolog.plant.meter import with_counter_changes, meter_readings
from heliolog.plant.samples import BY_SITE, get_latest_samples
from heliolog.schemas import KEY, METER, METER_HISTORY
from heliolog.session import run_concurrently
from heliolog.sinks.parquet import SeriesTable, append_rows, read_if_present
from heliolog.sinks.planned import WriteAheadWriter
from heliolog.sources.meter_replies import parse_first_readings
from heliolog.sources.sites import with_site_columns
from heliolog.storage import CommitLog
from heliolog.warehouse import Warehouse
from heliolog.workspace import materialize, released_afterwards

# Max gap between a working meter's readings. The rest of the history is scanned only as a fallback.
NEIGHBOR_SEARCH_DAYS = 7

_REJECTS_TABLE = "rejected_responses"
_REJECTS_SCHEMA = "response_id long, site_id long, ts timestamp, reason string"
_CHANGE_COLUMN = "power_produced_latest"


def load_responses(
    warehouse: Warehouse, responses: DataFrame, sites: DataFrame
) -> DataFrame:
    """Append new readings to the meter table, record rejected responses, and return the new rows.

    Each new reading gets its delta from the previous one, starting from the site's latest stored
    row. Readings older than that row get a null delta; `merge_responses` handles such late data.

    A partial write would change which row is latest, so the batch is saved to a write-ahead log
    and the next load completes it.
    """
    table = warehouse.table(METER)
    writer = WriteAheadWriter(warehouse.spark, f"{table.path}/_unwritten")
    writer.resume(table.append_new)
    validated = materialize(_validate_responses(responses, sites), "responses")
    valid = validated.filter(F.isnull("reason"))
    days = [
        day
        for (day,) in valid.select(F.col("wall_time").cast("date")).distinct().collect()
    ]
    new_readings = filter_new_rows(
        _deduplicate_readings(valid), table.read_days(days), KEY
    )
    existing = table.read(
        first=_add_days_clamped(max(days, default=date.max), -NEIGHBOR_SEARCH_DAYS)
    )
    if not filter_new_rows(
        valid.select("site_id").distinct(), existing, ["site_id"]
    ).isEmpty():
        existing = table.read()
    latest_stored = get_latest_samples(existing, "power_produced").withColumn(
        "anchor", F.lit(True)
    )

    with_previous = with_running_columns(
        union_all([new_readings, latest_stored]),
        BY_SITE,
        before=lag_value(F.col("power_produced")),
        anchor_ahead=forward_fill(F.col("anchor")).from_the_end(),
    )
    delta = F.when(F.isnull("anchor_ahead"), F.try_subtract("power_produced", "before"))
    new_rows = with_previous.filter(F.isnull("anchor")).select(
        *KEY,
        "power_produced",
        F.lit(None).cast("long").alias("battery_level"),
        delta.alias(_CHANGE_COLUMN),
    )

    def append_readings() -> DataFrame:
        appended = materialize(new_rows, "new-readings")
        writer.carry_out(appended, table.append)
        return appended

    appended, _ = run_concurrently(
        warehouse.spark, append_readings, partial(_record_rejects, warehouse, validated)
    )
    return appended


def read_rejected_responses(warehouse: Warehouse) -> DataFrame:
    """Return one row per rejected response, with the rejection reason."""
    return read_if_present(
        warehouse.spark, warehouse.path(_REJECTS_TABLE), _REJECTS_SCHEMA
    )


def initialize_history(warehouse: Warehouse, stored_meter: DataFrame) -> None:
    """Write the initial meter history: one reading per site and time, each with its delta."""
    deltas = with_counter_changes(meter_readings(stored_meter))
    warehouse.table(METER_HISTORY).append(
        deltas.select(
            *KEY,
            "power_produced",
            F.col("change_wh").alias(_CHANGE_COLUMN),
            F.lit(0).alias("revision"),
        )
    )


def read_history(warehouse: Warehouse) -> DataFrame:
    """Return the latest revision of each row in the meter history."""
    return last_per_key(warehouse.table(METER_HISTORY).read(), KEY, ["revision"])


def merge_responses(
    warehouse: Warehouse, responses: DataFrame, sites: DataFrame
) -> DataFrame:
    """Merge new and late-arriving readings into the history and recompute the affected deltas.

    An update appends a new version of the row with the next `revision`, so a merge writes only
    changed rows and an interrupted merge can be completed by rerunning it. For each site, only
    the rows between its first and last incoming reading, plus one on either side, are recomputed.
    Returns the merged history with this merge's `merge_action` on each row.
    """
    table = warehouse.table(METER_HISTORY)
    revision = _next_revision(table)
    with released_afterwards(warehouse.spark):
        valid = _validate_responses(responses, sites).filter(F.isnull("reason"))
        incoming = materialize(valid.select(*KEY, "response_id", "reading"), "incoming")
        versions = union_all([_read_overlapping_history(table, incoming), incoming])
        table.append(_build_new_versions(versions, revision))
    action = F.when(F.col("revision") == revision, F.col("merge_action")).otherwise(
        "unchanged"
    )
    return read_history(warehouse).withColumn("merge_action", action).drop("revision")


def _next_revision(history: SeriesTable) -> int:
    """Allocate the next revision number. Only the first merge scans the table for the maximum."""
    commit_log = CommitLog(history.spark, f"{history.path}/_revisions")
    last_revision = (
        commit_log.last().get("revision")
        or history.read().agg(F.max("revision")).first()[0]
        or 0
    )
    commit_log.add({"revision": last_revision + 1})
    return last_revision + 1


def _read_overlapping_history(history: SeriesTable, incoming: DataFrame) -> DataFrame:
    """Read each site's row versions in the incoming time range, plus the nearest on either side.

    The preceding row is flagged `is_seed`: it only supplies the previous reading, and its own
    delta is not recomputed.
    """
    time = F.col("wall_time")
    spans = incoming.groupBy("site_id").agg(
        F.min(time).alias("start"), F.max(time).alias("end")
    )
    spans = materialize(spans, "spans")
    first_day, last_day = spans.agg(
        F.min("start").cast("date"), F.max("end").cast("date")
    ).first()
    search_span = _add_days_clamped(
        first_day or date.max, -NEIGHBOR_SEARCH_DAYS
    ), _add_days_clamped(last_day or date.max, NEIGHBOR_SEARCH_DAYS)

    def get_preceding_row(df: DataFrame) -> DataFrame:
        earlier = df.filter(time < F.col("start")).withColumn("is_seed", F.lit(True))
        return last_per_key(earlier, ["site_id"], ["wall_time", "revision"])

    def get_following_row(df: DataFrame) -> DataFrame:
        later = df.filter(time > F.col("end"))
        return first_per_key(later, ["site_id"], ["wall_time", -F.col("revision")])

    candidates = join_lookup(history.read(*search_span), spans, "site_id", "inner")
    neighbors = run_concurrently(
        history.spark,
        partial(
            _find_row_with_fallback,
            history,
            spans,
            [search_span, (date.min, search_span[0])],
            get_preceding_row,
        ),
        partial(
            _find_row_with_fallback,
            history,
            spans,
            [search_span, (search_span[1], date.max)],
            get_following_row,
        ),
    )
    return union_all(
        [candidates.filter(time.between(F.col("start"), F.col("end"))), *neighbors]
    )


def _find_row_with_fallback(
    table: SeriesTable,
    sites: DataFrame,
    date_spans: Sequence[tuple[date, date]],
    pick: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Select one row per site with `pick` from the first date span, falling back to the second."""
    primary_span, fallback_span = date_spans
    matched = materialize(
        pick(join_lookup(table.read(*primary_span), sites, "site_id", "inner")), "found"
    )
    unmatched_sites = sites.join(matched, "site_id", "left_anti")
    if unmatched_sites.isEmpty():
        return matched
    return matched.unionByName(
        pick(
            join_lookup(table.read(*fallback_span), unmatched_sites, "site_id", "inner")
        )
    )


def _add_days_clamped(day: date, days: int) -> date:
    return date.fromordinal(min(max(day.toordinal() + days, 1), date.max.toordinal()))


def _build_new_versions(versions: DataFrame, revision: int) -> DataFrame:
    merged = versions.groupBy(*KEY).agg(
        F.coalesce(
            F.max_by("power_produced", "revision"), F.min_by("reading", "response_id")
        ).alias("power_produced"),
        F.max_by(_CHANGE_COLUMN, "revision").alias("old_change"),
        F.isnull(F.max("revision")).alias("is_new"),
        F.max("is_seed").alias("is_seed"),
    )
    return (
        with_counter_changes(merged)
        .filter(F.isnull("is_seed"))
        .filter(F.col("is_new") | ~F.col("change_wh").eqNullSafe(F.col("old_change")))
        .select(
            *KEY,
            "power_produced",
            F.col("change_wh").alias(_CHANGE_COLUMN),
            F.lit(revision).alias("revision"),
            F.when(F.col("is_new"), "inserted")
            .otherwise("updated")
            .alias("merge_action"),
        )
    )


def _validate_responses(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each response's first reading in local time, with a rejection `reason` if invalid."""
    with_time_zone = with_site_columns(
        parse_first_readings(responses), sites, "time_zone"
    )
    return with_time_zone.select(
        "response_id",
        "site_id",
        "ts",
        to_wall_time(F.col("read_at"), F.col("time_zone")).alias("wall_time"),
        "reading",
        F.coalesce("defect", F.when(F.isnull("time_zone"), "no_time_zone")).alias(
            "reason"
        ),
    )


def _deduplicate_readings(readings: DataFrame) -> DataFrame:
    deduplicated = first_per_key(readings, KEY, ["response_id"])
    return deduplicated.select(*KEY, F.col("reading").alias("power_produced"))


def _record_rejects(warehouse: Warehouse, judged: DataFrame) -> None:
    existing = read_rejected_responses(warehouse)
    rejects = judged.filter(F.isnotnull("reason")).select(*existing.columns).distinct()
    append_rows(
        filter_new_rows(rejects, existing, ["response_id"]),
        warehouse.path(_REJECTS_TABLE),
    )
