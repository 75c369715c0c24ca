"""Deadband thinning (downsampling) of the dish position history.

Whether a sample is kept depends on the last kept sample (the anchor), however old it is, so the
filter is sequential. It is parallelized over site-days with exactly the sequential result:

1. For any incoming anchor, only some of a day's leading samples can be the first one kept that day.
   The day's summary has an entry for each candidate with its exit, the resulting last kept sample.
2. Summaries compose, so a span of days reduces to one. Adjacent entries with the same exit merge.
3. A scan over a site's spans, then over each span's days, finds the anchor at the start of each day.
   Each scan step is a single binary search, regardless of the number of entries.
4. Each day is thinned independently, starting from its anchor.
"""

import sys
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import DAY_S, floor_to, from_wall_seconds, to_wall_seconds
from heliolog.plant.samples import first_samples
from heliolog.tracker.device import DEADBAND

# Pickle this module's helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPAN_DAYS = 16

_DAY_KEY = ("site_id", "day")
_SPAN_KEY = ("site_id", "span")
_ANGLES = ("elevation", "azimuth")
_SAMPLE_SCHEMA = "site_id long, day long, second long, elevation double, azimuth double"
_SUMMARY_SCHEMA = "site_id long, day long, entrances array<double>"

# Layout of a summary entry (stored flattened in `entrances`): the running min and max angles, then
# its exit's second and angles. An anchor matches the first entry whose bounds exceed its deadband.
_LOW = slice(0, 2)
_HIGH = slice(2, 4)
_EXIT = slice(4, 7)
_WIDTH = 7
# Sentinel outside every deadband, so that a site's first sample is always kept.
_INITIAL_ANCHOR = np.array([0, 1e300, -1e300])


def thin_positions(dish_df: DataFrame, deadband: float = DEADBAND) -> DataFrame:
    """Keep each site's first sample and every later one outside the last kept sample's deadband.

    `stands_for` counts the kept sample plus the samples dropped after it.
    """
    wall_seconds = to_wall_seconds(F.col("wall_time"))
    samples_by_day = (
        first_samples(dish_df)
        .select(
            "site_id",
            floor_to(wall_seconds, DAY_S).alias("day"),
            wall_seconds.alias("second"),
            *(F.col(f"current_{axis}_angle").alias(axis) for axis in _ANGLES),
        )
        .dropna(subset=list(_ANGLES))
        .groupBy(*_DAY_KEY)
    )
    span_start = floor_to(F.col("day"), SPAN_DAYS * DAY_S)
    day_summaries_df = samples_by_day.applyInArrow(
        lambda samples: _summarise_day(samples, deadband), _SUMMARY_SCHEMA
    )
    summaries_by_span = day_summaries_df.withColumn("span", span_start).groupBy(
        *_SPAN_KEY
    )
    span_anchors_df = (
        summaries_by_span.applyInArrow(
            lambda summaries: _summarise_span(summaries, deadband), _SUMMARY_SCHEMA
        )
        .repartition("site_id")
        .sortWithinPartitions(*_DAY_KEY)
        .mapInArrow(lambda batches: _scan_sites(batches, deadband), _SAMPLE_SCHEMA)
    )
    day_anchors_df = summaries_by_span.cogroup(
        span_anchors_df.withColumn("span", span_start).groupBy(*_SPAN_KEY)
    ).applyInArrow(
        lambda summaries, anchor: _scan_span(summaries, anchor, deadband),
        _SAMPLE_SCHEMA,
    )
    thinned_df = samples_by_day.cogroup(day_anchors_df.groupBy(*_DAY_KEY)).applyInArrow(
        lambda samples, anchor: _thin_day(samples, anchor, deadband),
        f"{_SAMPLE_SCHEMA}, samples long",
    )
    return thinned_df.groupBy(
        "site_id",
        from_wall_seconds(F.col("second")).alias("wall_time"),
        *(F.col(axis).alias(f"current_{axis}_angle") for axis in _ANGLES),
    ).agg(F.sum("samples").alias("stands_for"))


def _find_next_kept_indices(samples: pa.Table, deadband: float) -> np.ndarray:
    """For each sample, return the index of the next one outside its deadband, or `len(samples)`."""
    return np.minimum(
        *(_find_deadband_exits(samples[axis].to_numpy(), deadband) for axis in _ANGLES)
    )


def _find_deadband_exits(angles: np.ndarray, deadband: float) -> np.ndarray:
    """Compute `_find_next_kept_indices` for one axis by binary search on a min/max sparse table."""
    lows, highs, width = [angles], [angles], 1
    while len(lows[-1]) > width and (highs[-1] - lows[-1] <= 3 * deadband).any():
        lows.append(np.minimum(lows[-1][:-width], lows[-1][width:]))
        highs.append(np.maximum(highs[-1][:-width], highs[-1][width:]))
        width *= 2
    next_indices = np.arange(1, len(angles) + 1)
    for low, high in zip(reversed(lows), reversed(highs), strict=True):
        start = np.minimum(next_indices, len(low) - 1)
        in_deadband = (high[start] - angles <= deadband) & (
            angles - low[start] <= deadband
        )
        next_indices += width * (in_deadband & (start == next_indices))
        width //= 2
    return next_indices


def _summarise_day(samples: pa.Table, deadband: float) -> pa.Table:
    samples = samples.sort_by("second")
    values = np.column_stack(
        [samples[name].to_numpy() for name in ("second", *_ANGLES)]
    )
    next_indices = _find_next_kept_indices(samples, deadband)
    last_kept = np.where(
        next_indices < len(samples), next_indices, np.arange(len(samples))
    )
    for _ in range(len(samples).bit_length()):
        last_kept = last_kept[last_kept]
    angles = values[:, 1:]
    return _build_summary_row(
        samples,
        _compact_summary(np.hstack([angles, angles, values[last_kept]]), deadband),
    )


def _summarise_span(day_summaries: pa.Table, deadband: float) -> pa.Table:
    day_summaries = day_summaries.sort_by("day")
    daily_entries = (
        entries for *_, entries in _iter_summaries(day_summaries.to_batches())
    )
    return _build_summary_row(
        day_summaries,
        reduce(partial(_compose_summaries, deadband=deadband), daily_entries),
    )


def _compose_summaries(
    earlier: np.ndarray, later: np.ndarray, deadband: float
) -> np.ndarray:
    combined = np.vstack([earlier, later])
    combined[: len(earlier), _EXIT] = _apply_summary(earlier[:, _EXIT], later, deadband)
    return _compact_summary(combined, deadband)


def _compact_summary(entries: np.ndarray, deadband: float) -> np.ndarray:
    """Make the bounds cumulative and drop entries that cannot affect the result."""
    low = entries[:, _LOW] = np.minimum.accumulate(entries[:, _LOW])
    high = entries[:, _HIGH] = np.maximum.accumulate(entries[:, _HIGH])
    # The first sample outside a deadband sets a new min or max, and all earlier samples fit within
    # that band. The band is 2 * deadband wide; the factor of 2.5 allows for rounding error.
    is_extreme = ((low[1:] < low[:-1]) | (high[1:] > high[:-1])).any(axis=1)
    is_reachable = ~(high - low > 2.5 * deadband).any(axis=1)[:-1]
    entries = entries[np.r_[True, is_extreme & is_reachable]]
    return entries[np.r_[np.diff(entries[:, _EXIT.start]) != 0, True]]


def _apply_summary(
    anchors: np.ndarray, entries: np.ndarray, deadband: float
) -> np.ndarray:
    """Map each incoming anchor to the anchor at the end of the summarised period."""
    n_skipped = np.zeros(len(anchors), np.int64)
    angles = anchors[:, 1:]
    for power in reversed(range(len(entries).bit_length())):
        probe = np.minimum(n_skipped + (1 << power), len(entries))
        low = entries[probe - 1, _LOW]
        high = entries[probe - 1, _HIGH]
        exceeds_deadband = ((high - angles > deadband) | (angles - low > deadband)).any(
            axis=1
        )
        n_skipped = np.where(exceeds_deadband, n_skipped, probe)
    exits = entries[np.minimum(n_skipped, len(entries) - 1), _EXIT]
    return np.where((n_skipped < len(entries))[:, None], exits, anchors)


def _scan_sites(
    batches: Iterator[pa.RecordBatch], deadband: float
) -> Iterator[pa.RecordBatch]:
    for _, span_summaries in groupby(
        _iter_summaries(batches), key=lambda summary: summary[0]
    ):
        yield from _scan_summaries(
            span_summaries, _INITIAL_ANCHOR, deadband
        ).to_batches()


def _scan_span(
    day_summaries: pa.Table, span_anchor: pa.Table, deadband: float
) -> pa.Table:
    anchor = np.array([span_anchor[name][0].as_py() for name in ("second", *_ANGLES)])
    return _scan_summaries(
        _iter_summaries(day_summaries.sort_by("day").to_batches()), anchor, deadband
    )


def _scan_summaries(
    summaries: Iterable[tuple], anchor: np.ndarray, deadband: float
) -> pa.Table:
    """Apply consecutive summaries in order and return the anchor at the start of each."""
    anchor_rows = []
    for site_id, day, entries in summaries:
        values = site_id, day, int(anchor[0]), *anchor[1:].tolist()
        anchor_rows.append(
            dict(zip((*_DAY_KEY, "second", *_ANGLES), values, strict=True))
        )
        anchor = _apply_summary(anchor[None], entries, deadband)[0]
    return pa.Table.from_pylist(anchor_rows)


def _build_summary_row(table: pa.Table, entries: np.ndarray) -> pa.Table:
    return (
        table.select(_DAY_KEY)
        .slice(0, 1)
        .append_column("entrances", pa.array([entries.ravel()]))
    )


def _iter_summaries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, np.ndarray]]:
    for batch in batches:
        for site_id, day, flat_entries in zip(
            *batch.select([*_DAY_KEY, "entrances"]).columns, strict=True
        ):
            yield site_id.as_py(), day.as_py(), flat_entries.values.to_numpy().reshape(
                -1, _WIDTH
            )


def _thin_day(samples: pa.Table, anchor: pa.Table, deadband: float) -> pa.Table:
    """Return the anchor and the day's kept samples, with how many of its `samples` each covers."""
    table = pa.concat_tables(
        [anchor, samples.sort_by("second")], promote_options="default"
    )
    next_indices = _find_next_kept_indices(table, deadband).tolist()
    kept_indices = [0]
    while next_indices[kept_indices[-1]] < len(table):
        kept_indices.append(next_indices[kept_indices[-1]])
    counts = np.diff(kept_indices, append=len(table))
    counts[0] -= 1
    return (
        table.take(kept_indices)
        .append_column("samples", pa.array(counts))
        .filter(counts > 0)
    )
