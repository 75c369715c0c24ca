"""Compaction of the small files that frequent loads leave in a table.

Compacted files are written alongside the month partitions, then swapped in atomically through the
month's commit log. A compaction that fails before its commit has no visible effect. Replaced files
are not deleted, since running queries may still read them; see `list_replaced_files`.
"""

import uuid
from collections import Counter
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from heliolog.schemas import KEY
from heliolog.session import run_concurrently
from heliolog.sinks.parquet import COMPACTED_DIR, DAY, SeriesTable, month_partition_dir

ROWS_PER_FILE = 1_000_000

_MAX_CONCURRENT_MONTHS = 8


def compact(
    table: SeriesTable, rows_per_file: int = ROWS_PER_FILE, since: date = date.min
) -> int:
    """Compact the month partitions from `since` onwards and return the number of replaced files.

    Afterwards no file exceeds `rows_per_file`, and no date spans more than twice its minimum number
    of files. Dates that already meet these limits are skipped, so a second call is a no-op.
    """
    months = [month for month in table.months() if month >= since.replace(day=1)]
    actions = (partial(_compact_month, table, month, rows_per_file) for month in months)
    return sum(run_concurrently(table.spark, *actions, at_once=_MAX_CONCURRENT_MONTHS))


def list_replaced_files(table: SeriesTable) -> list[str]:
    """Return the paths of files replaced by compaction, for a retention job to expire."""
    commits = (table.compactions(month).last() for month in table.months())
    return [
        f"{table.path}/{name}"
        for commit in commits
        for name in commit.get("replaced", [])
    ]


def _compact_month(table: SeriesTable, month: date, rows_per_file: int) -> int:
    path_pattern = rf"({COMPACTED_DIR}/[^/]+|{month_partition_dir(month)})/[^/]+\z"
    file_col = F.regexp_extract("file_path", path_pattern, 0).alias("file")
    # Aggregate by full path first: running the regex on a row costs more than rewriting the row.
    counts = (
        table.scan(table.live_paths([month]))
        .groupBy("_metadata.file_path", DAY)
        .count()
    )
    file_stats = (
        counts.groupBy(file_col, DAY).agg(F.sum("count").alias("rows")).collect()
    )
    files = _select_files_to_rewrite(file_stats, rows_per_file)
    if not files:
        return 0
    rows_per_day = _sum_rows_by(
        (stat for stat in file_stats if stat.file in files), DAY
    )
    output_dir = f"{COMPACTED_DIR}/{uuid.uuid4().hex}"
    df = table.scan([f"{table.path}/{name}" for name in sorted(files)])
    table.write_files(
        _repartition_for_output(df, rows_per_day, rows_per_file),
        output_dir,
        rows_per_file,
    )
    commit_log = table.compactions(month)
    last_commit = commit_log.last()
    commit_log.add(
        {
            "folders": [*last_commit.get("folders", []), output_dir],
            "replaced": [*last_commit.get("replaced", []), *sorted(files)],
        }
    )
    return len(files)


def _select_files_to_rewrite(file_stats: list[Row], rows_per_file: int) -> set[str]:
    """Select oversized files, files of fragmented dates and, transitively, any sharing a date."""
    rows_per_day = _sum_rows_by(file_stats, DAY)
    files_per_day = Counter(stat[DAY] for stat in file_stats)
    days = {
        day
        for day, n in rows_per_day.items()
        if files_per_day[day] > 2 * ceil(n / rows_per_file)
    }
    files = {
        file
        for file, count in _sum_rows_by(file_stats, "file").items()
        if count > rows_per_file
    }
    while frontier := [
        stat for stat in file_stats if (stat.file in files) != (stat[DAY] in days)
    ]:
        files.update(stat.file for stat in frontier)
        days.update(stat[DAY] for stat in frontier)
    return files


def _sum_rows_by(file_stats, group_key: str) -> Counter:
    totals = Counter()
    for stat in file_stats:
        totals[stat[group_key]] += stat.rows
    return totals


def _repartition_for_output(
    df: DataFrame, rows_per_day: Counter, rows_per_file: int
) -> DataFrame:
    """Create one partition per output file, bin-packing small dates and hash-splitting large ones."""
    partition_id = F.lit(None)
    num_partitions = 0
    remaining_capacity = 0
    for day, count in sorted(rows_per_day.items()):
        files_needed = ceil(count / rows_per_file)
        if count > remaining_capacity:
            num_partitions = num_partitions + files_needed
            remaining_capacity = rows_per_file
        remaining_capacity -= count
        day_partition_id = (
            num_partitions - files_needed + F.pmod(F.hash(*df.columns), files_needed)
        )
        partition_id = F.when(F.col(DAY) == day, day_partition_id).otherwise(
            partition_id
        )
    return df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        DAY, *KEY
    )
