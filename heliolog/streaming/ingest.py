"""Streaming ingestion into the warehouse tables.

Each micro-batch uses the same load logic as a batch run. Rows are deduplicated against the target
table's keys, so late data is never dropped, no state store is needed, and retrying a failed
micro-batch is idempotent. The caller sets the trigger and starts the writer.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from heliolog.functions.times import to_wall_time
from heliolog.loads.files import load_drop_folders, load_files
from heliolog.operators.keyed import first_per_key
from heliolog.schemas import DISH, KEY
from heliolog.sources.feeds import Feed
from heliolog.sources.sites import with_site_columns
from heliolog.tracker.replies import as_dish_angles, get_valid_frames
from heliolog.warehouse import Warehouse
from heliolog.workspace import released_afterwards


def ingest_files(
    files: DataFrame, feed: Feed, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Load a feed's logs from a stream of files, recording rejected lines and processed files."""
    return _for_each_batch(
        files, lambda batch: load_files(warehouse, feed, batch), checkpoint
    )


def ingest_drop_folders(
    warehouse: Warehouse, root: str, feeds: Sequence[Feed], checkpoint: str
) -> DataStreamWriter:
    """On each trigger, load the logs under `root` that have not been processed yet.

    Files are listed on the executors and tracked in a table, so no single process holds the full
    listing. A log that has grown is read again.
    """
    heartbeat = warehouse.spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1
    )
    return _for_each_batch(
        heartbeat, lambda _: load_drop_folders(warehouse, root, feeds), checkpoint
    )


def ingest_polls(
    polls: DataFrame, sites: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Append the first position frame per site and local second to the dish table.

    Sites without a time zone are skipped.
    """
    order_by = ["poll_id", "frame_no"]
    wall_time = to_wall_time(F.col("ts"), F.col("time_zone")).alias("wall_time")
    candidates = (
        with_site_columns(get_valid_frames(polls), sites, "time_zone")
        .filter(F.isnotnull("time_zone"))
        .select("site_id", wall_time, *as_dish_angles(), *order_by)
    )

    def append_batch(batch: DataFrame) -> None:
        warehouse.table(DISH).append_new(
            first_per_key(batch, KEY, order_by).drop(*order_by)
        )

    return _for_each_batch(candidates, append_batch, checkpoint)


def _for_each_batch(
    stream: DataFrame, load_batch: Callable[[DataFrame], object], checkpoint: str
) -> DataStreamWriter:
    def load_and_release(batch: DataFrame, _: int) -> None:
        with released_afterwards(batch.sparkSession):
            load_batch(batch)

    writer = stream.writeStream.foreachBatch(load_and_release)
    return writer.option("checkpointLocation", checkpoint)
