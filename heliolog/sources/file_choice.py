"""Select one file per site and table, for scheduled runs that load only the current log.

These functions use file metadata only and never read file contents.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.operators.keyed import union_all
from heliolog.sources import feeds

_FEEDS_SELECTED_BY_NAME = (feeds.ENGINE, feeds.IRRADIANCE, feeds.DISH)


def select_last_logs_by_name(files: DataFrame) -> DataFrame:
    """Return each site's last engine, irradiance and dish log by name, with a `candidates` count."""
    return _select_top_file_per_folder(
        feeds.route_files(files, _FEEDS_SELECTED_BY_NAME), "file_name"
    )


def select_newest_weather_files(files: DataFrame) -> DataFrame:
    """Return each site's latest weather download (any file with an underscore in its name)."""
    downloads = files.filter(feeds.FilePattern(("weather",), "_").matches())
    latest_files = _select_top_file_per_folder(downloads, "modified_at", "file_name")
    return latest_files.withColumn("is_log", feeds.WEATHER.logs.matches())


def select_first_batch_files(files: DataFrame) -> DataFrame:
    """For each site and logger, return the first file by name in the site's first batch folder.

    `matching_files` counts the logger's files in that folder, and `candidates` counts them across
    all batches. A logger with no file in the first batch gets a row with a null `file_id`.
    """
    routes = [
        F.struct(
            F.lit(logger).alias("logger"),
            F.lit(feed.name).alias("target_table"),
            feed.logs.matches().alias("matches"),
        )
        for logger, feed in feeds.THERMOCOUPLES.items()
    ]
    group_cols = ["site_id", "logger", "target_table"]
    batches = (
        files.filter(F.col("folder").startswith(feeds.BATCH_FOLDER))
        .select("*", F.inline(F.array(*routes)))
        .groupBy(*group_cols, "folder")
        .agg(
            F.min(F.when(F.col("matches"), F.struct("file_name", "file_id"))).alias(
                "file"
            ),
            F.count_if("matches").alias("matching_files"),
        )
    )
    first_batch = F.min(
        F.struct("folder", "file.file_id", "file.file_name", "matching_files")
    )
    return (
        batches.groupBy(*group_cols)
        .agg(first_batch.alias("batch"), F.sum("matching_files").alias("candidates"))
        .select(*group_cols, "batch.*", "candidates")
    )


def select_current_logs(files: DataFrame) -> DataFrame:
    """Return the log to load for each site and `target_table`, with a `candidates` count."""
    weather = _select_top_file_per_folder(
        feeds.route_files(files, [feeds.WEATHER]), "modified_at", "file_name"
    )
    thermocouples = select_first_batch_files(files).filter(F.isnotnull("file_id"))
    return union_all(
        df.select("site_id", "target_table", "file_id", "candidates")
        for df in (select_last_logs_by_name(files), weather, thermocouples)
    )


def _select_top_file_per_folder(files: DataFrame, *order_by: str) -> DataFrame:
    """Return the last file by `order_by` for each site and folder, with a `candidates` count."""
    metadata = F.struct(*files.drop("file_bytes").columns)
    return (
        files.groupBy("site_id", "folder")
        .agg(
            F.max_by(metadata, F.struct(*order_by, "file_id")).alias("file"),
            F.count("*").alias("candidates"),
        )
        .select("file.*", "candidates")
    )
