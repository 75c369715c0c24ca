"""Reshape and aggregate readings from a site's 24 thermocouples, recorded by three loggers."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.functions.times import MINUTE_S, floor_wall_time
from heliolog.operators.keyed import union_all
from heliolog.schemas import THERMOCOUPLES


def unpivot_channels(
    logger_dfs: Mapping[int, DataFrame], *extra_cols: str
) -> DataFrame:
    """Unpivot the loggers' wide tables into one long table with a row per sample and `channel`."""
    id_cols = ["site_id", "logger", "wall_time", *extra_cols]
    return union_all(
        samples_df.withColumn("logger", F.lit(logger)).unpivot(
            id_cols, THERMOCOUPLES[logger].measurements.names, "channel", "celsius"
        )
        for logger, samples_df in logger_dfs.items()
    )


def unpivot_combined_channels(samples_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Like `unpivot_channels`, for one table with a `logger` column and all loggers' channels."""

    def build_channel_array(logger: int) -> Column:
        names = THERMOCOUPLES[logger].measurements.names
        structs = (
            F.struct(F.lit(n).alias("channel"), F.col(n).alias("celsius"))
            for n in names
        )
        return F.when(F.col("logger") == logger, F.array(*structs))

    exploded_channels = F.inline(F.coalesce(*map(build_channel_array, THERMOCOUPLES)))
    return samples_df.select(
        "site_id", "logger", "wall_time", *extra_cols, exploded_channels
    )


def compute_spread_per_minute(readings_df: DataFrame) -> DataFrame:
    """Compute the temperature range across channels and the hottest channel per site and minute."""
    minute = floor_wall_time(F.col("wall_time"), MINUTE_S).alias("minute_start")
    channel_stats_df = (
        readings_df.filter(F.isnotnull("celsius"))
        .groupBy("site_id", minute, "channel")
        .agg(
            F.count("*").alias("count"),
            F.sum("celsius").alias("total"),
            F.min("celsius").alias("low"),
            F.max("celsius").alias("high"),
        )
    )
    return channel_stats_df.groupBy("site_id", "minute_start").agg(
        F.sum("count").alias("readings"),
        F.count("*").cast("int").alias("channels"),
        F.min("low").alias("min_c"),
        F.max("high").alias("max_c"),
        (F.sum("total") / F.sum("count")).alias("mean_c"),
        (F.max("high") - F.min("low")).alias("spread_c"),
        F.min_by("channel", F.struct(-F.col("high"), "channel")).alias(
            "hottest_channel"
        ),
    )
