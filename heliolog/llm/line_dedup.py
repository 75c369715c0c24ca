"""Boilerplate removal: drop lines that occur on many distinct sites.

Only built-in Spark functions are used. To limit skew from frequent lines, every step keyed by line
is either an aggregation, which is partially aggregated before the shuffle, or a join of two
materialised tables, whose skewed partitions Spark can split.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.llm.columns import unique_column_name
from heliolog.workspace import Scratch, materialize

_PADDING_CHARS = " \t\r\x0b\x0c"
_MARGIN_STANDARD_ERRORS = 6


def remove_boilerplate(
    docs: DataFrame, site: str = "source", min_sites: int = 5, sketch_bits: int = 12
) -> DataFrame:
    """Remove from `text` every line that occurs on at least `min_sites` distinct sites.

    Returns all input rows and columns, plus `n_lines` and `n_lines_removed`. Text is split on line
    feeds, and lines are trimmed for comparison only; retained lines are unchanged. Blank lines are
    never removed. Null text stays null, and both null and empty texts have zero lines.

    A null site does not count towards `min_sites`, but its documents are still cleaned. Duplicate
    rows are preserved and do not increase the site count. Ids may be null or non-unique. Processing
    time per text is linear in its length.
    """
    with Scratch(docs.sparkSession, "line-dedup") as scratch:
        lines = scratch.table(explode_lines(docs, site), "lines")
        boilerplate = scratch.table(
            find_boilerplate_lines(lines, min_sites, sketch_bits, scratch), "spread"
        )
        boilerplate_positions = materialize(
            lines.join(boilerplate, "line_hash", "left_semi")
            .groupBy("document")
            .agg(F.collect_set("place").alias("places")),
            "boilerplate-places",
        )
    return _remove_lines(docs, boilerplate_positions)


def explode_lines(docs: DataFrame, site: str) -> DataFrame:
    """Return `document`, `site`, `place` (line index) and `line_hash` for each non-blank line."""
    keyed_docs = docs.select(
        _document_key().alias("document"),
        F.col(site).cast("string").alias("site"),
        "text",
    )
    trimmed_line = F.btrim("line", F.lit(_PADDING_CHARS))
    return (
        keyed_docs.select(
            "document",
            "site",
            F.posexplode(F.split("text", "\n")).alias("place", "line"),
        )
        .filter(trimmed_line != "")
        .select(
            "document", "site", "place", F.unhex(F.md5(trimmed_line)).alias("line_hash")
        )
    )


def find_boilerplate_lines(
    lines: DataFrame, min_sites: int, sketch_bits: int, scratch: Scratch
) -> DataFrame:
    """Return the `line_hash` of each line that occurs on at least `min_sites` distinct sites.

    Lines far from the threshold are classified by a HyperLogLog estimate. Lines whose estimate is
    within six standard errors of it, plus one for rounding, fall back to an exact distinct count.
    """
    margin = 1 + _MARGIN_STANDARD_ERRORS * 1.04 / 2 ** (sketch_bits / 2) * min_sites
    lines_with_site = lines.filter(F.col("site").isNotNull())
    sketch = F.hll_sketch_agg(F.xxhash64("site"), sketch_bits)
    estimates = scratch.table(
        lines_with_site.groupBy("line_hash")
        .agg(F.hll_sketch_estimate(sketch).alias("estimate"))
        .filter(F.col("estimate") >= min_sites - margin),
        "estimates",
    )
    is_above_margin = F.col("estimate") > min_sites + margin
    verified_lines = (
        lines_with_site.join(
            estimates.filter(~is_above_margin), "line_hash", "left_semi"
        )
        .groupBy("line_hash")
        .agg(F.count_distinct("site").alias("n_sites"))
        .filter(F.col("n_sites") >= min_sites)
    )
    return (
        estimates.filter(is_above_margin)
        .select("line_hash")
        .union(verified_lines.select("line_hash"))
    )


def _document_key():
    """Build a join key from the id and text hashes, since ids may be null or non-unique."""
    return F.struct(F.xxhash64("doc_id").alias("id"), F.xxhash64("text").alias("text"))


def _remove_lines(docs: DataFrame, boilerplate_positions: DataFrame) -> DataFrame:
    key_col, positions_col, lines_col = (
        unique_column_name(docs, name) for name in ("document", "places", "lines")
    )
    joined = docs.join(
        boilerplate_positions.toDF(key_col, positions_col),
        _document_key() == F.col(key_col),
        "left",
    )
    retained_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines_col) - 1), positions_col
    )
    cleaned_text = F.array_join(
        F.transform(retained_positions, lambda pos: F.get(lines_col, pos)), "\n"
    )
    output_cols = {
        "text": F.when(F.col(positions_col).isNull(), F.col("text")).otherwise(
            cleaned_text
        ),
        "n_lines": F.when(F.col("text") != "", F.size(lines_col)).otherwise(0),
        "n_lines_removed": F.coalesce(F.array_size(positions_col), F.lit(0)),
    }
    docs_with_lines = joined.withColumn(lines_col, F.split("text", "\n"))
    return docs_with_lines.withColumns(output_cols).drop(
        key_col, positions_col, lines_col
    )
