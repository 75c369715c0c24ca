"""Connected components within groups under a pairwise predicate, without materialising the pairs.

Groups of any size are split into small blocks, and a few landmark members are replicated to every
block. In a large cluster of near-duplicates, most members connect to the same landmark and need no
cross-block comparison. Only the remaining members are compared with the whole group, in tiles of
two blocks.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliolog.llm.batches import Block, map_blocks
from heliolog.operators.keyed import union_all
from heliolog.workspace import Scratch

# Takes a row index and candidate row indices within a block, and returns the matching candidates.
PairPredicate = Callable[[int, np.ndarray], np.ndarray]

_N_LANDMARKS = 8
_COMPONENT_SCHEMA = (
    "group long, node long, weight long, is_split boolean, family long, alone boolean"
)


@dataclass(frozen=True)
class BlockLimits:
    """Limits on the mean size of a block or one side of a tile, in rows and in total `weight`."""

    block_rows: int = 128
    tile_rows: int = 512
    weight: int = 2_000_000


def connect_within_groups(
    members: DataFrame,
    payloads: DataFrame,
    make_test: Callable[[Block], PairPredicate],
    limits: BlockLimits,
    scratch: Scratch,
) -> DataFrame:
    """Regroup members into components connected by pairs that satisfy the predicate.

    Both `members` and the result are materialised tables of distinct `group`, `node` and `weight`
    rows. Each output group is identified by one of its node ids. Any two matching members of an
    input group share a component, and members with no match are dropped. `payloads` provides, per
    `node`, the columns that `make_test` reads from a block to build the predicate.
    """
    find_in_block = partial(_find_block_components, make_test=make_test)

    def find_components(assignments: DataFrame) -> DataFrame:
        projected = assignments.select(
            "group", "block", "node", "weight", "is_split", "kin", "landmark"
        )
        return map_blocks(
            projected.join(payloads, "node"),
            ["group", "block"],
            find_in_block,
            _COMPONENT_SCHEMA,
        )

    block_components = scratch.table(
        find_components(_assign_blocks(members, limits, scratch)), "families"
    )
    connected_dfs = [block_components.filter(~F.col("alone"))]
    if not block_components.filter("is_split").isEmpty():
        merged = _merge_across_blocks(block_components.filter("is_split"), scratch)
        connected_dfs.append(merged.filter(F.col("family") != F.col("founder")))
        multi_component_groups = scratch.table(
            _find_multi_component_groups(merged), "divided"
        )
        if not multi_component_groups.isEmpty():
            tile_components = find_components(
                _in_tiles(merged.join(multi_component_groups, "group"), limits)
            )
            connected_dfs.append(tile_components.filter(~F.col("alone")))
    regrouped = union_all(connected_dfs).select(
        F.col("family").alias("group"), "node", "weight"
    )
    return scratch.table(regrouped.distinct(), "members")


def _assign_blocks(
    members: DataFrame, limits: BlockLimits, scratch: Scratch
) -> DataFrame:
    stratum = F.pmod(F.hash("node"), _N_LANDMARKS)
    landmarks = F.array(
        *(F.min(F.when(stratum == i, F.col("node"))) for i in range(_N_LANDMARKS))
    )
    n_blocks = _n_blocks(F.count("*"), F.sum("weight"), limits.block_rows, limits)
    group_stats = members.groupBy("group").agg(
        n_blocks.alias("n_blocks"), landmarks.alias("landmarks")
    )
    members_with_stats = members.join(
        scratch.table(group_stats.filter("n_blocks > 1"), "large"), "group", "left"
    )
    is_landmark = F.coalesce(F.array_contains("landmarks", F.col("node")), F.lit(False))
    block_id = F.coalesce(F.pmod(F.xxhash64("node"), F.col("n_blocks")), F.lit(0))
    block_ids = F.when(is_landmark, _index_range(F.col("n_blocks"))).otherwise(
        F.array(block_id)
    )
    return members_with_stats.withColumns(
        {
            "is_split": F.col("n_blocks").isNotNull(),
            "kin": F.col("node"),
            "landmark": is_landmark,
        }
    ).withColumn("block", F.explode(block_ids))


def _merge_across_blocks(block_components: DataFrame, scratch: Scratch) -> DataFrame:
    """Merge per-block components and return one row per member.

    A component is merged into that of a landmark with a smaller id if they connect in any block.
    """
    deduplicated = block_components.groupBy("group", "node", "weight").agg(
        F.min("family").alias("founder")
    )
    deduplicated = scratch.table(deduplicated, "split")
    roots = deduplicated.selectExpr("group", "node AS founder", "founder AS family")
    return deduplicated.join(roots, ["group", "founder"])


def _find_multi_component_groups(components: DataFrame) -> DataFrame:
    """Return groups with multiple components, with their total size and largest component."""
    component_sizes = components.groupBy("group", "family").agg(
        F.count("*").alias("rows"), F.sum("weight").alias("load")
    )
    group_stats = component_sizes.groupBy("group").agg(
        F.max(F.struct("rows", "load", "family")).alias("main"),
        F.sum("rows").alias("rows"),
        F.sum("load").alias("load"),
    )
    return group_stats.filter(F.col("rows") > F.col("main.rows"))


def _in_tiles(members: DataFrame, limits: BlockLimits) -> DataFrame:
    """Pair each block outside the largest (main) component with every block in the group.

    The main component's blocks are numbered last.
    """
    main_rows = F.col("main.rows")
    main_weight = F.col("main.load")
    n_other_blocks = _n_blocks(
        members.rows - main_rows, members.load - main_weight, limits.tile_rows, limits
    )
    n_main_blocks = _n_blocks(main_rows, main_weight, limits.tile_rows, limits)
    in_main = F.col("family") == F.col("main.family")
    node_hash = F.xxhash64("node")
    block_id = F.when(
        in_main, n_other_blocks + F.pmod(node_hash, n_main_blocks)
    ).otherwise(F.pmod(node_hash, n_other_blocks))
    n_partners = F.when(in_main, n_other_blocks).otherwise(
        n_other_blocks + n_main_blocks
    )
    paired = members.withColumn("own", block_id).withColumn(
        "partner", F.explode(_index_range(n_partners))
    )
    block_id = F.col("own")
    partner_id = F.col("partner")
    return paired.withColumns(
        {
            "block": F.shiftleft(F.least(block_id, partner_id), 32)
            + F.greatest(block_id, partner_id),
            "kin": F.when(block_id == partner_id, F.col("family")).otherwise(block_id),
            "landmark": F.lit(False),
            "is_split": F.lit(True),
        }
    )


def _n_blocks(
    n_rows: Column, weight: Column, rows_per_block: int, limits: BlockLimits
) -> Column:
    return F.least(
        F.ceil(F.greatest(n_rows / rows_per_block, weight / limits.weight)), n_rows
    )


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _find_block_components(
    block: Block, make_test: Callable[[Block], PairPredicate]
) -> Block:
    """Find a block's connected components by graph traversal, testing only unvisited rows.

    Pairs with the same `kin` value are skipped because they are compared elsewhere. Traversal
    starts from the landmarks so that their node ids become the component ids.
    """
    find_matches = make_test(block)
    skip_keys = block["kin"]
    nodes = block["node"]
    roots = np.full(len(nodes), -1)
    for start in np.lexsort((nodes, ~block["landmark"])):
        if roots[start] < 0:
            roots[start] = start
            frontier = [start]
            while frontier:
                row = frontier.pop()
                unvisited = np.flatnonzero((roots < 0) & (skip_keys != skip_keys[row]))
                if len(unvisited):
                    matches = find_matches(row, unvisited)
                    roots[matches] = start
                    frontier.extend(matches)
    passthrough_cols = {
        name: block[name] for name in ("group", "node", "weight", "is_split")
    }
    return {
        **passthrough_cols,
        "family": nodes[roots],
        "alone": np.bincount(roots)[roots] == 1,
    }
