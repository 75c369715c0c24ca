"""Assign documents to shards with Maglev consistent hashing (Eisenbud et al. 2016).

Slots are distributed evenly across shards, and few documents move when a shard is added or removed.
"""

from collections.abc import Iterable, Iterator
from itertools import cycle, islice
from math import isqrt

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliolog.llm.columns import array_literal

DEFAULT_SLOTS = 65_537
MAX_SLOTS = 1_000_003


def build_lookup_table(
    shards: Iterable[int], n_slots: int = DEFAULT_SLOTS
) -> list[int]:
    """Map slots to shards round-robin, giving each shard the next free slot in its preference list.

    `n_slots` must be prime so that every shard's stride visits all slots.
    """
    shards = sorted(set(shards))
    if not 0 < len(shards) <= n_slots <= MAX_SLOTS:
        raise ValueError(
            f"Need between 1 and n_slots shards, and at most {MAX_SLOTS} slots."
        )
    if n_slots < 2 or any(
        n_slots % factor == 0 for factor in range(2, isqrt(n_slots) + 1)
    ):
        raise ValueError(f"The number of slots must be a prime, not {n_slots}.")
    slot_to_shard: dict[int, int] = {}
    round_robin = cycle([(shard, _preferred_slots(shard, n_slots)) for shard in shards])
    for shard, preferences in islice(round_robin, n_slots):
        slot_to_shard[
            next(slot for slot in preferences if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(n_slots)]


def _preferred_slots(shard: int, n_slots: int) -> Iterator[int]:
    shard_key = str(shard).encode()
    offset = xxhash.xxh64_intdigest(shard_key, seed=1) % n_slots
    stride = xxhash.xxh64_intdigest(shard_key, seed=2) % (n_slots - 1) + 1
    return ((offset + step * stride) % n_slots for step in range(n_slots))


def assign_shards(
    docs: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    n_slots: int = DEFAULT_SLOTS,
) -> DataFrame:
    """Add a `slot` column by hashing `key`, and the `shard` that the slot maps to.

    The lookup table has `n_slots` rows regardless of corpus size, so it is broadcast to avoid a
    shuffle. The assignment depends only on `key`. Rows with equal keys share a shard, as do all
    rows with a null key; no rows are dropped.
    """
    slot_to_shard = array_literal(build_lookup_table(shards, n_slots), "array<int>")
    lookup = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_to_shard).alias("slot", "shard")
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), n_slots).cast("int")
    docs_with_slot = docs.withColumn("slot", slot).drop("shard")
    return docs_with_slot.join(
        F.broadcast(lookup), docs_with_slot.slot == lookup.slot, "left"
    ).drop(lookup.slot)


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write Parquet partitioned by `shard` to the new directory `path`, and read it back.

    Spark splits large shards across multiple tasks and files.
    """
    sharded_docs.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)
