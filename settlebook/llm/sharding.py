"""Assign documents to shards using Maglev consistent hashing.

Based on Eisenbud et al., "Maglev: A Fast and Reliable Software Network Load Balancer" (NSDI 2016).
Each shard has its own permutation of the slots in a prime-sized lookup table, and shards claim their
next free slot in round-robin order. Slot counts differ by at most one between shards, and adding or
removing a shard reassigns little more than that shard's share of documents.
"""

import hashlib
import json
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice
from math import isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlebook.operators.frames import unique_column_name

DEFAULT_SLOTS = 65_537

# Cap the size of the lookup table because it is broadcast.
MAX_SLOTS = 1 << 21


def build_slot_table(shard_ids: Sequence[int], slots: int = DEFAULT_SLOTS) -> list[int]:
    """Build the slot-to-shard lookup table. Use at least 100 slots per shard for an even distribution."""
    shard_ids = sorted(set(shard_ids))
    if not 0 < len(shard_ids) <= slots <= MAX_SLOTS:
        raise ValueError(
            f"need between 1 and {slots} shards, and at most {MAX_SLOTS} slots"
        )
    if slots < 2 or any(slots % divisor == 0 for divisor in range(2, isqrt(slots) + 1)):
        raise ValueError(f"the number of slots must be prime, and {slots} is not")
    slot_table: list[int | None] = [None] * slots
    round_robin = cycle(
        [(shard_id, _iter_preferred_slots(shard_id, slots)) for shard_id in shard_ids]
    )
    for shard_id, preferred_slots in islice(round_robin, slots):
        slot_table[
            next(slot for slot in preferred_slots if slot_table[slot] is None)
        ] = shard_id
    return slot_table


def assign_shards(
    docs: DataFrame, shard_ids: Sequence[int], slots: int = DEFAULT_SLOTS, seed: int = 0
) -> DataFrame:
    """Add `slot` and `shard` columns without a shuffle.

    The shard key is `doc_id`, so rows with the same id are co-located and editing a text does not
    change its shard. Rows with a null id fall back to `text`. All rows are returned regardless of their
    text, and empty input gives empty output. Other columns are preserved unless an output column replaces them.
    """
    slot_table = F.from_json(
        F.lit(json.dumps(build_slot_table(shard_ids, slots))), "array<int>"
    )
    slot_col = unique_column_name(docs, "slot")
    shard_col = unique_column_name(docs, "shard")
    lookup = docs.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(slot_table).alias(slot_col, shard_col)
    )
    shard_key = F.coalesce(F.col("doc_id").cast("string"), F.col("text").cast("string"))
    sharded_docs = docs.join(
        F.broadcast(lookup),
        F.pmod(F.xxhash64(F.lit(seed), shard_key), F.lit(slots)) == F.col(slot_col),
    )
    return sharded_docs.drop("slot", "shard").withColumnsRenamed(
        {slot_col: "slot", shard_col: "shard"}
    )


def write_shards(sharded_docs: DataFrame, path: str) -> DataFrame:
    """Write documents to a new Parquet directory partitioned by shard, and read them back.

    Files are sorted by slot, which interleaves the sources. Large shards are split across several tasks.
    """
    sharded_docs.hint("rebalance", "shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)
    return sharded_docs.sparkSession.read.schema(sharded_docs.schema).parquet(path)


def _iter_preferred_slots(shard_id: int, slots: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. `slots` is prime, so each cycle visits every slot once."""
    digest = hashlib.sha256(str(shard_id).encode()).digest()
    offset = int.from_bytes(digest[:8]) % slots
    stride = int.from_bytes(digest[8:16]) % (slots - 1) + 1
    return (position % slots for position in count(offset, stride))
