"""Stable placement of rows on shards through a permutation-filled lookup table.

Every shard orders the slots of a prime-sized table by a permutation of its own. The
shards then take turns, each claiming its most preferred slot that is still free. So
all shards own the same number of slots, give or take one, and removing a shard moves
little besides its own rows. Placing a row is one hash and one lookup in the broadcast
table, however many shards there are.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SLOTS = 65_537


def fill_table(shards: list[str], slots: int = TABLE_SLOTS) -> list[int]:
    """For each slot the index of the shard that owns it.

    ``slots`` must be a prime, so that every permutation reaches every slot, and is
    best a hundred times the number of shards or more.
    """
    if slots > 10_000_000 or any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError("the table needs a prime number of slots below ten million")
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be at least one shard, and a slot for each")
    place = [xxhash.xxh3_64_intdigest(s, seed=1) % slots for s in shards]
    skip = [xxhash.xxh3_64_intdigest(s, seed=2) % (slots - 1) + 1 for s in shards]
    owner = [-1] * slots
    free = slots
    while free:
        for shard in range(len(shards)):
            while owner[place[shard]] >= 0:
                place[shard] = (place[shard] + skip[shard]) % slots
            owner[place[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def lookup_table(spark: SparkSession, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """The filled table as ``(slot, shard)``."""
    text = ",".join(str(s) for s in fill_table(shards, slots))
    return spark.range(1).select(
        F.posexplode(F.split(F.lit(text), ",").cast("array<int>")).alias("slot", "shard")
    )


def assign_shards(rows: DataFrame, key: str, shards: list[str], slots: int = TABLE_SLOTS) -> DataFrame:
    """Return ``(<key>, slot, shard)`` per row; ``shard`` is an index into ``shards``.

    Rows with equal keys share a shard, and null counts as a key. No row is shuffled.
    """
    placed = rows.select(
        F.col(key), F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int").alias("slot")
    )
    return placed.join(F.broadcast(lookup_table(rows.sparkSession, shards, slots)), "slot").select(
        key, "slot", "shard"
    )
