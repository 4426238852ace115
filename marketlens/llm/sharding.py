"""Placement of documents on shards by a lookup table.

Every shard has its own order of preference over the slots of a table whose
size is prime. The shards take turns, each claiming the best slot that is still
free, until the table is full. A document's hash picks a slot and so its shard.
All shards get nearly the same number of slots, and when a shard is added or
removed, few documents move beyond those that must.
"""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Prime. The table has this many rows at any number of documents.
SLOTS = 65_537


def fill_table(shards: list[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot."""
    if not 0 < len(shards) <= slots:
        raise ValueError("there must be between one shard and as many as slots")
    digests = [sha256(name.encode()).digest() for name in shards]
    places = [int.from_bytes(d[:8], "big") % slots for d in digests]
    steps = [int.from_bytes(d[8:16], "big") % (slots - 1) + 1 for d in digests]
    table = [-1] * slots
    for turn in range(slots):
        shard = turn % len(shards)
        while table[places[shard]] >= 0:
            places[shard] = (places[shard] + steps[shard]) % slots
        table[places[shard]] = shard
    return table


def slot_table(spark: SparkSession, shards: list[str], slots: int = SLOTS) -> DataFrame:
    """The table as rows of ``slot`` and ``shard``."""
    owners = ",".join(map(str, fill_table(shards, slots)))
    return spark.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")) \
        .select("slot", F.get(F.split(F.lit("\n".join(shards)), "\n"), F.col("owner").cast("int")).alias("shard"))


def place(docs: DataFrame, shards: list[str]) -> DataFrame:
    """``doc_id``, ``slot`` and ``shard``, one row per document.

    The slot table has a fixed number of rows, so it is broadcast and no
    document is shuffled. Equal ids share a shard; a null id has one too.
    """
    slots = docs.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).cast("int").alias("slot"))
    return slots.join(F.broadcast(slot_table(docs.sparkSession, shards)), "slot").select("doc_id", "slot", "shard")
