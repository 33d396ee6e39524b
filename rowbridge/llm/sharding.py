"""Pack documents into shards of equal size by best-fit decreasing bin packing.

Equal texts form a group that stays in one shard.  Large groups are packed one by one;
small ones are first gathered into lots by hash, so that the packing itself handles a
number of items that depends on the shards, not on the documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.llm.graph import stage
from rowbridge.llm.places import running_total
from rowbridge.llm.texts import fresh_name
from rowbridge.sources.tables import load

SHARDS = 8
# A group that takes more than this part of a shard is packed by itself.
LOTS_PER_SHARD = 1024


class BinTree:
    """Bins ordered by free space, in a tree of two levels whose leaves split when full."""

    LEAF = 256

    def __init__(self):
        self.leaves: list[list[tuple[int, int]]] = [[]]
        self.most: list[tuple[int, int]] = [(1 << 200, 0)]  # upper bound of each leaf

    def add(self, free: int, bin_: int) -> None:
        at = bisect_left(self.most, (free, bin_))
        leaf = self.leaves[at]
        insort(leaf, (free, bin_))
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.most.insert(at, leaf[half - 1])

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest bin with room for ``size``."""
        for at in range(bisect_left(self.most, (size, -1)), len(self.leaves)):
            leaf = self.leaves[at]
            if (place := bisect_left(leaf, (size, -1))) < len(leaf):
                found = leaf.pop(place)
                if not leaf and len(self.leaves) > 1 and at < len(self.leaves) - 1:
                    del self.leaves[at], self.most[at]
                return found
        return None


def best_fit_decreasing(sizes: list[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each item, and the number of bins.  ``sizes`` must fall.

    An item above the capacity gets a bin of its own.
    """
    tree, bins, n = BinTree(), [], 0
    for size in sizes:
        found = tree.take_tightest(size)
        free, bin_ = found or (max(capacity, size), n)
        n += found is None
        bins.append(bin_)
        tree.add(free - size, bin_)
    return bins, n


def pack(sizes: list[int], shards: int) -> list[int]:
    """Bins of falling ``sizes`` under the smallest capacity that needs no more than ``shards``."""
    low, high = -(-sum(sizes) // shards), sum(sizes)
    best = [0] * len(sizes)
    while low <= high:
        capacity = (low + high) // 2
        bins, n = best_fit_decreasing(sizes, capacity)
        if n <= shards:
            best, high = bins, capacity - 1
        else:
            low = capacity + 1
    return best


def text_size(text_col: str) -> Column:
    """UTF-8 bytes of a text and one for the row; a null text has no bytes."""
    return F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long") + 1


def assign_shards(docs: DataFrame, shards: int = SHARDS, text_col: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` from 0 (``shard_`` if it has one), sizes as equal as groups allow.

    Null and empty texts are one group.  A group above a shard's fair size fills a shard
    alone, and the others share the rest.  Texts are read twice and never shuffled.
    """
    name, key = fresh_name(docs, "shard"), fresh_name(docs, "_text_key")
    text_key = F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary"))
    groups = stage(docs.select(text_key.alias("key"), text_size(text_col).alias("size")).groupBy("key").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    if not total:
        return docs.withColumn(name, F.lit(0))
    n_lots = shards * LOTS_PER_SHARD

    def lot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(n_lots)).cast("string")

    alone = F.col("size") * n_lots > total
    # At most n_lots groups stand alone, and at most n_lots lots gather the rest.
    items = groups.groupBy(F.when(alone, F.col("key")).otherwise(lot("key")).alias("item")).agg(F.sum("size").alias("size")).collect()
    items.sort(key=lambda r: (-r["size"], r["item"]))
    placed = zip([r["item"] for r in items], pack([r["size"] for r in items], shards))
    table = F.broadcast(docs.sparkSession.createDataFrame(list(placed), "_item string, _shard int"))
    single, shared = table.withColumnsRenamed({"_item": "_single", "_shard": "_a"}), table.withColumnsRenamed({"_item": "_lot", "_shard": "_b"})
    keyed = docs.withColumn(key, text_key)
    found = keyed.join(single, F.col(key) == F.col("_single"), "left").join(shared, lot(key) == F.col("_lot"), "left")
    return found.withColumn(name, F.coalesce("_a", "_b")).drop(key, "_single", "_a", "_lot", "_b")


def document_shards(spark: SparkSession, data_dir: str, shards: int = SHARDS) -> DataFrame:
    """Shard of every document and its place there, with shards of nearly equal bytes."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    crc = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    rows = stage(assign_shards(docs, shards).select("doc_id", text_size("text").alias("size"), crc, "shard", F.lit(1).alias("one")))
    placed = running_total(rows, "shard", ["doc_id", "text_crc32"], "one", "slot")
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
