"""Near-duplicate documents by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree in at least one of a few bit blocks.  Each
block's value brings candidates together; there they are sorted by Gray rank, so that
neighbours share most bits.  Upper nodes of the index hold the bits that all members
share, and two nodes whose shared bits already differ too much are left aside whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.llm.graph import connected_components, stage, union
from rowbridge.llm.texts import LOWER, NON_SPACE_BYTES, annotate, fresh_name, ranges, slices, word_spans
from rowbridge.sources.tables import load

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
FAN = 8
# Pairs of nodes that a task compares at once.
PAIRS_AT_ONCE = 1 << 20


def _shingle_hashes(data: np.ndarray, offsets: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """XXH64 of every shingle, its words joined by one space, and each text's first shingle."""
    from xxhash import xxh64_intdigest

    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, NON_SPACE_BYTES)
    # One space after each word, whatever white space there was.
    inside = NON_SPACE_BYTES[data]
    kept = inside.copy()
    kept[1:] |= inside[:-1]
    place = np.cumsum(kept) - kept
    body = np.where(inside, data, 0x20).astype(np.uint8)[kept].tobytes()
    words = np.diff(first)
    counts = np.where(words >= n, words - n + 1, np.minimum(words, 1))
    at = ranges(first[:-1], counts)
    last = np.minimum(at + n, np.repeat(first[1:], counts)) - 1
    begin, end = place[starts[at]].tolist(), (place[ends[last] - 1] + 1).tolist()
    hashes = np.fromiter((xxh64_intdigest(body[a:b], SEED) for a, b in zip(begin, end)), np.uint64, len(begin))
    return hashes, np.concatenate([[0], np.cumsum(counts)])


def majority_bits(hashes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """For each group of hashes, the bits set in over half of them.

    Eight counters share a 64-bit number, so no run of over 255 hashes is summed at once.
    """
    sizes = np.diff(edges)
    runs = -(-sizes // 255)
    starts = np.repeat(edges[:-1], runs) + 255 * ranges(np.zeros(len(sizes), np.int64), runs)
    counts = np.zeros((len(sizes), 8, 8), np.int64)
    if len(starts):
        first = (np.cumsum(runs) - runs)[sizes > 0]
        for bit in range(8):
            lanes = np.add.reduceat((hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101), starts)
            counts[sizes > 0, :, bit] = np.add.reduceat(lanes.view(np.uint8).reshape(-1, 8).astype(np.int64), first)
    return np.packbits(counts * 2 > sizes[:, None, None], axis=2, bitorder="little").reshape(-1, 8).copy().view(np.uint64).ravel()


def fingerprints(docs: DataFrame, text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> tuple[DataFrame, str]:
    """``docs`` with a 64-bit fingerprint of its text in a new column, whose name is returned too.

    A text of fewer words has one shingle of all its words; a text without words, or a
    null one, has fingerprint 0.
    """
    name = fresh_name(docs, "fingerprint")

    def compute(column: pa.Array) -> list:
        parts = [majority_bits(*_shingle_hashes(data, offsets, shingle_words)) for _, data, offsets in slices(column)]
        return [pa.array(np.concatenate(parts).view(np.int64)) if parts else []]

    return annotate(docs, text_col, [T.StructField(name, T.LongType())], compute), name


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each number in the reflected Gray code."""
    for shift in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(shift))
    return x


def near_pairs(prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All pairs of places in ``prints`` at most ``distance`` bits apart.

    ``prints`` should be in Gray order.  Each level's nodes join ``FAN`` nodes below;
    a node keeps the bits that are one, and those that are zero, in all of its members.
    """
    levels = [(prints, ~prints)]
    while len(levels[-1][0]) > 1:
        cuts = np.arange(0, len(levels[-1][0]), FAN)
        levels.append(tuple(np.bitwise_and.reduceat(x, cuts) for x in levels[-1]))
    pending = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))] if len(prints) > 1 else []
    while pending:
        level, a, b = pending.pop()
        ones, zeros = levels[level - 1]
        fans = np.minimum(FAN, len(ones) - FAN * a), np.minimum(FAN, len(ones) - FAN * b)
        pairs = fans[0] * fans[1]
        k, width = ranges(np.zeros(len(a), np.int64), pairs), np.repeat(fans[1], pairs)
        a, b = np.repeat(FAN * a, pairs) + k // width, np.repeat(FAN * b, pairs) + k % width
        apart = np.bitwise_count((ones[a] & zeros[b]) | (zeros[a] & ones[b]))
        keep = (apart <= distance) & ((a < b) if level == 1 else (a <= b))
        a, b = a[keep], b[keep]
        if level == 1:
            yield a, b
        else:
            step = PAIRS_AT_ONCE // FAN**2
            pending += [(level - 1, a[i : i + step], b[i : i + step]) for i in range(0, len(a), step)]


def link_fingerprints(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all of the distinct ``fingerprint`` values at most ``distance`` bits apart.

    Within a block's value only enough links are returned to connect what belongs
    together, fewer than there are fingerprints.
    """
    blocks = distance + 1
    width = -(-64 // blocks)
    keys = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(F.shiftleft("fingerprint", i * width), 64 - min(width, 64 - i * width)).alias("value")) for i in range(blocks)])
    spread = prints.select("fingerprint", F.explode(keys).alias("key")).select("key.block", "key.value", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[x.to_numpy() for x in batch.columns] for batch in batches]
        if not parts:
            return
        block, value, own = (np.concatenate(x) for x in zip(*parts))
        own = own.view(np.uint64)
        order = np.lexsort([gray_rank(own), value, block])
        block, value, own = block[order], value[order], own[order]
        new = np.flatnonzero((np.diff(block) != 0) | (np.diff(value) != 0)) + 1
        edges = np.concatenate([[0], new, [len(own)]])
        roots = np.arange(len(own))
        sizes = np.diff(edges)
        for size in np.unique(sizes[(sizes > 1) & (sizes <= FAN)]):  # one leaf node each: all such groups at once
            at = edges[:-1][sizes == size]
            i, j = np.triu_indices(size, 1)
            a, b = (at[:, None] + i).ravel(), (at[:, None] + j).ravel()
            near = np.bitwise_count(own[a] ^ own[b]) <= distance
            roots = union(roots, a[near], b[near])
        for k in np.flatnonzero(sizes > FAN):
            part = roots[edges[k] : edges[k + 1]] - edges[k]
            for a, b in near_pairs(own[edges[k] : edges[k + 1]], distance):
                part = union(part, a, b)
            roots[edges[k] : edges[k + 1]] = part + edges[k]
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        own = own.view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(own[roots[linked]]), pa.array(own[linked])], names=["a", "b"])

    return spread.repartition("block", "value").mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Per document: ``doc_id``, ``fingerprint`` (a long) and ``component_id``, the smallest id reachable by links.

    Equal fingerprints count as one while links are sought, so a large group of copies
    costs no more than one document.
    """
    texts, name = fingerprints(docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")), "text", shingle_words)
    prints = stage(texts.select("doc_id", F.col(name).alias("fingerprint")))
    distinct = stage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    roots = connected_components(link_fingerprints(distinct, distance)).withColumnRenamed("node", "fingerprint")
    classes = distinct.join(roots, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = classes.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(classes.join(least, "component").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near duplicates, that of the smallest id.

    Rows that repeat an id count as copies.  Rows without an id stay.
    """
    found = near_duplicates(docs.where(F.col(id_col).isNotNull()), id_col, text_col)
    key = fresh_name(docs, "kept_id")
    kept = found.where("doc_id = component_id").select(F.col("doc_id").alias(key)).distinct()
    return docs.join(kept, docs[id_col] == kept[key], "left_semi").dropDuplicates([id_col]).union(docs.where(F.col(id_col).isNull()))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = near_duplicates(load(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
