"""Mix sources to target weights by drawing fixed-length blocks of words.

Each source's documents, one after another, are cut into blocks of equal length.  The
mix has a number of slots for every source.  A slot leads to a block through a
pseudorandom permutation, so that no block is drawn again before all others were, and
any slot can be resolved by itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.llm.graph import stage
from rowbridge.llm.places import running_total
from rowbridge.llm.texts import NON_SPACE_BYTES, fresh_name, mix, text_bytes, word_spans
from rowbridge.sources.tables import load

# Relative weights of the sources in code point order, repeating.
WEIGHTS = (3.0, 1.0, 2.0)
# Words of the mix for each word of the corpus, and most times that a source is repeated.
SHARE, MOST_REPEATS = 1.5, 2
BLOCK_WORDS = 128
OUTPUT_SHARDS = 64
SEED = 7


def source_targets(sizes: list[int], weights: tuple[float, ...] = WEIGHTS, share: float = SHARE, repeats: float = MOST_REPEATS) -> list[float]:
    """Words to take from each source: by weight, the excess over ``repeats`` times its size shared anew."""
    rest, targets = share * sum(sizes), [0.0] * len(sizes)
    open_ = [i for i in range(len(sizes))]
    while open_:
        total = sum(weights[i % len(weights)] for i in open_)
        fair = {i: rest * weights[i % len(weights)] / total for i in open_}
        full = [i for i in open_ if fair[i] > repeats * sizes[i]]
        for i in full or open_:
            targets[i] = float(repeats * sizes[i]) if full else fair[i]
        rest -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Pseudorandom permutation of 0 to ``size`` - 1 for each ``key``, by a Feistel network.

    The network permutes the next power of four; places beyond ``size`` are walked on.
    """
    half = np.array([max(1, (int(s - 1).bit_length() + 1) // 2) for s in np.unique(size)], np.uint64)[np.searchsorted(np.unique(size), size)]
    mask, x = (np.uint64(1) << half) - np.uint64(1), index.astype(np.uint64)
    size, key, todo = size.astype(np.uint64), key.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = x[todo] >> half[todo], x[todo] & mask[todo]
        for turn in range(4):
            left, right = right, left ^ (mix(right + (key[todo] * np.uint64(4) + np.uint64(turn + 1)) * np.uint64(0x9E3779B97F4A7C15)) & mask[todo])
        x[todo] = (left << half[todo]) | right
        todo = todo[x[todo] >= size[todo]]
    return x.astype(np.int64)


def draw_blocks(spark: SparkSession, slots: list[int], blocks: list[int], shards: int = OUTPUT_SHARDS, seed: int = SEED) -> DataFrame:
    """One row per slot of the mix: ``source_no``, ``block``, ``copy``, and the output ``shard`` with its ``place``.

    How many slots of a source each shard gets is a multinomial draw with the source's
    total fixed.  ``copy`` counts earlier draws of the same block.
    """
    counts = np.stack([np.random.default_rng([seed, i]).multinomial(n, np.full(shards, 1 / shards)) for i, n in enumerate(slots)]) if slots else np.zeros((0, shards), int)
    ends, begins = np.cumsum(counts.ravel()), np.cumsum(counts, axis=0) - counts
    first, size = np.concatenate([[0], np.cumsum(slots)]).astype(np.int64), np.array(blocks, np.int64)

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slot = batch.column(0).to_numpy()
            source = np.searchsorted(first, slot, "right") - 1
            own = slot - first[source]
            cell = np.searchsorted(ends, slot, "right")
            place = slot - (ends - counts.ravel())[cell] + begins.ravel()[cell]
            block = permute(own % size[source], size[source], source + seed * 1000003)
            columns = [source, block, own // size[source], cell % shards, place]
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in columns], names=["source_no", "block", "copy", "shard", "place"])

    return spark.range(int(first[-1])).mapInArrow(resolve, "source_no long, block long, copy long, shard long, place long")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", weights: tuple[float, ...] = WEIGHTS,
                share: float = SHARE, repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS, shards: int = OUTPUT_SHARDS) -> tuple[DataFrame, DataFrame]:
    """Which words of which documents the mix takes.

    Returns the documents (``key``, ``same``, ``doc_id``, ``size`` in words, ``source_size``,
    ``target``) and the pieces drawn (``key``, ``from_word``, ``n_words``, ``copy``,
    ``shard``, ``place``).  Every row has a ``key`` of its own; rows equal in id and text have the
    same ``same``, and each gets its own pieces.  A null source is a source of its own, the last.  Null and empty
    texts have no words and no pieces.  One row per source passes through the driver.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    same = F.xxhash64(F.col(id_col), F.col(text_col))
    rows = stage(docs.select(F.monotonically_increasing_id().alias("key"), same.alias("same"), F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), words.alias("size")))
    sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in sources]
    targets = source_targets(sizes, weights, share, repeats)
    blocks = [-(-n // block_words) for n in sizes]
    slots = [min(repeats * b, round(t * b / n)) if n else 0 for t, b, n in zip(targets, blocks, sizes)]
    spark = docs.sparkSession
    numbered = spark.createDataFrame([(i, r["source"], r["size"], t) for i, (r, t) in enumerate(zip(sources, targets))], "source_no long, name string, source_size long, target double")
    rows = rows.join(numbered, rows["source"].eqNullSafe(numbered["name"])).drop("name", "source")
    placed = running_total(rows.where("size > 0"), "source_no", ["doc_id", "same"], "size", "start", "key")
    ends = F.col("start") + F.col("size")
    cut = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((ends - 1) / block_words)))).select(
        "key", "source_no", "block", (F.greatest("start", F.col("block") * block_words) - F.col("start")).alias("from_word"),
        (F.least(ends, (F.col("block") + 1) * block_words) - F.greatest("start", F.col("block") * block_words)).alias("n_words"))
    drawn = cut.join(draw_blocks(spark, slots, blocks, shards), ["source_no", "block"]).drop("source_no", "block")
    return rows.drop("source_no"), drawn


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", length_col: str = "n_chars") -> DataFrame:
    """The mix as documents: one row for each time that words of a document are taken.

    A row has the document's columns, its text cut to the words taken (whole if all are)
    and ``length_col``, where there is one, set to the new length.  Of rows that are equal in
    id and text, one lends its other columns to what is drawn for all of them.
    """
    rows, drawn = mix_sources(docs, id_col, text_col, source_col)
    key, pieces = fresh_name(docs, "_key"), fresh_name(docs, "_pieces")
    taken = drawn.groupBy("key", "copy").agg(F.array_sort(F.collect_set(F.struct("from_word", "n_words"))).alias(pieces))
    taken = taken.join(rows.select("key", "same"), "key").select(F.col("same").alias(key), pieces)
    if not rows.groupBy("same").count().where("count > 1").isEmpty():
        docs = docs.dropDuplicates([id_col, text_col])
    joined = docs.withColumn(key, F.xxhash64(F.col(id_col), F.col(text_col))).join(taken, key).drop(key)
    at, last = joined.columns.index(text_col), len(joined.columns) - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column(at))
            texts = []
            for i, parts in enumerate(batch.column(last)):
                own = data[offsets[i] : offsets[i + 1]]
                texts.append(_cut(own, [(p["from_word"].as_py(), p["n_words"].as_py()) for p in parts]))
            columns = [*batch.columns[:last]]
            columns[at] = pa.array(texts, batch.column(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names[:last])

    mixed = joined.mapInArrow(cut, docs.schema)
    if length_col in docs.columns:
        mixed = mixed.withColumn(length_col, F.char_length(text_col).cast(docs.schema[length_col].dataType))
    return mixed


def _cut(data: np.ndarray, parts: list[tuple[int, int]]) -> str:
    """The text from the first to the last word of each part; parts that touch stay together."""
    starts, ends, _ = word_spans(data, np.array([0, len(data)]), NON_SPACE_BYTES)
    runs: list[list[int]] = []
    for begin, n in parts:
        if runs and runs[-1][1] == begin:
            runs[-1][1] += n
        else:
            runs.append([begin, begin + n])
    if runs == [[0, len(starts)]]:
        return data.tobytes().decode()
    return "\n".join(data[starts[a] : ends[b - 1]].tobytes().decode() for a, b in runs)


def mixed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, beside its source's size and target."""
    rows, drawn = mix_sources(load(spark, data_dir, "documents"))
    taken = drawn.groupBy("key").agg(F.sum("n_words").alias("taken"))
    return rows.join(taken, "key", "left").select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))
