"""Remove every passage of some length that occurs more than once in a corpus.

The method follows difference-cover suffix sorting.  A difference cover is a pattern of
places such that any two starts have sampled places at one common distance behind them.
Suffixes at sampled places get names from their first bytes, and equal names are found by
sorting.  Only where a sampled name recurs can a long repeat begin, so the remaining
suffixes are named, sorted and compared with their neighbours there alone.

Names are 64-bit hashes.  They travel packed, by range; the answer is one bit per name.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.llm.texts import VALUE, Rolling, slices
from rowbridge.session import run_dir
from rowbridge.sources.tables import load

MIN_BYTES = 400
# Text that one task reads, and text whose names share a range, on average.
TASK_BYTES, RANGE_BYTES = 1 << 24, 1 << 23


def difference_cover(most: int) -> tuple[int, np.ndarray]:
    """A modulus up to ``most`` (7 at least) and the fewest places that cover all differences.

    For a prime q, the zeros of a suitable third-order recurrence modulo q are q + 1
    places that give every difference modulo q * q + q + 1 once.
    """
    q = max(p for p in range(2, max(3, int(most**0.5) + 1)) if all(p % d for d in range(2, p)) and (p * p + p + 1 <= most or p == 2))
    modulus = q * q + q + 1
    for a, b, c in product(range(q), range(q), range(1, q)):
        s = [0, 0, 1]
        while len(s) < modulus:
            s.append((a * s[-1] + b * s[-2] + c * s[-3]) % q)
        places = np.flatnonzero(np.array(s) == 0)
        if len(places) == q + 1 and len(np.unique((places[:, None] - places) % modulus)) == modulus:
            return modulus, places
    raise AssertionError(f"no difference cover modulo {modulus}")


def _chunks(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Documents packed into rows of about two megabytes, in a bucketed table.

    Later steps join small answers to the chunks, and bucketing spares the texts a
    shuffle each time.  The table lies in the shared folder.  Returns the bytes of text too.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column(1)):
                ids = batch.column(0).slice(row, len(offsets) - 1)
                yield pa.RecordBatch.from_arrays([
                    pa.array([secrets.randbits(62)], pa.int64()), pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                    pa.array([offsets.tobytes()], pa.binary()), pa.array([data.tobytes()], pa.binary())], names=["chunk", "ids", "offsets", "body"])

    schema = f"chunk long, ids array<{rows.schema['doc_id'].dataType.simpleString()}>, offsets binary, body binary"
    name = f"text_chunks_{secrets.token_hex(8)}"
    buckets = max(1, -(-total // TASK_BYTES))
    rows.mapInArrow(pack, schema).write.option("path", run_dir(spark, "repeats")).option("compression", "zstd").bucketBy(buckets, "chunk").saveAsTable(name)
    table = spark.table(name)
    # Only the catalog entry goes, for which nothing but the bucketed write has a use.
    spark.sql(f"DROP TABLE {name}")
    return table, total


class Chunk:
    """The texts of one chunk, and which of them are copies (1 the first one, 2 a later one)."""

    def __init__(self, row: dict, length: int):
        self.length = length
        self.data, self.offsets = np.frombuffer(row["body"], np.uint8), np.frombuffer(row["offsets"], np.int64)
        self.copies = np.zeros(len(self.offsets) - 1, np.int8)
        for copy in row.get("copies") or ():
            self.copies[copy["place"]] = copy["kind"]
        sizes = np.diff(self.offsets)
        self.end = np.repeat(np.where(self.copies == 2, 0, self.offsets[1:]), sizes)  # of the text; later copies are left out
        self.sums = Rolling(VALUE[self.data])

    def sampled(self, modulus: int, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sampled places and the names of their suffixes."""
        size = self.length - modulus + 1
        at = (np.arange(0, len(self.data), modulus)[:, None] + places).ravel()
        at = at[at < len(self.data)]
        at = at[at + size <= self.end[at]]
        return at, self.sums(at, at + size)

    def remaining(self, marked: np.ndarray, modulus: int) -> tuple[np.ndarray, np.ndarray]:
        """Places with a marked sample close behind them, and the names of their suffixes."""
        marks = np.zeros(len(self.data) + modulus + 1, np.int32)
        marks[marked + 1] = 1
        marks = np.cumsum(marks, dtype=np.int32)
        at = np.flatnonzero(marks[modulus : modulus + len(self.data)] > marks[: len(self.data)])
        at = at[at + self.length <= self.end[at]]
        return at, self.sums(at, at + self.length)


def _by_range(names: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Order of ``names`` by their first ``bits``, and where each range begins."""
    part = (names >> np.uint64(64 - bits)).astype(np.int32)
    return np.argsort(part, kind="stable"), np.concatenate([[0], np.cumsum(np.bincount(part, minlength=1 << bits))])


def _recurring(chunks: DataFrame, names: Callable[[dict], np.ndarray], bits: int) -> DataFrame:
    """Which names of each chunk occur more than once: ``chunk``, ``answers`` by range."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                own = names(row)
                order, edges = _by_range(own, bits)
                own = own[order]
                full = np.flatnonzero(np.diff(edges))
                yield pa.RecordBatch.from_arrays([
                    pa.array(full.astype(np.int32)), pa.array(np.full(len(full), row["chunk"])), pa.array([own[edges[k] : edges[k + 1]].tobytes() for k in full], pa.binary())], names=["part", "chunk", "names"])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, list] = {}
        for batch in batches:
            for part, chunk, own in zip(*(column.to_pylist() for column in batch.columns)):
                parts.setdefault(part, []).append((chunk, own))
        for part, rows in parts.items():
            every = np.frombuffer(b"".join(own for _, own in rows), np.uint64)
            order = np.argsort(every)
            same = np.flatnonzero(every[order[1:]] == every[order[:-1]])
            again = np.zeros(len(every), bool)
            again[order[same]] = again[order[same + 1]] = True
            ends = np.cumsum([len(own) // 8 for _, own in rows])
            marks = [np.packbits(x).tobytes() if x.any() else None for x in np.split(again, ends[:-1])]
            found = [(chunk, mark) for (chunk, _), mark in zip(rows, marks) if mark]
            yield pa.RecordBatch.from_arrays([pa.array([c for c, _ in found], pa.int64()), pa.array([part] * len(found), pa.int32()), pa.array([m for _, m in found], pa.binary())], names=["chunk", "part", "marks"])

    asked = chunks.mapInArrow(ask, "part int, chunk long, names binary").repartition("part")
    return asked.mapInArrow(answer, "chunk long, part int, marks binary").groupBy("chunk").agg(F.collect_list(F.struct("part", "marks")).alias("answers"))


def _marked(places: np.ndarray, names: np.ndarray, answers: list | None, bits: int) -> np.ndarray:
    """The places whose names the answers mark."""
    order, edges = _by_range(names, bits)
    chosen = [order[edges[a["part"]] : edges[a["part"] + 1]][np.unpackbits(np.frombuffer(a["marks"], np.uint8), count=int(edges[a["part"] + 1] - edges[a["part"]])).astype(bool)] for a in answers or ()]
    return np.sort(places[np.concatenate(chosen)]) if chosen else places[:0]


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_bytes: int = MIN_BYTES) -> DataFrame:
    """Texts without the bytes that any string of ``min_bytes`` bytes covers which starts elsewhere too.

    Returns ``doc_id``, ``n_bytes``, ``kept`` (the remaining UTF-8 bytes; a cut may part a
    character) and ``removed`` (``start`` and ``n_bytes`` of each maximal run).  Repeats
    within a text count, overlapping ones too; none crosses two texts.  A null text is
    empty.  ``min_bytes`` is 8 or more.
    """
    modulus, places = difference_cover(max(7, min_bytes * 4 // 5))
    chunks, total = _chunks(docs, id_col, text_col)
    bits = max(1, int(total // RANGE_BYTES).bit_length())

    # Of equal texts only the first is searched, for itself and in place of the others.
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from hashlib import md5

        for batch in batches:
            for chunk, offsets, body in zip(*(batch.column(i) for i in range(3))):
                ends, body = np.frombuffer(offsets.as_py(), np.int64), memoryview(body.as_buffer())
                long = np.flatnonzero(np.diff(ends) >= min_bytes)
                keys = [md5(body[ends[i] : ends[i + 1]]).digest() for i in long]
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array([chunk.as_py()] * len(long), pa.int64()), pa.array(long.astype(np.int32))], names=["key", "chunk", "place"])

    texts = chunks.select("chunk", "offsets", "body").mapInArrow(digests, "key binary, chunk long, place int")
    first = texts.groupBy("key").agg(F.min(F.struct("chunk", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    kind = F.when((F.col("chunk") == F.col("first.chunk")) & (F.col("place") == F.col("first.place")), 1).otherwise(2)
    copies = texts.join(first, "key").groupBy("chunk").agg(F.collect_list(F.struct("place", kind.alias("kind"))).alias("copies"))
    chunks = chunks.join(_written(copies), "chunk", "left")

    sampled = _written(_recurring(chunks.drop("ids"), lambda row: Chunk(row, min_bytes).sampled(modulus, places)[1], bits)).withColumnRenamed("answers", "samples")
    chunks = chunks.join(sampled, "chunk", "left")

    def remaining(row: dict) -> tuple[Chunk, np.ndarray, np.ndarray]:
        chunk = Chunk(row, min_bytes)
        return chunk, *chunk.remaining(_marked(*chunk.sampled(modulus, places), row["samples"], bits), modulus)

    repeated = _written(_recurring(chunks.drop("ids"), lambda row: remaining(row)[2], bits))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids = batch.column("ids")[i].values
                row = batch.drop_columns(["ids"]).slice(i, 1).to_pylist()[0]
                chunk, at, names = remaining(row)
                at = _marked(at, names, row["answers"], bits)
                change = np.zeros(len(chunk.data) + 1, np.int32)
                change[at] += 1
                change[at + min_bytes] -= 1
                gone = np.cumsum(change[:-1]) > 0
                for k in np.flatnonzero(chunk.copies):
                    gone[chunk.offsets[k] : chunk.offsets[k + 1]] = True
                yield _result(ids, chunk, gone)

    result = f"doc_id {docs.schema[id_col].dataType.simpleString()}, n_bytes long, kept binary, removed array<struct<start: long, n_bytes: long>>"
    return chunks.join(repeated, "chunk", "left").mapInArrow(cut, result)


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared folder; answers are read again by each later step."""
    path = run_dir(df.sparkSession, "repeat-answers")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _result(ids: pa.Array, chunk: Chunk, gone: np.ndarray) -> pa.RecordBatch:
    edge = np.zeros(len(gone) + 1, bool)
    edge[chunk.offsets] = True
    begins = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])))
    ends = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]]))) + 1
    first = np.searchsorted(begins, chunk.offsets)
    starts = begins - chunk.offsets[np.searchsorted(chunk.offsets, begins, "right") - 1]
    kept = np.concatenate([[0], np.cumsum(~gone)])[chunk.offsets]
    runs = pa.StructArray.from_arrays([pa.array(starts), pa.array(ends - begins)], names=["start", "n_bytes"])
    body = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(kept.astype(np.int32)), pa.py_buffer(chunk.data[~gone].tobytes())])
    return pa.RecordBatch.from_arrays([ids, pa.array(np.diff(chunk.offsets)), body, pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), runs)], names=["doc_id", "n_bytes", "kept", "removed"])


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: bytes, bytes inside passages that recur anywhere, their runs, and a hash of the rest."""
    cut = cut_repeats(load(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
