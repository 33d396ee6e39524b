"""Align the tokens that two tokenizers cut from the same text.

Both tokenizers read the whole text.  Where a space-marked token of each begins at the same
byte, the text is cut into windows, mostly of one word.  A window is its two tuples of token
ids, and the same tuples always align in the same way, so each is worked out once and looked
up from then on.
"""

from __future__ import annotations

import gc
import json
import os
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowbridge.llm.texts import ranges
from rowbridge.session import run_dir
from rowbridge.sources.tables import load

BYTE_LEVEL, PIECES = "byte_bpe_50k.json", "piece_bpe_32k.model"
# How the byte-level vocabulary splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters of text encoded at once, and windows remembered by a task.
PART_CHARS, REMEMBERED = 1 << 20, 1 << 20
# No token of either vocabulary reaches over a single space between two letters.
BREAK = re.compile("(?<=[A-Za-z]) (?=[A-Za-z])")


class Vocabularies(NamedTuple):
    ranks: dict[bytes, int]  # bytes of each byte-level token and its id, which is also its merge rank
    model: bytes  # the serialized model of pieces


def byte_letters() -> dict[str, int]:
    """The byte that each letter of a byte-level vocabulary stands for.

    Visible Latin-1 characters stand for themselves, the letters from U+0100 on for all other
    bytes in rising order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(plain))
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabularies(folder: str | None = None) -> Vocabularies:
    """Both vocabularies of a folder, by default the one that TOKENIZER_DIR names."""
    folder, letters = folder or os.environ["TOKENIZER_DIR"], byte_letters()
    with open(os.path.join(folder, BYTE_LEVEL), encoding="utf-8") as f:
        stored = json.load(f)
    special = {t["content"] for t in stored["added_tokens"]}
    with open(os.path.join(folder, PIECES), "rb") as f:
        return Vocabularies({bytes(map(letters.__getitem__, t)): i for t, i in stored["model"]["vocab"].items() if t not in special}, f.read())


class Windows(dict):
    """Number of each window, by its token ids; a new one is aligned when it is looked up.

    A key packs both tuples of ids as 32-bit numbers, the second vocabulary's counted on from the
    first one's size, so that it tells where the second tuple begins.
    """

    def __init__(self, lengths: tuple[np.ndarray, np.ndarray]):
        super().__init__()
        self.n_first, self.n_second = map(len, lengths)
        self.lengths = np.concatenate(lengths).tolist()
        self.names = [str(i) for n in (self.n_first, self.n_second) for i in range(n)]
        self.texts: list[str] = []
        self.links, self.first = array("q"), array("q", [0])

    def __missing__(self, key: bytes) -> int:
        ids, lengths, names = memoryview(key).cast("i").tolist(), self.lengths, self.names
        groups, first, second, end_a, end_b = [], [], [], 0, 0
        m = split = bisect_left(ids, True, key=self.n_first.__le__)
        for token in ids[:split]:
            end_a += lengths[token]
            first.append(names[token])
            while end_b < end_a:
                end_b += lengths[ids[m]]
                second.append(names[ids[m]])
                m += 1
            if end_a == end_b:
                groups.append(f"{','.join(first)}|{','.join(second)}")
                self.links.append(token * self.n_second + ids[m - 1] - self.n_first)
                first, second = [], []
        self.texts.append(";".join(groups))
        self.first.append(len(self.links))
        self[key] = number = len(self.texts) - 1
        return number


class Aligner:
    """Both tokenizers and the windows aligned so far, inside one task."""

    def __init__(self, vocabularies: Vocabularies):
        import sentencepiece
        import tiktoken

        coder = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=vocabularies.ranks, special_tokens={})
        pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.model)
        self.encode = (lambda part: coder.encode_ordinary(" " + part), lambda part: pieces.encode(part, num_threads=1))
        a = [b""] * (max(vocabularies.ranks.values()) + 1)
        for token, i in vocabularies.ranks.items():
            a[i] = token
        names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
        b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
        self.tokens = a, b
        self.lengths = tuple(np.array([len(t) for t in tokens]) for tokens in self.tokens)
        self.spaced = tuple(np.array([t.startswith(b" ") for t in tokens]) for tokens in self.tokens)
        self.forget()

    def forget(self) -> None:
        self.known = Windows(self.lengths)

    def tokenize(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Token ids of a space and the text, or None if either's tokens spell something else."""
        if not text:
            return None
        first, second = [], []
        begin = 0
        while begin < len(text):
            cut = BREAK.search(text, begin + PART_CHARS)
            end = cut.start() if cut else len(text)
            first += self.encode[0](text[begin:end])
            second += self.encode[1](text[begin:end])
            begin = end + 1
        whole, ids = (" " + text).encode(), np.array(first, np.int32)
        # Byte-level tokens are cut from the text itself, so they spell it if they are as long.
        if self.lengths[0][ids].sum() != len(whole) or b"".join(map(self.tokens[1].__getitem__, second)) != whole:
            return None
        return ids, np.array(second, np.int32)

    def align(self, texts: list[str | None]) -> tuple:
        """Per text: numbers of tokens and groups, groups as text, linked id pairs and how often each occurs."""
        if len(self.known) > REMEMBERED:
            self.forget()
        nothing = np.empty(0, np.int32)
        encoded = [self.tokenize(t) or (nothing, nothing) for t in texts]
        n = [np.array([len(e[side]) for e in encoded]) for side in (0, 1)]
        flat = [np.concatenate([e[side] for e in encoded]).astype(np.int32) for side in (0, 1)]
        ends = [np.cumsum(lengths[f]) for lengths, f in zip(self.lengths, flat)]
        begins = [e - lengths[f] for e, lengths, f in zip(ends, self.lengths, flat)]
        # Texts follow one another, and each begins with a space, so no window crosses two texts.
        anchors = np.intersect1d(*(b[s[f]] for b, s, f in zip(begins, self.spaced, flat)), assume_unique=True)
        cuts = [np.append(np.searchsorted(b, anchors), len(b)) for b in begins]
        # Both tokenizers' ids in one row: each window's first tuple, then its second.
        row = np.empty(len(flat[0]) + len(flat[1]), np.int32)
        row[np.arange(len(flat[0])) + np.repeat(cuts[1][:-1], np.diff(cuts[0]))] = flat[0]
        row[np.arange(len(flat[1])) + np.repeat(cuts[0][1:], np.diff(cuts[1]))] = flat[1] + len(self.tokens[0])
        packed, at, known = row.tobytes(), ((cuts[0] + cuts[1]) * row.itemsize).tolist(), self.known
        found = [known[packed[i:j]] for i, j in zip(at, at[1:])]
        edges = np.searchsorted(cuts[0][:-1], np.concatenate([[0], np.cumsum(n[0])]))
        windows, first, links = np.array(found, np.int64), np.array(known.first), np.array(known.links)
        counts = first[windows + 1] - first[windows]
        per_text = np.diff(np.concatenate([[0], np.cumsum(counts)])[edges])
        size = len(self.tokens[0]) * len(self.tokens[1])
        keys, times = np.unique(links[ranges(first[windows], counts)] + np.repeat(np.arange(len(texts)), per_text) * size, return_counts=True)
        offsets = np.searchsorted(keys, np.arange(len(texts) + 1) * size)
        groups = [";".join(map(known.texts.__getitem__, found[i:j])) for i, j in zip(edges, edges[1:])]
        return n[0], n[1], per_text, groups, keys % size, times, offsets


SCHEMA = "doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>"


def align_tokens(docs: DataFrame, vocabularies: Vocabularies, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token groups of every text: the shortest runs of both tokenizers that cover the same bytes.

    ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``.  The last tokens of a group end together and
    are linked; ``pairs`` has the linked ids (as the first id times the second vocabulary's size
    plus the second id) and ``times`` how often each occurs.  Null and empty texts, and texts
    that a tokenizer changes, have no tokens.  Rows that repeat are aligned one by one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(vocabularies))  # two vocabulary files

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(Vocabularies(*shared.value))
        gc.disable()  # millions of remembered tuples, none in a cycle, would be searched again and again
        for batch in batches:
            begin, size, texts = 0, 0, []
            for i in range(batch.num_rows):
                texts.append(batch.column(1)[i].as_py())
                size += len(texts[-1] or "")
                if size < PART_CHARS and i + 1 < batch.num_rows:
                    continue
                n_a, n_b, n_groups, groups, pairs, times, offsets = aligner.align(texts)
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(x, pa.int64())) for x in (pairs, times)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(begin, len(texts)), *[pa.array(x, pa.int64()) for x in (n_a, n_b, n_groups)], pa.array(groups, pa.string()), *lists],
                                                 names=["doc_id", "n_a", "n_b", "n_groups", "groups", "pairs", "times"])
                begin, size, texts = i + 1, 0, []
        gc.enable()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, SCHEMA)


def rate_links(aligned: DataFrame, n_second: int) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of the linked pairs.

    A pair's count is how often the corpus links it.  ``n_best`` counts a text's links whose count
    is the highest of their second token, ``count_sum`` adds up the counts of its links.

    The driver and every task hold one row per linked pair.  Of two tokens that end together one
    is the end of the other, so there are fewer pairs than bytes in both vocabularies.
    """
    counts = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.times").alias("n")).toPandas().sort_values("pair")
    pair, n = counts["pair"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    highest = np.zeros(n_second, np.int64)
    np.maximum.at(highest, pair % n_second, n)
    shared = aligned.sparkSession.sparkContext.broadcast((pair, n, n == highest[pair % n_second]))
    kept = [c for c in aligned.columns if c not in ("pairs", "times")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = shared.value
        for batch in batches:
            column, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
            at = np.searchsorted(pair, column.flatten().to_numpy())
            edges = column.offsets.to_numpy() - column.offsets[0].as_py()
            sums = [np.diff(np.concatenate([[0], np.cumsum(x[at] * times)])[edges]) for x in (best, n)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *[pa.array(s, pa.int64()) for s in sums]], names=[*kept, "n_best", "count_sum"])

    fields = ", ".join(f"{c} {t}" for c, t in aligned.dtypes if c in kept)
    return aligned.mapInArrow(run, f"{fields}, n_best long, count_sum long")


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How well the tokens of two public vocabularies match in every document."""
    vocabularies = read_vocabularies(tokenizer_dir)
    import sentencepiece

    n_second = sentencepiece.SentencePieceProcessor(model_proto=vocabularies.model).get_piece_size()
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = align_tokens(load(spark, data_dir, "documents"), vocabularies).withColumn("groups_sha256", digest).drop("groups")
    # Written once to the shared folder, as the pairs are counted first and rated then.
    folder = f"{run_dir(spark, 'alignment')}/aligned"
    aligned.write.parquet(folder)
    rated = rate_links(spark.read.parquet(folder), n_second)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
