"""Find benchmark passages in training documents, and remove contaminated documents.

Each task builds suffix arrays over the words of its documents and looks up every
benchmark suffix by binary search.  A match is as long as the two texts agree word
by word.  The benchmark goes to the tasks in blocks of a bounded number of words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rowbridge.llm.texts import WORD_BYTES, LOWER, annotate, fresh_name, ranges, slices, text_bytes, word_hashes, word_spans
from rowbridge.sources.tables import load

WINDOW_WORDS = 13
BLOCK_WORDS = 1 << 21
# A document is contaminated if benchmark passages cover at least one word in this many.
CONTAMINATED_ONE_IN = 20

MATCH = T.ArrayType(T.StructType([
    T.StructField("item_id", T.LongType()), T.StructField("item_word", T.LongType()),
    T.StructField("doc_word", T.LongType()), T.StructField("n_words", T.LongType()),
]))


class SuffixArray:
    """Word positions of some texts, ordered by the words that follow, to a fixed depth."""

    def __init__(self, words: np.ndarray, positions: np.ndarray, depth: int):
        self.words, self.depth = words, depth
        self.order = positions[np.lexsort([words[positions + k] for k in reversed(range(depth))])] if len(positions) else positions

    def search(self, words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last + 1 place in the array whose suffixes begin with each sought one."""
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), len(self.order))
        for k in range(self.depth):
            sought = words[starts + k]
            low, high = self._bound(sought, low, high, k, False), self._bound(sought, low, high, k, True)
        return low, high

    def _bound(self, sought, low, high, k, after):
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) >> 1
            found = self.words[self.order[np.where(open_, middle, 0)] + k]
            right = open_ & ((found <= sought) if after else (found < sought))
            low, high = np.where(right, middle + 1, low), np.where(open_ & ~right, middle, high)
        return low


class Passages:
    """The windows of some benchmark items, grouped by length."""

    def __init__(self, ids: list, column: pa.Array, window: int):
        data, offsets = text_bytes(column)
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets, WORD_BYTES)
        self.words, self.ids = word_hashes(data, starts, ends), ids
        self.item, self.first = np.repeat(np.arange(len(ids)), np.diff(first)), first
        sizes = np.diff(first)
        self.groups = []
        for length in np.unique(np.minimum(sizes[sizes > 0], window)):
            chosen = np.flatnonzero(sizes == length if length < window else sizes >= window)
            at = ranges(first[chosen], sizes[chosen] - length + 1)
            head = min(int(length), 3)
            self.groups.append((int(length), head, at, np.unique(head_hashes(self.words, at, head))))

    def matches(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, ...]:
        """Longest matches of at least a window: item, word in the item, word in ``words``, length."""
        left = np.repeat(first[1:], np.diff(first)) - np.arange(len(words))  # words up to the text's end
        found = []
        for length, head, at, heads in self.groups:
            positions = np.flatnonzero(left >= length)
            keys = head_hashes(words, positions, head)
            near = np.searchsorted(heads, keys)
            near[near == len(heads)] = 0
            shard = SuffixArray(words, positions[heads[near] == keys], length)
            low, high = shard.search(self.words, at)
            there = np.repeat(at, high - low)
            here = shard.order[ranges(low, high - low)]
            found.append(_joined(self.item[there], there, here, length))
        return tuple(np.concatenate(x) for x in zip(*found)) if found else tuple(np.zeros((4, 0), np.int64))


def head_hashes(words: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    keys = words[at]
    for k in range(1, n):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + words[at + k]
    return keys


def _joined(item, there, here, length) -> tuple[np.ndarray, ...]:
    """Windows that follow one another in both texts, joined to the longest matches."""
    order = np.lexsort([here, here - there, item])
    item, there, here = item[order], there[order], here[order]
    new = np.ones(len(here), bool)
    new[1:] = (np.diff(here) != 1) | (np.diff(there) != 1) | (np.diff(item) != 0)
    begin = np.flatnonzero(new)
    return item[begin], there[begin], here[begin], np.diff(np.append(begin, len(here))) + length - 1


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, block_words: int) -> Iterator[tuple[list, pa.Array]]:
    """Benchmark items in blocks of bounded size, read one partition at a time."""
    ids, texts, size = [], [], 0
    for row in benchmark.select(F.col(id_col).cast("long"), F.col(text_col)).where(F.col(text_col).isNotNull()).toLocalIterator():
        ids.append(row[0])
        texts.append(row[1])
        size += len(row[1]) // 2 + 1  # a word and its separator take two characters at least
        if size >= block_words:
            yield ids, pa.array(texts, pa.string())
            ids, texts, size = [], [], 0
    if ids:
        yield ids, pa.array(texts, pa.string())


def find_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
                  window: int = WINDOW_WORDS, block_words: int = BLOCK_WORDS) -> tuple[DataFrame, str, str]:
    """``docs`` with its word count and every verbatim match with a benchmark item.

    Texts are compared by lower-cased words of ASCII letters, digits and characters
    beyond ASCII.  A match has ``window`` words or more, or all words of a shorter item.
    Null and empty texts have no words; an item without an id still matches.  Returns
    the DataFrame and the names of the added columns (``n_words``, ``matches``; other
    names if ``docs`` has these).  No document is shuffled.
    """
    n_words, matches = fresh_name(docs, "n_words"), fresh_name(docs, "matches")

    def search(passages: Passages | None):
        def compute(column: pa.Array) -> list:
            counts, parts = [], [[np.zeros(0, np.int64)] * 5]
            for row, data, offsets in slices(column):
                data = LOWER[data]
                starts, ends, first = word_spans(data, offsets, WORD_BYTES)
                counts.append(np.diff(first))
                if passages and len(starts):
                    item, there, here, length = passages.matches(word_hashes(data, starts, ends), first)
                    doc = np.searchsorted(first, here, "right") - 1
                    order = np.lexsort([item, here, doc])
                    parts.append([x[order] for x in (doc + row, item, there - passages.first[item], here - first[doc], length)])
            doc, item, there, here, length = (np.concatenate(x) for x in zip(*parts))
            ids = pa.array(passages.ids if passages else [], pa.int64()).take(pa.array(item))
            fields = pa.StructArray.from_arrays([ids, pa.array(there), pa.array(here), pa.array(length)], names=MATCH.elementType.names)
            edges = pa.array(np.searchsorted(doc, np.arange(len(column) + 1)).astype(np.int32))
            return [np.concatenate(counts) if counts else [], pa.ListArray.from_arrays(edges, fields)]

        return compute

    found, more = None, []
    for ids, texts in _blocks(benchmark, item_col, item_text_col, block_words):
        names = [n_words, matches] if found is None else [fresh_name(found, n_words), fresh_name(found, matches)]
        found = annotate(docs if found is None else found, text_col, [T.StructField(names[0], T.LongType()), T.StructField(names[1], MATCH)], search(Passages(ids, texts, window)))
        more += names if len(names) and names[1] != matches else []
    if found is None:
        found = annotate(docs, text_col, [T.StructField(n_words, T.LongType()), T.StructField(matches, MATCH)], search(None))
    if more:
        found = found.withColumn(matches, F.concat(F.col(matches), *[F.col(c) for c in more[1::2]])).drop(*more)
    return found, n_words, matches


def covered_words(matches: Column) -> Column:
    """Number of document words inside any match; overlaps count once."""
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["doc_word"].alias("a"), (m["doc_word"] + m["n_words"]).alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    return F.aggregate(spans, start, lambda s, x: F.struct(
        (s["n"] + F.greatest(F.lit(0).cast("long"), x["b"] - F.greatest(x["a"], s["upto"]))).alias("n"), F.greatest(s["upto"], x["b"]).alias("upto")), lambda s: s["n"])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    return (n_hit > 0) & (n_hit * CONTAMINATED_ONE_IN >= n_words)


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` without the documents of which benchmark passages cover a twentieth or more."""
    found, n_words, matches = find_passages(docs, benchmark, text_col)
    return found.where(~is_contaminated(covered_words(F.col(matches)), F.col(n_words))).drop(n_words, matches)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, and the items they come from."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found, n_words, matches = find_passages(docs, load(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.filter(F.transform(matches, lambda m: m["item_id"].cast("string")), lambda i: i.isNotNull())))
    return found.select("doc_id", n_words, covered_words(F.col(matches)).alias("n_hit"), items.alias("items")).select(
        "doc_id", n_words, "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col(n_words)).alias("contaminated"))
