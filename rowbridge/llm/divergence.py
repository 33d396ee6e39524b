"""Compare the vocabulary of every source with the other sources and the whole of its language.

Each (language, source) group has a list of term ids with their counts, sorted by id and cut
into blocks of neighbouring ids.  One task merges a block of two groups: the shorter list is
looked up in the longer one, which prices the terms of both, of either, and of neither.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowbridge.llm.graph import stage
from rowbridge.sources.tables import load

# Terms consist of ASCII letters, lower-cased, and of all characters beyond ASCII.
TERM_BYTES = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
# Documents of its language that must hold a term for it to count.
MIN_DOCUMENTS = 30
# Occurrences that every group has of every term besides those counted.
PRIOR = 5
# Shares are whole billionths.
UNIT = 1_000_000_000
TOP_TERMS = 50
# Neighbouring term ids that one merge covers: 2 ** BLOCK_BITS.
BLOCK_BITS = 20
# Bytes of a text that are split into words at once, and counts held before they are passed on.
PIECE_BYTES, HELD_COUNTS = 1 << 20, 1 << 18


def pieces(text: bytes, size: int = PIECE_BYTES) -> Iterator[list[bytes]]:
    """The terms of a text, list by list, so that a long text needs no more memory than a short one."""
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + size)
        end = len(text) if end < 0 else end
        yield text[begin:end].split()
        begin = end


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every ``term`` by ``lang`` and ``source``.

    ``docs`` has ``lang``, ``source`` and the text as binary, none null.  Every group also has
    a row for the empty term, with zeros.
    """

    def rows(held: dict) -> pa.RecordBatch:
        columns = [[], [], [], [], []]
        for (lang, source), (total, docs_with) in held.items():
            for column, values in zip(columns, ([lang] * (len(total) + 1), [source] * (len(total) + 1), [b"", *total], [0, *total.values()], [0, *map(docs_with.__getitem__, total)])):
                column.extend(values)
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.binary()).cast(pa.string()),
                                           pa.array(columns[3], pa.int64()), pa.array(columns[4], pa.int64())], names=["lang", "source", "term", "n", "docs"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for batch in batches:
            for lang, source, text in zip(*batch.columns):
                total, docs_with = held.setdefault((lang.as_py(), source.as_py()), (Counter(), Counter()))
                before, seen = len(total), set()
                for words in pieces(text.as_py().translate(TERM_BYTES)):
                    total.update(words)
                    seen.update(words)
                docs_with.update(seen)
                size += len(total) - before
                if size > HELD_COUNTS:
                    yield rows(held)
                    held, size = {}, 0
        if held:
            yield rows(held)

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column) -> Column:
    """A term's share of its group in billionths, rounded down, plus one."""
    exact = (n + PRIOR).cast("decimal(38,0)") * UNIT
    return F.call_function("div", exact, total) + 1


def shares(n: np.ndarray, total: int) -> np.ndarray:
    """As ``share``, for an array: long division by thousands, exact for up to 9e15 words."""
    rest, out = n.astype(np.int64) + PRIOR, np.zeros(len(n), np.int64)
    for _ in range(3):
        rest = rest * 1000
        out, rest = out * 1000 + rest // total, rest % total
    return out + 1


def merge_price(ids_a: np.ndarray, n_a: np.ndarray, total_a: int, ids_b: np.ndarray, n_b: np.ndarray, total_b: int) -> tuple[int, int]:
    """Sum of share differences over the terms that either list has, and the number of these terms."""
    if len(ids_a) > len(ids_b):
        ids_a, n_a, total_a, ids_b, n_b, total_b = ids_b, n_b, total_b, ids_a, n_a, total_a
    p, q = shares(n_a, total_a), shares(n_b, total_b)
    none = np.zeros(1, np.int64)
    # Sorted ids are sought one after another, each search going on from the last hit.
    at = np.searchsorted(ids_b, ids_a)
    both = at < len(ids_b)
    both[both] = ids_b[at[both]] == ids_a[both]
    alone = np.ones(len(ids_b), bool)
    alone[at[both]] = False
    value = np.abs(p[both] - q[at[both]]).sum() + np.abs(p[~both] - shares(none, total_b)).sum() + np.abs(q[alone] - shares(none, total_a)).sum()
    return int(value), len(ids_a) + int(alone.sum())


def _merge(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
    lang, a, b = (k.as_py() for k in key[:3])
    known = (left if left.num_rows else right).slice(0, 1)
    total_a, total_b = known["total_a"][0].as_py(), known["total_b"][0].as_py()
    lists = [x for t in (left, right) for x in ([np.asarray(t[c][0].values) for c in ("ids", "counts")] if t.num_rows else [np.zeros(0, np.int64)] * 2)]
    value, terms = merge_price(lists[0], lists[1], total_a, lists[2], lists[3], total_b)
    return pa.table({"lang": [lang], "a": [a], "b": [b], "value": [value], "terms": [terms]},
                    schema=pa.schema([("lang", pa.string()), ("a", pa.string()), ("b", pa.string()), ("value", pa.int64()), ("terms", pa.int64())]))


def pair_distances(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """Summed share difference ``value`` over all terms, for every two sources ``a`` < ``b`` of a language.

    ``terms`` has ``lang``, ``source``, ``id`` and ``n``; ``groups`` has ``lang``, ``source``,
    the group's ``total`` and the language's number of terms, ``vocabulary``.
    """
    block = F.shiftright("id", BLOCK_BITS)
    lists = terms.groupBy("lang", "source", block.alias("block")).agg(F.array_sort(F.collect_list(F.struct("id", "n"))).alias("l")).select(
        "lang", "source", "block", F.col("l.id").alias("ids"), F.col("l.n").alias("counts"))
    first = groups.select("lang", F.col("source").alias("a"), F.col("total").alias("total_a"), "vocabulary")
    pairs = stage(first.join(groups.select("lang", F.col("source").alias("b"), F.col("total").alias("total_b")), "lang").where("a < b"))

    def side(name: str):
        own = pairs.drop("vocabulary").join(lists.withColumnRenamed("source", name), ["lang", name])
        # Both sides come from the same tables; new column identities keep them apart.
        return own.select(*[F.col(c).alias(c) for c in ("lang", "a", "b", "block", "total_a", "total_b", "ids", "counts")]).groupBy("lang", "a", "b", "block")

    merged = side("a").cogroup(side("b")).applyInArrow(_merge, "lang string, a string, b string, value long, terms long")
    sums = merged.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("terms").alias("terms"))
    absent = (F.col("vocabulary") - F.coalesce("terms", F.lit(0))) * F.abs(share(F.lit(0), F.col("total_a")) - share(F.lit(0), F.col("total_b")))
    value = F.when(F.col("vocabulary") > 0, F.coalesce("value", F.lit(0)) + absent).otherwise(0)
    return pairs.join(sums, ["lang", "a", "b"], "left").select("lang", "a", "b", value.cast("long").alias("value"))


def compare_sources(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source", min_documents: int = MIN_DOCUMENTS, top: int = TOP_TERMS) -> DataFrame:
    """How far every source's use of words lies from other sources, and which words it favours.

    For each (language, source) group, part ``pair`` ranks the other sources of the language by
    the summed difference of all term shares, part ``term`` the ``top`` terms whose share lies
    most above the language's.  Null texts, languages and sources count as empty strings, rows
    that repeat as often as they occur.  A group without terms has shares from the prior alone; a
    language in which no term is in ``min_documents`` documents has distances of 0.
    """
    columns = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (lang_col, source_col, text_col)]
    rows = docs.select(columns[0].alias("lang"), columns[1].alias("source"), columns[2].cast("binary").alias("text"))
    counts = stage(count_terms(rows))
    by_term = counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    # Staged, so that a term keeps its id when a task is run again.
    kept = stage(by_term.where(F.col("docs") >= min_documents).select("lang", "term", "lang_n", F.monotonically_increasing_id().alias("id")))
    terms = stage(counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "id", "n", "lang_n"))
    langs = kept.groupBy("lang").agg(F.count("*").alias("vocabulary"), F.sum("lang_n").alias("lang_words"))
    words = terms.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    prior = F.coalesce("vocabulary", F.lit(0)) * PRIOR
    groups = stage(counts.where("term = ''").select("lang", "source").join(langs, "lang", "left").join(words, ["lang", "source"], "left").select(
        "lang", "source", F.coalesce("vocabulary", F.lit(0)).alias("vocabulary"), (F.coalesce("words", F.lit(0)) + prior).alias("total"), (F.coalesce("lang_words", F.lit(0)) + prior).alias("lang_total")))
    pairs = pair_distances(terms, groups)
    pairs = pairs.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(pairs.select("lang", "b", "a", "value"))
    above = terms.join(groups, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), (share(F.col("n"), F.col("total")) - share(F.col("lang_n"), F.col("lang_total"))).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))

    def ranked(df: DataFrame, part: str) -> DataFrame:
        return df.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))

    return ranked(pairs, "pair").union(ranked(above.where("value > 0"), "term").where(F.col("rank") <= top))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary distances between all sources of each language, and each source's own words."""
    return compare_sources(load(spark, data_dir, "documents"))


SOURCE_DIVERGENCE_SQL = r"""
WITH d AS (SELECT COALESCE(lang, '') AS lang, COALESCE(source, '') AS source, row_number() OVER () AS doc,
                  regexp_extract_all(COALESCE(text, ''), '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS words FROM documents),
w AS (SELECT lang, source, doc, translate(UNNEST(words), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM d),
kept AS (SELECT lang, term, COUNT(*) AS n FROM w GROUP BY ALL HAVING COUNT(DISTINCT doc) >= 30),
langs AS (SELECT lang, COUNT(*) AS v, SUM(n) + 5 * COUNT(*) AS total FROM kept GROUP BY ALL),
groups AS (SELECT DISTINCT lang, source FROM d),
cells AS (SELECT g.lang, g.source, k.term, k.n AS lang_n, COALESCE(c.n, 0) AS n FROM groups g JOIN kept k USING (lang)
          LEFT JOIN (SELECT lang, source, term, COUNT(*) AS n FROM w GROUP BY ALL) c USING (lang, source, term)),
p AS (SELECT lang, source, term, n, 1 + CAST(1000000000 AS HUGEINT) * (n + 5) // CAST(SUM(n + 5) OVER (PARTITION BY lang, source) AS HUGEINT) AS p,
             1 + CAST(1000000000 AS HUGEINT) * (lang_n + 5) // CAST(total AS HUGEINT) AS q FROM cells JOIN langs USING (lang)),
pairs AS (SELECT a.lang, a.source, 'pair' AS part, b.source AS item, SUM(abs(a.p - b.p)) AS value
          FROM p a JOIN p b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL
          UNION ALL SELECT a.lang, a.source, 'pair', b.source, 0 FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source
          WHERE a.lang NOT IN (SELECT lang FROM langs)),
terms AS (SELECT lang, source, 'term' AS part, term AS item, p - q AS value FROM p WHERE n > 0 AND p > q)
SELECT lang, source, part, item, CAST(value AS BIGINT) AS value,
       CAST(row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS INT) AS rank
FROM (FROM pairs UNION ALL FROM terms) QUALIFY part = 'pair' OR rank <= 50
"""
