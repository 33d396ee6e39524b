"""Source comparison against brute force and against its SQL."""

import os
import re
from collections import Counter

import pytest

from corpus import odd_documents
from oracle import assert_same, duck
from rowbridge.llm import divergence

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = "doc_id long, text string, lang string, source string, term int, value string, Rank int"


def brute_force(rows, min_documents, top):
    texts = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER))) for _, text, lang, source in rows]
    out = []
    for lang in {t[0] for t in texts}:
        within = Counter(w for x, _, words in texts if x == lang for w in set(words))
        kept = [w for w, n in within.items() if n >= min_documents]
        counts = {s: Counter(w for x, y, words in texts if (x, y) == (lang, s) for w in words) for s in {y for x, y, _ in texts if x == lang}}

        def shares(count):
            total = sum(count[w] for w in kept) + 5 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 5) // total for w in kept}

        p, q = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for s in counts:
            pairs = sorted((-sum(abs(p[s][w] - p[o][w]) for w in kept), o.encode()) for o in counts if o != s)
            terms = sorted((q[w] - p[s][w], w.encode()) for w in kept if counts[s][w] and p[s][w] > q[w])[:top]
            out += [(lang, s, part, item.decode(), -v, i + 1) for part, found in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(found)]
    return sorted(out)


@pytest.mark.parametrize("min_documents", [1, 4, 1000])
def test_comparison_equals_brute_force(spark, min_documents, monkeypatch):
    monkeypatch.setattr(divergence, "BLOCK_BITS", 3)
    rows = [(i, t, [None, "en", "de"][i % 3], s) for i, t, s in odd_documents(n=120)]
    rows += [rows[4], rows[4], (7, "ÄB ab\x00Cd É-é İ Ω1ω", "en", "s1"), (8, None, "xx", None), (9, "", "xx", "b"), (10, "alone", "yy", "b")]
    docs = spark.createDataFrame([(*r, 1, "kept", 2) for r in rows], COLUMNS).repartition(3)
    got = divergence.compare_sources(docs, min_documents=min_documents, top=7)
    assert sorted(tuple(r) for r in got.collect()) == brute_force(rows, min_documents, 7)


def test_empty_table_and_long_text(spark):
    assert divergence.compare_sources(spark.createDataFrame([], COLUMNS)).count() == 0
    words = [b"ab", b"cde"] * 700_000
    assert sum((list(p) for p in divergence.pieces(b" ".join(words))), []) == words


def test_registered_comparison_equals_its_sql(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    assert_same(divergence.source_divergence(spark, data_dir), duck(data_dir), divergence.SOURCE_DIVERGENCE_SQL)
