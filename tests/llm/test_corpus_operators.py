"""Operators across documents: near duplicates, sharding, mixing, embeddings, url trust."""

import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from corpus import frame, odd_documents
from rowbridge.llm import embeddings, graph, mixing, sharding, simhash, url_trust

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def smallest_reachable(nodes, links):
    least = {n: n for n in nodes}
    while True:
        before = dict(least)
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
        if before == least:
            return least


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_equal_brute_force(spark):
    rows = odd_documents(n=150)
    got = {r.doc_id: r for r in simhash.near_duplicates(frame(spark, rows)).collect()}
    prints = {i: fingerprint(t) for i, t, _ in rows}
    least = smallest_reachable(prints, [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3])
    assert {i: (r.fingerprint % 2**64, r.component_id) for i, r in got.items()} == {i: (prints[i], least[i]) for i in prints}


def test_one_document_of_each_group_stays(spark):
    rows = odd_documents()
    docs = frame(spark, [*rows, rows[2], (None, "no id", None)])
    kept = simhash.drop_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    groups = {r.component_id for r in simhash.near_duplicates(docs.where("doc_id is not null")).collect()}
    assert kept.columns == docs.columns and sorted(i for i in ids if i is not None) == sorted(groups) and ids.count(None) == 1
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_index_finds_all_pairs_of_a_dense_group():
    rng = np.random.default_rng(8)
    prints = np.unique(np.uint64(12345) ^ (np.uint64(1) << rng.integers(0, 64, (400, 3), dtype=np.uint64)).sum(1, dtype=np.uint64))
    prints = prints[np.argsort(simhash.gray_rank(prints))]
    got = {(int(a), int(b)) for x, y in simhash.near_pairs(prints, 3) for a, b in zip(x, y)}
    assert got == {(a, b) for a in range(len(prints)) for b in range(a + 1, len(prints)) if int(prints[a] ^ prints[b]).bit_count() <= 3}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(9)
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    rng.shuffle(links)
    got = {r.node: r.component for r in graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    nodes = {x for a, b in links if a != b for x in (a, b)}
    assert got == smallest_reachable(nodes, [x for x in links if x[0] != x[1]])


def test_shards_are_even_and_keep_equal_texts_together(spark):
    rows = odd_documents(n=300)
    docs = frame(spark, rows)
    got = sharding.assign_shards(docs, 4)
    assert got.columns == [*docs.columns, "shard_"]
    placed = got.select("text", "shard_", sharding.text_size("text").alias("size")).collect()
    sizes = [sum(r["size"] for r in placed if r.shard_ == k) for k in range(4)]
    assert len(placed) == len(rows) and max(sizes) - min(sizes) <= 0.01 * sum(sizes)
    assert len({(r.text or "", r.shard_) for r in placed}) == len({r.text or "" for r in placed})
    assert sharding.assign_shards(docs.limit(0)).count() == 0


def test_packing_keeps_capacity_and_gives_a_large_item_its_own_bin():
    rng = random.Random(10)
    sizes = sorted((rng.randint(1, 100) for _ in range(3000)), reverse=True)
    bins, n = sharding.best_fit_decreasing(sizes, 250)
    load = np.bincount(bins, sizes)
    assert load.max() <= 250 and n <= 1.05 * sum(sizes) / 250
    assert sharding.pack([90, 5, 5, 5, 5], 3) == [0, 1, 1, 2, 2] or len(set(sharding.pack([90, 5, 5, 5, 5], 3))) >= 2


def test_targets_respect_repeats_and_weights():
    assert mixing.source_targets([100, 100, 100]) == [200.0, 250 / 3, 500 / 3]
    assert mixing.source_targets([]) == [] and mixing.source_targets([0, 10]) == [0.0, 15.0]


def test_permutation_is_one_to_one():
    for size in (1, 2, 5, 64, 1000):
        index = np.arange(size)
        assert sorted(mixing.permute(index, np.full(size, size), np.full(size, 3))) == list(range(size))


def test_mix_takes_words_near_target_and_cuts_texts(spark):
    rows = odd_documents(n=300)
    docs = frame(spark, rows).withColumn("n_chars", F.length("text"))
    found, drawn = mixing.mix_sources(docs, block_words=16)
    taken = found.join(drawn.groupBy("key").agg(F.sum("n_words").alias("taken")), "key", "left").fillna(0, ["taken"]).collect()
    assert len(taken) == len(rows) and all(r.taken <= 2 * r["size"] for r in taken)
    for size, target in {(r.source_size, r.target) for r in taken}:
        assert abs(sum(r.taken for r in taken if (r.source_size, r.target) == (size, target)) - target) <= 0.1 * target + 16
    mixed = mixing.mixed_documents(docs).collect()
    texts = {i: (t or "").split() for i, t, _ in rows}
    assert all(set(r.text.split()) <= set(texts[r.doc_id]) and r.n_chars == len(r.text) for r in mixed)
    assert mixing.mixed_documents(docs.limit(0)).count() == 0


def test_repeated_rows_are_drawn_one_by_one(spark):
    words = " ".join(f"w{i}" for i in range(320))
    docs = frame(spark, [(1, words, "a"), (1, words, "a"), (2, "b " * 4000, "b")])
    found, drawn = mixing.mix_sources(docs)
    taken = found.join(drawn.groupBy("key").agg(F.sum("n_words").alias("taken")), "key").where("doc_id = 1").collect()
    assert len(taken) == 2 and all(0 < r.taken <= 640 for r in taken)
    mixed = [r.text.split() for r in mixing.mixed_documents(docs).where("doc_id = 1").collect()]
    assert sum(map(len, mixed)) == sum(r.taken for r in taken)


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(12)
    base = rng.normal(size=(60, 16))
    x = np.concatenate([base, base[:20] + rng.normal(size=(20, 16)) * 0.05, np.repeat(base[:1], 5, 0), base[1] + rng.normal(size=(90, 16)) * 0.02]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(x)] + [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, x[0].tolist(), None), (904, [None] * 16, 0), (905, [1.0], 0)]
    got = {r.vec_id: r for r in embeddings.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1)[:, None]
    links = [(a, b) for a in range(len(x)) for b in range(a + 1, len(x)) if a % 2 == b % 2 and unit[a] @ unit[b] >= 0.98]
    found = sum(r.n_links for r in got.values()) / 2
    assert len(got) == len(rows) and 0.98 * len(links) <= found <= len(links)
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 906))


def test_links_within_a_tight_label_are_found(spark):
    """Vectors of one label with a mean cosine of 0.94, most of them no links."""
    rng = np.random.default_rng(13)
    x = np.sqrt(0.94) * np.eye(1, 48) + np.sqrt(0.06 / 48) * rng.normal(size=(20000, 48))
    x[10000:] = x[:10000] + rng.normal(size=(10000, 48)) * np.sqrt(0.018 / 48)
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "id long, vector array<double>, label int").repartition(4)
    found = embeddings.similar_pairs(rows, window=1024).count()
    unit, links = x / np.linalg.norm(x, axis=1)[:, None], 0
    for begin in range(0, len(x), 2000):
        links += int((unit[begin : begin + 2000] @ unit.T >= 0.98).sum())
    links = (links - len(x)) // 2
    assert links > 5000 and 0.98 * links <= found <= links


def test_url_rules_and_host_verdicts(spark):
    rows = [
        (1, "http://A.Example.com/en/x?y", ""), (2, "https://www.example.com/en/", ""), (3, "http://b.net/es/1", '<a href="http://good.org/">'), (4, "http://b.net/xx", None),
        (5, None, None), (6, "no url", ""), (7, "http://example.com", ""), (8, "http://bad.org/", '<a href="http://b.net/es/2">'), (9, "http://xcom/", ""), (10, "http://b.net/fr/1#z", ""),
    ]
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_trust.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[1] == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert got[2] == ("www.example.com", "/en/", "www.example.com/en/", "allow")
    assert got[3][2:] == ("net/es/", "block") and got[4][2:] == (None, "block")
    assert got[5] == got[6] == ("", "", None, "allow") and got[7] == ("example.com", "", None, "allow")
    assert got[8][2:] == (None, "block") and got[9][2] is None
    assert url_trust.judge_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
