"""Token alignment against a plain walk over both token lists."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from corpus import odd_documents
from rowbridge.llm import alignment


@pytest.fixture(scope="module")
def reference():
    """Byte ranges of the tokens of a text, by the tokenizers' own libraries."""
    folder, letters = os.environ["TOKENIZER_DIR"], alignment.byte_letters()
    first = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES))

    def tokens(text):
        a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()) for i in second.encode(text)]
        return a, b

    return tokens


def brute_force(texts, tokens):
    found, counts = [], Counter()
    for text in texts:
        a, b = tokens(text) if text else ([], [])
        if any(b"".join(t for _, t in side) != (" " + (text or "")).encode() for side in (a, b)):
            a = b = []
        ends = []
        for side in (a, b):
            at, own = 0, {}
            for place, (i, t) in enumerate(side):
                at += len(t)
                own[at] = (i, place)
            ends.append(own)
        shared = sorted(set(ends[0]) & set(ends[1]))
        links = [(ends[0][e][0], ends[1][e][0]) for e in shared]
        groups, i, j = [], 0, 0
        for e in shared:
            k, m = ends[0][e][1] + 1, ends[1][e][1] + 1
            groups.append(",".join(str(x) for x, _ in a[i:k]) + "|" + ",".join(str(x) for x, _ in b[j:m]))
            i, j = k, m
        counts.update(links)
        found.append((len(a), len(b), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [(n_a, n_b, len(links), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest) for n_a, n_b, links, digest in found]


# Made up for the test: markers of tokenizers, and characters that few vocabularies hold.
ODD = ["<|endoftext|> <s> </s> <unk>", "a▁b", "two  spaces   here ", " lead", "日本語 テキスト", "naïve 😀👩‍👩‍👧  x", "a\x00b\r\n\tc", "it's WE'LL 12345 +-*/", "x" * 3000, " " * 2000, "ffi ﬃ Å Å"]


def test_alignment_equals_a_plain_walk(spark, tmp_path, reference, monkeypatch):
    monkeypatch.setattr(alignment, "PART_CHARS", 200)
    monkeypatch.setattr(alignment, "REMEMBERED", 100)
    texts = [t for _, t, _ in odd_documents(n=80)] + ODD + ODD[:3]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, groups string, N_a int")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(spark, str(tmp_path)).collect()}
    assert [got[i] for i in range(len(texts))] == brute_force(texts, reference)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert alignment.token_alignment(spark, str(tmp_path)).count() == 0


def test_registered_alignment_of_real_documents(spark, data_root, reference):
    data_dir = os.path.join(data_root, "sf0.001")
    docs = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(data_dir, "documents.parquet")).collect()}
    got = {r.doc_id: tuple(r)[1:] for r in alignment.token_alignment(spark, data_dir).collect()}
    assert [got[i] for i in docs] == brute_force(list(docs.values()), reference)
