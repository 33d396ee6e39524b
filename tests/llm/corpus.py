"""Small made-up documents for the corpus operators."""

import random

WORDS = ["river", "stone", "Ähre", "light", "paper", "cloud", "garden", "winter", "music", "bridge", "field", "ocean"]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ing", "er"]) for _ in range(n))


def odd_documents(seed=1, n=60):
    """Texts of all lengths with copies, near copies, repeated rows, nulls and blanks."""
    rng = random.Random(seed)
    texts = [sentence(rng, rng.choice([1, 2, 5, 40, 90])) for _ in range(n)]
    texts += texts[:5] + [texts[3] + " end", "", None, " \n\t ", "Ä", "x", "\n".join(texts[:8])]
    rows = [(i, t, f"s{i % 4}" if i % 7 else None) for i, t in enumerate(texts)]
    return rows


def frame(spark, rows):
    """Documents with columns whose names clash with those that operators add."""
    clash = "matches string, N_Words int, quality string, fingerprint int, shard int, toxicity int"
    return spark.createDataFrame([(*r, "kept", 1, "kept", 2, 3, 4) for r in rows], f"doc_id long, text string, source string, {clash}").repartition(3)
