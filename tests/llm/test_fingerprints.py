"""Fingerprints on texts made up for these tests."""

import random

from pyspark.sql import functions as F

from gridpulse.llm.fingerprints import PARTS, _occurrences, fingerprint, likeness, text_fingerprint

import numpy as np


def share(one, other):
    parts = [[f[i:i + 4] for i in range(0, 4 * PARTS, 4)] for f in map(text_fingerprint, (one, other))]
    return sum(a == b for a, b in zip(*parts)) / PARTS


def test_occurrences():
    runs = np.array([5, 7, 5, 5, 9, 7], np.uint64)
    assert _occurrences(runs).tolist() == [0, 0, 1, 2, 0, 1]


def test_likeness_follows_edits_and_order():
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    text = " ".join(words)
    few, many = list(words), list(words)
    for i in range(0, 300, 60):
        few[i] = "edited"
    for i in range(0, 300, 4):
        many[i] = "edited"
    moved = words[150:] + words[:150]
    alike = [share(text, " ".join(w)) for w in (words, few, moved, many)]
    assert alike[0] == 1 and alike[1] > 0.7 and alike[3] < 0.2
    assert alike[2] < alike[1]                      # nearly the same runs, but in another order
    assert share("ab" * 500, "ab" * 5000) < 0.5     # repeats count


def test_columns(spark):
    texts = ["", None, "a", "short", "a longer text than one run", "é" * 40, "🙂 ok"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").select(
        "text", fingerprint(F.col("text")).alias("f")).select(
        "text", "f", likeness(F.col("f"), F.col("f")).alias("same"),
        likeness(F.col("f"), F.lit(text_fingerprint("a"))).alias("to_a")).collect()
    for row in rows:
        assert row["f"] == text_fingerprint(row["text"]) and row["same"] == 1.0
        assert len(row["f"]) == (4 * PARTS if row["text"] else 0)
        assert row["to_a"] == (row["text"] == "a")
