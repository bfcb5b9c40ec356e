"""Collocations against a plain count of all phrases, on texts made up for these tests."""

import random
import re
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from gridpulse.llm import phrases

LOWER = {c: c + 32 for c in range(65, 91)}
SCHEMA = "text string, lang string, words string, phrase string"


def make_rows():
    rng = random.Random(2)
    words = ["".join(rng.choices("abcé", k=rng.randint(1, 3))) for _ in range(30)] + ["a\x01", "\x01"]
    rows = []
    for i in range(60):
        text = "".join(rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(90))
        rows.append((text + " Well known place", ["en", "de", None, "und"][i % 4], "clash", None))
    rows += [("one two three four " * 200, "en", None, None)] * 2
    return rows + [("", "en", None, None), (None, "fr", None, None), (" .,\t", None, None, None)]


def plain(rows, min_count, top):
    counts, totals, out = defaultdict(Counter), Counter(), set()
    for text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\t]+", piece)
            totals[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for i in range(len(words))
                                for k in range(1, 5) if i + k <= len(words))
    for lang, seen in counts.items():
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + k] for p, a in candidates.items() for k in range(2, len(p))
                  for i in range(len(p) - k + 1) if 100 * a >= 80 * seen[p[i:i + k]]}
        best = []
        for p, a in candidates.items():
            score, _, left, right = min((2000000 * a // (seen[p[:k]] + seen[p[k:]]), k, seen[p[:k]], seen[p[k:]])
                                        for k in range(1, len(p)))
            if p not in inside:
                best.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1):
            out.add((lang, rank, p.decode(), -a, left, right, totals[lang], -score))
    return out


@pytest.mark.parametrize("budget,top", [(10**6, 2000), (40, 2000), (300, 7)])
def test_equals_plain_count(spark, budget, top):
    rows = make_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    counts = phrases.phrase_counts(docs, min_count=5, budget=budget).checkpoint()
    got = {tuple(r) for r in phrases.collocations(counts, top=top).collect()}
    assert got == plain(rows, 5, top)
    assert len(got) > 20


def test_products_beyond_64_bits(spark):
    big = 2**62                                     # made-up counts
    counts = spark.createDataFrame([("en", "", 0, big), ("en", "a", 1, big), ("en", "b", 1, big - 1),
                                    ("en", "a b", 2, big - 2)], "lang string, phrase string, words long, times long")
    row = phrases.collocations(counts).first()
    assert row["score"] == 2000000 * (big - 2) // (2 * big - 1)


def test_empty_table(spark):
    counts = phrases.phrase_counts(spark.createDataFrame([], SCHEMA)).checkpoint()
    assert phrases.collocations(counts).count() == 0


def test_what_is_sent_grows_with_the_texts():
    """All words are frequent, so every suffix counts; each costs a few bytes at any size."""
    rng, sent = random.Random(3), []
    for n in (100, 500):
        texts = [" ".join(f"word{rng.randrange(2000)}" for _ in range(200)) for _ in range(n)]
        block = pa.RecordBatch.from_pydict({"lang": ["en"] * n, "text": texts})
        words = pa.Table.from_batches(phrases._count_words(iter([block]))).to_pandas()
        words = words[words["word"] != ""]
        hashes = words["hash"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(hashes)
        known = phrases.Vocabulary(hashes[order], words["n"].to_numpy(np.int64)[order])
        batches = list(phrases._suffixes(iter([block]), SimpleNamespace(value=known), 10**6))
        assert sum(sum(b.column("size").to_pylist()) for b in batches) > 190 * n
        sent.append(sum(b.nbytes for b in batches) / (200 * n))
    assert sent[1] < 1.1 * sent[0] < 11
