"""The queries over whole tables against plain versions of what they return."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from gridpulse.llm import (benchmark, chat, languages, lines, mixing, near_duplicates,
                           passages, quality)
from gridpulse.sources import table_path

SPACES = " \t\n\v\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, n):
    return zlib.crc32(str(doc_id).encode()) % n


@pytest.fixture(scope="module")
def texts(spark, odd):
    """Texts by id, in ascending order."""
    rows = spark.read.parquet(table_path(odd, "documents")).select("doc_id", "text").collect()
    found = {r["doc_id"]: r["text"] or "" for r in sorted(rows, key=lambda r: r["doc_id"])}
    assert len(found) == len(rows)
    return found


def by_id(found, *columns):
    rows = found.select("doc_id", *columns).collect()
    result = {r[0]: tuple(r)[1:] for r in rows}
    assert len(result) == len(rows)
    return result


def test_repeated_passages(spark, odd, texts):
    seen, expected = set(), {}
    for doc_id, text in texts.items():
        words, gone = WORD.findall(text), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        expected[doc_id] = len(words), len(gone), digest(kept)
    assert by_id(passages.repeated_passages(spark, odd), "n_words", "n_removed", "kept_sha256") == expected


def test_near_duplicates(spark, odd, texts):
    sets, holders = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = WORD.findall(text.translate(UPPER))
        sets[doc_id] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[doc_id]:
            holders[shingle].append(doc_id)
    parent = {i: i for i in texts}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for doc_id, own in sets.items():
        common = Counter(other for shingle in own for other in holders[shingle] if other < doc_id)
        for other, n in common.items():
            if 100 * n >= 80 * (len(own) + len(sets[other]) - n):
                a, b = sorted((root(doc_id), root(other)))
                parent[b] = a
    expected = {i: (len(sets[i]), root(i), root(i) == i) for i in texts}
    assert by_id(near_duplicates.near_duplicate_documents(spark, odd),
                 "n_shingles", "component_id", "kept") == expected


def test_shared_lines(spark, odd, texts):
    holders = defaultdict(set)
    split = {i: [(line, line.strip(SPACES).translate(UPPER)) for line in text.split("\n")]
             for i, text in texts.items()}
    for doc_id, own in split.items():
        for _, key in own:
            holders[key].add(doc_id)
    expected = {}
    for doc_id, own in split.items():
        kept = [line for line, key in own
                if len(key) < 40 or len(holders[key]) < 5 or max(holders[key]) == doc_id]
        expected[doc_id] = len(own), len(own) - len(kept), digest("\n".join(kept))
    assert by_id(lines.shared_lines(spark, odd), "n_lines", "n_dropped", "kept_sha256") == expected


def test_document_quality(spark, odd, texts):
    expected = {}
    for doc_id, text in texts.items():
        words, seen, repeated_lines = WORD.findall(text), set(), 0
        for line in text.split("\n"):
            repeated_lines += line in seen and bool(WORD.search(line))
            seen.add(line)
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i:i + 3])].append(i)
        repeats = {i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)}
        expected[doc_id] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines,
                            len(repeats), len(words) < 50 or 100 * len(repeats) > 50 * len(words))
    found = quality.document_quality(spark, odd)
    assert by_id(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                 "base_failed") == expected
    assert found.where("base_failed AND kept").count() == 0


def test_benchmark_contamination(spark, odd, texts):
    word, windows = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), defaultdict(set)
    for row in spark.read.parquet(table_path(odd, "benchmark")).collect():
        own = word.findall((row["text"] or "").translate(UPPER))
        for i in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[i:i + 10])].add(str(row["item_id"]))
    sizes, expected = {len(w) for w in windows}, {}
    for doc_id, text in texts.items():
        own, hit, items = word.findall(text.translate(UPPER)), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if found := windows.get(tuple(own[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        expected[doc_id] = len(own), len(hit), len(items), digest(",".join(sorted(items))), bool(hit)
    assert by_id(benchmark.benchmark_contamination(spark, odd),
                 "n_words", "n_hit", "n_items", "items_sha256", "contaminated") == expected


def test_predicted_languages(spark, odd, texts):
    rows = by_id(languages.predicted_languages(spark, odd), "held_out", "lang_pred", "score")
    true = by_id(spark.read.parquet(table_path(odd, "documents")), "lang")
    assert {i: r[0] for i, r in rows.items()} == {i: fold(i, 4) == 2 for i in texts}
    for doc_id, (_, language, score) in rows.items():
        assert 0 <= score <= 1
        assert (language == "und") == (not any(c.isalpha() for c in texts[doc_id]))
    judged = [rows[i][1] == lang for i, (lang,) in true.items() if lang and rows[i][0] and rows[i][1] != "und"]
    assert sum(judged) > 0.95 * len(judged) > 50


def test_source_mix(spark, odd, texts):
    rows = by_id(mixing.source_mix(spark, odd), "size", "source_size", "target", "taken")
    sizes = {i: len(WORD.findall(text)) for i, text in texts.items()}
    source = by_id(spark.read.parquet(table_path(odd, "documents")), "source")
    totals, taken = Counter(), Counter()
    for doc_id, size in sizes.items():
        totals[source[doc_id]] += size
        taken[source[doc_id]] += rows[doc_id][3]
    assert {i: r[:2] for i, r in rows.items()} == {i: (n, totals[source[i]]) for i, n in sizes.items()}
    assert all(r[3] <= 2 * r[0] for r in rows.values())
    targets = {source[i]: r[2] for i, r in rows.items()}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(sizes.values()))
    assert all(taken[s] == pytest.approx(t, rel=0.01, abs=1) for s, t in targets.items())


def test_chat_digests(spark, odd):
    turns = spark.read.parquet(table_path(odd, "conversations")).select("conv_id", "turn", "role", "text")
    held = defaultdict(list)
    for r in turns.collect():
        held[r["conv_id"]].append((-1 if r["turn"] is None else r["turn"], r["role"] or "", r["text"] or ""))
    expected = {}
    for conv_id, numbered in held.items():
        own = [(role, text) for _, role, text in sorted(numbered)]
        trained = "".join(text for role, text in own if role == "assistant")
        expected[conv_id] = (len(own), digest("".join(f"{role}\n{text}\n" for role, text in own)),
                             len(trained), digest(trained))
    found = chat.summarize(chat.training_examples(turns)).collect()
    assert {r["conv_id"]: tuple(r)[1:5] for r in found} == expected
