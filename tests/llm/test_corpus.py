"""Corpus operators against plain versions of their rules, on small rows made for these tests."""

import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from gridpulse.llm import (benchmark, chat, languages, lines, mixing,
                           near_duplicates, passages, quality, token_counts)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, document string"


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def make_texts():
    """Invented texts with shared passages, lines and copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdeéñ", k=rng.randint(1, 7))) for _ in range(400)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))
    passage, line = prose(45), prose(20)
    base = prose(300).split(" ")
    texts = [prose(rng.randint(1, 200)) for _ in range(30)]
    texts += [f"{prose(30)} {passage}\n{line}\n{prose(25)}" for _ in range(8)]
    for i in range(8):
        copy = list(base)
        copy[i * 9] = "changed"
        texts.append(" ".join(copy))
    texts += [" ".join(base)] * 3 + [prose(30000), "", " \t\n", "one", "Two  words", None, None,
                                     f"  {line.upper()} ", "\n\n", "x" * 5000, "a b c " * 60]
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(i, t, "xx" if i % 2 else None, ["b", "a", None][i % 3], None, "clash")
            for i, t in enumerate(make_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def repeated(spark):
    """Rows with NULL and repeated ids."""
    text = " ".join(f"w{i}" for i in range(60))
    return spark.createDataFrame(
        [(None, text, None, None, None, ""), (1, text, None, None, None, ""),
         (1, text, None, None, None, ""), (1, "other", None, None, None, ""),
         (2, text, "xx", "s", None, "")], SCHEMA)


def test_passages(docs, rows, empty, repeated):
    got = {r[0]: tuple(r[1:]) for r in passages.drop_repeated_passages(docs).select(
        "document.doc_id", "text", "n_words", "n_removed").collect()}
    seen, removed = set(), 0
    for i, text, *_ in rows:
        words, cut = WORD.findall(text or ""), set()
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            cut |= set(range(k, k + 20)) if window in seen else set()
            seen.add(window)
        removed += len(cut)
        assert got[i] == (" ".join(w for k, w in enumerate(words) if k not in cut),
                          len(words), len(cut))
    assert removed > 500
    assert passages.drop_repeated_passages(empty).count() == 0
    left = passages.drop_repeated_passages(repeated).select("document.doc_id", "n_removed").collect()
    assert sorted(map(tuple, left), key=str) == [(1, 0), (1, 60), (1, 60), (2, 60), (None, 0)]


def test_places_of_a_common_passage_are_spread():
    import numpy as np
    n, buckets = 10_000, 50
    asks = np.arange(n) % 100 == 0
    found = passages.meeting_buckets(np.full(n, 7, np.uint64), asks, np.arange(n), np.zeros(n, np.int64), buckets)
    assert len(set(found[asks])) == 1
    assert np.bincount(found[~asks], minlength=buckets).max() < 2 * n / buckets


@pytest.mark.parametrize("shingle", [4, 5])
def test_near_duplicates(docs, rows, empty, repeated, shingle):
    sets, parent = {}, {}
    for i, text, *_ in rows:
        words = WORD.findall(lower(text or ""))
        sets[i] = {tuple(words[k:k + shingle]) for k in range(max(1, len(words) - shingle + 1))
                   } if words else set()
        parent[i] = i
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and 100 * common >= 80 * len(sets[i] | sets[j]):
                a, b = sorted((parent[i], parent[j]))
                parent = {k: a if p == b else p for k, p in parent.items()}
    got = {r["id"]: (r["n_shingles"], r["component_id"], r["kept"])
           for r in near_duplicates.near_duplicates(docs, shingle=shingle).collect()}
    assert got == {i: (len(s), parent[i], parent[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicates(empty).count() == 0
    kept = near_duplicates.distinct_documents(repeated)
    assert kept.columns == repeated.columns
    assert sorted((r["doc_id"], r["text"][:5]) for r in kept.collect()) == [(1, "other"), (1, "w0 w1")]
    unnamed = near_duplicates.distinct_documents(repeated.where("doc_id IS NULL").union(
        repeated.where("doc_id IS NULL")))
    assert [r["doc_id"] for r in unnamed.collect()] == [None]


def test_large_groups_are_copied_once_per_block_of_asking_nodes(spark):
    def dealt(nodes, asking, block=100):
        apart = spark.range(nodes).select(F.lit(-1).alias("group"), F.col("id").alias("node"),
                                          F.when(F.col("id") < asking, F.col("id")).otherwise(-1).alias("component"))
        return near_duplicates.deal_groups(apart, block)
    assert dealt(2000, 3).count() == 2000 + 3 * 20
    assert dealt(4000, 3).count() == 4000 + 3 * 40
    # Every asking node still meets every node of the group once.
    cells = dealt(700, 250)
    met = (cells.where("asks").select("x", "y", F.col("node").alias("a"))
           .join(cells.where("held").select("x", "y", F.col("node").alias("b")), ["x", "y"]))
    assert met.count() == met.select("a", "b").distinct().count() == 250 * 700


def test_groups_of_near_copies_put_out_few_links(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [(i, " ".join(words[:i] + ["x"] + words[i + 1:]).encode()) for i in range(60)]
    apart = spark.range(60).select(F.lit(0).cast("long").alias("group"), F.col("id").alias("node"),
                                   F.col("id").alias("component"))
    links = near_duplicates.link_groups(apart, spark.createDataFrame(texts, "id long, text binary"), 5, 80)
    found = [tuple(r) for r in links.collect()]
    assert len(found) <= 2 * 60
    joined = near_duplicates.connected_components(spark.createDataFrame(found, "a long, b long")).collect()
    assert sorted(tuple(r) for r in joined) == [(i, 0) for i in range(1, 60)]


def test_shared_counts_of_rare_and_frequent_shingles():
    import numpy as np
    rng = random.Random(3)
    sides = [[set(rng.choices(range(40), k=25)) | set(rng.choices(range(40, 5000), k=200)) for _ in range(n)]
             for n in (70, 110)]
    flat = [(np.array([i for i, s in enumerate(side) for _ in s]),
             np.array([x for s in side for x in s], np.uint64)) for side in sides]
    assert near_duplicates.shared_counts(*flat, (70, 110)).tolist() == [[len(a & b) for b in sides[1]] for a in sides[0]]


def test_components_of_long_chains(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 200), (200, 150)]
    random.Random(1).shuffle(links)
    found = near_duplicates.connected_components(spark.createDataFrame(links, "a long, b long"))
    roots = {r["node"]: r["component"] for r in found.collect()}
    assert roots == {**{i: 0 for i in range(1, 61)}, 150: 100, 200: 100}


def test_languages(spark, empty):
    rng = random.Random(3)
    kinds = {"aa": ["tion", "the", "ing"], "bb": ["keit", "sch", "ung"]}
    rows = [(i, " ".join("".join(rng.choices(kinds[k], k=3)) for _ in range(20)), k)
            for i, k in enumerate(["aa", "bb"] * 40)]
    table = spark.createDataFrame(rows + [(100, None, "aa"), (101, "12 !", "bb"), (102, "", None)],
                                  "doc_id long, text string, lang string")
    model = languages.train(table.where("doc_id < 60"))
    got = {r["doc_id"]: r for r in languages.identify(table, model).select(
        "document.doc_id", "lang_pred", "score").collect()}
    assert all(got[i]["lang_pred"] == k and 0.5 < got[i]["score"] <= 1 for i, _, k in rows)
    assert {got[i]["lang_pred"] for i in (100, 101, 102)} == {"und"}
    nothing = languages.train(empty)
    assert {r["lang_pred"] for r in languages.identify(table, nothing).collect()} == {"und"}


def test_chat_round_trip(spark):
    # Made-up turns that contain the template's own control strings.
    tricky = ["</s>", "<\\/s>", "[INST]x[/INST]", "[\\\\INST]", "<", "[", "\\", "a\nb", "", None, "</s"]
    turns = [(c, t, role, tricky[(c + t) % len(tricky)]) for c in range(11)
             for t, role in enumerate(["system", "user", "assistant", "user", "assistant", None][:c % 6 + 1])]
    turns += [(50, None, "assistant", "x"), (50, 1, "assistant", "y"), (50, 1, "assistant", "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    examples = chat.training_examples(table)
    got = examples.select("conv_id", "example", chat.read_turns(examples.formatted).alias("turns"),
                          chat.read_target(examples.formatted, examples.loss_start, examples.loss_end)
                          .alias("target")).orderBy("conv_id", "example").collect()
    talks, read = defaultdict(list), defaultdict(list)
    for c, t, role, text in turns:
        talks[c].append((-1 if t is None else t, role or "", text or ""))
    for row in got:
        read[row["conv_id"]].append(row)
    assert set(read) == set(talks)
    for c, said in talks.items():
        said = [t[1:] for t in sorted(said)]
        assert [tuple(t) for t in read[c][-1]["turns"]] == said
        replies = [text for role, text in said if role == "assistant"]
        assert [r["target"] for r in read[c]][:len(replies)] == replies
        assert len(read[c]) == len(replies) + (said[-1][0] != "assistant")
    assert chat.training_examples(table.where("false")).count() == 0


def test_token_histogram(spark):
    lengths = [0, 3, 3, 7, 7, 7, 20]
    table = spark.createDataFrame([(s, n) for s in ("a", None) for n in lengths],
                                  "source string, n_tokens long")
    got = token_counts.length_histogram(table).collect()
    assert len(got) == 8
    for row in got:
        limit = row["n_tokens"]
        assert row["documents"] == lengths.count(limit)
        assert row["longer"] == sum(n > limit for n in lengths)
        assert row["kept_tokens"] == sum(min(n, limit) for n in lengths)
        assert row["total_tokens"] == sum(lengths)
        assert row["shorter_share"] == pytest.approx(sum(n <= limit for n in lengths) / len(lengths))


def test_token_counts(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"ab": 256}
    table = spark.createDataFrame([("ab ab",), ("",), (None,), ("é",)], "text string")
    counts = table.select(token_counts.count_tokens(spark, table.text, ranks)).collect()
    assert [r[0] for r in counts] == [3, 0, 0, 2]


def test_lines(docs, rows, empty):
    got = {r[0]: tuple(r[1:]) for r in lines.drop_shared_lines(docs).select(
        "document.doc_id", "text", "n_lines", "n_dropped").collect()}
    holders = defaultdict(set)

    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 40:
                holders[key(line)].add(i)
    dropped = 0
    for i, text, *_ in rows:
        own = (text or "").split("\n")
        kept = [x for x in own if len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        dropped += len(own) - len(kept)
        assert got[i] == ("\n".join(kept), len(own), len(own) - len(kept))
    assert dropped >= 7
    cleaned = lines.without_shared_lines(docs)
    assert cleaned.columns == docs.columns and lines.without_shared_lines(empty).count() == 0
    # A filter that is far too small changes what is shuffled, not the result.
    assert lines.drop_shared_lines(docs, filter_bits=1 << 11).agg({"n_dropped": "sum"}).first()[0] == dropped


def test_repeats_in_a_very_long_text(spark):
    # Made up: a million different words around one phrase that stands there twice.
    text = F.concat_ws(" ", F.lit("a b c"), F.array_join(F.sequence(F.lit(1), F.lit(10**6)), " "), F.lit("a b c"))
    row = quality.rule_ledger(spark.range(1).select(text.alias("text"))).select("n_words", "n_repeat_words").first()
    assert tuple(row) == (10**6 + 6, 6)


def test_columns_named_like_internal_ones(docs, repeated):
    clashing = docs.withColumns({c: F.lit("own") for c in ("copies", "_row", "_gone", "size", "key")})
    mixed = mixing.mixed_documents(clashing)
    assert mixed.columns == clashing.columns and dict(mixed.dtypes)["copies"] != "string"
    for rows in (clashing, repeated.withColumn("_row", F.lit("own"))):
        kept = near_duplicates.distinct_documents(rows)
        assert kept.columns == rows.columns
        assert {r["_row"] for r in kept.collect()} == {"own"}


def test_quality(docs, rows, empty):
    got = {r["document"]["doc_id"]: r for r in quality.rule_ledger(docs).collect()}
    for i, text, *_ in rows:
        words, row = WORD.findall(text or ""), got[i]
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        counts = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(3)}
        own = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert (row["n_words"], row["word_chars"], row["n_repeat_words"], row["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(inside), len(own) - len(set(own)))
        assert bool(row["failures"] & 1) == (len(words) < 50)
    ledger = quality.rule_ledger(docs)
    effect = {r["rule"]: r for r in quality.ablation(ledger, "v1").collect()}
    mask = quality.policy_mask("v1")
    assert effect["few_words"]["only_this_rule"] == sum(r["failures"] & mask == 1 for r in got.values())
    assert quality.accepted(docs).columns == docs.columns
    assert quality.accepted(empty).count() == 0
    plan = quality.rule_ledger(empty)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize("block_bytes", [benchmark.BLOCK_BYTES, 200])
def test_benchmark(spark, docs, rows, empty, block_bytes):
    texts = dict((r[0], r[1] or "") for r in rows)
    items = [(1, " ".join(texts[30].split()[5:17])), (2, texts[31].upper().replace(" ", ", ")),
             (3, "One"), (4, None), (5, "?!"), (10, texts[32][:150])]
    table = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, text in items:
        own = word.findall(lower(text or ""))
        for k in range(max(1, len(own) - 9) if own else 0):
            windows[tuple(own[k:k + 10])].add(str(name))
    marked = benchmark.mark_contamination(docs, table, block_bytes=block_bytes).collect()
    hits = 0
    for row in marked:
        text = texts[row["document"]["doc_id"]]
        own, hit, names = word.findall(lower(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(own) - size + 1):
                if found := windows.get(tuple(own[k:k + size])):
                    hit |= set(range(k, k + size))
                    names |= found
        hits += bool(hit)
        assert (row["n_words"], row["n_hit"], row["items"]) == (len(own), len(hit), sorted(names))
        spanned = [w for s in row["spans"] for w in word.findall(lower(text[s["start"]:s["end"]]))]
        assert spanned == [w for k, w in enumerate(own) if k in hit]
    assert hits > 3
    assert benchmark.mark_contamination(empty, table).count() == 0
    assert benchmark.clean_documents(docs, table.where("false")).count() == len(rows)


def test_large_benchmark_is_read_in_one_pass(spark):
    import numpy as np
    # Made-up items of random words, 2 MB in all; a document quotes one of them between other words.
    numbers = np.random.default_rng(1).integers(0, 50_000, (3000, 100))
    items = [(str(i), " ".join(f"word{n}" for n in row).encode()) for i, row in enumerate(numbers)]
    automaton = benchmark.WindowAutomaton.build(items, 10)
    size = sum(x.nbytes for level in automaton.levels for x in level)
    assert size < 20 * sum(len(text) for _, text in items)
    table = spark.createDataFrame([(i, text.decode()) for i, text in items], "item_id string, text string")
    quote = " ".join(items[7][1].decode().split()[20:45])
    docs = spark.createDataFrame([(1, f"é {quote.upper()} end"), (2, "word1 word2"), (3, None)],
                                 "doc_id long, text string")
    marked = benchmark.mark_contamination(docs, table)
    plan = marked._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "ExistingRDD[document" not in plan
    found = {r["document"]["doc_id"]: (r["n_words"], r["n_hit"], r["items"], [tuple(s) for s in r["spans"]])
             for r in marked.collect()}
    assert found == {1: (27, 25, ["7"], [(2, 2 + len(quote))]), 2: (2, 0, [], []), 3: (0, 0, [], [])}


def test_word_targets():
    assert mixing.word_targets([100, 100, 100], [3, 1, 2], 1.5, 2) == pytest.approx([200, 250 / 3, 500 / 3])
    assert mixing.word_targets([], [], 1.5, 2) == []


def test_fill_gap():
    import numpy as np
    lengths, counts = np.array([7, 3, 11]), np.array([2, 1, 5])
    for gap in range(80):
        best = max(a * 7 + b * 3 + c * 11 for a in range(3) for b in range(2) for c in range(6)
                   if a * 7 + b * 3 + c * 11 <= gap)
        taken = mixing.fill_gap(lengths, counts, gap)
        assert (taken <= counts).all() and (taken * lengths).sum() == best


def test_mixing(docs, rows, empty):
    mixed = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter((r["document"]["doc_id"], r["copies"]) for r in mixed) == Counter(
        (r["document"]["doc_id"], r["copies"]) for r in again)
    taken, targets, largest = Counter(), {}, Counter()
    for row in mixed:
        assert 0 <= row["copies"] <= 2
        source = row["document"]["source"]
        taken[source] += row["size"] * row["copies"]
        targets[source] = row["target"]
        largest[source] = max(largest[source], row["size"])
    total = sum(len(WORD.findall(r[1] or "")) for r in rows)
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        # A document that is larger than what is missing can't be taken in part.
        assert taken[source] == pytest.approx(target, rel=0.02, abs=largest[source] / 2)
    assert mixing.mixed_documents(empty).count() == 0
