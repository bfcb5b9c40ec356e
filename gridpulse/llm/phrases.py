"""Phrases whose words belong together, from suffix trees cut off at the phrase length.

Every word starts a suffix: the words from there to the end of its piece, four at
most.  A tree of all suffixes has a node for each phrase, and the suffixes below a
node are the phrase's occurrences.  No task could hold that tree, so it is divided
by prefix.  A first pass counts the words of each language.  Suffixes are grouped by
their first word, after a very frequent one also by the second, and after two such by
the third, so that a group fits a memory budget.  The groups are sorted and built apart
from each other; only nodes that several of them share are added up afterwards.

A phrase is never more frequent than its words, so suffixes end before the first rare one.
The others are numbered.  A suffix is sent as its words' numbers, once for all its
occurrences that a task holds, so what is sent grows no faster than the texts.

Defined cases: NULL texts have no words and a NULL language is 'und'.  Rows that
repeat count each.  Equal scores rank by frequency, then by phrase.  Texts of any length
are read whole.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.llm.words import (LOWER, hash_words, mix, range_hashes, split_words, text_blocks,
                                 text_bytes)
from gridpulse.session import materialize, run_dir

MAX_WORDS = 4
MIN_COUNT = 30
KEPT_SHARE = 80            # percent of a phrase's occurrences that a longer one may have
TOP = 2000
UNKNOWN_LANGUAGE = "und"

GROUP_SUFFIXES = 1_000_000  # memory budget of a group
_BLOCK_BYTES = 1 << 20
_HELD_WORDS = 200_000       # distinct words of blocks that a task collects before it adds them up
_HELD_SUFFIXES = 1_000_000  # suffixes that a task collects before it sends them

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", 10, 11, 12, 13]] = True
_SPACES = _BREAKS.copy()
_SPACES[[9, 32]] = True


class Text(NamedTuple):
    """The words of a block of texts: hash, language, and how many follow in the same piece."""
    hashes: np.ndarray
    language: np.ndarray
    follow: np.ndarray
    words: pa.Array
    languages: pa.Array


def _read(block: pa.RecordBatch, strings: bool = False) -> Text:
    found = split_words(block.column("text"), _SPACES)
    n = len(found.starts)
    piece = np.cumsum(_BREAKS[found.data])[found.starts] if n else np.zeros(0, np.int64)
    text = np.repeat(np.arange(block.num_rows), np.diff(found.first))
    joined = np.append((piece[1:] == piece[:-1]) & (text[1:] == text[:-1]), False)[:n]
    follow = np.zeros(n, np.int64)
    for _ in range(MAX_WORDS - 1):
        follow = np.where(joined, np.append(follow[1:], 0)[:n] + 1, 0)
    language = block.column("lang").dictionary_encode()
    code = language.indices.to_numpy()[text].astype(np.int64)
    words = pa.array([], pa.large_string())
    if strings and n:
        inside = LOWER[found.data[~_SPACES[found.data]]].astype(np.uint8)
        ends = np.concatenate([[0], np.cumsum(found.ends - found.starts)])
        words = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(ends), pa.py_buffer(inside)])
    data, offsets = text_bytes(language.dictionary)
    marks = range_hashes(mix(data.astype(np.uint64) + np.uint64(1)), offsets[:-1], offsets[1:])
    # The language is part of every word.
    hashes = hash_words(found, fold_case=True)
    return Text(mix(hashes ^ marks[code]) if n else hashes, code, follow, words, language.dictionary)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of each word of a language, with its hash; the empty word counts all of them."""
    held: list[pa.RecordBatch] = []

    def added() -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by(_WORD_NAMES[:3]).aggregate([("n", "sum")])
        return table.rename_columns(_WORD_NAMES).to_batches()

    for block in text_blocks(batches, max_bytes=_BLOCK_BYTES):
        t = _read(block, strings=True)
        languages = t.languages.cast(pa.string())
        hashes, first, times = np.unique(t.hashes, return_index=True, return_counts=True)
        held.append(pa.RecordBatch.from_arrays(
            [pa.array(hashes.view(np.int64)), languages.take(pa.array(t.language[first])),
             t.words.take(pa.array(first)).cast(pa.string()), pa.array(times)], _WORD_NAMES))
        held.append(pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(len(languages), np.int64)), languages,
             pa.array([""] * len(languages), pa.string()),
             pa.array(np.bincount(t.language, minlength=len(languages)))], _WORD_NAMES))
        if sum(len(x) for x in held) > _HELD_WORDS:
            yield from added()
            held = []
    if held:
        yield from added()


_WORD = "hash bigint, lang string, word string, n bigint"
_WORD_NAMES = [c.split(" ")[0] for c in _WORD.split(", ")]


class Vocabulary(NamedTuple):
    """Sorted hashes of the frequent words, and how often each occurs."""
    hashes: np.ndarray
    counts: np.ndarray

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word from 1 on; 0 for a rare one."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.uint64)
        place = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[place] == hashes, place + 1, 0).astype(np.uint64)

    def groups(self, heads: np.ndarray, tails: np.ndarray, budget: int) -> np.ndarray:
        """Group of each suffix, odd where suffixes with the same first two words are in several."""
        often = [self.counts[(word - np.uint64(1)).astype(np.int64)] > budget
                 for word in (heads >> _HALF, heads & _LOW)]
        two, three = often[0], often[0] & often[1]
        prefix = mix(np.where(two, heads, heads >> _HALF << _HALF)) + np.where(three, tails >> _HALF, 0)
        number = np.uint64(int(self.counts.sum()) // budget + 1)
        return (mix(prefix) % number).astype(np.int64) * 2 + three


def _pack_vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays(
            [pa.array([batch.column(c).to_numpy().tobytes()], pa.binary()) for c in ("hash", "n")], ["hash", "n"])


_HALF, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def _added(heads: np.ndarray, tails: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct suffixes and their numbers."""
    order = np.lexsort((tails, heads))
    heads, tails = heads[order], tails[order]
    new = np.flatnonzero(_changes(heads) | _changes(tails))
    return heads[new], tails[new], np.add.reduceat(times[order], new)


def _changes(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])


def _pack(values: np.ndarray) -> bytes:
    """Compressed numbers, all their first bytes before all second ones."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(packed: bytes, size: int, dtype: type) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(pa.decompress(packed, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, size).T).view(dtype).ravel()


def _suffixes(batches: Iterator[pa.RecordBatch], vocabulary, budget: int) -> Iterator[pa.RecordBatch]:
    """Distinct suffixes of two words and more by group: the first two words, the others, and how often."""
    known: Vocabulary = vocabulary.value
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def grouped() -> pa.RecordBatch:
        heads, tails = (np.concatenate(x) for x in zip(*held))
        suffixes = _added(heads, tails, np.ones(len(heads), np.int64))
        group = known.groups(*suffixes[:2], budget)
        order = np.argsort(group, kind="stable")
        starts = np.flatnonzero(_changes(group[order]))
        runs = [order[a:b] for a, b in zip(starts, np.append(starts[1:], len(order)))]
        return pa.RecordBatch.from_arrays(
            [pa.array(group[order][starts]), pa.array([len(run) for run in runs], pa.int64()),
             *[pa.array([_pack(x[run]) for run in runs], pa.binary()) for x in suffixes]], _SUFFIX_NAMES)

    for block in text_blocks(batches, max_bytes=_BLOCK_BYTES):
        t = _read(block)
        n = len(t.hashes)
        number = np.append(known.numbers(t.hashes), np.zeros(MAX_WORDS, np.uint64))
        words = [number[:n]]
        for k in range(1, MAX_WORDS):
            words.append(np.where((words[-1] > 0) & (t.follow >= k), number[k:n + k], np.uint64(0)))
        first, second, third, fourth = (w[words[1] > 0] for w in words)
        if len(first):
            held.append((first << _HALF | second, third << _HALF | fourth))
            size += len(first)
        if size > _HELD_SUFFIXES:
            yield grouped()
            held, size = [], 0
    if held:
        yield grouped()


_SUFFIX = "group bigint, size bigint, heads binary, tails binary, times binary"
_SUFFIX_NAMES = [c.split(" ")[0] for c in _SUFFIX.split(", ")]
_NODE = "w1 bigint, w2 bigint, w3 bigint, w4 bigint, words bigint, times bigint"
_WORDS = ["w1", "w2", "w3", "w4"]


def _nodes(group: pa.Table, vocabulary: Vocabulary, min_count: int) -> pa.Table:
    """Tree nodes of a group's suffixes as word hashes, 0 for no word, with their occurrences.

    Nodes that other groups may add to are kept whatever their count.
    """
    rows = group.to_pylist()
    heads, tails, times = _added(*[np.concatenate([_unpack(row[c], row["size"], dtype) for row in rows])
                                   for c, dtype in (("heads", np.uint64), ("tails", np.uint64), ("times", np.int64))])
    hashes = np.append(np.uint64(0), vocabulary.hashes).view(np.int64)
    parts = []
    for depth, own in ((2, tails & np.uint64(0)), (3, tails >> _HALF << _HALF), (4, tails)):
        starts = np.flatnonzero(_changes(heads) | _changes(own))
        counts = np.add.reduceat(times, starts)
        long_enough = (own[starts] & (_LOW if depth == 4 else ~_LOW) > 0) | (depth == 2)
        kept = long_enough & ((counts >= min_count) | (depth == 2 and rows[0]["group"] % 2 == 1))
        at = starts[kept]
        words = [x.astype(np.int64) for pair in (heads[at], own[at]) for x in (pair >> _HALF, pair & _LOW)]
        parts.append(pa.table([*[hashes[w] for w in words], np.full(len(at), depth), counts[kept]],
                              [*_WORDS, "words", "times"]))
    return pa.concat_tables(parts)


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT, budget: int = GROUP_SUFFIXES,
                  lang: str = "lang", text: str = "text") -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``times`` of all phrases with ``min_count`` occurrences.

    The empty phrase has the number of words of its language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                        F.coalesce(F.col(text), F.lit("")).alias("text"))
    counted = materialize(spark, texts.mapInArrow(_count_words, _WORD).groupBy("hash", "lang", "word")
                          .agg(F.sum("n").alias("n")).where((F.col("n") >= min_count) | (F.col("word") == "")))
    frequent = counted.where(F.col("word") != "")
    # 16 bytes for each frequent word.
    parts = frequent.select("hash", "n").mapInArrow(_pack_vocabulary, "hash binary, n binary").collect()
    hashes, counts = (np.frombuffer(b"".join(row[c] for row in parts), dtype)
                      for c, dtype in (("hash", np.uint64), ("n", np.int64)))
    order = np.argsort(hashes)
    vocabulary = spark.sparkContext.broadcast(Vocabulary(hashes[order], counts[order]))

    def nodes_of(group: pa.Table) -> pa.Table:
        return _nodes(group, vocabulary.value, min_count)

    nodes = (texts.mapInArrow(partial(_suffixes, vocabulary=vocabulary, budget=budget), _SUFFIX)
             .groupBy("group").applyInArrow(nodes_of, _NODE)
             .groupBy(*_WORDS, "words").agg(F.sum("times").alias("times")).where(F.col("times") >= min_count))
    spelled = (nodes.select("times", "words", F.array(*_WORDS).alias("node"))
               .select("*", F.posexplode(F.slice("node", F.lit(1), F.col("words").cast("int"))).alias("at", "hash"))
               .join(frequent.drop("n"), "hash").groupBy("node", "words", "times")
               .agg(F.first("lang").alias("lang"), F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled")))
    return (spelled.select("lang", F.array_join("spelled.word", " ").alias("phrase"), "words", "times")
            .unionByName(counted.select("lang", F.col("word").alias("phrase"),
                                        (F.col("word") != "").cast("bigint").alias("words"), F.col("n").alias("times"))))


def _part(start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), start, length), " ")


def collocations(counts: DataFrame, top: int = TOP, kept_share: int = KEPT_SHARE) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts occur together.

    ``counts`` is what ``phrase_counts`` returns; it is read several times.  A phrase is cut in two
    where that scores lowest.  It is left out if a longer phrase around it has ``kept_share`` percent of
    its occurrences.  Products are decimal numbers of 38 digits.
    """
    exact = "decimal(20,0)"
    phrases = counts.where(F.col("words") >= 2)
    parts = counts.select("lang", F.col("phrase").alias("part"), F.col("times").alias("part_times"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words").cast("int") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "words", "times", "k", _part(1, F.col("k")).alias("first"),
                       _part(F.col("k") + 1, F.col("words").cast("int")).alias("rest"))
    for side, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("part").alias(side), F.col("part_times").alias(count)),
                         ["lang", side])
    score = F.expr(f"(cast(times as {exact}) * 2000000) div (cast(l as {exact}) + r)")
    scored = (cuts.groupBy("lang", "phrase", F.col("times").alias("a"))
              .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")))
    # Any longer phrase holds one that is a single word longer and at least as frequent.
    size = F.col("words").cast("int") - 1
    around = (counts.where(F.col("words") >= 3)
              .select("lang", "times", F.explode(F.array(_part(1, size), _part(2, size))).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("times").alias("around")))
    kept = (scored.join(around, ["lang", "phrase"], "left")
            .where(F.coalesce(F.col("around").cast(exact), F.lit(0)) * 100
                   < F.col("a").cast(exact) * kept_share)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    # First within shares of a language, then among the best of all shares.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.hash("phrase"), F.lit(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    best = (kept.withColumn("share", share)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
            .where(F.col("rank") <= top))
    totals = counts.where(F.col("words") == 0).select("lang", F.col("times").alias("n"))
    return (best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top).join(totals, "lang")
            .select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score"))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of each language over all documents."""
    path = os.path.join(run_dir(spark, "phrases"), "counts")
    phrase_counts(documents(spark, data_dir)).write.parquet(path)
    return collocations(spark.read.parquet(path))
