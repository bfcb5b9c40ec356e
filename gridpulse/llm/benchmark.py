"""Finding benchmark questions and answers inside training documents.

Each item is cut into windows of ten words.  All windows form one Aho-Corasick automaton
over word numbers, which takes some 8 bytes for each different beginning of a window.  It
reads every normalised text once, in the failureless form of the method: a walk starts at
each word, and all walks of a block of texts advance together, so few are left after two or
three words.  Word numbers lead back to character offsets in the original text.

Up to ``BLOCK_BYTES`` of items, 16 MB, make up one automaton, and the documents are read in
one pass.  Larger benchmarks are taken in blocks of that size, one pass each.

Words are runs of letters, digits and non-ASCII characters, with A-Z in lower
case; their 64-bit hashes stand for them.  An item with fewer words is one window; one
without words, or NULL, never occurs.  Rows that share a ``doc_id`` are judged one by one;
a NULL id is returned as such; an empty table on either side gives no hits; texts of any
length are read whole.  Other columns are passed on and cannot clash with internal ones.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.llm.words import Words, hash_words, split_words, text_blocks
from gridpulse.session import materialize
from gridpulse.sources import table_path

WINDOW = 10
BLOCK_BYTES = 16 << 20  # item text per automaton; about 14 times as much memory
SPANS = "array<struct<start:int,end:int>>"
FOUND = f"struct<n_words:bigint,words:{SPANS},items:array<string>,spans:{SPANS}>"

_BETWEEN = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])


class Level(NamedTuple):
    """States of one depth: each is the place of its key, the state before it and a word.

    ``owners[first[s]:first[s + 1]]`` are the items with a window that ends in state ``s``.
    """
    keys: np.ndarray
    first: np.ndarray
    owners: np.ndarray


def _place(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted key is among sorted ones, and whether it is there."""
    place = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return place, keys[place] == wanted if len(keys) else np.zeros(len(wanted), bool)


class WindowAutomaton(NamedTuple):
    """All windows of a benchmark.  The keys of the first level are the words' hashes."""
    names: list[str]
    levels: list[Level]

    @classmethod
    def build(cls, items: list[tuple[str, bytes]], window: int) -> WindowAutomaton:
        names = sorted({name for name, _ in items})
        number = {name: i for i, name in enumerate(names)}
        words = split_words(pa.array([text for _, text in items], pa.large_binary()), _BETWEEN)
        vocabulary, code = np.unique(hash_words(words, fold_case=True), return_inverse=True)
        count = np.diff(words.first)
        size = np.repeat(np.minimum(count, window), count)
        at = np.flatnonzero(np.arange(len(code)) + size <= np.repeat(words.first[1:], count))
        owner = np.repeat(np.array([number[name] for name, _ in items], np.int64), count)[at]
        size, state, keys = size[at], code[at], vocabulary
        levels: list[Level] = []
        while len(at):
            if levels:
                keys, state = np.unique(state << 32 | code[at + len(levels)], return_inverse=True)
            ends = size == len(levels) + 1
            ended, owners = np.divmod(np.unique(state[ends] * len(names) + owner[ends]), len(names))
            first = np.searchsorted(ended, np.arange(len(keys) + 1)) if len(owners) else ended
            levels.append(Level(keys, first.astype(np.int32), owners.astype(np.int32)))
            at, size, state, owner = (x[~ends] for x in (at, size, state, owner))
        return cls(names, levels)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, set[tuple[int, int]]]:
        """First word and length of each window found, and pairs of a text and an item in it."""
        starts, lengths, pairs = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], set()
        text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
        code, known = _place(self.levels[0].keys if self.levels else np.zeros(0, np.uint64),
                             hash_words(words, fold_case=True))
        at = np.flatnonzero(known)
        state = code[at]
        for depth, level in enumerate(self.levels):
            if depth:
                on = at + depth < words.first[text[at] + 1]
                at, state = at[on], state[on]
                on = known[at + depth]
                at, state = at[on], state[on]
                state, on = _place(level.keys, state << 32 | code[at + depth])
                at, state = at[on], state[on]
            if len(level.owners):
                ends = level.first[state] < level.first[state + 1]
                starts.append(at[ends])
                lengths.append(np.full(len(starts[-1]), depth + 1))
                for i, s in np.unique(np.stack((text[at[ends]], state[ends])), axis=1).T.tolist():
                    pairs.update((i, item) for item in level.owners[level.first[s]:level.first[s + 1]].tolist())
        return np.concatenate(starts), np.concatenate(lengths), pairs


def _characters(data: np.ndarray, places: np.ndarray) -> np.ndarray:
    """How many characters of UTF-8 ``data`` start before each of ``places``."""
    bounds, index = np.unique(np.append(places, 0), return_inverse=True)
    begins = np.append((data & 0xC0) != 0x80, False)
    sums = np.add.reduceat(begins, bounds, dtype=np.int64)
    return (np.cumsum(sums) - sums)[index[:-1]]


def _span_lists(text: np.ndarray, texts: int, start: np.ndarray, end: np.ndarray) -> pa.Array:
    spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32())], ["start", "end"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(texts + 1)), pa.int32()), spans)


def find_passages(texts: pa.Array, earlier: pa.StructArray, automaton: WindowAutomaton) -> pa.StructArray:
    """``FOUND`` for each text: what the automaton finds, together with what was found earlier."""
    words = split_words(texts, _BETWEEN)
    starts, lengths, pairs = automaton.find(words)
    spans, names = earlier.field("words"), earlier.field("items")
    before = pc.list_flatten(spans)
    begin, end = (words.first[pc.list_parent_indices(spans).to_numpy()] + pc.struct_field(before, c).to_numpy()
                  for c in ("start", "end"))
    # Each passage adds one from its first word on and takes it away after its last one.
    n = len(words.starts)
    hit = np.cumsum(np.bincount(np.concatenate((starts, begin)), minlength=n + 1)
                    - np.bincount(np.concatenate((starts + lengths, end)), minlength=n + 1))[:n] > 0
    heads, tails = hit.copy(), hit.copy()
    heads[1:] &= ~hit[:-1]
    tails[:-1] &= ~hit[1:]
    inner = words.first[(words.first > 0) & (words.first < n)]
    heads[inner], tails[inner - 1] = hit[inner], hit[inner - 1]
    heads, tails = np.flatnonzero(heads), np.flatnonzero(tails)
    text = np.searchsorted(words.first, heads, "right") - 1

    items: dict[int, set[str]] = defaultdict(set)
    for i, item in pairs:
        items[i].add(automaton.names[item])
    for i, name in zip(pc.list_parent_indices(names).to_pylist(), pc.list_flatten(names).to_pylist()):
        items[i].add(name)
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    offset = (np.cumsum(sizes) - sizes)[text]
    begun, start, end = np.split(_characters(words.data, np.concatenate(
        (offset, words.starts[heads], words.ends[tails]))), 3) if len(heads) else [heads] * 3
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)),
         _span_lists(text, len(texts), heads - words.first[text], tails + 1 - words.first[text]),
         pa.array([sorted(items.get(i, ())) for i in range(len(texts))], pa.list_(pa.string())),
         _span_lists(text, len(texts), start - begun, end - begun)], ["n_words", "words", "items", "spans"])


def _item_blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int):
    """The benchmark's items in lists of about ``block_bytes`` of text."""
    block: list[tuple[str, bytes]] = []
    size = 0
    rows = benchmark.select(F.col(item_id).cast("string"), F.col(text).cast("binary")).dropna()
    for item, held in rows.toLocalIterator():
        if block and size + len(held) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item, bytes(held)))
        size += len(held)
    yield block


def _search(automaton: Broadcast, text: Column, found: Column) -> Column:
    """Adds what one automaton finds in ``text`` to what earlier ones have found."""
    @F.arrow_udf(FOUND)
    def search(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        rows = pa.RecordBatch.from_arrays([texts, earlier], ["text", "earlier"])
        parts = [find_passages(*block.columns, automaton.value) for block in text_blocks([rows])]
        return pa.concat_arrays(parts) if parts else earlier
    return search(text, found)


def mark_contamination(docs: DataFrame, benchmark: DataFrame, text: str = "text",
                       item_id: str = "item_id", item_text: str = "text", window: int = WINDOW,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``document`` with all its columns, ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``spans`` are the character offsets of benchmark passages in the original text.
    """
    spark = docs.sparkSession
    nothing = F.expr(f"from_json('{{\"n_words\":0,\"words\":[],\"items\":[],\"spans\":[]}}', '{FOUND}')")
    marked = docs.select(F.struct("*").alias("document"), nothing.alias("found"))
    held = None
    for items in _item_blocks(benchmark, item_id, item_text, block_bytes):
        if held is not None:  # write what is found so far, then let go of that automaton
            marked = materialize(spark, marked)
            held.destroy()
        held = spark.sparkContext.broadcast(WindowAutomaton.build(items, window))
        marked = marked.select("document", _search(
            held, F.col("document")[text].cast("binary"), F.col("found")).alias("found"))
    hit = F.aggregate("found.words", F.lit(0), lambda n, span: n + span["end"] - span["start"])
    return marked.select("document", "found.n_words", hit.cast("long").alias("n_hit"),
                         "found.items", "found.spans")


def clean_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents without any benchmark passage, with their own columns."""
    return mark_contamination(docs, benchmark).where("n_hit = 0").select("document.*")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words in benchmark passages, and the items it holds."""
    benchmark = spark.read.parquet(table_path(data_dir, "benchmark"))
    return mark_contamination(documents(spark, data_dir), benchmark).select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"))
