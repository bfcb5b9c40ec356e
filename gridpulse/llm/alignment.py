"""How the tokens of two tokenizers line up, and which of them go together.

Both tokenizers cut the same bytes.  Where a token of each ends at the same byte, a
group ends; all tokens of one tokenizer in a group are linked with all of the other
there.  A link's count is the number of documents that hold the two tokens linked.

Neither tokenizer joins a word to a space after it, so every text is cut before such
spaces and each distinct piece of a block of texts is encoded and aligned once.  The
token ends of all pieces lie end to end as two sorted lists.  Evenly spaced diagonals
of their merge, found by binary search, give independent shares of equal work; all
shares are merged in step, and running totals stitch the groups that cross them.

Defined cases: texts that are NULL, empty, or not restored exactly by both
tokenizers have no tokens, so all figures are 0 and the groups are ''.  Rows that
repeat, or have no id, count each.  Very long texts are handled whole, in memory that
grows with the text.  An empty table gives no rows.  Other columns are ignored.
"""

from __future__ import annotations

import bisect
import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.llm.words import WHITESPACE, text_blocks, text_bytes
from gridpulse.session import run_dir

FIRST_VOCABULARY = "byte_bpe_50k.json"
SECOND_VOCABULARY = "piece_bpe_32k.model"

MAX_SHARED_PAIRS = 4_000_000   # the most frequent pairs, held by every task; others are joined
_BLOCK_BYTES = 4 << 20
_MEMO_PIECES = 400_000         # pieces that a task remembers
_SHARE = 256                   # steps of a merge share


class Tokenizer(NamedTuple):
    """``encode`` gives the token numbers of texts that start with a space; ``tokens`` their bytes."""
    encode: Callable[[list[str]], list[list[int]]]
    tokens: pa.Array


def _byte_of_symbol() -> dict[str, int]:
    """Byte-level vocabularies write printable bytes as themselves, others from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_level_tokenizer(definition: bytes) -> Tokenizer:
    """A byte-level tokenizer from its JSON definition; control strings in texts are plain text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"   # Spark runs one task per core
    from tokenizers import Tokenizer as Encoder
    encoder, symbols = Encoder.from_str(definition.decode()), _byte_of_symbol()
    encoder.encode_special_tokens = True
    tokens = [b""] * encoder.get_vocab_size()
    for text, number in json.loads(definition)["model"]["vocab"].items():
        tokens[number] = bytes(symbols[c] for c in text)
    return Tokenizer(lambda texts: [e.ids for e in encoder.encode_batch(texts, add_special_tokens=False)],
                     pa.array(tokens, pa.large_binary()))


def piece_tokenizer(definition: bytes) -> Tokenizer:
    """A piece tokenizer, which itself puts a space before each text, from its model file."""
    from sentencepiece import SentencePieceProcessor
    encoder = SentencePieceProcessor(model_proto=definition)
    tokens = [bytes([int(p[1:-1], 16)]) if encoder.is_byte(i) else p.replace("▁", " ").encode()
              for i, p in enumerate(map(encoder.id_to_piece, range(encoder.get_piece_size())))]
    # A full stop before the first space keeps that space as it is within a text.
    lead = len(encoder.encode("."))
    return Tokenizer(lambda texts: [ids[lead:] for ids in
                                    encoder.encode(["." + t for t in texts], num_threads=1)],
                     pa.array(tokens, pa.large_binary()))


class Aligned(NamedTuple):
    """Distinct pieces with their tokens; the tokens of piece i are first[i]:first[i + 1]."""
    a: np.ndarray
    a_first: np.ndarray
    b: np.ndarray
    b_first: np.ndarray


def _runs(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def _distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])[:len(keys)]]


def _within(first: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Positions of all members of the chosen runs, in order."""
    sizes = (first[1:] - first[:-1])[chosen]
    bounds = _runs(sizes)
    return np.arange(bounds[-1]) + np.repeat(first[:-1][chosen] - bounds[:-1], sizes)


def cut_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts, each after a space, cut before each space that follows a word.

    Returns the pieces and each text's first piece.  NULL and empty texts have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    empty, space = (pa.scalar(s, pa.large_string()) for s in ("", " "))
    spaced = pc.if_else(pc.equal(texts, empty), empty, pc.binary_join_element_wise(empty, texts, space))
    data, offsets = text_bytes(spaced)
    cut = np.zeros(len(data) + 1, bool)
    # Wide white space ends in a byte of 128 or more, after one of these four.
    wide = np.isin(data, [0xC2, 0x9A, 0x80, 0x81])
    word = ~WHITESPACE[data] & (data > 31)
    word[1:] &= (data[1:] < 128) | ~wide[:-1]
    cut[1:-1] = (data[1:] == 32) & word[:-1]
    cut[offsets] = True
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(texts) + 1, np.int64)
    starts = np.flatnonzero(cut)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts) - 1,
                                   [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, offsets)


class Encoded(NamedTuple):
    """Token numbers of pieces end to end, how many each piece has, and which were not restored."""
    numbers: np.ndarray
    counts: np.ndarray
    lost: np.ndarray


def _ends_openly(piece: str) -> bool:
    """White space at the end of a text is cut otherwise than before a word."""
    return piece[-1].isspace() or not piece[-1].isprintable()


def _encode(tokenizer: Tokenizer, pieces: list[str], together: int = 200) -> Encoded:
    """Encode pieces, many at once; those that end openly stand last and are encoded alone."""
    joint = bisect.bisect(pieces, False, key=_ends_openly)
    groups = [pieces[i:min(i + together, joint)] for i in range(0, joint, together)]
    groups += [[p] for p in pieces[joint:]]
    ids = [np.array(i, np.int32) for i in tokenizer.encode(["".join(g) for g in groups])]
    return _cut_tokens(tokenizer, groups, ids)


def _cut_tokens(tokenizer: Tokenizer, groups: list[list[str]], ids: list[np.ndarray]) -> Encoded:
    """Deal the tokens of joined pieces to the pieces."""
    texts = [p.encode() for g in groups for p in g]
    numbers = np.concatenate([np.zeros(0, np.int32), *ids])
    restored = tokenizer.tokens.take(pa.array(numbers))
    if text_bytes(restored)[0].tobytes() == b"".join(texts):
        stops = np.cumsum(pc.binary_length(restored).to_numpy(zero_copy_only=False))
        wanted = np.cumsum([len(t) for t in texts], dtype=np.int64)
        ends = np.searchsorted(stops, wanted)
        if np.any(stops[ends] != wanted):
            raise ValueError("a token joins a word to the space after it")
        return Encoded(numbers, np.diff(ends, prepend=-1), np.zeros(len(texts), bool))
    if len(texts) == 1:
        return Encoded(numbers[:0], np.zeros(1, np.int64), np.ones(1, bool))
    if len(groups) == 1:
        parts = [_encode(tokenizer, [p]) for p in groups[0]]
    else:
        half = len(groups) // 2
        parts = [_cut_tokens(tokenizer, groups[:half], ids[:half]),
                 _cut_tokens(tokenizer, groups[half:], ids[half:])]
    return Encoded(*map(np.concatenate, zip(*parts)))


class _Memo:
    """Pieces that a task has met, with their tokens."""

    def __init__(self):
        self.known: dict[str, int] = {}
        none = np.zeros(0, np.int64)
        self.encoded = [Encoded(none.astype(np.int32), none, none.astype(bool))] * 2

    def numbers(self, pieces: list[str], tokenizers: tuple[Tokenizer, Tokenizer]) -> np.ndarray:
        known = self.known
        new = sorted((p for p in pieces if p not in known), key=_ends_openly)
        known.update(zip(new, range(len(known), len(known) + len(new))))
        self.encoded = [Encoded(*map(np.concatenate, zip(old, _encode(tokenizer, new))))
                        for old, tokenizer in zip(self.encoded, tokenizers)]
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))


def merge_groups(x: np.ndarray, y: np.ndarray, share: int = _SHARE) -> tuple[np.ndarray, np.ndarray]:
    """The number of common values before each member of two ascending lists."""
    n, m = len(x), len(y)
    if n + m == 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    cuts = np.append(np.arange(0, n + m, share), n + m)
    low, high = np.maximum(cuts - m, 0), np.minimum(cuts, n)
    while np.any(low < high):        # where each diagonal crosses the merge, x first if equal
        mid = (low + high) // 2
        open_ = low < high
        before = np.zeros(len(cuts), bool)
        before[open_] = x[mid[open_]] <= y[(cuts - mid - 1)[open_]]
        low, high = np.where(open_ & before, mid + 1, low), np.where(open_ & ~before, mid, high)
    i, j = low[:-1].copy(), (cuts - low)[:-1]
    steps, common = np.diff(cuts), np.zeros(len(cuts) - 1, np.int64)
    in_x, in_y = np.zeros(n + 1, np.int64), np.zeros(m + 1, np.int64)
    x, y = np.append(x, np.iinfo(np.int64).max), np.append(y, np.iinfo(np.int64).max)
    for step in range(share):
        if step >= steps[-1]:        # only the last share may be shorter
            i, j, common_ = i[:len(steps) - 1], j[:len(steps) - 1], common[:len(steps) - 1]
        else:
            common_ = common
        first = x[i] <= y[j]
        in_x[np.where(first, i, n)] = common_
        in_y[np.where(first, m, j)] = common_
        common_ += ~first & (i > 0) & (x[i - 1] == y[j])
        i, j = i + first, j + ~first
    # Each share counted from 0: add what the shares before it found.
    total = _runs(common)[:-1]
    in_x[:n] += np.repeat(total, np.diff(low))
    in_y[:m] += np.repeat(total, np.diff(cuts - low))
    return in_x[:n], in_y[:m]


def _counted(group: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, times = np.unique(group << 32 | ids, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, times


class Links(NamedTuple):
    """Linked pairs of each piece, and how often each occurs in its group."""
    pair: np.ndarray
    times: np.ndarray
    first: np.ndarray


def piece_links(t: Aligned, a_group: np.ndarray, b_group: np.ndarray) -> Links:
    """All links, equal ones of a group as one row, so that long runs of one character stay small."""
    ga, a, a_times = _counted(a_group, t.a)
    gb, b, b_times = _counted(b_group, t.b)
    groups = int(a_group[-1]) + 1 if len(a_group) else 0
    b_first = np.searchsorted(gb, np.arange(groups + 1))
    sizes = np.diff(b_first)[ga]
    partner = _within(b_first, ga)
    first_group = np.append(a_group, groups)[t.a_first]
    return Links(np.repeat(a << 32, sizes) | b[partner], np.repeat(a_times, sizes) * b_times[partner],
                 _runs(sizes)[np.searchsorted(ga, first_group)])


# --- blocks of encoded texts ------------------------------------------------------

_BLOCK = ("rows array<bigint>, ids array<bigint>, first binary, codes binary, lost binary, "
          "a binary, a_first binary, b binary, b_first binary")


def _encoded_blocks(batches: Iterator[pa.RecordBatch], load) -> Iterator[pa.RecordBatch]:
    tokenizers, memo = load(), _Memo()
    for block in text_blocks(batches, max_bytes=_BLOCK_BYTES):
        pieces, first = cut_pieces(block.column("text"))
        coded = pieces.dictionary_encode()
        if len(memo.known) > _MEMO_PIECES:
            memo = _Memo()
        numbers = memo.numbers(coded.dictionary.to_pylist(), tokenizers)
        lost = (memo.encoded[0].lost | memo.encoded[1].lost)[numbers]
        packed = [first, coded.indices.to_numpy().astype(np.int32), lost]
        for tokens, counts, _ in memo.encoded:
            packed += [tokens[_within(_runs(counts), numbers[~lost])],
                       _runs(np.where(lost, 0, counts[numbers]))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([block.column(c)], pa.list_(pa.int64())) for c in ("row", "id")]
            + [pa.array([np.ascontiguousarray(x).tobytes()], pa.binary()) for x in packed],
            ["rows", "ids", "first", "codes", "lost", "a", "a_first", "b", "b_first"])


class Block(NamedTuple):
    rows: pa.Array
    ids: pa.Array
    first: np.ndarray      # each text's first piece
    codes: np.ndarray      # which distinct piece
    whole: np.ndarray      # whether each text was restored exactly
    tokens: Aligned


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    for batch in batches:
        for i in range(batch.num_rows):
            first, codes, lost, a, a_first, b, b_first = (
                np.frombuffer(batch.column(name)[i].as_buffer(), dtype) for name, dtype in (
                    ("first", np.int64), ("codes", np.int32), ("lost", bool), ("a", np.int32),
                    ("a_first", np.int64), ("b", np.int32), ("b_first", np.int64)))
            gone = _runs(lost[codes])
            yield Block(batch.column("rows")[i].values, batch.column("ids")[i].values, first, codes,
                        (gone[first[1:]] == gone[first[:-1]]) & (first[1:] > first[:-1]),
                        Aligned(a.astype(np.int64), a_first, b.astype(np.int64), b_first))


def _groups(t: Aligned, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return merge_groups(np.cumsum(sizes[0][t.a]), np.cumsum(sizes[1][t.b]))


def _text_pieces(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, piece) combinations of the texts with tokens."""
    text = np.repeat(np.arange(len(block.whole)), np.diff(block.first))
    keys = _distinct((text << 32 | block.codes)[block.whole[text]])
    return keys >> 32, keys & 0xFFFFFFFF


def _count_pairs(batches: Iterator[pa.RecordBatch], sizes) -> Iterator[pa.RecordBatch]:
    """Per block and linked pair, how many of its texts hold it."""
    for block in _read_blocks(batches):
        links = piece_links(block.tokens, *_groups(block.tokens, sizes))
        pairs = _distinct(links.pair)
        number = np.searchsorted(pairs, links.pair)
        text, piece = _text_pieces(block)
        held = number[_within(links.first, piece)]
        owner = np.repeat(text, np.diff(links.first)[piece])
        documents_ = np.bincount(_distinct(owner << 32 | held) & 0xFFFFFFFF, minlength=len(pairs))
        held = documents_ > 0       # others stand only in texts that were not restored
        yield pa.RecordBatch.from_arrays([pa.array(pairs[held]), pa.array(documents_[held])],
                                         ["pair", "documents"])


def _lookup(pairs: np.ndarray, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Counts from the table, 0 where a pair is not in it."""
    keys, counts = table
    if not len(keys):
        return np.zeros(len(pairs), np.int64)
    at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
    return np.where(keys[at] == pairs, counts[at], 0)


def _per_text(block: Block, values: np.ndarray) -> np.ndarray:
    """Sum of a figure of the distinct pieces over each text."""
    total = _runs(values[block.codes])
    return np.where(block.whole, total[block.first[1:]] - total[block.first[:-1]], 0)


def _written_groups(block: Block, a_group: np.ndarray, b_group: np.ndarray, width: int) -> pa.Array:
    """Each text's groups as text: ``a1,a2|b1;a3|b2``."""
    t = block.tokens
    n = len(t.a) + len(t.b)
    ids, marks = np.zeros(n, np.int64), np.zeros(n, np.int64)
    last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in (a_group, b_group))
    # In a group, the tokens of the first tokenizer come before those of the second.
    at_a = np.arange(len(t.a)) + np.searchsorted(b_group, a_group)
    at_b = np.arange(len(t.b)) + np.searchsorted(a_group, b_group, "right")
    ids[at_a], ids[at_b] = t.a, t.b
    marks[at_a[last_a[:len(t.a)]]], marks[at_b[last_b[:len(t.b)]]] = 1, 2
    words = pa.array([f"{i}{mark}" for mark in ",|;" for i in range(width)], pa.large_string())
    data, ends = text_bytes(words.take(pa.array(marks * width + ids)))
    pieces = pa.Array.from_buffers(pa.large_string(), len(t.a_first) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(ends[t.a_first + t.b_first])),
        pa.py_buffer(np.ascontiguousarray(data))])
    data, ends = text_bytes(pieces.take(pa.array(block.codes)))
    texts = pa.Array.from_buffers(pa.large_string(), len(block.whole), [
        None, pa.py_buffer(np.ascontiguousarray(ends[block.first])), pa.py_buffer(np.ascontiguousarray(data))])
    return pc.if_else(pa.array(block.whole), pc.utf8_rtrim(texts, ";"), "")


def _aligned_texts(batches: Iterator[pa.RecordBatch], sizes, shared, best) -> Iterator[pa.RecordBatch]:
    table, highest = shared.value, best.value
    for block in _read_blocks(batches):
        t = block.tokens
        a_group, b_group = _groups(t, sizes)
        links = piece_links(t, a_group, b_group)
        counts = _lookup(links.pair, table)
        sums = [_runs(x)[links.first] for x in (
            links.times, links.times * counts,
            links.times * ((counts > 0) & (counts == highest[links.pair >> 32])))]
        groups = np.append(a_group, a_group[-1:] + 1)[t.a_first] if len(t.a) else t.a_first
        figures = [np.diff(x) for x in (t.a_first, t.b_first, groups, *sums)]
        yield pa.RecordBatch.from_arrays(
            [block.rows, block.ids, *[pa.array(_per_text(block, x)) for x in figures],
             _written_groups(block, a_group, b_group, max(map(len, sizes))).cast(pa.string())],
            ["row", "id", "n_a", "n_b", "n_groups", "n_links", "count_sum", "n_best", "groups"])


def _other_links(batches: Iterator[pa.RecordBatch], sizes, shared) -> Iterator[pa.RecordBatch]:
    """Links of each text whose pair is not in the shared table."""
    keys = shared.value[0]
    for block in _read_blocks(batches):
        links = piece_links(block.tokens, *_groups(block.tokens, sizes))
        rare = _lookup(links.pair, (keys, np.ones(len(keys), np.int64))) == 0
        first = _runs(rare)[links.first]
        pair, times = links.pair[rare], links.times[rare]
        text = np.repeat(np.arange(len(block.whole)), np.diff(block.first))
        kept = block.whole[text]
        at = _within(first, block.codes[kept])
        owner = np.repeat(text[kept], np.diff(first)[block.codes[kept]])
        yield pa.RecordBatch.from_arrays(
            [block.rows.take(pa.array(owner)), pa.array(pair[at]), pa.array(times[at])],
            ["row", "pair", "times"])


def aligned_tokens(docs: DataFrame, first: bytes, second: bytes, id_column: str = "doc_id",
                   text: str = "text", max_shared: int = MAX_SHARED_PAIRS) -> DataFrame:
    """Per row: ``id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum``, ``groups``.

    ``first`` is the JSON definition of a byte-level tokenizer, ``second`` the model file of a
    piece tokenizer.  ``groups`` holds the token numbers, ``a1,a2|b1;a3|b2,b3``.  ``count_sum``
    adds up the counts of all links; ``n_best`` are those whose count is the highest of their
    first token.  The most frequent pairs, at most ``max_shared``, are looked up in every
    task, all others through a join.
    """
    spark = docs.sparkSession
    sc = spark.sparkContext
    definitions = sc.broadcast((first, second))

    def load() -> tuple[Tokenizer, Tokenizer]:
        return byte_level_tokenizer(definitions.value[0]), piece_tokenizer(definitions.value[1])
    sizes = tuple(pc.binary_length(t.tokens).to_numpy().astype(np.int64) for t in load())

    path = os.path.join(run_dir(spark, "alignment"), "encoded")
    (docs.select(F.monotonically_increasing_id().alias("row"),
                 F.col(id_column).cast("bigint").alias("id"), F.col(text).alias("text"))
     .mapInArrow(partial(_encoded_blocks, load=load), _BLOCK)
     .write.option("parquet.block.row.count.limit", 2).parquet(path))
    blocks = spark.read.schema(_BLOCK).parquet(path)

    counts_path = os.path.join(os.path.dirname(path), "counts")
    (blocks.mapInArrow(partial(_count_pairs, sizes=sizes), "pair bigint, documents bigint")
     .groupBy("pair").agg(F.sum("documents").alias("documents")).write.parquet(counts_path))
    counts = spark.read.parquet(counts_path)
    # One row per token of the first vocabulary at most.
    tops = counts.groupBy(F.shiftright("pair", 32).alias("a")).agg(F.max("documents").alias("top"))
    highest = np.zeros(len(sizes[0]), np.int64)
    for a, top in tops.collect():
        highest[a] = top
    # Powers of two: at most 64 rows.
    levels = dict(counts.groupBy(F.floor(F.log2("documents")).alias("level")).count().collect())
    level, held = max(levels, default=0) + 1, 0
    while level > 0 and held + levels.get(level - 1, 0) <= max_shared:
        level -= 1
        held += levels.get(level, 0)
    common = counts.where(F.col("documents") >= 2 ** level).toArrow()
    pairs, documents_ = (common.column(c).to_numpy() for c in ("pair", "documents"))
    order = np.argsort(pairs)
    shared = sc.broadcast((pairs[order], documents_[order]))

    result = blocks.mapInArrow(
        partial(_aligned_texts, sizes=sizes, shared=shared, best=sc.broadcast(highest)),
        "row bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, "
        "count_sum bigint, n_best bigint, groups string")
    if level > 0:
        rest = (blocks.mapInArrow(partial(_other_links, sizes=sizes, shared=shared),
                                  "row bigint, pair bigint, times bigint")
                .join(counts.where(F.col("documents") < 2 ** level), "pair")
                .join(tops, F.shiftright("pair", 32) == F.col("a"))
                .groupBy("row").agg(F.sum(F.col("times") * F.col("documents")).alias("more"),
                                    F.sum(F.when(F.col("documents") == F.col("top"), F.col("times"))
                                          .otherwise(0)).alias("more_best")))
        result = result.join(rest, "row", "left").withColumns({
            "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)),
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0))})
    return result.select("id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def token_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The token groups and link figures of all documents, the groups as a digest."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    definitions = []
    for name in (FIRST_VOCABULARY, SECOND_VOCABULARY):
        with open(os.path.join(folder, name), "rb") as file:
            definitions.append(file.read())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return aligned_tokens(documents(spark, data_dir), *definitions).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
        digest.alias("groups_sha256"))
