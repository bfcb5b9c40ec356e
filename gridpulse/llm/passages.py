"""Removing passages that occurred earlier in the corpus.

A passage counts as repeated from ``window`` words on.  Any such passage contains
one whole block of the text it came from, if texts are cut into blocks of half
that length.  So the work goes in three steps:

1. The blocks of all texts are indexed, and the index is probed with every rolling
   window of block length.  Blocks found in a second place are the anchors.
2. Around each anchor, every full window is compared with the equal windows of
   other texts.  All but the first are repeats; together they are the maximal
   repeated passages.
3. Each text drops the words of its repeats.

Between steps, hashes travel packed, sorted by bucket, and each block of texts
asks about a hash only once.  Its other places in the block are repeats already and go
to their own texts, so a passage that a third of all texts share stays small.
Anchors come back as a bitmap of fixed size.  When it fills up, more windows are
compared in step 2, but the result stays the same.

Defined cases: a NULL or blank text has no words; earlier means a smaller
``doc_id`` (NULL first), or an earlier place in the same text; different texts
under one id are ordered by their hash, and equal rows keep the same words; an
empty table gives an empty one.  Other columns are passed on and cannot clash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import bucket_count, documents
from gridpulse.llm.words import (binary_runs, deal, dealt, hash_words, home, joined, mix,
                                 ordered_texts, split_words, text_blocks, window_hashes)

WINDOW = 20
ANCHOR_BITS = 1 << 28  # a bitmap of 32 MB
BUCKET_BYTES = 16 << 20
_LOW = np.uint64(0xFFFFFFFF)


def _anchor_places(hashes: np.ndarray, buckets: int, slice_bits: int) -> np.ndarray:
    """The bit of each hash in the bitmap, which is cut into a slice per bucket."""
    low = (hashes & _LOW) >> np.uint64(2)
    return (deal(hashes, buckets).astype(np.int64) * slice_bits
            + (low * np.uint64(slice_bits) >> np.uint64(30)).astype(np.int64))


def find_anchors(texts: DataFrame, size: int, buckets: int, slice_bits: int) -> bytes:
    """Bitmap of the text blocks of ``size`` words that occur in a second place."""
    def probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            words = split_words(block.column("text"))
            hashes, whole = window_hashes(hash_words(words), words.first, size)
            place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
            found, index, counts = np.unique(hashes[whole], return_inverse=True, return_counts=True)
            indexed = np.zeros(len(found), bool)
            indexed[index[place[whole] % size == 0]] = True
            # 30 bits of the hash, and whether it is indexed and found twice.
            packed = ((found & _LOW).astype(np.uint32) & ~np.uint32(3)) | indexed | (
                (counts > 1).astype(np.uint32) << 1)
            bounds = np.searchsorted(deal(found, buckets), np.arange(buckets + 1))
            used = np.diff(bounds) > 0
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.flatnonzero(used), pa.int32()),
                 binary_runs(packed.astype(np.uint32), bounds).filter(pa.array(used))],
                ["bucket", "probes"])

    def matched(group: pa.Table) -> pa.Table:
        probes = np.sort(joined(group.column("probes"), np.uint32))
        keys = probes >> 2
        starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        flags = np.bitwise_or.reduceat(probes & 3, starts)
        often = np.diff(np.append(starts, len(keys))) > 1
        anchors = keys[starts][(flags & 1 > 0) & (often | (flags & 2 > 0))].astype(np.uint64)
        bits = np.zeros(slice_bits, bool)
        bits[(anchors * np.uint64(slice_bits) >> np.uint64(30)).astype(np.int64)] = True
        return pa.table({"bucket": group.column("bucket")[:1], "bits": [np.packbits(bits).tobytes()]})

    rows = (texts.select("text").mapInArrow(probes, "bucket int, probes binary")
            .groupBy("bucket").applyInArrow(matched, "bucket int, bits binary").collect())
    parts = {row["bucket"]: bytes(row["bits"]) for row in rows}
    return b"".join(parts.get(i, bytes(slice_bits // 8)) for i in range(buckets))


def meeting_buckets(anchors: np.ndarray, asks: np.ndarray, ids: np.ndarray, versions: np.ndarray,
                    buckets: int) -> np.ndarray:
    """Where windows go: those that ask to their anchor's bucket, known repeats to their text's."""
    return np.where(asks, deal(mix(anchors), buckets), home(ids, versions, buckets))


def repeated_windows(texts: DataFrame, size: int, block: int, buckets: int, slice_bits: int,
                     anchors: Broadcast) -> DataFrame:
    """``id``, ``version`` and ``starts``: windows of ``size`` words that occurred earlier."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(anchors.value, np.uint8)
        for part in text_blocks(batches):
            part = ordered_texts(part)
            words = split_words(part.column("text"))
            hashes = hash_words(words)
            blocks, whole = window_hashes(hashes, words.first, block)
            places = _anchor_places(blocks, buckets, slice_bits)
            hit = whole & ((bitmap[places >> 3] << (places & 7).astype(np.uint8)) & 128 > 0)
            at = np.arange(len(hashes))
            after = np.minimum.accumulate(np.where(hit, at, 2 * len(at) + size)[::-1])[::-1]
            full, whole = window_hashes(hashes, words.first, size)
            chosen = np.flatnonzero(whole & (after <= at + size - block))
            # Equal windows have the same first anchor, so they meet in its bucket.
            _, firsts = np.unique(full[chosen], return_index=True)
            asks = np.zeros(len(chosen), bool)
            asks[firsts] = True
            text = np.repeat(np.arange(len(part)), np.diff(words.first))[chosen]
            ids, versions = (part.column(c).to_numpy()[text] for c in ("id", "version"))
            bucket = meeting_buckets(blocks[after[chosen]], asks, ids, versions, buckets)
            starts = (chosen - words.first[text]).astype(np.int32)
            order = np.lexsort((chosen, ~asks, bucket))
            runs = bucket[order].astype(np.int64) * 2 + ~asks[order]
            bounds = np.searchsorted(runs, np.arange(2 * buckets + 1))
            used = np.flatnonzero(np.diff(bounds))
            keep = pa.array(np.diff(bounds) > 0)
            yield pa.RecordBatch.from_arrays(
                [pa.array(used // 2, pa.int32()), pa.array(used % 2 == 0),
                 *[binary_runs(x[order], bounds).filter(keep)
                   for x in (full[chosen], ids, versions, starts)]],
                ["bucket", "asks", "hashes", "ids", "versions", "starts"])

    def later(group: pa.Table) -> pa.Table:
        asks = group.column("asks").to_pylist()
        sizes = [len(x) // 4 for x in group.column("starts").to_pylist()]
        open_ = np.repeat(np.array(asks, bool), sizes)
        hashes, ids, versions, starts = (
            joined(group.column(c), t) for c, t in (("hashes", np.uint64), ("ids", np.int64),
                                                    ("versions", np.int64), ("starts", np.int32)))
        asked = np.flatnonzero(open_)
        order = asked[np.lexsort((starts[asked], versions[asked], ids[asked], hashes[asked]))]
        new = np.concatenate(([True], np.diff(hashes[order].view(np.int64)) != 0))[:len(order)]
        first = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
        repeat = ~open_
        repeat[order] = ((ids[order] != ids[first]) | (versions[order] != versions[first])
                         | (starts[order] != starts[first]))
        ids, versions, starts = ids[repeat], versions[repeat], starts[repeat]
        return pa.Table.from_batches([dealt(home(ids, versions, buckets), buckets, {
            "ids": ids, "versions": versions, "starts": starts})])

    def by_text(group: pa.Table) -> pa.Table:
        ids, versions, starts = (joined(group.column(c), t) for c, t in (
            ("ids", np.int64), ("versions", np.int64), ("starts", np.int32)))
        order = np.lexsort((starts, versions, ids))
        ids, versions, starts = ids[order], versions[order], starts[order]
        heads = np.flatnonzero(np.concatenate(
            ([True], (np.diff(ids) != 0) | (np.diff(versions) != 0))))
        return pa.table({"id": ids[heads], "version": versions[heads],
                         "starts": pa.ListArray.from_arrays(
                             pa.array(np.append(heads, len(ids)), pa.int32()), pa.array(starts))})

    return (texts.mapInArrow(windows, "bucket int, asks boolean, hashes binary, ids binary, "
                                      "versions binary, starts binary")
            .groupBy("bucket", "asks").applyInArrow(
                later, "bucket int, ids binary, versions binary, starts binary")
            .groupBy("bucket").applyInArrow(by_text, "id long, version long, starts array<int>"))


def drop_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                           window: int = WINDOW, anchor_bits: int = ANCHOR_BITS,
                           bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """``document`` with all its columns, the remaining ``text``, ``n_words`` and ``n_removed``."""
    spark = docs.sparkSession
    block = (window + 1) // 2
    rows = docs.select(F.struct("*").alias("document"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"),
                       F.xxhash64(F.col(text)).alias("version"))
    held = F.col("document")[text].cast("binary")
    texts = rows.select("id", "version", held.alias("text"))
    buckets = bucket_count(docs, text, bucket_bytes)
    slice_bits = max(8, anchor_bits // buckets // 8 * 8)
    anchors = spark.sparkContext.broadcast(find_anchors(texts, block, buckets, slice_bits))
    repeats = repeated_windows(texts, window, block, buckets, slice_bits, anchors)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def remaining(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        out = []
        for held, own in zip(texts, starts):
            words = bytes(held or b"").split()
            if own is None:
                out.append((b" ".join(words).decode(), len(words), 0))
                continue
            edges = np.zeros(len(words) + 1, np.int32)
            np.add.at(edges, own, 1)
            np.add.at(edges, own + window, -1)
            kept = [w for w, inside in zip(words, np.cumsum(edges)) if not inside]
            out.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return (rows.join(repeats, ["id", "version"], "left")
            .select("document", remaining(held, "starts").alias("kept"))
            .select("document", "kept.*"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many were repeats, and the digest of the rest."""
    return drop_repeated_passages(documents(spark, data_dir)).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
