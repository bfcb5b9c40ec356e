"""Removing lines that many documents share, such as menus and notices.

Two Bloom filters note which line hashes were seen once and which twice.  Only
lines that the second filter suspects are shuffled; there they are counted
exactly, and the last document that holds a line keeps it.  Both filters have a
fixed size whatever the input.  When they fill up, more lines are suspected and
shuffled, but the result stays the same.

Defined cases: a NULL or empty text is one empty line; rows that share a
``doc_id`` count as documents of their own, and all rows with the largest id
keep the line; a NULL id is smaller than any other; an empty table gives an
empty one.  Other columns are passed on and cannot clash with internal ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.llm.words import text_blocks
from gridpulse.operators.sizing import broadcast_if_small
from gridpulse.session import materialize

SPACES = b" \t\n\x0b\x0c\r"
MIN_CHARS = 40
MIN_DOCS = 5
FILTER_BITS = 1 << 27  # 16 MB for each filter
SLICES = 256
BROADCAST_LINES = 500_000  # shared lines, of 24 bytes each


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line without outer white space and case, or None if it is short."""
    line = line.strip(SPACES).lower()
    if len(line) < min_chars or len(line) < 4 * min_chars and len(line.decode()) < min_chars:
        return None
    return xxhash.xxh3_128_digest(line)


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    """The keys of one document, each once."""
    keys = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    return keys - {None}


def _positions(keys: list[bytes], bits: int) -> np.ndarray:
    """Two filter bits per key."""
    return np.frombuffer(b"".join(keys), np.uint64) % np.uint64(bits)


def twice_seen(texts: DataFrame, min_chars: int, bits: int) -> bytes:
    """The filter of line hashes that two documents or more may hold."""
    slice_bits = bits // SLICES

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            keys = [k for text in block.column("text").to_pylist() for k in _keys(text, min_chars)]
            places, counts = np.unique(_positions(keys, bits), return_counts=True)
            bounds = np.searchsorted(places, np.arange(SLICES + 1) * slice_bits)
            for i in np.flatnonzero(np.diff(bounds)):
                part = slice(bounds[i], bounds[i + 1])
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array([i], pa.int32()),
                    "seen": [(places[part] - i * slice_bits).astype(np.uint32).tobytes()],
                    "again": [(counts[part] > 1).tobytes()]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once: dict[int, np.ndarray] = {}
        twice: dict[int, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                i, places = row["slice"], np.frombuffer(row["seen"], np.uint32)
                if i not in once:
                    once[i], twice[i] = np.zeros(slice_bits, bool), np.zeros(slice_bits, bool)
                twice[i][places] |= once[i][places] | np.frombuffer(row["again"], bool)
                once[i][places] = True
        for i, bitmap in twice.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([i], pa.int32()),
                                              "bits": [np.packbits(bitmap).tobytes()]})

    rows = (texts.select("text")
            .mapInArrow(seen, "slice int, seen binary, again binary")
            .repartition("slice").mapInArrow(merged, "slice int, bits binary").collect())
    parts = {row["slice"]: bytes(row["bits"]) for row in rows}
    return b"".join(parts.get(i, bytes(slice_bits // 8)) for i in range(SLICES))


def drop_shared_lines(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                      min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS,
                      filter_bits: int = FILTER_BITS) -> DataFrame:
    """``document`` with all its columns, the remaining ``text``, ``n_lines`` and ``n_dropped``.

    A line of ``min_chars`` characters or more that ``min_docs`` documents hold
    stays only in the one with the largest id.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct("*").alias("document"),
                       F.coalesce(F.col(doc_id).cast("long"), F.lit(-2**63)).alias("id"))
    held = F.col("document")[text].cast("binary")
    texts = rows.select("id", held.alias("text"))
    twice = spark.sparkContext.broadcast(twice_seen(texts, min_chars, filter_bits))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(twice.value, np.uint8)
        for block in text_blocks(batches):
            keys, ids = [], []
            for i, held in zip(block.column("id").to_pylist(), block.column("text").to_pylist()):
                own = _keys(held, min_chars)
                keys += own
                ids += [i] * len(own)
            places = _positions(keys, filter_bits)
            hit = (bits[places >> np.uint64(3)] << (places & np.uint64(7)).astype(np.uint8)) & 128
            hit = hit.reshape(-1, 2).all(axis=1)
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()).filter(pa.array(hit)),
                 pa.array(ids, pa.int64()).filter(pa.array(hit))], ["key", "id"])

    suspects = materialize(spark, texts.mapInArrow(suspected, "key binary, id long"))
    # Written first: neither a broadcast nor a shuffle that splits hot keys then brings all
    # holders of a very common line together.
    shared = materialize(spark, suspects.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.max("id").alias("keeper")).where(F.col("n") >= min_docs).drop("n"))
    drops = (suspects.join(broadcast_if_small(shared, BROADCAST_LINES), "key").where("id < keeper")
             .groupBy("id").agg(F.collect_set("key").alias("drops")))

    @F.pandas_udf("text string, n_lines long, n_dropped long")
    def remaining(texts: pd.Series, drops: pd.Series) -> pd.DataFrame:
        out = []
        for held, own in zip(texts, drops):
            lines = bytes(held or b"").split(b"\n")
            gone = set() if own is None else {bytes(k) for k in own}
            kept = [x for x in lines if line_key(x, min_chars) not in gone] if gone else lines
            out.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "n_lines", "n_dropped"])

    return (rows.join(drops, "id", "left")
            .select("document", remaining(held, "drops").alias("kept"))
            .select("document", "kept.*"))


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went, and the digest of what stays."""
    return drop_shared_lines(documents(spark, data_dir)).select(
        "document.doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def without_shared_lines(docs: DataFrame) -> DataFrame:
    """The documents with their own columns, less the lines that many of them share."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        document = document.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return drop_shared_lines(docs).select(document.alias("document")).select("document.*")
