"""Groups of near-duplicate documents by MinHash sketches and exact verification.

Each document is the set of its word shingles.  A sketch has a fixed number of
coordinates, filled in rounds: in every round each shingle falls into one hashed
coordinate, and the smallest hash of the first round that reaches a coordinate
stays.  Later rounds, one per coordinate, fill whatever is left, so no coordinate
stays empty.  Bands of coordinates give candidates; full sets confirm each link.

Groups of thousands of copies never become all pairs.  Equal sets are one node from
the start.  Each node is first compared with the first node that shares a band with
it, which joins most of a group.  What shares a band with the largest component there, but
is not part of it yet, is then searched for in blocks that put out single links, not pairs.

With 40 bands of 5 coordinates, a pair at the threshold is missed once in about ten
million cases, more similar ones less often.

Defined cases: a text with fewer words than a shingle is one shingle; one without
words, or NULL, is linked with nothing; an empty table gives no rows.  Components name
documents by ``doc_id``: there, rows that share one are one document, and a NULL is in no
component.  ``distinct_documents`` tells all rows apart, whatever their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.llm.words import (range_hashes, hash_words, mix, split_words, text_blocks,
                                 window_hashes)
from gridpulse.operators.components import connected_components
from gridpulse.operators.sizing import broadcast_if_small
from gridpulse.session import materialize

SHINGLE = 5
PERCENT = 80
BANDS, ROWS = 40, 5
SKETCH = BANDS * ROWS
# Of 128 one-bit coordinates, pairs at the threshold differ in 13 on average and hardly ever in 34.
MOST_DIFFERENT = 33
GROUP_BLOCK = 1_000  # nodes of a group that one task holds, and as many that ask


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Text numbers and distinct shingle hashes, ordered by both."""
    words = split_words(texts)
    hashes = hash_words(words, fold_case=True)
    shingles, whole = window_hashes(hashes, words.first, size)
    lengths = np.diff(words.first)
    text = np.repeat(np.arange(len(lengths)), lengths)
    short = np.flatnonzero((lengths > 0) & (lengths < size))
    start = words.first[short]
    text = np.concatenate((text[whole], short))
    shingles = np.concatenate((shingles[whole],
                               range_hashes(hashes, start, start + lengths[short])))
    order = np.lexsort((shingles, text))
    text, shingles = text[order], shingles[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (shingles[1:] != shingles[:-1])
    return text[new], shingles[new]


def similarity_sketches(text: np.ndarray, shingles: np.ndarray, n: int) -> np.ndarray:
    """``SKETCH`` coordinates for each of ``n`` sets; empty sets keep the highest value."""
    sketch = np.full(n * SKETCH, ~np.uint64(0))
    empty = np.ones(n * SKETCH, bool)
    for turn in range(2 * SKETCH):
        drawn = mix(shingles + np.uint64((turn + 1) * 0x9E3779B97F4A7C15 % 2**64))
        if turn < SKETCH:
            place = ((drawn >> np.uint64(32)) * np.uint64(SKETCH) >> np.uint64(32)).astype(np.int64)
        else:
            place = turn - SKETCH
        place = text * SKETCH + place
        open_ = empty[place]
        np.minimum.at(sketch, place[open_], drawn[open_])
        empty[place] = False
        going = empty.reshape(n, SKETCH).any(axis=1)[text]
        text, shingles = text[going], shingles[going]
        if not len(text):
            break
    return sketch.reshape(n, SKETCH)


def sketch_documents(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, two hashes of the whole set, 128 one-bit coordinates, bands."""
    odd = np.arange(1, 2 * ROWS, 2, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            n = len(block)
            text, shingles = shingle_sets(block.column("text"), size)
            sizes = np.bincount(text, minlength=n)
            keys = np.zeros((2, n), np.uint64)
            starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))[:len(text)]
            if len(text):
                for i in range(2):
                    keys[i][text[starts]] = np.add.reduceat(mix(shingles + np.uint64(i)), starts)
            sketch = similarity_sketches(text, shingles, n)
            signs = np.packbits(sketch[:, :128].astype(np.uint8) & 1, axis=1).view(np.int64)
            bands = mix((sketch.reshape(n, BANDS, ROWS) * odd).sum(axis=2, dtype=np.uint64)
                        + np.arange(BANDS, dtype=np.uint64))
            bands = pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * BANDS, pa.int32()),
                                             pa.array(bands.ravel().view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(sizes, pa.int64()),
                 *[pa.array(np.ascontiguousarray(x).view(np.int64))
                   for x in (keys[0], keys[1], signs[:, 0], signs[:, 1])], bands],
                ["id", "n", "key1", "key2", "sign1", "sign2", "bands"])

    return docs.mapInArrow(sketched, "id long, n long, key1 long, key2 long, sign1 long, "
                                     "sign2 long, bands array<long>")


def _may_link(a: str, b: str, percent: int) -> Column:
    """What two nodes need for a link, as far as sizes and one-bit coordinates tell."""
    x, y = (lambda c: F.col(f"{a}.{c}")), (lambda c: F.col(f"{b}.{c}"))
    differ = sum(F.bit_count(x(s).bitwiseXOR(y(s))) for s in ("sign1", "sign2"))
    return ((differ <= MOST_DIFFERENT) & (100 * F.least(x("n"), y("n")) >= percent
                                          * F.greatest(x("n"), y("n"))))


def confirm_links(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose full shingle sets are similar enough."""
    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, "text_a", 1 << 20):
            n = len(block)
            sets = [shingle_sets(block.column(c), size) for c in ("text_a", "text_b")]
            text, shingles = (np.concatenate(x) for x in zip(*sets))
            order = np.lexsort((shingles, text))
            text, shingles = text[order], shingles[order]
            both = (text[1:] == text[:-1]) & (shingles[1:] == shingles[:-1])
            common = np.bincount(text[1:][both], minlength=n)
            union = np.bincount(text, minlength=n) - common
            similar = (100 * common >= percent * union) & (union > 0)
            yield block.select(["a", "b"]).filter(pa.array(similar))

    spark = pairs.sparkSession
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = materialize(spark, docs.join(broadcast_if_small(wanted, 1_000_000), "id", "left_semi"))
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .mapInArrow(confirmed, "a long, b long"))


def deal_groups(apart: DataFrame, block: int = GROUP_BLOCK) -> DataFrame:
    """The cells (``group``, ``x``, ``y``) in which each node of a group asks or is held.

    Nodes outside the main component ask; all nodes are held.  Both are cut into blocks, and
    every block of asking nodes meets every block of held ones in one cell.  So a group is
    copied once per block of asking nodes, of which even a very large group has few.
    """
    asking = F.col("component") != F.col("group")

    def blocks(rows: Column) -> Column:
        return F.ceil(rows / block).cast("int")
    sizes = apart.groupBy("group").agg(blocks(F.count_if(asking)).alias("xs"), blocks(F.count(F.lit(1))).alias("ys"))
    nodes = apart.join(sizes, "group")

    def placed(x: Column, y: Column, asks: bool) -> DataFrame:
        return (nodes.where(asking) if asks else nodes).withColumn("x", x).withColumn("y", y).select(
            "group", "node", "component", "x", "y", F.lit(asks).alias("asks"), F.lit(not asks).alias("held"))

    def own(parts: str) -> Column:
        return F.pmod(F.xxhash64("node"), parts).cast("int")

    def every(parts: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(parts) - 1))
    return placed(every("xs"), own("ys"), False).union(placed(own("xs"), every("ys"), True))


def shared_counts(asking: tuple[np.ndarray, np.ndarray], held: tuple[np.ndarray, np.ndarray],
                  shape: tuple[int, int]) -> np.ndarray:
    """How many shingles each asking set shares with each held one; both come as (set number, shingle).

    Rare shingles are counted pair by pair, frequent ones as products of 0/1 matrices.
    """
    keys = np.intersect1d(asking[1], held[1])
    common = np.zeros(shape[0] * shape[1], np.int64)
    sides = []
    for owner, shingles in (asking, held):
        inside = np.isin(shingles, keys)
        code = np.searchsorted(keys, shingles[inside])
        order = np.argsort(code, kind="stable")
        sides.append((owner[inside][order], code[order], np.bincount(code, minlength=len(keys))))
    (a, a_code, a_times), (b, b_code, b_times) = sides
    frequent = a_times * b_times > max(64, len(common) // 256)
    starts = np.cumsum(b_times) - b_times
    rare = ~frequent[a_code]
    a_rare, codes = a[rare], a_code[rare]
    for low in range(0, len(codes), 1 << 14):
        code = codes[low:low + (1 << 14)]
        times = b_times[code]
        hits = np.arange(times.sum()) + np.repeat(starts[code] - np.cumsum(times) + times, times)
        pairs = np.repeat(a_rare[low:low + (1 << 14)], times) * shape[1] + b[hits]
        common += np.bincount(pairs, minlength=len(common))
    common = common.reshape(shape)
    chosen = np.flatnonzero(frequent)
    for low in range(0, len(chosen), 2048):
        part = chosen[low:low + 2048]
        matrices = []
        for owner, code, n in ((a, a_code, shape[0]), (b, b_code, shape[1])):
            first, last = np.searchsorted(code, (part[0], part[-1] + 1))
            owner, code = owner[first:last], code[first:last]
            wanted = frequent[code]
            matrix = np.zeros((n, len(part)), np.float32)
            matrix[owner[wanted], np.searchsorted(part, code[wanted])] = 1
            matrices.append(matrix)
        common += (matrices[0] @ matrices[1].T).astype(np.int64)
    return common


def spanning_links(near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of links in ``near`` that connect all that its links connect, without circles."""
    rows, columns = np.ones(near.shape[0], bool), np.ones(near.shape[1], bool)   # not reached yet
    a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for start in np.flatnonzero(near.any(axis=1)):
        waiting = [start] if rows[start] else []
        rows[start] = False
        while waiting:
            row = waiting.pop()
            found = np.flatnonzero(near[row] & columns)
            columns[found] = False
            open_rows = np.flatnonzero(rows)
            links = near[np.ix_(open_rows, found)]
            reached = links.any(axis=1)
            more = open_rows[reached]
            rows[more] = False
            a += [np.full(len(found), row), more]
            b += [found, found[links[reached].argmax(axis=1)] if len(more) else more]
            waiting += more.tolist()
    return np.concatenate(a), np.concatenate(b)


def link_groups(apart: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links between a group's main component and all other nodes near it.

    Out of each cell come only as many links as it takes to connect its nodes, at most one
    for each of them.
    """
    def search(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sets, before = [], 0
        for block in text_blocks(cell.to_batches(), max_bytes=1 << 20):
            owner, shingles = shingle_sets(block.column("text"), size)
            sets.append((owner + before, shingles))
            before += len(block)
        owner, shingles = (np.concatenate(x) for x in zip(*sets))
        ids, components, asks = (cell.column(c).to_numpy() for c in ("node", "component", "asks"))
        sizes = np.bincount(owner, minlength=len(ids))
        sides = [np.flatnonzero(asks), np.flatnonzero(~asks)]
        place = np.empty(len(ids), np.int64)
        for side in sides:
            place[side] = np.arange(len(side))
        x, y = sides
        common = shared_counts(*[(place[owner[which]], shingles[which]) for which in (asks[owner], ~asks[owner])],
                               (len(x), len(y)))
        near = ((100 * common >= percent * (sizes[x][:, None] + sizes[y] - common))
                & (common > 0) & (components[x][:, None] != components[y]))
        a, b = spanning_links(near)
        return pa.table({"a": pa.array(ids[x[a]], pa.int64()), "b": pa.array(ids[y[b]], pa.int64())})

    spark = apart.sparkSession
    apart = materialize(spark, apart)
    wanted = apart.select(F.col("node").alias("id")).distinct()
    texts = docs.join(broadcast_if_small(wanted, 1_000_000), "id", "left_semi")
    # Cells are small but take long: a fixed number of partitions keeps them from being merged into few tasks.
    return (deal_groups(apart).join(texts, F.col("node") == F.col("id")).drop("id")
            .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "group", "x", "y")
            .groupBy("group", "x", "y").applyInArrow(search, "a long, b long"))


def near_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                    shingle: int = SHINGLE, percent: int = PERCENT) -> DataFrame:
    """``id``, ``n_shingles``, ``component_id`` (the smallest id of its group) and ``kept``."""
    spark = docs.sparkSession
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).cast("binary").alias("text"))
    sketches = materialize(spark, sketch_documents(texts, shingle))
    nodes = materialize(spark, sketches.where("n > 0 AND id IS NOT NULL").groupBy("key1", "key2").agg(
        F.min("id").alias("node"), *[F.first(c).alias(c) for c in ("n", "sign1", "sign2", "bands")]))
    placed = nodes.select("node", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.min("node").alias("top"), F.count(F.lit(1)).alias("held"))
    buckets = materialize(spark, placed.join(shared.where("held > 1"), "band")
                          .select("band", "node", "top"))
    narrow = nodes.select("node", "n", "sign1", "sign2")

    def signed(pairs: DataFrame) -> DataFrame:
        """Pairs that sizes and one-bit coordinates don't rule out."""
        return (pairs.alias("p").join(narrow.alias("x"), F.col("p.a") == F.col("x.node"))
                .join(narrow.alias("y"), F.col("p.b") == F.col("y.node"))
                .where(_may_link("x", "y", percent)).select("a", "b"))

    first = buckets.groupBy(F.col("node").alias("a")).agg(F.min("top").alias("b")).where("a != b")
    links = materialize(spark, confirm_links(materialize(spark, signed(first)), texts, shingle, percent))
    joined = connected_components(links)

    # What is left: nodes that share a band, but no component yet.
    labelled = (buckets.join(joined, "node", "left")
                .select("band", "node", F.coalesce("component", "node").alias("component")))
    mixed = (labelled.groupBy("band", "component").agg(F.count(F.lit(1)).alias("held"))
             .groupBy("band").agg(F.max_by("component", F.struct("held", "component")).alias("main"),
                                  F.count(F.lit(1)).alias("components"))
             .where("components > 1").drop("components"))
    apart = (labelled.join(mixed, "band").groupBy(F.col("main").alias("group"), "node", "component")
             .agg(F.lit(1).alias("one")).drop("one"))
    joined = connected_components(links.union(link_groups(apart, texts, shingle, percent)))

    members = nodes.select("key1", "key2", "node").join(joined, "node", "left").select(
        "key1", "key2", F.coalesce("component", "node").alias("component"))
    component = F.when(F.col("id").isNotNull() & (F.col("n") > 0), F.col("component")).otherwise(
        F.col("id"))
    return (sketches.select("id", "n", "key1", "key2").join(members, ["key1", "key2"], "left")
            .select("id", F.col("n").alias("n_shingles"), component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def distinct_documents(docs: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One document of each near-duplicate group, with all its columns: that with the smallest id."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct(F.col(doc_id).cast("long"))).first()
    if rows == ids:
        gone = near_duplicates(docs, doc_id=doc_id).where("NOT kept").select(F.col("id").alias("_gone"))
        return docs.join(gone, docs[doc_id] == gone["_gone"], "left_anti")
    # Missing or repeated ids don't tell rows apart: number the rows, and keep the numbers.
    row = "_row" + "_" * max(map(len, docs.columns))     # no column has this name
    numbered = materialize(docs.sparkSession, docs.withColumn(row, F.monotonically_increasing_id()))
    order = F.struct(F.col(doc_id).isNull(), F.col(doc_id), F.xxhash64("text"), F.col(row))
    first = (near_duplicates(numbered, doc_id=row).select(F.col("id").alias(row), "component_id")
             .join(numbered.select(row, order.alias("order")), row)
             .groupBy("component_id").agg(F.min("order")[row].alias(row)))
    return numbered.join(first.select(row), row, "left_semi").select(*docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its four-word shingles and near-duplicate group."""
    return near_duplicates(documents(spark, data_dir), shingle=4).withColumnRenamed("id", "doc_id")
