"""Mixing sources to target weights by exact document lengths.

Each source gets a word budget.  Whole passes over the source use up most of it.
The rest is filled from the counts of documents by exact length: every length
gives its share, and a bounded knapsack over the remaining counts closes the gap
that rounding leaves.  Which documents of a length are taken follows from a
seeded hash, so reruns agree.

Only one row per source and one per source and length are ever brought
together; the lengths of a source are far fewer than its documents.

Defined cases: a NULL text has size 0; NULL is a source of its own, ordered last;
rows that share a ``doc_id`` and a length are taken together; a document without
words is taken as often as whole passes say; an empty table gives an empty mix.  Other columns are passed on and cannot clash.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.operators.sizing import broadcast_if_small
from gridpulse.session import materialize

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_COPIES = 2
SEED = 17
PLAN_ROWS = 500_000  # rows of about 60 bytes, one per source and length, that may be broadcast
GROUP = 5_000  # documents ranked together
GAP = 1 << 16  # words the knapsack closes at most


def word_targets(sizes: Sequence[float], weights: Sequence[float], share: float,
                 most: float) -> list[float]:
    """Split ``share`` of all words by weight, no source above ``most`` times its size."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free = np.zeros(len(sizes)), np.ones(len(sizes), bool)
    left = share * sizes.sum()
    while free.any():
        part = left * weights / weights[free].sum()
        over = free & (part > most * sizes)
        if not over.any():
            targets[free] = part[free]
            break
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets.tolist()


def fill_gap(lengths: np.ndarray, counts: np.ndarray, gap: int) -> np.ndarray:
    """How many documents of each length bring their total closest to ``gap``.

    Bounded knapsack: counts are split into powers of two, and for each total the
    first bundle that reaches it is noted, which is enough to walk back.
    """
    taken = np.zeros(len(lengths), np.int64)
    reached_by = np.full(gap + 1, -1, np.int32)
    reached_by[0] = 0
    bundles: list[tuple[int, int]] = [(0, 0)]
    for i in np.argsort(lengths, kind="stable"):
        length, count, size = int(lengths[i]), int(counts[i]), 1
        if length == 0 or length > gap:
            continue
        count = min(count, gap // length)
        while count > 0 and reached_by[gap] < 0:
            size = min(size, count)
            weight = size * length
            if weight <= gap:
                new = (reached_by[:gap + 1 - weight] >= 0) & (reached_by[weight:] < 0)
                reached_by[weight:][new] = len(bundles)
                bundles.append((i, size))
            count -= size
            size *= 2
        if reached_by[gap] >= 0:
            break
    total = int(np.flatnonzero(reached_by >= 0)[-1])
    while total:
        i, size = bundles[reached_by[total]]
        taken[i] += size
        total -= size * int(lengths[i])
    return taken


def extra_documents(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """Documents to take of each length so that their words come close to ``budget``."""
    words = int((lengths * counts).sum())
    if budget <= 0 or words == 0:
        return np.zeros(len(lengths), np.int64)
    taken = np.floor(counts * min(1.0, budget / words)).astype(np.int64)
    gap = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):  # large gaps first, by the longest documents
        if gap <= GAP:
            break
        more = min(int(counts[i] - taken[i]), (gap - GAP // 2) // max(1, int(lengths[i])))
        taken[i] += max(0, more)
        gap -= max(0, more) * int(lengths[i])
    return taken + fill_gap(lengths, counts - taken, max(0, gap))


def _plans(lengths: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source and length: whole passes and the number of documents taken once more."""
    def plan(rows: pd.DataFrame) -> pd.DataFrame:
        words, target = int((rows["size"] * rows["n"]).sum()), rows["target"].iloc[0]
        passes = int(target // words) if words else 1
        rows["passes"] = passes
        rows["extra"] = extra_documents(rows["size"].to_numpy(), rows["n"].to_numpy(),
                                        round(target - passes * words))
        rows["source_size"] = words
        return rows[["source", "size", "source_size", "target", "n", "passes", "extra"]]

    # The few rows of each source and length; NULL is a source too.
    same = F.col("l.source").eqNullSafe(F.col("t.source"))
    return (lengths.alias("l").join(F.broadcast(targets).alias("t"), same)
            .select("l.*", "t.target").groupBy("source").applyInPandas(
                plan, "source string, size long, source_size long, target double, n long, "
                      "passes long, extra long"))


def _last_draws(sized: DataFrame, plans: DataFrame) -> DataFrame:
    """Per source and length, the highest draw that is still taken once more.

    Documents of one length are cut into ranges of their draw; counts show in which
    range the limit lies, and only that range is ranked.
    """
    key = [F.col("source"), F.col("size")]
    part = F.expr("(shiftrightunsigned(draw, 32) * parts) div 4294967296")
    wanted = plans.where("extra > 0").selectExpr(
        "source", "size", "extra", f"int(ceil(n / {GROUP})) AS parts")
    same = (F.col("d.source").eqNullSafe(F.col("w.source"))) & (F.col("d.size") == F.col("w.size"))
    drawn = (sized.alias("d").join(broadcast_if_small(wanted, PLAN_ROWS).alias("w"), same)
             .select("d.*", "w.extra", "w.parts").withColumn("part", part))
    before = F.sum("n").over(Window.partitionBy(*key).orderBy("part")) - F.col("n")
    limits = (drawn.groupBy("source", "size", "extra", "part").agg(F.count(F.lit(1)).alias("n"))
              .withColumn("rank", F.col("extra") - before).where("rank > 0 AND rank <= n")
              .select("source", "size", "part", "rank"))
    inside = (F.col("d.source").eqNullSafe(F.col("l.source"))) & (
        F.col("d.size") == F.col("l.size")) & (F.col("d.part") == F.col("l.part"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("draw"))
    return (drawn.alias("d").join(broadcast_if_small(limits, PLAN_ROWS).alias("l"), inside)
            .select("d.source", "d.size", "draw", "rank").withColumn("place", place)
            .where("place = rank").select("source", "size", F.col("draw").alias("last_draw")))


def mix_sources(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id",
                weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: int = MAX_COPIES, seed: int = SEED) -> DataFrame:
    """``document`` with all its columns, ``size``, ``source_size``, ``target`` and ``copies``.

    ``weights`` go to the sources in the order of their names, and start over when
    they run out.  ``copies`` says how often the mix takes the document, 0 to ``most``.
    """
    spark = docs.sparkSession
    size = F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    rows = docs.select(F.struct("*").alias("document"), F.col(source).cast("string").alias("source"),
                       size.cast("long").alias("size"),
                       F.xxhash64(F.lit(seed), F.col(doc_id)).alias("draw"))
    sized = materialize(spark, rows.select("source", "size", "draw"))
    lengths = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    # One row per source: the mix gives each a weight.
    totals = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words")).collect()
    totals.sort(key=lambda r: (r["source"] is None, r["source"] or ""))
    targets = word_targets([r["words"] for r in totals],
                           [weights[i % len(weights)] for i in range(len(totals))], share, most)
    by_source = spark.createDataFrame([(r["source"], t) for r, t in zip(totals, targets)],
                                      "source string, target double")
    plans = materialize(spark, _plans(lengths, by_source))
    last = _last_draws(sized, plans)
    same = (F.col("p.source").eqNullSafe(F.col("l.source"))) & (F.col("p.size") == F.col("l.size"))
    plans = materialize(spark, plans.alias("p").join(last.alias("l"), same, "left")
                        .select("p.*", "l.last_draw"))
    same = (F.col("r.source").eqNullSafe(F.col("p.source"))) & (F.col("r.size") == F.col("p.size"))
    more = F.coalesce(F.col("draw") <= F.col("last_draw"), F.lit(False)).cast("long")
    return (rows.alias("r").join(broadcast_if_small(plans, PLAN_ROWS).alias("p"), same)
            .select("document", "r.size", "source_size", "target",
                    (F.col("passes") + more).alias("copies")))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns and ``copies``, how often each is used.

    A column of their own with that name is replaced.
    """
    mixed = mix_sources(docs).where("copies > 0")
    return mixed.select(F.col("document").withField("copies", F.col("copies")).alias("d")).select("d.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its size, its source's size and target, and the words taken from it."""
    return mix_sources(documents(spark, data_dir)).select(
        "document.doc_id", "size", "source_size", "target",
        (F.col("size") * F.col("copies")).alias("taken"), "copies")
