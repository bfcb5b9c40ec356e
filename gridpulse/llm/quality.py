"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one bit per failed rule, so a policy (a named set of rules) is applied
later by a bitwise AND, and the effect of each rule is a count over bits;
neither reads a text again.  Everything is built from SQL functions.

Defined cases: a NULL or blank text has no words and fails ``few_words``; rows
that repeat are judged one by one; an empty table gives an empty ledger; other
columns are carried along in ``document`` and cannot clash with the ledger's.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"


class Rule(NamedTuple):
    name: str
    fails: Column


def rules() -> list[Rule]:
    """The rules in the order of their bits; new ones go to the end."""
    words, chars = F.col("n_words"), F.col("word_chars")
    return [
        Rule("few_words", words < 50),
        Rule("repeated_phrases", 100 * F.col("n_repeat_words") > 50 * words),
        Rule("symbols", 100 * F.col("n_symbols") > 10 * words),
        Rule("repeated_lines", 100 * F.col("n_dup_lines") > 50 * F.col("n_lines")),
        Rule("short_words", chars < 2 * words),
        Rule("long_words", chars > 15 * words),
    ]


# Rules that reject a document, by version.  A published version never changes.
POLICIES = {
    "base": ("few_words", "repeated_phrases"),
    "v1": ("few_words", "repeated_phrases", "symbols", "repeated_lines", "short_words",
           "long_words"),
}


def _measured(docs: DataFrame, text: str) -> DataFrame:
    """Counts per document.

    Repeated phrases are three-word windows found twice or more.  Only texts with
    a repeated window are looked at closer: their windows are sorted by hash and
    position, so that equal ones are neighbours.
    """
    spaced = F.coalesce(F.col("_text"), F.lit(""))
    for space in SPACES[1:]:
        spaced = F.replace(spaced, F.lit(space), F.lit(" "))
    lines = F.filter(F.split("_text", "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    return (docs.select(F.struct("*").alias("document"), F.col(text).alias("_text"))
            .withColumn("_words", F.array_remove(F.split(spaced, " ", -1), ""))
            .withColumn("_lines", F.coalesce(lines, F.array().cast("array<string>")))
            .select(
                "document", "_words",
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
                F.coalesce(F.length("_text") - F.length(F.regexp_replace("_text", SYMBOLS, "")),
                           F.lit(0)).cast("long").alias("n_symbols"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long")
                .alias("n_dup_lines"))
            .withColumn("_windows", F.when(F.col("n_words") >= 3, F.transform(
                F.slice("_words", 1, F.greatest(F.col("n_words") - 2, F.lit(0)).cast("int")),
                lambda word, i: F.xxhash64(word, F.get("_words", i + 1),
                                           F.get("_words", i + 2)))))
            .drop("_words")
            .withColumn("_sorted", F.when(
                F.size(F.array_distinct("_windows")) < F.size("_windows"),
                F.sort_array(F.transform("_windows", lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))))
            .withColumn("_starts", F.sort_array(F.transform(
                F.filter("_sorted", lambda x, i: (F.get("_sorted", i + 1)["hash"] == x["hash"])
                         | (F.get("_sorted", i - 1)["hash"] == x["hash"])),
                lambda x: x["at"])))
            .withColumn("n_repeat_words", F.coalesce(F.aggregate(
                F.transform("_starts", lambda x, i: F.least(
                    F.lit(3), F.coalesce(F.get("_starts", i + 1) - x, F.lit(3)))),
                F.lit(0).cast("long"), lambda total, x: total + x), F.lit(0)).cast("long"))
            .drop("_windows", "_sorted", "_starts"))


def rule_ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """``document``, its measurements and ``failures``, one bit per failed rule."""
    bits = [F.when(rule.fails, F.lit(1 << i)).otherwise(0).cast("long")
            for i, rule in enumerate(rules())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    # Always true, but not foldable: it keeps filters on the failures above the measurements.
    # Pushed below, a filter would copy their expressions into each other many times over.
    here = F.monotonically_increasing_id() >= 0
    return _measured(docs, text).withColumn("failures", F.when(here, failures))


def policy_mask(policy: str) -> int:
    names = [rule.name for rule in rules()]
    return sum(1 << names.index(name) for name in POLICIES[policy])


def passes(policy: str) -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects."""
    mask = policy_mask(policy)
    failed = F.col("failures").bitwiseAND(F.lit(mask))
    patterns = ledger.groupBy(failed.alias("failed")).agg(F.count(F.lit(1)).alias("n"))
    bits = [(rule.name, 1 << i) for i, rule in enumerate(rules()) if mask >> i & 1]
    return (patterns.select("n", "failed", F.explode(F.array(*[
                F.struct(F.lit(name).alias("rule"), F.lit(bit).cast("long").alias("bit"))
                for name, bit in bits])).alias("r"))
            .groupBy("r.rule").agg(
                F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("r.bit")) != 0,
                                        F.col("n"))), F.lit(0)).alias("failing"),
                F.coalesce(F.sum(F.when(F.col("failed") == F.col("r.bit"), F.col("n"))),
                           F.lit(0)).alias("only_this_rule")))


def accepted(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The documents that a policy keeps, with their own columns."""
    return rule_ledger(docs, text).where(passes(policy)).select("document.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measurements, failed rules and the verdict of policy v1."""
    return (rule_ledger(documents(spark, data_dir)).select(
        "document.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
        "n_repeat_words", (~passes("base")).alias("base_failed"), passes("v1").alias("kept"),
        "failures"))
