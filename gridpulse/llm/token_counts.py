"""Token counts for every context limit from one exact histogram of lengths.

Each document is encoded once and counted under its number of tokens.  Sums from
the longest length downwards then tell, for every limit, how many documents are
longer, how many tokens remain if texts are cut there, and which quantile it is.

Defined cases: a NULL or empty text has 0 tokens; rows that repeat count each;
NULL is a source of its own; an empty table gives an empty histogram.  Other columns are ignored.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents

# How the texts of this vocabulary are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"


def read_ranks(path: str) -> dict[bytes, int]:
    """A rank file: one token in base 64 and its number on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def count_tokens(spark: SparkSession, text: Column, ranks: dict[bytes, int]) -> Column:
    """Number of tokens of each text."""
    held = spark.sparkContext.broadcast(ranks)
    encoders: list[tiktoken.Encoding] = []

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        if not encoders:
            encoders.append(tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=held.value,
                                              special_tokens={}))
        return texts.map(lambda t: len(encoders[0].encode_ordinary(t)) if t else 0)
    return count(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """From ``source`` and ``n_tokens`` per document, what each context limit would mean.

    Per source and length in use: ``documents`` of that length, ``shorter_share`` (documents
    of at most that length), ``longer`` documents, ``total_tokens`` of the source, and
    ``kept_tokens`` if every text were cut at that length.
    """
    by_length = Window.partitionBy("source").orderBy(F.desc("n_tokens"))
    longer = by_length.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("source")
    tokens = F.col("n_tokens") * F.col("documents")
    none = F.lit(0).cast("long")
    return (lengths.groupBy("source", "n_tokens").agg(F.count(F.lit(1)).alias("documents"))
            .withColumn("longer", F.coalesce(F.sum("documents").over(longer), none))
            .withColumn("longer_tokens", F.coalesce(F.sum(tokens).over(longer), none))
            .withColumn("total_tokens", F.sum(tokens).over(whole))
            .withColumn("shorter_share", 1 - F.col("longer") / F.sum("documents").over(whole))
            .select("source", "n_tokens", "documents", "longer", "shorter_share", "total_tokens",
                    (F.col("total_tokens") - F.col("longer_tokens")
                     + F.col("longer") * F.col("n_tokens")).alias("kept_tokens")))


def token_histogram(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """The length histogram of all documents; ``vocabulary`` is the path of a rank file."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    docs = documents(spark, data_dir)
    return length_histogram(docs.select(
        "source", count_tokens(spark, F.col("text"), read_ranks(path)).alias("n_tokens")))
