"""Language identification by naive Bayes over hashed character n-grams.

Training counts the n-grams of every labelled text per language.  The result is
one matrix of log probabilities of a fixed size per language, which is broadcast.
Scoring adds up the rows of a text's n-grams, block by block in numpy.

Texts are compared in lower case, with every run of other characters than
letters as one space.  Defined cases: a NULL text, or one without any letter, is
``und`` with score 0; rows that repeat are scored one by one; if there is no
labelled text, every language is ``und``.  Only the text is used for a
prediction.  Other columns are passed on and cannot clash with internal ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.llm.tables import documents
from gridpulse.llm.words import text_blocks, text_bytes

BITS = 16  # 65,536 hashed n-grams
SIZES = (1, 2, 3, 4)
UNKNOWN = "und"
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or a space if it is no letter."""
    table = np.full(0x110000, _SPACE, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalpha():
            lower = char.lower()
            table[code] = ord(lower) if len(lower) == 1 else code
    return table


def hashed_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size: text numbers and hashed n-grams, in the order of the texts."""
    data, offsets = text_bytes(texts)
    heads = (data & 0xC0) != 0x80
    codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    lengths = np.diff(np.concatenate(([0], np.cumsum(heads)))[offsets])
    letters = _letters()[codes]
    text = np.repeat(np.arange(len(texts), dtype=np.int32), lengths)
    keep = np.ones(len(letters), bool)  # drop a space after another in the same text
    keep[1:] = (letters[1:] != _SPACE) | (letters[:-1] != _SPACE) | (text[1:] != text[:-1])
    letters, text = letters[keep], text[keep]
    rolled = np.zeros(len(letters), np.uint32)
    for size in range(1, max(SIZES) + 1):
        rolled = rolled[:len(letters) - size + 1] * np.uint32(0x01000193) + letters[size - 1:]
        if size in SIZES:
            whole = text[:len(rolled)] == text[size - 1:]
            if size == 1:
                whole &= letters != _SPACE
            mixed = (rolled + np.uint32(size)) * np.uint32(0x9E3779B1)
            yield text[:len(rolled)][whole], (mixed >> np.uint32(32 - BITS))[whole]


class LanguageModel:
    """Log probabilities of every hashed n-gram in every language."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each text and its share of the probability."""
        sums = np.zeros((len(texts), len(self.languages)))
        found = np.zeros(len(texts), bool)
        for size, (text, grams) in enumerate(hashed_ngrams(texts), 1):
            if size == 1:
                found[text] = True
            if len(text):
                starts = np.flatnonzero(np.concatenate(([True], text[1:] != text[:-1])))
                for i, row in enumerate(self.logs):
                    sums[text[starts], i] += np.add.reduceat(row[grams], starts, dtype=np.float64)
        if not self.languages:
            return np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        best = sums.argmax(axis=1)
        share = 1 / np.exp(sums - sums.max(axis=1, keepdims=True)).sum(axis=1)
        names = np.array(self.languages, object)[best]
        return np.where(found, names, UNKNOWN), np.where(found, share, 0.0)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Count the n-grams of all texts that have a language."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for block in text_blocks(batches):
            langs = pd.factorize(block.column("lang").to_pandas())
            for text, grams in hashed_ngrams(block.column("text")):
                counts = np.bincount((langs[0][text].astype(np.int64) << BITS) + grams,
                                     minlength=len(langs[1]) << BITS)
                for name, own in zip(langs[1], counts.reshape(-1, 1 << BITS)):
                    totals[name] = totals.get(name, 0) + own
        for name, counts in totals.items():
            grams = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(grams), pa.string()), pa.array(grams, pa.int32()),
                 pa.array(counts[grams], pa.int64())], ["lang", "gram", "n"])

    rows = (docs.where(F.col(lang).isNotNull())
            .select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("binary").alias("text"))
            .mapInArrow(count, "lang string, gram int, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    counts = np.zeros((len(languages), 1 << BITS))
    counts[np.searchsorted(languages, rows["lang"]) if languages else [], rows["gram"]] = rows["n"]
    smooth = counts + 0.5
    return LanguageModel(languages, np.log(smooth / smooth.sum(axis=1, keepdims=True))
                         .astype(np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``document`` with all its columns, ``lang_pred`` and ``score``."""
    held = docs.sparkSession.sparkContext.broadcast((model.languages, model.logs))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = LanguageModel(*held.value)
        for texts in batches:
            whole = pa.record_batch([pa.array(texts, pa.large_binary())], ["text"])
            parts = [own.predict(b.column("text")) for b in text_blocks([whole])]
            yield pd.DataFrame({"lang": np.concatenate([p[0] for p in parts] or [[]]),
                                "score": np.concatenate([p[1] for p in parts] or [[]])})

    predicted = F.pandas_udf(predict, "lang string, score double")(F.col(text).cast("binary"))
    return (docs.select(F.struct("*").alias("document"), predicted.alias("p"))
            .select("document", F.col("p.lang").alias("lang_pred"), "p.score"))


def fold(doc_id: str, folds: int) -> Column:
    """Stable fold of a document, from 0 on."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language predicted by a model that has not seen fold 2 of 4."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    return identify(docs, train(docs.where(~held_out))).select(
        "document.doc_id", held_out.alias("held_out"), "lang_pred", "score")
