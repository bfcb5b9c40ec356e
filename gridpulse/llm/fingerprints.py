"""Fingerprints of texts that stay alike where few edits separate the texts.

A text is the sequence of its overlapping runs of characters, each numbered by how often it
has occurred before.  Every part of the fingerprint orders the numbered runs by a hash of
its own, takes the first few, puts them back into text order and hashes them together.
Two texts share a part only if they hold the same runs in the same order, so moving
text about changes the fingerprint, which a plain set of runs would not show.

Defined cases: NULL and empty texts have the fingerprint '', which is like no other
text's.  A text shorter than a run is one run.  Equal texts have equal fingerprints.
Texts of any length are read whole, in memory that grows with the text.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from gridpulse.llm.words import mix, range_hashes

RUN = 8          # characters of a run
TOGETHER = 2     # runs hashed together
PARTS = 64
_DIGITS = 4      # hexadecimal digits of a part
_AT_ONCE = 1 << 16

_ORDERS = mix(np.arange(1, PARTS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def _occurrences(runs: np.ndarray) -> np.ndarray:
    """How often each run has occurred before."""
    order = np.argsort(runs)
    same = np.diff(runs[order]) == 0
    earlier = np.zeros(len(runs), np.uint64)
    if same.any():
        again = np.sort(order[np.append(same, False) | np.append(False, same)])
        order = np.argsort(runs[again], kind="stable")
        new = np.append(True, np.diff(runs[again][order]) != 0)
        starts = np.flatnonzero(new)
        earlier[again[order]] = np.arange(len(again)) - starts[np.cumsum(new) - 1]
    return earlier


def text_fingerprint(text: str | None) -> str:
    if not text:
        return ""
    codes = mix(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
                + np.uint64(1))
    starts = np.arange(max(1, len(codes) - RUN + 1))
    runs = range_hashes(codes, starts, np.minimum(starts + RUN, len(codes)))
    numbered = mix(runs + _occurrences(runs)).astype(np.uint32)
    parts = []
    rows = max(1, _AT_ONCE // len(runs))
    for i in range(0, PARTS, rows):
        keys = numbered * _ORDERS[i:i + rows, None]
        line = np.arange(len(keys))
        chosen = np.zeros((TOGETHER, len(keys)), np.int64)
        for taken in chosen:
            taken[:] = keys.argmin(axis=1)
            keys[line, taken] = np.iinfo(np.uint32).max
        chosen.sort(axis=0)
        part = np.zeros(len(keys), np.uint64)
        for taken in chosen:
            part = mix(part + runs[taken])
        parts.append(part)
    return np.concatenate(parts).astype(">u2").tobytes().hex()


def fingerprint(text: Column) -> Column:
    """The fingerprint of each text as ``PARTS`` groups of hexadecimal digits."""
    @F.pandas_udf("string")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return texts.map(text_fingerprint)
    return fingerprints(text)


def likeness(one: Column, other: Column) -> Column:
    """Share of equal parts of two fingerprints, from 0 to 1."""
    @F.pandas_udf("double")
    def compare(ones: pd.Series, others: pd.Series) -> pd.Series:
        out = (ones == others).to_numpy(np.float64)
        both = ((ones != "") & (others != "")).to_numpy(bool)
        parts = [np.frombuffer("".join(x[both]).encode(), f"S{_DIGITS}").reshape(-1, PARTS)
                 for x in (ones, others)]
        out[both] = (parts[0] == parts[1]).mean(axis=1)
        return pd.Series(out)
    return compare(one, other)
