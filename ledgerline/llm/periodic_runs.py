"""Runs of repeated word groups inside a text, found on diagonals of equal words.

A run is a stretch of words that repeats its first ``period`` words at least ``exponent`` times, such as a menu printed over
and over.  Read word by word, every word looks up its earlier occurrence, and the distance to it, the lag, names a diagonal:
if the diagonal was active, its match grows by one word, otherwise a new match starts; a diagonal that ends with a match
long enough for its lag is a run.

A frequent word has too many earlier occurrences to follow them all, so an occurrence counts only together with the k words
from there on.  A run of a period of up to k words then has its period as the lag of the *nearest* such occurrence (two
periods of which neither divides the other cannot both hold over k words), which leaves one active diagonal per k.  Lags are
taken in steps of k = 5, 10, 20, ... and every step looks only at words whose group of k / 2 words occurs again, so the work
is in proportion to the words whether or not a text is one long run.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import Words, hashed_words, mix

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class RunRule:
    """A run has at least ``min_length`` words and repeats its period ``exponent`` times (3 or more), counted in whole words."""

    min_length: int = 6
    exponent: int = 4

    def __post_init__(self) -> None:
        if self.exponent < 3:
            raise ValueError("runs of fewer than three repeats are not found on one diagonal each")

    def match(self, lag: np.ndarray) -> np.ndarray:
        """The words of a run after its first period."""
        return np.maximum(self.min_length - lag, (self.exponent - 1) * lag)


def find_runs(words: Words, rule: RunRule = RunRule()) -> np.ndarray:
    """Rows (first word, length, period) of all runs, in order of first word and period; words are numbered over the chunk."""
    counts = np.diff(words.first)
    end, size = np.repeat(words.first[1:], counts), np.repeat(counts, counts)
    own = mix(np.repeat(np.arange(len(counts), dtype=np.uint64), counts))  # keeps equal words of different texts apart
    k = int(rule.match(np.arange(1, max(2, rule.min_length))).min())
    group, inside = words.grams(k)
    at, shorter, found = np.flatnonzero(inside), 0, []
    while len(at):
        keys = group[at] + own[at]
        order = np.argsort(keys, kind="stable")
        equal = keys[order[1:]] == keys[order[:-1]]
        later, earlier = order[1:][equal], order[:-1][equal]
        lag = np.zeros(len(at), np.int64)
        lag[later] = at[later] - at[earlier]
        active = np.flatnonzero((lag > shorter) & (lag <= k))
        if len(active):
            word, lags = at[active], lag[active]
            starts = np.flatnonzero(np.concatenate([[True], (np.diff(word) != 1) | (np.diff(lags) != 0)]))
            matched = np.diff(np.append(starts, len(word))) + k - 1
            word, lags = word[starts], lags[starts]
            ended = matched >= rule.match(lags)
            found.append(np.stack([word - lags, matched + lags, lags], axis=1)[ended])
        again = np.zeros(len(group), bool)
        again[at[later]] = again[at[earlier]] = True
        at = at[again[at] & (at + 2 * k <= end[at]) & (size[at] > rule.exponent * k)]
        at = at[again[at + k]]
        longer = np.zeros_like(group)
        longer[at] = mix(group[at] * _FACTOR + group[at + k])
        group, shorter, k = longer, k, 2 * k
    runs = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _without(text: str | None, runs: np.ndarray) -> str:
    """The words of a text joined by blanks, each run cut to its first period."""
    words = (text or "").encode().split()
    if len(runs):
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
    return b" ".join(words).decode()


def _collapsed(rule: RunRule, key: str, text: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in hashed_words(batch.column(text)):
            runs = find_runs(part, rule)
            doc = np.searchsorted(part.first, runs[:, 0], "right") - 1
            runs[:, 0] -= part.first[doc]
            bounds = np.searchsorted(doc, np.arange(part.hi - part.lo + 1))
            rows = batch.slice(part.lo, part.hi - part.lo)
            listed = pa.ListArray.from_arrays(
                pa.array(bounds, pa.int32()), pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c)) for c in runs.T], fields=list(_RUN))
            )
            texts = [_without(t, runs[a:b]) for t, a, b in zip(rows.column(text).to_pylist(), bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([rows.column(key), listed, pa.array(texts, pa.string())], names=[key, "runs", "collapsed"])


def collapse_runs(docs: DataFrame, rule: RunRule = RunRule(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, runs (start, length and period in words, by start, then period) and collapsed, the text
    without the repeats of its runs.

    A run reaches as far as its period does on both sides, has the smallest period that fits, and may overlap others; a word
    is left out if it lies behind the first period of any run.  The words that are kept are joined by single blanks.  Null,
    empty and blank texts have no runs and collapse to an empty text.  Rows that repeat an id are treated one by one, other
    columns of ``docs`` are ignored, and an empty table gives an empty result.
    """
    wanted = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    key_type = wanted.schema["_key"].dataType.simpleString()
    schema = f"_key {key_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
    return wanted.mapInArrow(lambda b: _collapsed(rule, "_key", "_text", b), schema).withColumnRenamed("_key", key)


def run_digests(docs: DataFrame, rule: RunRule = RunRule(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document the number of runs, the one repeated most often, and digests of all runs and of the collapsed text.

    Most often is the greatest exact length / period; of equals the first run counts, then the one of smaller period.
    """
    found = collapse_runs(docs, rule, key, text)
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.aggregate("runs", none, lambda b, r: F.when(b.isNull() | (r["length"] * b["period"] > b["length"] * r["period"]), r).otherwise(b))
    lines = F.transform("runs", lambda r: F.concat_ws(",", *(r[c].cast("string") for c in ("start", "length", "period"))))
    listed = F.array_join(F.transform(lines, lambda line: F.concat(line, F.lit("\n"))), "")
    return found.select(key, "runs", "collapsed", best.alias("best"), listed.alias("listed")).select(
        key,
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2("listed", 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
