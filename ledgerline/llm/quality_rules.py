"""Document quality rules whose borderline cases are settled by the record of the document's host.

Every document is measured once.  Rules on those measures either reject it
outright (the base rules) or mark it as suspect (the soft rules).  Suspects are
then judged with their host: the share of failing documents of each host is
shrunk towards the corpus by a beta prior fitted to all hosts, so a host with
few documents is judged mostly by what is usual, and one with many by its own
record.  Documents that break no rule are always kept, whatever their host.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import hashed_words

REPEAT_WINDOW = 8
_SYMBOLS = regex.compile(r"[#*$%&|<>]")
_UPPER = regex.compile(r"\p{Lu}")
_LETTERS = regex.compile(r"\p{L}+")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_upper")


@dataclass(frozen=True)
class RuleLimits:
    """Thresholds of the rules.

    Base rules reject: fewer than ``min_words`` words, or more than ``max_repeat_pct`` percent of the words inside
    repeated windows.  Soft rules mark: symbols or repeated lines above a share, mostly upper-case letters, or an
    implausible mean word length.  A document marked by ``hard_soft_failures`` soft rules, or by one soft rule by a wide
    margin (``wide`` times the limit), is rejected on any host; another marked one only on a host whose failure rate
    is at least ``host_limit``.
    """

    min_words: int = 20
    max_repeat_pct: int = 30
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    max_upper_share: float = 0.4
    min_mean_word: float = 2.0
    max_mean_word: float = 15.0
    hard_soft_failures: int = 2
    wide: float = 2.0
    host_limit: float = 0.3


def _word_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text, its words, and those inside windows of ``REPEAT_WINDOW`` words that occur at least twice in it."""
    words, out = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
    for part in hashed_words(texts):
        words[part.lo : part.hi] = np.diff(part.first)
        grams, whole = part.grams(REPEAT_WINDOW)
        for i in range(part.hi - part.lo):
            a, b = part.first[i], part.first[i + 1]
            own = grams[a:b][whole[a:b]]
            if len(own) < 2:
                continue
            order = np.argsort(own, kind="stable")
            same = own[order[1:]] == own[order[:-1]]
            if same.any():
                repeated = np.zeros(len(own), bool)
                repeated[order[1:][same]] = repeated[order[:-1][same]] = True
                edge = np.zeros(b - a + 1, np.int64)
                starts = np.flatnonzero(repeated)
                np.add.at(edge, starts, 1)
                np.add.at(edge, starts + REPEAT_WINDOW, -1)
                out[part.lo + i] = np.count_nonzero(np.cumsum(edge[:-1]))
    return words, out


def _measure(text: str | None) -> tuple[int, ...]:
    text = text or ""
    lines = [line for line in text.split("\n") if line.strip(" \t\x0b\x0c\r")]
    return (
        len(text) - sum(map(text.count, " \t\n\x0b\x0c\r")),
        len(_SYMBOLS.findall(text)),
        len(lines) - len(set(lines)),
        len(lines),
        sum(map(len, _LETTERS.findall(text))),
        len(_UPPER.findall(text)),
    )


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        words, repeats = _word_counts(texts)
        chars, *others = zip(*map(_measure, texts.to_pylist()), strict=True) if len(texts) else [[]] * 6
        columns = [words, chars, *others[:2], repeats, *others[2:]]
        kept = [batch.column(c) for c in batch.schema.names if c != "text"]
        names = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(kept + [pa.array(c, pa.int64()) for c in columns], names=[*names, *MEASURES])


def measure(docs: DataFrame, *keep: str) -> DataFrame:
    """The ``keep`` columns of each document and its measures, over the whole ``text``; a null text counts as empty.

    n_words, word_chars (code points in words), n_symbols, n_dup_lines (lines with a word that equal an earlier line),
    n_repeat_words (words in repeated windows of eight), n_lines (with a word), n_letters and n_upper.
    """
    kept = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, "text").mapInArrow(_measured, ", ".join([kept, *(f"{m} bigint" for m in MEASURES)]))


def _share(part: Column | str, whole: Column | str) -> Column:
    part, whole = (F.col(c) if isinstance(c, str) else c for c in (part, whole))
    return F.when(whole > 0, part / whole).otherwise(F.lit(0.0))


def with_verdicts(measured: DataFrame, host: str, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Adds base_failed, soft_failures, host_failure_rate and kept to measured documents.

    ``host`` names the column that documents are grouped by; rows with a null host form one host of their own.  The beta
    prior comes from the mean and variance of the hosts' failure rates (method of moments); with one host, or hosts
    that do not differ, each host gets the rate of the whole corpus.
    """
    symbols = _share("n_symbols", "n_words") / limits.max_symbols_per_word
    upper = _share("n_upper", "n_letters") / limits.max_upper_share
    dup_lines = _share("n_dup_lines", "n_lines") / limits.max_dup_line_share
    length = _share("word_chars", "n_words")
    soft = [symbols > 1, upper > 1, dup_lines > 1, ~length.between(limits.min_mean_word, limits.max_mean_word)]
    base = (F.col("n_words") < limits.min_words) | (100 * F.col("n_repeat_words") > limits.max_repeat_pct * F.col("n_words"))
    marked = measured.withColumns(
        {
            "base_failed": base,
            "soft_failures": sum(c.cast("int") for c in soft),
            "_wide": F.greatest(symbols, upper, dup_lines) > limits.wide,
            "_host": F.col(host),
        }
    )
    failed = (F.col("base_failed") | (F.col("soft_failures") > 0)).cast("double")
    hosts = marked.groupBy("_host").agg(F.count("*").alias("_n"), F.sum(failed).alias("_bad"))
    rate = F.col("_bad") / F.col("_n")
    prior = hosts.agg(
        (F.sum("_bad") / F.sum("_n")).alias("_mean"), F.coalesce(F.var_samp(rate), F.lit(0.0)).alias("_var")
    ).withColumn(
        "_weight",
        F.when(F.col("_var") > 0, F.greatest(F.lit(1.0), F.col("_mean") * (1 - F.col("_mean")) / F.col("_var") - 1)).otherwise(F.lit(1e12)),
    )
    mean, weight = prior.select("_mean").scalar(), prior.select("_weight").scalar()
    rates = hosts.select(
        F.col("_host").alias("_of"), ((F.col("_bad") + weight * mean) / (F.col("_n") + weight)).alias("host_failure_rate")
    )
    judged = marked.join(rates, F.col("_host").eqNullSafe(F.col("_of")), "left")
    rejected = (
        F.col("base_failed")
        | (F.col("soft_failures") >= limits.hard_soft_failures)
        | F.col("_wide")
        | ((F.col("soft_failures") > 0) & (F.col("host_failure_rate") >= limits.host_limit))
    )
    return judged.withColumn("kept", ~rejected).drop("_wide", "_host", "_of")


def judge(docs: DataFrame, host: str, *keep: str, limits: RuleLimits = RuleLimits()) -> DataFrame:
    """Measures and verdicts of whole documents: the ``keep`` columns, the measures, and what ``with_verdicts`` adds."""
    measured = stored(measure(docs, *dict.fromkeys([*keep, host])), "quality-measures")
    return with_verdicts(measured, host, limits)
