"""Mixing sources to target weights by entropy balancing.

Each source gets a target number of words.  Documents start at a rate of one copy
and are moved as little as possible, in the sense of relative entropy, until the
words of every source meet its target while no document exceeds ``cap`` copies.
The solution tilts rates exponentially: a document of s words in a source with
multiplier m is taken ``cap / (1 + (cap - 1) * exp(-m * g))`` times, where
g = s / (s + mean size) lets long documents, which carry most words, move most.
The multipliers are found by Newton steps on the convex dual; each step is one
aggregation over a histogram of document sizes, whose length does not grow with the
number of documents.  Rates are then rounded to whole copies so that rounding
errors cancel within small groups of documents of one source.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored

_BLANKS = " \t\n\x0b\x0c\r"
_GROUP_DOCS = 1024
_STEPS, _TOLERANCE = 40, 1e-7
_MOST_SENT = 100_000


@dataclass(frozen=True)
class MixPlan:
    """``weights`` are dealt to the sources in order, repeating; the mix holds ``share`` times the words of the input."""

    weights: Sequence[float] = (3, 1, 2)
    share: float = 1.5
    cap: float = 2.0


def word_count(text: Column) -> Column:
    """Words of a text as a long: maximal runs without blanks, tabs or line ends; 0 for null."""
    trimmed = F.btrim(text, F.lit(_BLANKS))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).otherwise(0).cast("long")


def source_targets(sizes: Sequence[int], plan: MixPlan) -> list[float]:
    """Words to take from each source: by weight, none above ``cap`` times its size, the excess shared out again."""
    weights = [plan.weights[i % len(plan.weights)] for i in range(len(sizes))]
    targets, open_ = [0.0] * len(sizes), set(range(len(sizes)))
    left = plan.share * sum(sizes)
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit >= plan.cap * sizes[i]}
        for i in full or open_:
            targets[i] = plan.cap * sizes[i] if full else weights[i] * unit
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def _multipliers(histogram: DataFrame, sizes: Sequence[int], targets: Sequence[float], cap: float) -> list[float]:
    """The dual solution, one multiplier per source; infinite where a target equals the cap or is zero."""
    odds = [t / (cap * s) if s else 1.0 for t, s in zip(targets, sizes, strict=True)]
    start = math.log(cap - 1)
    value = [math.inf if o >= 1 - 1e-12 else -math.inf if o <= 0 else (math.log(o / (1 - o)) + start) * 2 for o in odds]
    low, high = [-math.inf] * len(value), [math.inf] * len(value)
    spark, active = histogram.sparkSession, {i for i, v in enumerate(value) if math.isfinite(v)}
    for _ in range(_STEPS):
        if not active:
            break
        tried = spark.createDataFrame([(i, value[i]) for i in sorted(active)], "source_no int, multiplier double")
        rate = _rate(F.col("size"), F.col("mean_size"), F.col("multiplier"), cap)
        words = F.col("docs") * F.col("size")
        tilt = F.col("size") / (F.col("size") + F.col("mean_size"))
        sums = histogram.join(_sent_along(tried, len(value)), "source_no").groupBy("source_no").agg(
            F.sum(words * rate).alias("taken"), F.sum(words * tilt * rate * (1 - rate / cap)).alias("slope")
        )
        for i, taken, slope in sums.collect():
            off = taken - targets[i]
            if abs(off) <= _TOLERANCE * targets[i]:
                active.discard(i)
                continue
            low[i], high[i] = (value[i], high[i]) if off < 0 else (low[i], value[i])
            step = value[i] - off / slope if slope > 0 else math.nan
            if not low[i] < step < high[i]:
                bounded = math.isfinite(low[i]) and math.isfinite(high[i])
                step = (low[i] + high[i]) / 2 if bounded else value[i] + math.copysign(2 * abs(value[i]) + 1, -off)
            value[i] = step
    return value


def _sent_along(sources: DataFrame, count: int) -> DataFrame:
    """A table with a row per source goes to every task, as documents of a large source would else meet in one; unless it is long."""
    return F.broadcast(sources) if count <= _MOST_SENT else sources


def _rate(size: Column, mean: Column, multiplier: Column, cap: float) -> Column:
    tilted = cap / (1 + (cap - 1) * F.exp(-multiplier * size / (size + mean)))
    return F.when(multiplier == math.inf, F.lit(cap)).when(multiplier == -math.inf, F.lit(0.0)).otherwise(tilted)


def _round_copies(docs: pd.DataFrame, cap: int) -> pd.DataFrame:
    """Whole copies, longest documents first; what rounding leaves over or short is carried to the next document."""
    docs = docs.sort_values(["size", "order_no"], ascending=[False, True], kind="stable")
    copies, carried = [], 0.0
    for words, rate in zip(docs["size"] * docs["rows"], docs["rate"], strict=True):
        wanted = rate * words + carried
        taken = min(cap, max(0, math.floor(wanted / words + 0.5))) if words else 0
        carried = wanted - taken * words
        copies.append(taken)
    return docs[["_key", "source_no", "size"]].assign(copies=copies)


def mix(docs: DataFrame, plan: MixPlan = MixPlan(), source: str = "source", key: str = "doc_id", text: str = "text") -> DataFrame:
    """How often to take each document: ``key``, ``source``, size, source_size, target, copies and taken (words).

    ``size`` counts the words of the whole text.  A null source is a source of its own and comes last.  Rows that share key,
    source and size are taken equally often.  Documents without words get no copy.  The same input gives the same result.
    The list of sources, with one total each, is held by the caller's process; documents are not.
    """
    sized = stored(docs.select(F.col(key).alias("_key"), F.col(source).alias("_source"), word_count(F.col(text)).alias("size")), "mix-sizes")
    totals = sized.groupBy("_source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs")).toPandas()
    totals = totals.sort_values("_source", key=lambda names: names.map(lambda n: (n is None, n or "")), ignore_index=True)
    sizes = [int(s) for s in totals["source_size"]]
    targets = source_targets(sizes, plan)
    names = docs.sparkSession.createDataFrame(
        [
            (i, name, size, target, math.ceil(docs / _GROUP_DOCS), size / docs)
            for i, (name, size, target, docs) in enumerate(zip(totals["_source"], sizes, targets, totals["docs"].tolist(), strict=True))
        ],
        f"source_no int, _name {sized.schema['_source'].dataType.simpleString()}, source_size long, target double, groups int, mean_size double",
    )
    names = _sent_along(names, len(sizes))
    known = sized.join(names, F.col("_source").eqNullSafe(F.col("_name"))).drop("_name")
    histogram = stored(known.groupBy("source_no", "mean_size", "size").agg(F.count("*").alias("docs")).where("size > 0"), "mix-histogram")
    solved = docs.sparkSession.createDataFrame(list(enumerate(_multipliers(histogram, sizes, targets, plan.cap))), "source_no int, multiplier double")
    solved = _sent_along(solved, len(sizes))

    order = F.xxhash64("_key", "size")
    rows = known.groupBy("_key", "source_no", "size", "mean_size", "groups").agg(F.count("*").alias("rows")).join(solved, "source_no")
    rated = rows.select(
        "_key", "source_no", "size", "rows", _rate(F.col("size"), F.col("mean_size"), F.col("multiplier"), plan.cap).alias("rate"),
        order.alias("order_no"), F.pmod(order, F.col("groups")).alias("group_no"),
    )
    key_type, cap = sized.schema["_key"].dataType.simpleString(), math.floor(plan.cap)
    copies = rated.groupBy("source_no", "group_no").applyInPandas(
        lambda group: _round_copies(group, cap), f"_key {key_type}, source_no int, size long, copies int"
    ).withColumnsRenamed({"_key": "_copied", "source_no": "_no", "size": "_size"})
    match = F.col("_key").eqNullSafe(F.col("_copied")) & (F.col("source_no") == F.col("_no")) & (F.col("size") == F.col("_size"))
    return known.join(copies, match).select(
        F.col("_key").alias(key), F.col("_source").alias(source), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")
    )


def repeated(docs: DataFrame, mixed: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` says; ``key`` must identify a document."""
    copies = mixed.where("copies > 0").select(F.col(key).alias("_key"), F.col("copies").alias("_copies"))
    joined = docs.join(copies, F.col(key).eqNullSafe(F.col("_key")))
    return joined.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*(docs[c] for c in docs.columns))
