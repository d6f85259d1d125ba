"""A learned quality score from document statistics.

Statistics of a document are mapped to random Fourier features, whose inner products
approximate a Gaussian kernel, so a linear model on them is a kernel model.  It is
fitted by ridge regression: every partition sums its share of the normal equations,
Spark adds the shares up, and only the small system that remains is solved in one
place.  Isotonic regression on rows that the fit has not seen turns raw values into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.quality_rules import measure
from ledgerline.llm.tables import stored

TRAINING_ROWS = 200_000
_FEATURES, _WIDTH, _RIDGE, _SEED = 160, 3.0, 1e-3, 7
_BINS = 400


def statistics() -> dict[str, Column]:
    """The statistics that the model sees, from the measures of ``quality_rules``."""

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)

    return {
        "log_words": F.log1p("n_words"),
        "word_length": F.log1p(share("word_chars", "n_words")),
        "symbols": F.log1p(10 * share("n_symbols", "n_words")),
        "repeated": share("n_repeat_words", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"),
        "line_length": F.log1p(share("n_words", "n_lines")),
        "letters": share("n_letters", "word_chars"),
        "upper": share("n_upper", "n_letters"),
    }


@dataclass
class QualityModel:
    """``weights`` over the Fourier features, and the calibration as points of a rising curve."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray | None = None
    raw: np.ndarray | None = None
    chance: np.ndarray | None = None

    def features(self, stats: np.ndarray) -> np.ndarray:
        """Cosines of random directions, and a constant."""
        rng = np.random.default_rng(_SEED)
        directions = rng.normal(0, 1 / _WIDTH, (stats.shape[1], _FEATURES))
        shifts = rng.uniform(0, 2 * np.pi, _FEATURES)
        waves = np.sqrt(2 / _FEATURES) * np.cos(((stats - self.mean) / self.spread).clip(-10, 10) @ directions + shifts)
        return np.hstack([waves, np.ones((len(stats), 1))])

    def value(self, stats: np.ndarray) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Chance of good quality.  A small part of the raw value keeps documents in order where the curve is flat."""
        raw = self.value(stats)
        return 0.98 * np.interp(raw, self.raw, self.chance) + 0.02 / (1 + np.exp(-8 * (raw - 0.5)))


def _matrix(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    return np.column_stack([batch.column(n).to_numpy(zero_copy_only=False) for n in names])


def rising_fit(values: np.ndarray, good: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Isotonic regression: the rising sequence closest to ``good / rows``, by merging neighbours that are out of order.

    ``values`` must be sorted.  Each merged block starts with half a row of either kind, so no chance is exactly 0 or 1.
    """
    blocks: list[list[float]] = []
    for g, n in zip(good, rows, strict=True):
        blocks.append([g, n, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            g2, n2, k2 = blocks.pop()
            blocks[-1] = [blocks[-1][0] + g2, blocks[-1][1] + n2, blocks[-1][2] + k2]
    fitted = np.concatenate([np.full(int(k), (g + 0.5) / (n + 1)) for g, n, k in blocks])
    return np.maximum.accumulate(fitted)


def fit(labelled: DataFrame, key: str, max_rows: int = TRAINING_ROWS) -> QualityModel | None:
    """A model from rows with the statistics and ``label`` (1 good, 0 bad), at most about ``max_rows`` of them, chosen by a hash of ``key``.

    A quarter of the rows calibrates the rest.  None without rows of both kinds.
    """
    names = list(statistics())
    kinds = labelled.agg(F.count("*"), F.min("label"), F.max("label")).first()
    if kinds[0] == 0 or kinds[1] == kinds[2]:
        return None
    lot = F.pmod(F.xxhash64(key), F.lit(1 << 30))
    rows = labelled.where(lot < F.lit(min(1.0, max_rows / kinds[0]) * (1 << 30)))
    spread = rows.agg(*(F.avg(n) for n in names), *(F.stddev_pop(n) for n in names)).first()
    model = QualityModel(np.array(spread[: len(names)]), np.maximum(np.array(spread[len(names) :]), 1e-6))
    calibrating = F.pmod(F.xxhash64(key, F.lit("calibration")), F.lit(4)) == 0

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((_FEATURES + 1, _FEATURES + 2))
        for batch in batches:
            x = model.features(_matrix(batch, names))
            total += x.T @ np.column_stack([x, batch.column("label").to_numpy(zero_copy_only=False)])
        if total.any():
            yield pa.RecordBatch.from_pydict({"line": list(range(len(total))), "sums": list(total)})

    parts = rows.where(~calibrating).select(*names, "label").mapInArrow(summed, "line bigint, sums array<double>")
    cells = parts.select("line", F.posexplode("sums")).groupBy("line", "pos").agg(F.sum("col")).collect()
    system = np.zeros((_FEATURES + 1, _FEATURES + 2))
    for line, pos, value in cells:
        system[line, pos] = value
    gram = system[:, :-1] + _RIDGE * max(1.0, system[-1, -2]) / _FEATURES * np.eye(_FEATURES + 1)
    model.weights = np.linalg.solve(gram, system[:, -1])

    def valued(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bins = np.clip(np.round(model.value(_matrix(batch, names)) * _BINS), -_BINS, 2 * _BINS)
            yield pa.RecordBatch.from_arrays([pa.array(bins.astype(np.int64)), batch.column("label")], names=["bin", "label"])

    curve = rows.where(calibrating).select(*names, "label").mapInArrow(valued, "bin bigint, label double")
    curve = curve.groupBy("bin").agg(F.sum("label").alias("good"), F.count("*").alias("n")).orderBy("bin").toPandas()
    model.raw = curve["bin"].to_numpy(float) / _BINS if len(curve) else np.array([0.0, 1.0])
    model.chance = rising_fit(model.raw, curve["good"].to_numpy(float), curve["n"].to_numpy(float)) if len(curve) else np.array([0.0, 1.0])
    return model


def score(docs: DataFrame, labels: DataFrame, training: Column, key: str = "doc_id", max_rows: int = TRAINING_ROWS) -> DataFrame:
    """``key``, score (0 to 1) and predicted (1 if the score is 0.5 or more, else 0) of every whole text.

    ``labels`` has ``key`` and quality (1 good, 0 bad; null does not count, of several the mean decides), and is only used
    for documents where ``training`` holds.  Null texts are scored like empty ones.  Without labels of both kinds every score is 0.5.
    """
    names = list(statistics())
    stats = stored(measure(docs, key).select(key, *(c.alias(n) for n, c in statistics().items())), "quality-statistics")
    known = labels.where("quality is not null").groupBy(key).agg(F.avg("quality").alias("label"))
    known = known.withColumn("label", F.when(F.col("label") >= 0.5, 1.0).otherwise(0.0))
    model = fit(stored(stats.where(training).join(known, key), "quality-training"), key, max_rows)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = model.score(_matrix(batch, names)) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays([batch.column(key), pa.array(values)], names=[key, "score"])

    result = stats.mapInArrow(scored, f"`{key}` {docs.schema[key].dataType.simpleString()}, score double")
    return result.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
