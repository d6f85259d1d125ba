"""Language identification by prediction by partial matching.

For each language a tree of byte contexts, up to three bytes long, gives the chance
of the next byte; a byte not seen after a context is predicted by the next shorter
one at the price of an escape.  A text belongs to the language whose tree codes all of
its bytes in the fewest bits.  The counts are frozen after fitting, so the trees
become plain tables of code lengths, and scoring is a lookup per byte.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.words import CHUNK_BYTES

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 4000
_LETTER = regex.compile(r"\p{L}")
_PAD = b"   "
_SLOTS = 21


def held_out(key: Column) -> Column:
    """Whether a row is kept from training: a third of all ids, by checksum."""
    return F.crc32(key.cast("string").cast("binary")) % 3 == 1


def _grams(texts: list[str | None]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For runs of texts: first and last text, all four-byte windows as numbers, and where each text's windows start.

    A text is read in lower case after three blanks, so it has one window per byte.
    """
    lo, size, part = 0, 0, []
    for i, text in enumerate([*texts, None]):
        if part and (size >= CHUNK_BYTES or i == len(texts)):
            data = np.frombuffer(b"".join(part), np.uint8).astype(np.uint32)
            keys = (data[:-3] << 24) | (data[1:-2] << 16) | (data[2:-1] << 8) | data[3:]
            ends = np.cumsum([len(p) for p in part])
            inside = np.ones(len(keys), bool)
            for k in range(3):
                inside[ends[:-1] - 3 + k] = False
            yield lo, i, keys[inside], np.concatenate([[0], np.cumsum([len(p) - 3 for p in part])])
            lo, size, part = i, 0, []
        part.append(_PAD + (text or "").lower().encode("utf-8", "replace"))
        size += len(part[-1])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        frame = batch.to_pandas()
        for lang, texts in frame.groupby("lang")["text"]:
            for _, _, keys, _ in _grams(texts.tolist()):
                grams, counts = np.unique(keys, return_counts=True)
                yield pa.RecordBatch.from_pydict({"lang": [lang] * len(grams), "gram": grams.astype(np.int64), "n": counts.astype(np.int64)})


class _Level:
    """Counts after contexts of one length, one column per language."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        self.keys, where = np.unique(keys, return_inverse=True)
        self.counts = np.zeros((len(self.keys), counts.shape[1]))
        np.add.at(self.counts, where, counts)
        self.contexts, self.context_of = np.unique(self.keys >> 8, return_inverse=True)
        total, kinds = np.zeros((2, len(self.contexts), counts.shape[1]))
        np.add.at(total, self.context_of, self.counts)
        np.add.at(kinds, self.context_of, self.counts > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            self.escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0.0)
            self.seen = -np.log2(self.counts / (total + kinds)[self.context_of])


@dataclass
class LanguageModel:
    """Code lengths in bits of bytes after their contexts, per language."""

    languages: list[str]
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, counts: pd.DataFrame) -> LanguageModel:
        """From counts of four-byte windows (lang, gram, n)."""
        languages = sorted(counts["lang"].unique())
        table = np.zeros((len(counts), len(languages)))
        table[np.arange(len(counts)), np.searchsorted(languages, counts["lang"].to_numpy(str))] = counts["n"]
        grams = counts["gram"].to_numpy(np.int64)
        model = cls(languages, [])
        for length in range(4):
            level = _Level(grams & ((1 << 8 * (length + 1)) - 1), table)
            shorter = model._bits(level.keys & ((1 << 8 * length) - 1), length - 1)
            bits = np.where(level.counts > 0, level.seen, level.escape[level.context_of] + shorter)
            model.levels.append((level.keys, bits.astype(np.float32), level.contexts, level.escape.astype(np.float32)))
        model._index()
        return model

    def _bits(self, keys: np.ndarray, length: int) -> np.ndarray:
        """Bits for the last byte of each key after the ``length`` bytes before it."""
        if length < 0:
            return np.full((len(keys), len(self.languages)), 8, np.float32)
        known, bits, contexts, escape = self.levels[length]
        at = np.minimum(np.searchsorted(known, keys), len(known) - 1)
        out, miss = bits[at], np.flatnonzero(known[at] != keys)
        if len(miss):
            keys = keys[miss]
            ctx = np.minimum(np.searchsorted(contexts, keys >> 8), len(contexts) - 1)
            price = np.where((contexts[ctx] == keys >> 8)[:, None], escape[ctx], 0)
            out[miss] = price + self._bits(keys & ((1 << 8 * length) - 1), length - 1)
        return out

    def _index(self) -> None:
        """A direct table for most of the longest windows, as a search per byte would cost far more."""
        known = self.levels[3][0].astype(np.uint32)
        self._slot_key, self._slot_row = np.zeros(1 << _SLOTS, np.uint32), np.full(1 << _SLOTS, -1, np.int32)
        slots = self._slots(known)
        self._slot_key[slots], self._slot_row[slots] = known, np.arange(len(known))

    @staticmethod
    def _slots(keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint32(2654435761)) >> np.uint32(32 - _SLOTS)

    def bits(self, texts: list[str | None]) -> np.ndarray:
        """Code length of each whole text in each language."""
        out = np.zeros((len(texts), len(self.languages)))
        for lo, hi, keys, first in _grams(texts):
            slots = self._slots(keys)
            rows = self._slot_row[slots]
            direct = (self._slot_key[slots] == keys) & (rows >= 0)
            bits = self.levels[3][1][np.where(direct, rows, 0)]
            other = np.flatnonzero(~direct)
            if len(other):
                bits[other] = self._bits(keys[other].astype(np.int64), 3)
            filled = np.flatnonzero(np.diff(first))
            if len(filled):
                out[lo + filled] = np.add.reduceat(bits, first[filled], axis=0, dtype=np.float64)
        return out


def fit(docs: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, key: str = "doc_id") -> LanguageModel | None:
    """A model of the languages in ``lang``, from at most about ``docs_per_language`` documents of each, chosen by a hash of the id.

    Rows without a language or text do not count.  None if nothing is left to learn from.
    """
    labelled = docs.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    shares = F.create_map(*(F.lit(x) for lang, n in sizes for x in (lang, min(1.0, docs_per_language / n))))
    chosen = labelled.where(F.pmod(F.xxhash64(key), F.lit(1 << 30)) < shares[F.col("lang")] * (1 << 30))
    counts = chosen.select("lang", "text").mapInArrow(_counted, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return LanguageModel.fit(counts) if len(counts) else None


def identify(docs: DataFrame, model: LanguageModel | None, text: str = "text") -> DataFrame:
    """``docs`` with lang_pred and score in place of ``text``.

    ``score`` is the chance of the predicted language among the known ones when all are equally likely beforehand.  A text that
    is null or has no letter, or any text without a model, gets ``und`` and 0.
    """
    kept = [c for c in docs.columns if c not in (text, "lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch.column(text).to_pylist()
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            if known and texts:
                bits = known.bits(texts)
                best = bits.argmin(axis=1)
                chance = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                for i, t in enumerate(texts):
                    if t and _LETTER.search(t):
                        names[i], scores[i] = known.languages[best[i]], chance[i]
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(names, pa.string()), pa.array(scores)], names=[*kept, "lang_pred", "score"])

    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept), "lang_pred string", "score double"])
    return docs.select(*kept, text).mapInArrow(run, schema)
