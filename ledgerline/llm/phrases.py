"""Phrases that occur together more often than their parts suggest, mined per language.

All phrases of a corpus are too many to count, but a phrase can only be frequent if the phrases one word shorter inside it
are.  A sample of the documents proposes frequent phrases first.  One pass over the whole corpus then counts every phrase
whose two shorter parts were proposed: those proposed and those just beyond them, their negative border.  Frequent phrases
found beyond the proposals may have longer frequent phrases behind them.  If there are any, a further pass counts what only
they allow; it follows each phrase that it counts for the first time to the longer ones, so nothing is open after it.  The
sample decides how much is counted, never which phrases are found.

The passes count 64-bit hashes and know the proposals as a bit table of fixed size, so what is sent to the tasks does not
grow with the corpus; a phrase that meets another one's bit is only counted without need.  A last pass reads the words of
the frequent phrases.  The texts are dealt into groups by what they say, and counting notes one group that has the phrase, so
only texts of that group are asked for it.  Two phrases of a corpus share a hash with a chance of about 2**-64.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.tables import stored
from ledgerline.llm.words import hash_bytes, mix, text_bytes

_CHUNK_BYTES = 4 << 20
_HASHED_BYTES = 1 << 19
_TABLE_BITS = 1 << 26
_GROUP_BITS = 8
_GROUP_AT = 18  # the top bits of a place in the table
_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?\n\v\f\r"]] = True
_BLANKS = _BREAKS.copy()
_BLANKS[[*b" \t"]] = True
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class PhraseRule:
    """Phrases of 2 to ``longest`` words with ``min_count`` occurrences; one inside a longer phrase that has ``absorbed``
    percent of its occurrences is left out."""

    longest: int = 4
    min_count: int = 30
    absorbed: int = 80
    sample: float = 0.1
    sample_count: int = 2


@dataclass
class _Chunk:
    """Word hashes of some texts, and the piece of text that each word is in; no piece goes on in the next text."""

    data: np.ndarray
    begin: np.ndarray
    hashes: np.ndarray
    piece: np.ndarray
    doc: np.ndarray

    def groups(self) -> np.ndarray:
        """For each word the group of its text, a small number that only the words of the text and its language decide."""
        first = np.flatnonzero(np.diff(self.doc, prepend=-1))
        sums = np.add.reduceat(self.hashes, first) if len(first) else self.hashes
        return np.repeat(mix(sums) >> np.uint64(64 - _GROUP_BITS), np.diff(first, append=len(self.doc)))

    def ids(self, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the hashes of the phrases that start at each word, and whether they stay in one piece."""
        ids, inside = mix(self.hashes), np.ones(len(self.hashes), bool)
        yield 1, ids, inside
        for n in range(2, longest + 1):
            ids = mix(ids[:-1] * _FACTOR + self.hashes[n - 1 :]) if len(ids) else ids
            inside = self.piece[: len(ids)] == self.piece[n - 1 :] if len(ids) else inside[:0]
            yield n, ids, inside


def _hashed(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first bytes of the words, from a few texts at a time, as hashing takes many times their size."""
    found, lo = [], 0
    while lo < len(at) - 1:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + _HASHED_BYTES, "right")) - 1)
        hashes, begin = hash_bytes(data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo], True, _BLANKS)
        found.append((hashes, begin + at[lo]))
        lo = hi
    hashes, begin = zip(*found, strict=True)
    return np.concatenate(hashes), np.concatenate(begin)


def _chunks(batch: pa.RecordBatch) -> Iterator[tuple[int, _Chunk]]:
    """The batch's texts, a few megabytes at a time, hashed together with their language, and the place of the first one."""
    at, data = text_bytes(batch.column("text"))
    langs = batch.column("lang").dictionary_encode()
    salts = np.array([int.from_bytes(hashlib.blake2b(v.encode(), digest_size=8).digest(), "little") for v in langs.dictionary.to_pylist()], np.uint64)
    salt, lo = salts[langs.indices.to_numpy()], 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(at, at[lo] + _CHUNK_BYTES, "right")) - 1)
        own, bounds = data[at[lo] : at[hi]], at[lo : hi + 1] - at[lo]
        hashes, begin = _hashed(own, bounds)
        doc = np.searchsorted(bounds, begin, "right") - 1
        piece = np.cumsum(_BREAKS[own], dtype=np.int32)[begin] + doc
        yield lo, _Chunk(own, begin, hashes + salt[lo:hi][doc], piece, doc)
        lo = hi


def _has(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    bit = ids % np.uint64(_TABLE_BITS)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)


def _in_group(table: np.ndarray, ids: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Whether the table has both marks that ``_group_marks`` gives a phrase and its group."""
    group = groups << np.uint64(_GROUP_AT)
    return _has(table, ids ^ group) & _has(table, ids >> np.uint64(26) ^ group)


def _group_marks(phrases: DataFrame) -> DataFrame:
    group = F.shiftleft(F.col("text_group").cast("long"), _GROUP_AT)
    marks = F.array(F.col("id").bitwiseXOR(group), F.shiftrightunsigned("id", 26).bitwiseXOR(group))
    return phrases.select(F.explode(marks).alias("id"))


def _counted(longest: int, before, now, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(words, id, text_group, n): how often each phrase occurs whose two parts are in the table ``now``, if there is one, and
    the group of a text that has it.

    With a table ``before``, only phrases it did not allow are counted, and these allow longer ones in turn.
    """
    for batch in batches:
        for _, chunk in _chunks(batch):
            open_before = open_now = None
            groups = chunk.groups()
            for n, ids, inside in chunk.ids(longest):
                allowed = inside if open_now is None else inside & open_now[:-1] & open_now[1:]
                fresh = allowed
                if before is not None:
                    earlier = inside if open_before is None else inside & open_before[:-1] & open_before[1:]
                    fresh = allowed & ~earlier
                    open_before = earlier & _has(before.value, ids)
                    open_now = allowed & (_has(now.value, ids) | fresh)
                elif now is not None:
                    open_now = allowed & _has(now.value, ids)
                at = np.flatnonzero(fresh)
                at = at[np.argsort(ids[at])]
                found = ids[at]
                first = np.flatnonzero(np.append(True, found[1:] != found[:-1])) if len(at) else at
                if len(first):
                    columns = [pa.array(np.full(len(first), n, np.int32)), pa.array(found[first].view(np.int64))]
                    columns += [pa.array(groups[at[first]].astype(np.int16)), pa.array(np.diff(first, append=len(at)))]
                    yield pa.RecordBatch.from_arrays(columns, names=["words", "id", "text_group", "n"])


def _named(longest: int, table, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, lang, phrase, n): each phrase that the table has for the group of a text, once a task, and the number of words of a text
    without a phrase."""
    schema = pa.schema([("id", pa.int64()), ("lang", pa.string()), ("phrase", pa.string()), ("n", pa.int64())])
    seen = [np.zeros(0, np.uint64)] * (longest + 1)
    for batch in batches:
        for lo, chunk in _chunks(batch):
            langs, text = batch.column("lang"), chunk.data.tobytes().translate(_LOWER)
            ends = np.append(chunk.begin[1:], len(text))
            docs, sizes = np.unique(chunk.doc, return_counts=True)
            rows = [(None, langs[lo + d].as_py(), None, n) for d, n in zip(docs.tolist(), sizes.tolist(), strict=True)]
            groups = chunk.groups()
            for n, ids, inside in chunk.ids(longest):
                at = np.flatnonzero(inside)
                at = at[_in_group(table.value, ids[at], groups[at])]
                found, first = np.unique(ids[at], return_index=True)
                new = ~np.isin(found, seen[n], assume_unique=True)
                seen[n] = np.concatenate([seen[n], found[new]])
                for i, key in zip(at[first[new]].tolist(), found[new].view(np.int64).tolist(), strict=True):
                    words = text[chunk.begin[i] : ends[i + n - 1]].rstrip(b" \t\n\v\f\r.,;:!?").split()
                    rows.append((key, langs[lo + int(chunk.doc[i])].as_py(), b" ".join(words).decode(), None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _bits(ids: DataFrame) -> np.ndarray:
    """The bit table of ``ids``; tasks combine it, so at most its fixed size reaches the driver."""
    bit = F.col("id").bitwiseAND(F.lit(_TABLE_BITS - 1))
    slots = ids.select(F.shiftright(bit, 6).alias("slot"), F.expr("shiftleft(1L, cast(id & 63 as int))").alias("bit"))
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(_TABLE_BITS // 64, np.uint64)
    table[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def phrase_counts(docs: DataFrame, rule: PhraseRule = PhraseRule(), text: str = "text", lang: str = "lang") -> DataFrame:
    """lang, phrase, words and n of all words and phrases with ``min_count`` occurrences; a null phrase counts all words.

    Occurrences may overlap and stay between punctuation marks and line ends.  Counts cover all documents.
    """
    docs = docs.select(F.col(text).alias("text"), F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"))
    context = docs.sparkSession.sparkContext

    def count(rows: DataFrame, before, now, least: int, purpose: str) -> DataFrame:
        found = rows.mapInArrow(lambda b: _counted(rule.longest, before, now, b), "words int, id bigint, text_group smallint, n bigint")
        return stored(found.groupBy("words", "id").agg(F.min("text_group").alias("text_group"), F.sum("n").alias("n")).where(F.col("n") >= least), purpose)

    parts = F.col("words") < rule.longest
    proposed = _bits(count(docs.sample(rule.sample, seed=1), None, None, rule.sample_count, "proposed-phrases").where(parts))
    first = context.broadcast(proposed)
    frequent = count(docs, None, first, rule.min_count, "frequent-phrases")
    both = proposed | _bits(frequent.where(parts))
    if (both != proposed).any():
        frequent = frequent.unionByName(count(docs, first, context.broadcast(both), rule.min_count, "phrases-beyond"))
    known = context.broadcast(_bits(_group_marks(frequent)))
    named = stored(docs.mapInArrow(lambda b: _named(rule.longest, known, b), "id bigint, lang string, phrase string, n bigint"), "phrase-texts")
    texts = named.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(F.struct("lang", "phrase")).alias("text"))
    totals = named.where(F.col("id").isNull()).groupBy("lang").agg(F.lit(None).cast("string").alias("phrase"), F.lit(0).alias("words"), F.sum("n").alias("n"))
    return stored(frequent.join(texts, "id").select("text.lang", "text.phrase", "words", "n").unionByName(totals), "phrase-counts")


def _joined(words: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def top_phrases(
    docs: DataFrame, rule: PhraseRule = PhraseRule(), top: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``a`` counts the phrase, ``l`` and ``r`` the two parts of its weakest cut, ``n`` all words of the language; the score is
    2,000,000 a / (l + r), rounded down, so a phrase whose parts never occur apart has a million.  Equal scores are ordered
    by ``a``, then by phrase; of equal cuts the first counts.

    A to Z count as a to z.  A null language is ``und``, a null text is empty, repeated rows count each time, other columns
    are ignored, and a corpus without frequent phrases, or without rows, gives an empty result.
    """
    counts = phrase_counts(docs, rule, text, lang)
    words = F.split("phrase", " ")
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"), words.alias("w"))
    part = counts.where(F.col("phrase").isNotNull()).select("lang", "phrase", "n")
    cuts = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _joined(F.col("w"), F.lit(1), F.col("k")).alias("left"), _joined(F.col("w"), F.col("k") + 1, F.size("w")).alias("right")
    )
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
    cuts = cuts.join(part.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    score = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    spans = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda m: F.transform(F.sequence(F.lit(1), F.col("words") - m + 1), lambda i: _joined(F.col("w"), i, m))))
    inner = phrases.where("words > 2").select("lang", "a", F.explode(spans).alias("phrase"))
    longer = inner.groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    alone = F.col("longer").isNull() | (F.expr("cast(longer as decimal(20,0)) * 100") < F.col("a").cast("decimal(20,0)") * rule.absorbed)
    total = F.broadcast(counts.where(F.col("phrase").isNull()).select("lang", F.col("n").alias("n")))  # one row a language
    kept = scored.join(longer, ["lang", "phrase"], "left").where(alone).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.join(total, "lang").select("lang", "rank", "phrase", *(F.col(c).cast("long").alias(c) for c in ("a", "l", "r", "n", "score")))
