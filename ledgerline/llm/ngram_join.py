"""Exact Jaccard join of documents on word n-grams, by partitioning the universe of n-grams.

Two sets that are similar enough differ in at most d elements.  If all elements are
dealt by hash into d + 1 segments, one segment must hold the same elements in both
sets (pigeonhole), so it suffices to compare documents that agree on a segment.  The
number of segments depends on the size of the sets: sizes are grouped into bands, and a
document is indexed for its own band and for a larger one it can still be similar to.

A segment that is empty in many documents tells nothing, so no budget is spent on it.
Its share goes to the next segment, which is then also indexed with each single element
left out: if both documents have the same empty segments, either another segment
agrees, or a segment after an empty one differs in a single element.

Documents that agree on a segment are compared with one of them first, and with each
other only where that has left them in different groups.  So a group of copies costs
links in proportion to its size.  Sketches rule out most pairs that agree by chance, and
every pair left is verified on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import components
from ledgerline.llm.tables import Steps, stored
from ledgerline.llm.words import hashed_words, mix

_SKETCH = 16
_FINE_SKETCH = 256
_LONG = 1024
_STAR_ROUNDS = 3
_MOST_SENT = 500_000


@dataclass(frozen=True)
class Similarity:
    """Documents match when they share at least ``percent`` percent of the ``words``-word shingles that either has."""

    words: int = 5
    percent: int = 80


def band_limits(largest: int) -> np.ndarray:
    """Upper limits of the size bands: each a quarter above the one before, starting with one size per band."""
    limits = [0, 1]
    while limits[-1] < largest:
        limits.append(max(limits[-1] + 1, limits[-1] * 5 // 4))
    return np.array(limits)


def _segments(limit: np.ndarray, percent: int) -> np.ndarray:
    """One more than the elements in which two similar sets of at most ``limit`` elements can differ."""
    return (100 - percent) * 2 * limit // (100 + percent) + 1


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each document's place in the column and its sorted distinct shingle hashes."""
    for part in hashed_words(texts, lower=True):
        grams, whole = part.grams(words)
        for i in range(part.hi - part.lo):
            a, b = part.first[i], part.first[i + 1]
            if b - a >= words:
                own = np.sort(grams[a:b][whole[a:b]])
                yield part.lo + i, own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif b > a:
                scale = np.array([pow(0x9E3779B97F4A7C15, k + 1, 1 << 64) for k in range(b - a)], np.uint64)
                yield part.lo + i, mix((part.hashes[a:b] * scale).sum(keepdims=True))
            else:
                yield part.lo + i, np.zeros(0, np.uint64)


def _set_id(elements: np.ndarray) -> int:
    return int(mix((mix(elements ^ np.uint64(0x5BF03635)).sum(keepdims=True)) + np.uint64(len(elements))).view(np.int64)[0])


def signatures(elements: np.ndarray, percent: int, limits: np.ndarray) -> np.ndarray:
    """Keys that two sets share if they are similar enough, apart from chance matches."""
    size, keys = len(elements), []
    band = int(np.searchsorted(limits, size))
    while band < len(limits) and (100 * size >= percent * (limits[band - 1] + 1) or limits[band - 1] < size):
        count = int(_segments(limits[band], percent))
        salt = mix(np.arange(count, dtype=np.uint64) + np.uint64(band << 40))
        segment = ((elements >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)).astype(np.int64)
        values = mix(elements + np.uint64(band))
        bounds = np.searchsorted(segment, np.arange(count + 1))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)])
        totals = sums[bounds[1:]] - sums[bounds[:-1]]
        empty = np.diff(bounds) == 0
        keys.append(mix(totals + salt)[~empty])
        for at in np.flatnonzero(empty):
            after = (at + 1) % count
            left_out = totals[after] - values[bounds[after] : bounds[after + 1]]
            keys.append(mix(np.append(left_out, totals[after]) ^ salt[at]))
        band += 1
    return np.concatenate(keys).view(np.int64)


def _described(rule: Similarity, keep: str, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, ids = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows, np.int64)
        for at, elements in _sets(batch.column("text"), rule.words):
            sizes[at], ids[at] = len(elements), _set_id(elements)
        yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(sizes), pa.array(ids)], names=[keep, "n_shingles", "set_id"])


def _signed(rule: Similarity, limits: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, set_id) rows; a set that repeats within the task is given once."""
    seen: set[int] = set()
    for batch in batches:
        keys, ids, size = [], [], 0
        for _, elements in _sets(batch.column("text"), rule.words):
            if len(elements) and (own := _set_id(elements)) not in seen:
                seen.add(own)
                keys.append(signatures(elements, rule.percent, limits))
                ids.append(np.full(len(keys[-1]), own))
                size += len(keys[-1])
            if size > 500_000:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], names=["key", "set_id"])
                keys, ids, size = [], [], 0
        if keys:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), pa.array(np.concatenate(ids))], names=["key", "set_id"])


def _open_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of (key, set_id) rows in this order, those whose key several sets have, each once.

    The last row of a batch waits for the next batch, so memory does not depend on how many sets share a key.
    """
    last, last_open = np.zeros((2, 0), np.int64), False
    for batch in batches:
        rows = np.concatenate([last, [batch.column(0).to_numpy(), batch.column(1).to_numpy()]], axis=1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(axis=0)])]
        same = rows[0, 1:] == rows[0, :-1]
        several = np.concatenate([[last_open], same]) | np.concatenate([same, [False]])
        last, last_open = rows[:, -1:], bool(several[-1])
        found = rows[:, :-1][:, several[:-1]]
        yield pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], names=["key", "set_id"])
    if last_open:
        yield pa.RecordBatch.from_arrays([pa.array(last[0]), pa.array(last[1])], names=["key", "set_id"])


def _sketch(elements: np.ndarray, longs: int) -> np.ndarray:
    """The parity of the number of elements in each of 64 classes per long."""
    odd = np.bincount((elements & np.uint64(64 * longs - 1)).astype(np.int64), minlength=64 * longs) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


_SKETCHED = pa.schema(
    [("set_id", pa.int64()), ("size", pa.int32()), ("sketch", pa.list_(pa.int64())), ("fine", pa.list_(pa.int64())), ("text", pa.string())]
)


def _sketched(rule: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts with the id, size and sketch of their sets.  A long set fills its sketch, so it has a finer one too."""
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            texts = batch.column("text").slice(start, 256)
            rows = [
                (_set_id(e), len(e), _sketch(e, _SKETCH), _sketch(e, _FINE_SKETCH) if len(e) > _LONG else None) for _, e in _sets(texts, rule.words)
            ]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), _SKETCHED.types[:4], strict=True)]
            yield pa.RecordBatch.from_arrays([*columns, texts.cast(pa.string())], schema=_SKETCHED)


def _listed(rule: Similarity, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(set_id, elements): the sets themselves."""
    schema = pa.schema([("set_id", pa.int64()), ("elements", pa.list_(pa.int64()))])
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            rows = [(_set_id(e), e.view(np.int64)) for _, e in _sets(batch.column("text").slice(start, 256), rule.words)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


def _may_match(percent: int, a: str, b: str) -> Column:
    """False only for pairs that cannot be similar: two sets differ in at least as many elements as their sketches do in bits."""
    bits = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(_SKETCH))
    return F.expr(f"({100 + percent}) * ({bits}) <= {100 - percent} * ({a}.size + {b}.size)")


def _may_match_finely(percent: int, a: str, b: str) -> Column:
    """The same by the finer sketches, where both sets have one."""
    bits = f"aggregate(zip_with({a}.fine, {b}.fine, (p, q) -> bit_count(p ^ q)), 0, (n, k) -> n + k)"
    return F.expr(f"coalesce(({100 + percent}) * {bits} <= {100 - percent} * ({a}.size + {b}.size), true)")


def _verified(steps: Steps, pairs: DataFrame, sets: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs (a, b) that are similar, compared on their full sets.

    Only sets that are still in a pair after a look at the finer sketches are listed and move between tasks; a short list of
    pairs is sent to all tasks to find them.
    """
    pairs = steps.keep(pairs, "candidate-pairs")
    fine = sets.where("fine is not null").select("set_id", F.struct("size", "fine").alias("s"))
    x, y = fine.select(F.col("set_id").alias("a"), F.col("s").alias("x")), fine.select(F.col("set_id").alias("b"), F.col("s").alias("y"))
    pairs = steps.keep(pairs.join(x, "a", "left").join(y, "b", "left").where(_may_match_finely(rule.percent, "x", "y")).select("a", "b"), "candidate-pairs")
    named = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    texts = sets.select("set_id", "text").join(F.broadcast(named) if pairs.count() <= _MOST_SENT else named, "set_id", "left_semi")
    lists = steps.keep(texts.select("text").mapInArrow(lambda b: _listed(rule, b), "set_id bigint, elements array<bigint>"), "shingle-lists")
    left = lists.select(F.col("set_id").alias("a"), F.col("elements").alias("left"))
    right = lists.select(F.col("set_id").alias("b"), F.col("elements").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    return pairs.join(left, "a").join(right, "b").where(100 * both >= rule.percent * (F.size("left") + F.size("right") - both)).select("a", "b")


def similar_groups(docs: DataFrame, rule: Similarity = Similarity(), key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``key``, n_shingles, and component_id, the smallest ``key`` that can be reached over similar documents.

    Words are compared without regard to the case of A to Z.  A text shorter than a shingle is one shingle; a text without
    words has none and matches nothing, not even another such text.  Whole texts are compared, and every similar pair of
    different sets is either found or already connected through others.
    """
    docs = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    key_type = docs.schema["_key"].dataType.simpleString()
    described = stored(docs.mapInArrow(lambda b: _described(rule, "_key", b), f"_key {key_type}, n_shingles bigint, set_id bigint"), "shingle-sets")
    steps = Steps(docs.sparkSession)
    limits = band_limits(int(described.agg(F.max("n_shingles")).first()[0] or 1))

    # Dealt and sorted by key once, so that one look at neighbouring rows tells which keys several sets have.
    signed = docs.select("text").mapInArrow(lambda b: _signed(rule, limits, b), "key bigint, set_id bigint")
    ordered = signed.repartition("key").sortWithinPartitions("key", "set_id")
    members = steps.keep(ordered.mapInArrow(_open_keys, "key bigint, set_id bigint"), "open-signatures")

    groups = steps.keep(members.select("set_id").distinct().withColumn("component", F.col("set_id")), "similar-groups")
    first = described.join(groups, "set_id", "left_semi").groupBy("set_id").agg(F.min("_key").alias("_key"))
    texts = docs.join(first, "_key", "left_semi")
    sketched = "set_id bigint, size int, sketch array<bigint>, fine array<bigint>, text string"
    sets = steps.keep(texts.select("text").mapInArrow(lambda b: _sketched(rule, b), sketched).dropDuplicates(["set_id"]), "sketched-texts")
    brief = sets.select("set_id", F.struct("size", "sketch").alias("s"))
    links = None
    for turn in range(_STAR_ROUNDS + 1):
        placed = members.select("key", "set_id").join(groups, "set_id")
        open_keys = placed.groupBy("key").agg(
            F.min("component").alias("low"), F.max("component").alias("high"), F.min_by("set_id", F.xxhash64("set_id", F.lit(turn))).alias("hub")
        ).where("low < high").select("key", "hub")
        members = steps.keep(placed.join(open_keys, "key"), "open-signatures")
        if members.isEmpty():
            break
        if turn < _STAR_ROUNDS:
            pairs = members.where("set_id <> hub").select(F.least("set_id", "hub").alias("a"), F.greatest("set_id", "hub").alias("b")).distinct()
            pairs = pairs.join(brief.select(F.col("set_id").alias("a"), F.col("s").alias("x")), "a").join(brief.select(F.col("set_id").alias("b"), F.col("s").alias("y")), "b")
            pairs = pairs.where(_may_match(rule.percent, "x", "y")).select("a", "b")
        else:
            rest = members.join(brief, "set_id")
            x = rest.select("key", F.col("set_id").alias("a"), F.col("component").alias("ca"), F.col("s").alias("x"))
            y = rest.select("key", F.col("set_id").alias("b"), F.col("component").alias("cb"), F.col("s").alias("y"))
            pairs = x.join(y, "key").where((F.col("ca") < F.col("cb")) & _may_match(rule.percent, "x", "y")).select("a", "b").distinct()
        found = _verified(steps, pairs, sets, rule)
        links = steps.keep(found if links is None else links.unionByName(found), "similar-pairs")
        linked = components(links).withColumnRenamed("node", "set_id").withColumnRenamed("component", "_linked")
        groups = steps.keep(groups.join(linked, "set_id", "left").select("set_id", F.coalesce("_linked", "set_id").alias("component")), "similar-groups")
    steps.drop("open-signatures", "sketched-texts", "shingle-lists", "candidate-pairs", "similar-pairs")
    placed = described.join(groups, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("_key").alias("_least"))
    result = placed.join(smallest, "component", "left")
    alone = F.col("n_shingles") == 0
    return result.select(F.col("_key").alias(key), "n_shingles", F.when(alone, F.col("_key")).otherwise(F.col("_least")).alias("component_id"))
