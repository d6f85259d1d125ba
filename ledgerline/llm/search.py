"""Exact nearest vectors by inner product over a bit-sliced index.

Components are stored as integers, cut into bit slices: slice b of a block of vectors
holds bit b of every component as a bitmap.  A query's score is the sum of its own
components over the set bits of each slice, weighted by the slice's value.  Slices
are added from the most significant one down.  Before the last ones, each vector's
possible score has narrowed to a range; only vectors whose range reaches the best
``k`` lower ends can still be among the results, and those are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ledgerline.llm.tables import stored

SCALE = 64
_QUERY_BLOCK, _ROW_BLOCK, _STRIP = 2048, 8192, 256
_OPEN_SLICES = 1
HITS = "query_id bigint, vec_id bigint, score bigint"
_HITS_ARROW = pa.schema([(n, pa.int64()) for n in ("query_id", "vec_id", "score")])


def usable(vector: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))), F.lit(False))


def quantised(vector: Column) -> Column:
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("bigint"))


class SlicedBlock:
    """Bit slices of a block of integer vectors, least significant first; the last one carries the sign."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.values = ids[order], values[order]
        bits = max(1, int(max(values.max(initial=0), -values.min(initial=0) - 1)).bit_length() + 1)
        self.bitmaps = [np.packbits((self.values >> b) & 1, axis=0).astype(np.uint8) for b in range(bits)]
        self.weights = [1 << b for b in range(bits - 1)] + [-(1 << (bits - 1))]

    def top(self, queries: np.ndarray, query_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position of the query, id and score of the best ``k`` vectors of the block for each query, its own id left out."""
        n = len(self.ids)
        exact = np.abs(queries).sum(axis=1).max(initial=0) * max(map(abs, self.weights)) * 2
        kind = np.float32 if exact < 1 << 24 else np.float64
        if exact >= 1 << 53:
            kind = object
        left = queries.astype(kind)
        sums = np.zeros((len(queries), n), kind)
        closed = min(_OPEN_SLICES, len(self.bitmaps) - 1)
        for b in range(len(self.bitmaps) - 1, closed - 1, -1):
            bits = np.unpackbits(self.bitmaps[b], axis=0, count=n).astype(kind)
            sums += (left * self.weights[b]) @ bits.T
        sums[query_ids[:, None] == self.ids[None, :]] = -(2.0 ** (23 if kind is np.float32 else 60)) * 1.9
        rest = (1 << closed) - 1
        slack = (rest * np.abs(queries).sum(axis=1)).astype(kind)
        bar = np.partition(sums, n - k, axis=1)[:, n - k] if n > k else sums.min(axis=1, initial=0)
        who, row = np.nonzero(sums >= (bar - slack)[:, None])
        own = query_ids[who] == self.ids[row]
        who, row = who[~own], row[~own]
        return who, self.ids[row], np.einsum("ij,ij->i", queries[who], self.values[row])


def _best(who: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    order = np.lexsort((ids, -scores, who))
    who, ids, scores = who[order], ids[order], scores[order]
    first = np.searchsorted(who, who)
    keep = np.arange(len(who)) - first < k
    return who[keep], ids[keep], scores[keep]


def _block(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    ids = rows.field("id").to_numpy(zero_copy_only=False)
    lists = rows.field("vector")
    widths = lists.value_lengths().to_numpy(zero_copy_only=False)
    values = np.zeros((len(ids), max(1, int(widths.max(initial=0)))), np.int64)
    values[np.arange(values.shape[1])[None, :] < widths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return ids, values


def _searched(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            query_ids, queries = _block(batch.column("queries").slice(i, 1).flatten())
            ids, values = _block(batch.column("rows").slice(i, 1).flatten())
            width = max(queries.shape[1], values.shape[1])
            queries, values = (np.pad(v, ((0, 0), (0, width - v.shape[1]))) for v in (queries, values))
            block = SlicedBlock(ids, values)
            for at in range(0, len(queries), _STRIP):
                strip = slice(at, at + _STRIP)
                who, found, scores = _best(*block.top(queries[strip], query_ids[strip], k), k)
                yield pa.RecordBatch.from_arrays([pa.array(query_ids[strip][who]), pa.array(found), pa.array(scores)], schema=_HITS_ARROW)


def _blocks(vectors: DataFrame, size: int, name: str) -> tuple[DataFrame, int]:
    count = max(1, math.ceil(vectors.count() / size))
    block = F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(f"{name}_block")
    return vectors.groupBy(block).agg(F.collect_list(F.struct("id", "vector")).alias(name)), count


def nearest(queries: DataFrame, rows: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` rows of highest score for every query: query_id, rank from 1, vec_id, score.

    Both inputs have the columns id and vector (integers, see ``quantised``).  A row never answers a query with its own id;
    equal scores go to the smaller id; shorter vectors count as ended by zeros.  Every query block meets every row block in a
    task of its own, and each such pair gives ``k`` rows per query at most.
    """
    query_blocks, n_query = _blocks(queries.select("id", "vector"), _QUERY_BLOCK, "queries")
    row_blocks, n_row = _blocks(rows.select("id", "vector"), _ROW_BLOCK, "rows")
    left = query_blocks.withColumn("rows_block", F.explode(F.sequence(F.lit(0), F.lit(n_row - 1))))
    right = row_blocks.withColumn("queries_block", F.explode(F.sequence(F.lit(0), F.lit(n_query - 1))))
    pairs = left.join(right, ["queries_block", "rows_block"]).select("queries", "rows")
    hits = pairs.mapInArrow(lambda batches: _searched(k, batches), HITS)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_of_every(vectors: DataFrame, every: int = 20, k: int = 20, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Nearest rows of every vector whose id is divisible by ``every``, against all others.

    Vectors that are null, or hold null or non-finite components, take no part.
    """
    index = stored(vectors.where(usable(F.col(vector))).select(F.col(key).alias("id"), quantised(F.col(vector)).alias("vector")), "vectors")
    return nearest(index.where(F.col("id") % every == 0), index, k)
