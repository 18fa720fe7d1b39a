"""Exact k nearest binary codes by incremental multi-index hashing.

A 64-bit code is cut into four segments with an index each. If two codes differ in at most 4r + 3 bits,
one of their segments differs in at most r, so looking up all segment values within radius r finds every code
up to that distance. The radius grows until the k-th verified distance is covered; then nothing nearer can be left.

Codes are dealt into blocks of bounded size, and every block of queries meets every block of codes.
Each meeting returns k rows per query, which are merged.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.llm.tables import read_corpus

BITS, SEGMENTS = 64, 4
WIDTH = BITS // SEGMENTS
K = 10
CODE_ROWS = 1 << 16
QUERY_ROWS = 1 << 12
QUERY_STEP = 50


@lru_cache(maxsize=WIDTH + 1)
def _masks(radius: int) -> np.ndarray:
    """All segment values with ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in itertools.combinations(range(WIDTH), radius)], np.int64)


class SegmentIndex:
    """For each segment, the codes in the order of its value."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        self.orders, self.cuts = [], []
        for s in range(SEGMENTS):
            values = self._segment(codes, s)
            self.orders.append(np.argsort(values, kind="stable"))
            self.cuts.append(np.r_[0, np.cumsum(np.bincount(values, minlength=1 << WIDTH))])

    @staticmethod
    def _segment(codes: np.ndarray, s: int) -> np.ndarray:
        return (codes >> np.uint64(s * WIDTH) & np.uint64((1 << WIDTH) - 1)).astype(np.int64)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the k nearest codes; of equal distances the smaller place first."""
        k = min(k, len(self.codes))
        found, far = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for radius in range(WIDTH + 1):
            parts = [found]
            for s in range(SEGMENTS):
                values = int(self._segment(np.array([code]), s)[0]) ^ _masks(radius)
                low, high = self.cuts[s][values], self.cuts[s][values + 1]
                full = high > low
                low, size = low[full], (high - low)[full]
                ends = np.cumsum(size)
                parts.append(self.orders[s][np.arange(size.sum()) + np.repeat(low - ends + size, size)])
            found = np.unique(np.concatenate(parts))
            far = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
            if len(found) >= k and np.partition(far, k - 1)[k - 1] < SEGMENTS * (radius + 1):
                break
        order = np.lexsort((found, far))[:k]
        return found[order], far[order]


def _meet(k: int):
    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        """The k nearest of one block of codes for one block of queries."""
        none = not (left.num_rows and right.num_rows)
        right = right.sort_by("id")
        codes, ids = right["code"].to_numpy().view(np.uint64), right["id"].to_numpy()
        index = None if none else SegmentIndex(codes)
        out = [] if none else [index.nearest(c, k) for c in left["code"].to_numpy().view(np.uint64)]
        sizes = [len(p) for p, _ in out]
        return pa.table({"query_id": np.repeat(left["id"].to_numpy()[:len(out)], sizes).astype(np.int64),
                         "neighbour_id": ids[np.concatenate([p for p, _ in out])] if out else np.zeros(0, np.int64),
                         "distance": pa.array(np.concatenate([d for _, d in out]) if out else np.zeros(0, np.int64), pa.int32())})
    return meet


def nearest_codes(queries: DataFrame, codes: DataFrame, k: int = K) -> DataFrame:
    """The k nearest codes of each query by Hamming distance, exactly.

    Both tables need id and code (64 bits as long); rows with a null in either are left out. Returns query_id, rank (1 to k),
    neighbour_id and distance; equal distances go by id, and a query that is among the codes finds itself. With fewer than k
    codes all are returned. Codes that share an id are rows of their own; queries that share one get a single
    list, of the k nearest to any of them. An empty table gives no rows.
    """
    queries, codes = (df.select(F.col("id").cast("long"), "code").dropna() for df in (queries, codes))
    blocks = lambda df, rows: max(1, -(-df.count() // rows))
    across, down = blocks(queries, QUERY_ROWS), blocks(codes, CODE_ROWS)
    part = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("across", part(across)).withColumn("down", each(down))
    right = codes.withColumn("down", part(down)).withColumn("across", each(across))
    near = left.groupBy("across", "down").cogroup(right.groupBy("across", "down")).applyInArrow(_meet(k), "query_id long, neighbour_id long, distance int")
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "neighbour_id"))
    return near.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "neighbour_id", "distance")


def _signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = []
        for vector in batch["embedding"]:
            own = vector.values.to_numpy(zero_copy_only=False) if vector.is_valid else np.zeros(0)
            usable = len(own) == BITS and np.isfinite(own).all() and own.any()
            codes.append(int(np.packbits(own > 0).view(np.int64)[0]) if usable else None)
        yield pa.record_batch({"id": batch["vec_id"].cast(pa.int64()), "code": pa.array(codes, pa.int64())})


def sign_codes(vectors: DataFrame) -> DataFrame:
    """One bit per component of a 64-dimensional vector, set where it is positive; null for vectors without direction or of another length."""
    return vectors.select("vec_id", "embedding").mapInArrow(_signs, "id long, code long")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest codes of every fiftieth row of ``embeddings`` among all rows."""
    codes = sign_codes(read_corpus(spark, folder, "embeddings"))
    return nearest_codes(codes.where(F.col("id") % QUERY_STEP == 0), codes)
