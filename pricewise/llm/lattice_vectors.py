"""Near-duplicate vectors by lattice hashing.

Random projections of a vector to eight dimensions are decoded to the nearest point of the E8 lattice. Two such
points name a cell; each of several tables has cells of its own, and a vector also enters the neighbouring cells that
the second lattice coset gives. Vectors that meet in a cell are compared by cosine in double precision. A pair that
meets in several cells counts in the first of them only.

Measured on random pairs at a cosine of exactly 0.9, ten tables find about 98 of 100; closer pairs are found more often.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.tables import read_corpus, stored
from pricewise.llm.text_hashing import mix

COSINE = 0.9
TABLES = 10
POINTS = 2
PROBES = 2**POINTS
SCALE = 0.8
#: Vectors of a cell that one task compares with as many others.
PART_ROWS = 1024
#: Of these, how many at once.
BLOCK_ROWS = 64


@lru_cache(maxsize=8)
def _directions(size: int) -> np.ndarray:
    """Columns of random rotations, eight for each lattice point."""
    rng, need = np.random.RandomState(size), 8 * POINTS * TABLES
    return np.hstack([np.linalg.qr(rng.normal(size=(size, size)))[0] for _ in range(-(-need // size))])[:, :need] * np.sqrt(size / 8) / SCALE


def _even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points with an even sum."""
    near = np.rint(x)
    rest = x - near
    odd = np.flatnonzero(near.sum(1) % 2)
    worst = np.abs(rest[odd]).argmax(1)
    near[odd, worst] += np.where(rest[odd, worst] >= 0, 1, -1)
    return near


def lattice_points(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Twice the nearest E8 point, and twice the nearest point of the other coset."""
    whole, half = _even(x), _even(x - 0.5) + 0.5
    first = (((x - whole) ** 2).sum(1) <= ((x - half) ** 2).sum(1))[:, None]
    return (2 * np.where(first, whole, half)).astype(np.int64), (2 * np.where(first, half, whole)).astype(np.int64)


def cells(vectors: np.ndarray) -> np.ndarray:
    """Cell names of unit vectors: one row per vector, then tables, then probes."""
    projected = vectors @ _directions(vectors.shape[1])
    weights = mix(np.arange(1, 9)) | np.uint64(1)
    out = np.zeros((len(vectors), TABLES, PROBES), np.uint64)
    for table in range(TABLES):
        out[:, table] = np.uint64(table + 1 + vectors.shape[1] * TABLES)
        for point in range(POINTS):
            at = 8 * (table * POINTS + point)
            names = [(p.astype(np.uint64) * weights).sum(1) for p in lattice_points(projected[:, at:at + 8])]
            for probe in range(PROBES):
                out[:, table, probe] = mix(out[:, table, probe] * np.uint64(31) + names[probe >> point & 1])
    return out.view(np.int64)


def _unit(packed: pa.ChunkedArray | pa.Array) -> np.ndarray:
    rows = np.stack([np.frombuffer(v.as_buffer(), np.float64) for v in packed])
    return rows / np.linalg.norm(rows, axis=1)[:, None]


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as doubles; null for those without a direction."""
    for batch in batches:
        out = []
        for vector in batch["embedding"]:
            own = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid else np.zeros(0)
            top = np.abs(own).max() if len(own) else 0
            out.append((own / top + 0.0).tobytes() if np.isfinite(top) and top > 0 else None)
        yield pa.record_batch({"vec_id": batch["vec_id"].cast(pa.int64()), "vector": pa.array(out, pa.binary())})


def _in_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.array([len(v.as_buffer()) for v in batch["vector"]])
        for size in np.unique(sizes):
            for part in np.array_split(np.flatnonzero(sizes == size), -(-(sizes == size).sum() // 2048)):
                own = batch.take(pa.array(part))
                names = cells(_unit(own["vector"])).reshape(len(part), -1)
                each = np.repeat(np.arange(len(part)), names.shape[1])
                yield pa.record_batch({"cell": names.ravel(), "node": own["node"].take(pa.array(each))})


def _first_cells(a: np.ndarray, b: np.ndarray, cell: np.ndarray) -> np.ndarray:
    """Whether each ``cell`` is the first that the two vectors with these cell names share."""
    open_, out = np.ones(len(a), bool), np.zeros(len(a), bool)
    for table in range(TABLES):
        shared = np.full(len(a), np.iinfo(np.int64).max)
        for i in range(PROBES):
            for j in range(PROBES):
                shared = np.where(a[:, table, i] == b[:, table, j], np.minimum(shared, a[:, table, i]), shared)
        out |= open_ & (shared == cell)
        open_ &= shared == np.iinfo(np.int64).max
    return out


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Sorted rows in tables that hold every pair of parts whole, many small ones at once."""
    rest = None
    for batch in batches:
        if not len(batch):
            continue
        rows = pa.Table.from_batches([batch])
        rows = pa.concat_tables([rest, rows]) if rest else rows
        last = np.logical_and.reduce([rows[k].to_numpy() == rows[k][-1].as_py() for k in ("cell", "a", "b")])
        start = int(last.argmax())
        if start:
            yield rows.slice(0, start)
        rest = rows.slice(start)
    if rest:
        yield rest


def _links(table: pa.Table, least: float) -> pa.RecordBatch:
    """Weights of each node's new links in each pair of parts, and one link from it that keeps linked nodes together."""
    node, weight, left, right, cell, a, b = (table[k].to_numpy() for k in ("node", "weight", "left", "right", "cell", "a", "b"))
    units = _unit(table["vector"])
    names = cells(units)
    links, low = np.zeros(len(node), np.int64), np.arange(len(node))
    met: list[tuple[np.ndarray, np.ndarray]] = []

    def settle() -> None:
        i, j = (np.concatenate(x) for x in zip(*met))
        met.clear()
        new = _first_cells(names[i], names[j], cell[i])
        i, j = i[new], j[new]
        np.add.at(links, i, weight[j])
        np.add.at(links, j, weight[i])
        while (low[i] != low[j]).any():
            least_of = np.minimum(low[i], low[j])
            np.minimum.at(low, low[i], least_of)
            np.minimum.at(low, low[j], least_of)
            low[:] = low[low]

    starts = np.flatnonzero(np.r_[True, (np.diff(cell) != 0) | (np.diff(a) != 0) | (np.diff(b) != 0)])
    for start, end in zip(starts, np.append(starts[1:], len(node))):
        rows, columns = start + np.flatnonzero(left[start:end]), start + np.flatnonzero(right[start:end])
        for at in range(0, len(rows) if len(columns) else 0, BLOCK_ROWS):
            block = rows[at:at + BLOCK_ROWS]
            i, j = np.nonzero(units[block] @ units[columns].T >= least)
            i, j = block[i], columns[j]
            if a[start] == b[start]:
                i, j = i[i < j], j[i < j]
            if len(i):
                met.append((i, j))
            if len(i) > PART_ROWS or len(met) >= PART_ROWS:
                settle()
    if met:
        settle()
    while (low != low[low]).any():
        low[:] = low[low]
    keep = links > 0
    return pa.record_batch({"node": node[keep], "links": links[keep], "other": node[low[keep]]})


def _compare(least: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_groups(batches):
            sizes = pc.binary_length(table["vector"]).to_numpy()
            for size in np.unique(sizes):
                yield _links(table.take(np.flatnonzero(sizes == size)), least)
    return compare


def near_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """Links and components of vectors with a cosine of at least ``least``.

    ``vectors`` needs vec_id and embedding; other columns are ignored. Returns one row per input row: vec_id, n_links
    (other rows linked directly), component_id (smallest vec_id reachable by links, itself included) and kept. Vectors
    that are null, empty or zero or hold null or non-finite components link with nothing, nor do vectors of different
    lengths. Rows with one direction are compared once. An empty table gives no rows.
    """
    rows = stored(vectors.select("vec_id", "embedding").mapInArrow(_packed, "vec_id long, vector binary").withColumn("node", F.xxhash64("vector")))
    nodes = stored(rows.where("vector is not null").groupBy("node").agg(F.count("*").alias("weight"), F.min("vec_id").alias("first_id"), F.min("vector").alias("vector")))
    in_cells = stored(nodes.select("node", "vector").mapInArrow(_in_cells, "cell long, node long"))
    met = in_cells.groupBy("cell").count().where("count > 1").select("cell", F.ceil(F.col("count") / PART_ROWS).cast("int").alias("parts"))
    placed = in_cells.join(met, "cell").withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    pairs = placed.select("cell", "node", "part", other).select(
        "cell", "node", F.least("part", "other").alias("a"), F.greatest("part", "other").alias("b"), "part")
    pairs = pairs.withColumn("left", F.col("part") == F.col("a")).withColumn("right", F.col("part") == F.col("b"))
    together = pairs.join(nodes.select("node", "weight", "vector"), "node").repartition("cell", "a", "b").sortWithinPartitions("cell", "a", "b")
    found = stored(together.mapInArrow(_compare(least), "node long, links long, other long"))
    labels = connected_components(found.select(F.col("node").alias("a"), F.col("other").alias("b"))).withColumnRenamed("vertex", "node")
    named = nodes.drop("vector").join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = named.join(names, "component").join(links, "node", "left").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    component = F.when(F.col("vector").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (rows.join(named, "node", "left")
            .select("vec_id", F.when(F.col("vector").isNull(), 0).otherwise(F.col("n_links")).cast("long").alias("n_links"), component.alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of the whole ``embeddings`` table."""
    return near_vectors(read_corpus(spark, folder, "embeddings"))
