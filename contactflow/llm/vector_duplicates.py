"""Near-duplicate vectors: sign hashing in several tables, exact cosines, connected components.

* **Hashing.** In each table a vector's bucket is the side it lies on of a few random hyperplanes. Two
  vectors at an angle t agree on one plane with probability 1 - t/pi. The number of planes grows with
  the logarithm of the table, which keeps buckets small, and the number of tables follows from it,
  so that a pair right at the threshold is found with the same probability at any size.
* **Verification.** Vectors of one bucket are compared exactly, in tiles of bounded size. A pair counts in
  the first table that brings it together. A tile puts out one row per vector: its number of links and
  the smallest vector it is connected with there, never the pairs.
* **Components.** These rows are the edges of a graph whose components are the groups of near duplicates.

Equal vectors share one node throughout, so any number of copies costs one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contactflow.llm.storage import stored
from contactflow.operators.graph import connected_components, join_splitting

# Vectors that a bucket holds on average, if they lie at random.
BUCKET_ROWS = 256
# Probability to find a pair right at the threshold.
RECALL = 0.995
# Vectors of one bucket that each side of a tile holds at most on average.
TILE_ROWS = 1000
_SEED = 7


def tables_for(rows: int, threshold: float) -> tuple[int, int]:
    """Number of hyperplanes of a table, and number of tables."""
    planes = min(62, max(1, math.ceil(math.log2(max(rows, 1) / BUCKET_ROWS))))
    together = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(1 - RECALL) / math.log(1 - together))


def unit_vectors(vectors: list[bytes], kind: type) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.stack([np.frombuffer(v, kind) for v in vectors]).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _pack(kind: type):
    """Vectors as bytes; null for those that have no direction."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for vector in batch.column(1).to_pylist():
                usable = vector and None not in vector
                # Adding zero turns -0.0 into 0.0, so equal vectors have equal bytes.
                row = np.array(vector if usable else [], kind) + kind(0)
                packed.append(row.tobytes() if row.any() and np.isfinite(row).all() else None)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["id", "vector"])

    return pack


def _sign(planes: int, tables: int, kind: type):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            widths = np.array([len(v) for v in vectors], np.int64)
            codes = np.zeros((len(vectors), tables), np.int64)
            for width in np.unique(widths):
                own = np.flatnonzero(widths == width)
                size = int(width) // np.dtype(kind).itemsize
                sides = unit_vectors([vectors[i] for i in own], kind) @ np.random.default_rng([_SEED, size]).standard_normal((size, tables * planes)) > 0
                codes[own] = sides.reshape(-1, tables, planes) @ (np.int64(1) << np.arange(planes))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(vectors) + 1) * tables, pa.int32()), pa.array(codes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], ["node", "copies", "vector", "codes"])

    return sign


def _smallest_connected(u: np.ndarray, v: np.ndarray, count: int) -> np.ndarray:
    """For each of ``count`` vertices the smallest one it is connected with over the edges (u, v)."""
    low = np.arange(count)
    while True:
        lower = low.copy()
        np.minimum.at(lower, u, low[v])
        np.minimum.at(lower, v, low[u])
        lower = lower[lower]
        if (lower == low).all():
            return low
        low = lower


def _compare(threshold: float, kind: type):
    """Links within one tile that no earlier table has found."""

    def compare(tile: pa.Table) -> pa.Table:
        nodes, copies = (tile.column(c).to_numpy() for c in ("node", "copies"))
        order = np.argsort(nodes)
        nodes, copies = nodes[order], copies[order]
        vectors = tile.column("vector").to_pylist()
        units = unit_vectors([vectors[i] for i in order], kind)
        part = tile.column("part").to_numpy()[order]
        codes = np.stack(tile.column("codes").to_pylist())[order, : tile.column("table")[0].as_py()]
        u, v = np.nonzero(np.triu(units @ units.T >= threshold, 1))
        new = ~(codes[u] == codes[v]).any(axis=1)
        if tile.column("across")[0].as_py():
            new &= part[u] != part[v]
        u, v = u[new], v[new]
        links = np.bincount(u, copies[v], len(nodes)) + np.bincount(v, copies[u], len(nodes))
        root = nodes[_smallest_connected(u, v, len(nodes))]
        linked = links > 0
        return pa.table({"node": nodes[linked], "root": root[linked], "links": links[linked].astype(np.int64)})

    return compare


def _tiles(signed: DataFrame) -> DataFrame:
    """Every vector once per table and tile. The parts of a large bucket meet pairwise, and each part meets itself."""
    bucket = ["table", "code", "width"]
    codes = signed.select("node", F.octet_length("vector").alias("width"), F.posexplode("codes").alias("table", "code"))
    large = codes.groupBy(*bucket).agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts")).where("parts > 1")
    large = stored(large, "vector-large-buckets")
    dealt = signed.select("*", F.octet_length("vector").alias("width"), F.posexplode("codes").alias("table", "code")).join(large, bucket, "left")
    parts = F.coalesce("parts", F.lit(1))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int"))
    cells = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.struct(F.least("part", other).alias("row"), F.greatest("part", other).alias("column")))
    return dealt.withColumn("cell", F.explode(cells)).withColumn("across", F.col("cell.row") != F.col("cell.column")).drop("parts")


def vector_duplicates(vectors: DataFrame, threshold: float = 0.95, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every row of ``vectors``.

    Vectors link if their cosine is ``threshold`` or more. ``n_links`` counts the other rows linked directly,
    ``component_id`` is the smallest id reachable over links, and ``kept`` marks the row that bears it. A
    vector that is null, empty, zero, or holds a null or a value that is not finite, links with nothing, and
    vectors of different lengths don't link. Rows that repeat an id count as rows of their own. A row
    without an id links with nothing, gets no component and is kept.
    """
    kind = np.float32 if isinstance(vectors.schema[vector_column].dataType.elementType, T.FloatType) else np.float64
    element = "float" if kind is np.float32 else "double"
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast(f"array<{element}>").alias("vector"))
    packed = rows.mapInArrow(_pack(kind), "id bigint, vector binary")
    packed = stored(packed.withColumn("node", F.when(F.col("id").isNotNull() & F.col("vector").isNotNull(), F.xxhash64("vector"))), "vector-rows")

    nodes = packed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector"), F.min("id").alias("id"))
    nodes = stored(nodes, "vector-nodes")
    planes, tables = tables_for(nodes.count(), threshold)
    signed = nodes.select("node", "copies", "vector").mapInArrow(_sign(planes, tables, kind), "node bigint, copies bigint, vector binary, codes array<bigint>")
    signed = stored(signed, "vector-signatures")
    compared = _tiles(signed).groupBy("table", "code", "width", "cell").applyInArrow(_compare(threshold, kind), "node bigint, root bigint, links bigint")
    found = stored(compared, "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    grouped = nodes.select("node", "id", "copies").join(components.withColumnRenamed("vertex", "node"), "node", "left").join(links, "node", "left")
    grouped = stored(grouped.withColumn("component", F.coalesce("component", "node")), "vector-components")
    smallest = grouped.groupBy("component").agg(F.min("id").alias("component_id"))
    judged = join_splitting(grouped, smallest, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))

    result = packed.select("id", "node").join(stored(judged, "vector-verdicts"), "node", "left")
    return result.select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce("component_id", "id").eqNullSafe(F.col("id")).alias("kept"),
    )
