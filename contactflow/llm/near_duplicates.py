"""Near-duplicate documents by an exact Jaccard join over parity sketches.

Two documents link when their sets of five-word shingles have a Jaccard similarity of 0.8 or
more. For sets of sizes a and b that allows at most (a + b) / 9 shingles in only one of them.

* **Sketch.** Each shingle flips one bit of a wide parity sketch, which is cut into blocks.
  A shingle that only one set has can change one block at most. With more blocks than allowed
  differences, two similar sets agree on at least one block (the pigeonhole principle).
* **Blocks as join keys.** The number of blocks follows the size band of the set (sizes from
  2^k to 2^(k+1)); a set near the lower end of its band also joins the band below. Both sets
  rank their blocks alike, by shingles held and then by key, so each needs to send only as many
  blocks as there can be differences, plus one: the highest shared block is among those of both.
* **Stars, not pairs.** Each shared block ties its sets to the smallest of them. Tied sets are
  compared by a small dense sketch, whose Hamming distance never exceeds the number of
  differing shingles, and then exactly.
* **The rest.** Sets tied to the same centre that still lie in different components are compared
  with each other in tiles: first by sketch, to find those with a possible partner, then exactly. A
  tile joins what is linked at once and puts out only links that connect two components, so it never
  gives more rows than it has members, and no link between components is lost.

Documents with equal sets share one node throughout, so thousands of copies cost one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contactflow.llm.shingles import folded, mix, parity_sketch, shingle_set, sketch_distance
from contactflow.llm.storage import stored
from contactflow.operators.graph import connected_components, join_splitting

# Blocks of the sketch per shingle of the largest set of a size band.
BLOCKS_PER_SHINGLE = 0.35
# Sets compared with one another in one tile, and bytes of them.
TILE_ROWS = 2000
TILE_BYTES = 64 << 20


def _similar(size: int, other: int, shared: int) -> bool:
    return 100 * shared >= 80 * (size + other - shared)


def _band_keys(shingles: np.ndarray, band: int, differences: int) -> np.ndarray:
    """The highest-ranked ``differences + 1`` blocks of a set in one size band, as join keys."""
    blocks = int(BLOCKS_PER_SHINGLE * ((2 << band) - 1)) + 2
    block = ((shingles >> np.uint64(32)) % np.uint64(blocks)).astype(np.int64)
    order = np.argsort(block, kind="stable")
    starts = np.flatnonzero(np.diff(block[order], prepend=-1))
    held = np.diff(starts, append=len(shingles))
    filled = block[order][starts]
    seed = np.uint64(band << 40)
    keys = mix(np.bitwise_xor.reduceat(shingles[order], starts) + mix(filled.astype(np.uint64) + seed))
    if len(keys) <= differences:
        empty = np.setdiff1d(np.arange(blocks), filled).astype(np.uint64)
        keys = np.concatenate([keys, mix(mix(empty + seed))])
        held = np.concatenate([held, np.zeros(len(empty), held.dtype)])
    return keys[np.lexsort((keys, -held))[: differences + 1]]


def block_keys(shingles: np.ndarray) -> np.ndarray:
    """Join keys of a set: two sets with a similarity of 0.8 or more share at least one."""
    size = len(shingles)
    if not size:
        return np.empty(0, np.uint64)
    band = size.bit_length() - 1
    keys = [_band_keys(shingles, band, size // 4)]
    if -(-4 * size // 5) < 1 << band:
        keys.append(_band_keys(shingles, band - 1, (size + (1 << band) - 1) // 9))
    return np.concatenate(keys)


def _node(shingles: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


_SIGNATURES = "id bigint, n_shingles bigint, node bigint, keys array<bigint>, sketch binary"


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, nodes, keys, sketches = [], [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            shingles = shingle_set(text)
            sizes.append(len(shingles))
            nodes.append(_node(shingles))
            keys.append(block_keys(shingles).view(np.int64))
            sketches.append(parity_sketch(shingles))
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(keys) if keys else [], pa.int64()))
        columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), lists, pa.array(sketches, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["id", "n_shingles", "node", "keys", "sketch"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text) for text in batch.column(0).cast(pa.binary()).to_pylist()]
        columns = [pa.array([_node(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["node", "shingles"])


def _close_sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        near = [9 * sketch_distance(a, b) <= m + n for a, b, m, n in zip(batch.sketch_u, batch.sketch_v, batch.size_u, batch.size_v)]
        yield batch.loc[near, ["u", "v"]]


def _verified(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        linked = []
        for one, other in zip(batch.set_u, batch.set_v):
            a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
            linked.append(_similar(len(a), len(b), len(np.intersect1d(a, b, assume_unique=True))))
        yield batch.loc[linked, ["u", "v"]]


class _Tile:
    """Members of one group, with those of other components whose sketches allow a link."""

    def __init__(self, rows: pd.DataFrame):
        self.labels, self.sizes = rows.label.to_numpy(copy=True), rows.size_.to_numpy()
        self.left, self.right = np.flatnonzero(rows.is_left), np.flatnonzero(rows.is_right)
        width = rows.sketch.map(len).min()
        self.sketches = np.stack([folded(s, width) for s in rows.sketch])

    def partners(self, i: int) -> np.ndarray:
        sizes, right = self.sizes, self.right
        others = right[(self.labels[right] != self.labels[i]) & (5 * np.minimum(sizes[right], sizes[i]) >= 4 * np.maximum(sizes[right], sizes[i]))]
        apart = np.bitwise_count(self.sketches[others] ^ self.sketches[i]).sum(axis=1)
        return others[9 * apart <= sizes[others] + sizes[i]]


def _with_partners(rows: pd.DataFrame) -> pd.DataFrame:
    """The members of a tile that may be linked with another component."""
    tile, found = _Tile(rows), np.zeros(len(rows), bool)
    for i in tile.left:
        partners = tile.partners(i)
        found[partners] = True
        found[i] |= len(partners) > 0
    return rows.loc[found, ["centre", "node"]]


def _joining_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links of a tile that join two components, as pairs of their labels."""
    tile, given, joined = _Tile(rows), rows.label.to_numpy(), []
    sets = [np.frombuffer(s, np.uint64) for s in rows.shingles]
    for i in tile.left:
        for j in tile.partners(i):
            if tile.labels[i] != tile.labels[j] and _similar(len(sets[i]), len(sets[j]), len(np.intersect1d(sets[i], sets[j], assume_unique=True))):
                joined.append((given[i], given[j]))
                tile.labels[tile.labels == tile.labels[j]] = tile.labels[i]
    return pd.DataFrame(np.array(joined, np.int64).reshape(-1, 2), columns=["u", "v"])


def _shingle_sets(wanted: DataFrame, nodes: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``(node, shingles)`` for the ``wanted`` nodes, taken from the texts again."""
    ids = stored(nodes.join(wanted, "node").select("node", "id"), "near-duplicate-candidates")
    texts = docs.join(ids.select(F.col("id").alias(id_column)).distinct(), id_column, "left_semi").select(text_column)
    sets = texts.mapInArrow(_sets, "node bigint, shingles binary").join(ids.select("node"), "node", "left_semi")
    return stored(sets.groupBy("node").agg(F.min("shingles").alias("shingles")), "near-duplicate-sets")


def _verify(pairs: DataFrame, nodes: DataFrame, docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Those of the candidate ``pairs`` (u, v) whose whole shingle sets are similar enough."""
    wanted = pairs.select(F.col("u").alias("node")).union(pairs.select("v")).distinct()
    sets = _shingle_sets(wanted, nodes, docs, id_column, text_column)
    with_sets = pairs.join(sets.select(F.col("node").alias("u"), F.col("shingles").alias("set_u")), "u").join(
        sets.select(F.col("node").alias("v"), F.col("shingles").alias("set_v")), "v"
    )
    return with_sets.select("u", "v", "set_u", "set_v").mapInPandas(_verified, "u bigint, v bigint")


def _tiles(members: DataFrame, payload: str) -> DataFrame:
    """Deal the members of each centre into a grid of tiles of bounded size; every left and right part meet once.

    ``payload`` is the column that takes most room. Centres whose members are all in one component are left out.
    """
    parts = F.ceil(F.greatest(F.count("*") / TILE_ROWS, F.sum(F.length(payload)) / TILE_BYTES)).cast("int")
    sizes = members.groupBy("centre").agg(parts.alias("parts"), F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
    dealt = join_splitting(members, sizes.select("centre", "parts"), "centre").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    cells = F.transform(others, lambda other: F.struct(F.least("part", other).alias("row"), F.greatest("part", other).alias("column")))
    return dealt.withColumn("cell", F.explode(cells)).select(
        *members.columns, "cell", (F.col("part") == F.col("cell.row")).alias("is_left"), (F.col("part") == F.col("cell.column")).alias("is_right")
    )


def near_duplicate_components(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included. A null or
    empty text has no shingles and links with nothing. Rows that repeat an id stay rows of their
    own, linked by their own texts. A row without an id keeps its count, gets no component and
    links nothing. Other columns of ``docs`` are ignored.
    """
    rows = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("string").alias("text"))
    signed = stored(rows.mapInArrow(_sign, _SIGNATURES), "near-duplicate-signatures")
    linkable = signed.where("node is not null and id is not null")

    # Finding the shared keys and joining them to their sets both read this one shuffle.
    keys = linkable.select("node", F.explode("keys").alias("key")).repartition("key")
    shared = keys.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("last")).where("centre < last")
    stars = stored(
        keys.join(shared.select("key", "centre"), "key").where("node > centre").select(F.col("centre").alias("u"), F.col("node").alias("v")).distinct(),
        "near-duplicate-stars",
    )
    nodes = linkable.groupBy("node").agg(F.min("id").alias("id"), F.max("n_shingles").alias("size_"), F.first("sketch").alias("sketch"))
    tied = stars.select(F.col("u").alias("node")).union(stars.select("v")).distinct()
    nodes = stored(nodes.join(tied, "node", "left_semi"), "near-duplicate-nodes")

    sketched = stars.join(nodes.select(F.col("node").alias("u"), F.col("size_").alias("size_u"), F.col("sketch").alias("sketch_u")), "u").join(
        nodes.select(F.col("node").alias("v"), F.col("size_").alias("size_v"), F.col("sketch").alias("sketch_v")), "v"
    )
    close = stored(sketched.mapInPandas(_close_sketches, "u bigint, v bigint"), "near-duplicate-close")
    links = stored(_verify(close, nodes, rows, "id", "text"), "near-duplicate-links")
    labels = stored(connected_components(links), "near-duplicate-labels")

    labelled = nodes.join(labels.withColumnRenamed("vertex", "node"), "node", "left").withColumn("label", F.coalesce("component", "node"))
    ties = stars.select(F.col("u").alias("centre"), F.col("v").alias("node")).union(stars.select("u", "u").distinct())
    members = ties.join(labelled.select("node", "label", "size_", "sketch"), "node")
    open_members = _tiles(members, "sketch").groupBy("centre", "cell").applyInPandas(_with_partners, "centre bigint, node bigint")
    open_members = stored(open_members.distinct(), "near-duplicate-open")
    sets = _shingle_sets(open_members.select("node").distinct(), nodes, rows, "id", "text")
    with_sets = open_members.join(labelled.select("node", "label", "size_", "sketch"), "node").join(sets, "node")
    joining = _tiles(with_sets, "shingles").groupBy("centre", "cell").applyInPandas(_joining_links, "u bigint, v bigint")
    merged = connected_components(stored(joining, "near-duplicate-more"))
    final = labels.join(merged.select(F.col("vertex").alias("component"), F.col("component").alias("top")), "component", "full").select(
        F.coalesce("vertex", "component").alias("node"), F.coalesce("top", "component").alias("label")
    )
    ids = linkable.groupBy("node").agg(F.min("id").alias("first_id")).join(final, "node", "left")
    ids = stored(ids.withColumn("label", F.coalesce("label", "node")), "near-duplicate-ids")
    smallest = ids.groupBy("label").agg(F.min("first_id").alias("component_id"))
    components = join_splitting(ids, smallest, "label").select("node", "component_id")
    return signed.select("id", "n_shingles", "node").join(components, "node", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id")
    )
