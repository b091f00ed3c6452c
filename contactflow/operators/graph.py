"""Connected components of large graphs with DataFrame joins and aggregations.

Records are linked through shared attributes (an e-mail, a phone number, an address).
Instead of pairing every two records that share an attribute, which is quadratic in the
size of the group, each record gets an edge to the smallest record of the group: a group
of n records costs n-1 edges. Components of that graph are the clusters.

Components are found with the alternating Large-Star / Small-Star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014). Each step is one
aggregation (minimum neighbour per vertex, combined map-side) and one join; the number
of rounds grows with the logarithm of the component size, not its diameter. The edge
set is checkpointed to the shared checkpoint folder every ``checkpoint_every`` rounds
(default: every round), so the lineage stays short and a lost executor costs at most
that many rounds.

Vertex labels may be of any orderable Spark type; a component's label is the smallest
label in it.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contactflow.session import cut_lineage

# Rounds between writes of the edge set to the checkpoint folder.
CHECKPOINT_EVERY = 1


def join_splitting(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join on ``key`` so that adaptive execution can spread a frequent key over many tasks.

    Spark splits only partitions that come straight from a shuffle. A table joined to its own
    aggregate would keep the aggregate's partitioning; the key's hash as a second join column
    makes both sides shuffle anew.
    """
    hashed = F.xxhash64(key).alias("__hash")
    return left.select("*", hashed).join(right.select("*", hashed), [key, "__hash"], how).drop("__hash")


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest vertex of u's neighbourhood."""
    nbrs = _both_ways(edges)
    m = nbrs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    larger = nbrs.where(F.col("v") > F.col("u"))
    return join_splitting(larger, m, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v"))
    m = oriented.groupBy("u").agg(F.min("v").alias("m"))
    linked = join_splitting(oriented, m, "u")
    return (
        linked.select(F.col("v").alias("u"), F.col("m").alias("v"))
        .unionByName(m.select("u", F.col("m").alias("v")))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _fingerprint(edges: DataFrame) -> tuple:
    canon = edges.select(F.least("u", "v").alias("a"), F.greatest("u", "v").alias("b"))
    row = canon.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return (row[0], row[1])


def connected_components(edges: DataFrame, checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges`` (columns ``u``, ``v``).

    ``component`` is the smallest vertex label of the vertex's component. Each round's
    edges are persisted, and every ``checkpoint_every`` rounds written to the checkpoint
    folder, so a lost executor costs at most that many rounds of recomputation.
    """
    labels = linked_components(edges, checkpoint_every)
    # Only a vertex linked with itself can be alone.
    alone = edges.where(F.col("u") == F.col("v")).select(F.col("u").alias("vertex")).distinct()
    singletons = alone.join(labels, "vertex", "left_anti").select("vertex", F.col("vertex").alias("component"))
    return labels.unionByName(singletons)


def linked_components(edges: DataFrame, checkpoint_every: int = CHECKPOINT_EVERY) -> DataFrame:
    """:func:`connected_components` without the vertices that are linked with nothing but themselves."""
    current = cut_lineage(
        edges.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(F.col("u") != F.col("v")).distinct()
    )
    before = _fingerprint(current)
    for round_no in count(1):
        nxt = _small_star(_large_star(current))
        nxt = cut_lineage(nxt) if round_no % checkpoint_every == 0 else nxt.persist(StorageLevel.MEMORY_AND_DISK)
        after = _fingerprint(nxt)
        current.unpersist()
        current = nxt
        if after == before:
            break
        before = after
    nbrs = _both_ways(current)
    return nbrs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("vertex"), F.least("u", "m").alias("component"))


def cluster_records(records: DataFrame, links: DataFrame, usable: Column | None = None) -> DataFrame:
    """Cluster ``records`` (column ``node``) linked through shared ``links`` (``node``, ``attr``).

    Each attribute's records are first tied to the smallest of them (a star of n-1 edges
    for n records, found with one aggregation and one join), so the graph has no
    attribute vertices and no pairs. ``usable`` is an aggregate over an attribute's links
    that tells whether it links anybody. Returns ``(node, cluster)`` for every record,
    ``cluster`` being the smallest node of its component; singletons are their own cluster.
    """
    roots = links.groupBy("attr").agg(
        F.min("node").alias("root"), F.count(F.lit(1)).alias("links"), (F.lit(True) if usable is None else usable).alias("usable")
    )
    # Most attributes belong to one record only and are dropped before the join.
    roots = roots.where((F.col("links") > 1) & F.col("usable")).select("attr", "root")
    edges = join_splitting(links, roots, "attr").select(F.col("node").alias("u"), F.col("root").alias("v"))
    comps = linked_components(edges)
    return (
        records.select("node")
        .distinct()
        .join(comps.select(F.col("vertex").alias("node"), F.col("component").alias("cluster")), "node", "left")
        .select("node", F.coalesce("cluster", "node").alias("cluster"))
    )
