"""Connected components by iterative graph contraction.

Each iteration ranks the nodes by a newly seeded hash, maps every node to a low-ranked
representative within two hops, and relabels the edges. A star of any size collapses in one
iteration, a chain shrinks by a constant fraction per iteration, and converged components drop out
immediately. Based on Bögeholz, Brand and Todor, "In-database connected component analysis".
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mergeline.operators.joins import lookup_join
from mergeline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for each node linked to another by two-column ``edges``.

    A component is identified by one of its nodes. Each iteration is materialized under
    ``spark.checkpoint.dir``, so losing an executor costs at most the current iteration.
    """
    edges, n_edges = materialize(_normalize_edges(edges.toDF("a", "b")), "edges")
    mappings = []
    while n_edges:
        mapping, _ = materialize(
            _select_representatives(edges, seed=len(mappings)), "contraction"
        )
        mappings.append(mapping)
        edges, n_edges = materialize(
            _normalize_edges(_relabel_nodes(edges, ["a", "b"], mapping)), "edges"
        )

    components = edges.toDF("node", "component")
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, ["component"], components)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Return the distinct undirected edges, excluding self-loops."""
    endpoints = [F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")]
    return edges.filter(F.col("a") != F.col("b")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its ``component`` for this iteration.

    This is the node's lowest-ranked neighbour, or that neighbour's own lowest-ranked neighbour if
    it ranks lower.
    """

    def rank_key(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    directed_edges = edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    )
    one_hop = directed_edges.groupBy("node").agg(
        F.min(rank_key("neighbour"))["id"].alias("neighbour")
    )
    two_hop = lookup_join(
        one_hop,
        one_hop.toDF("neighbour", "beyond"),
        ["neighbour"],
        skewed_like=directed_edges,
    )
    representative = F.least(rank_key("neighbour"), rank_key("beyond"))
    return two_hop.select("node", representative["id"].alias("component"))


def _relabel_nodes(df: DataFrame, columns: list[str], mapping: DataFrame) -> DataFrame:
    """Replace the node ids in ``columns`` using ``mapping``, leaving unmapped nodes unchanged."""
    relabelled = df
    for name in columns:
        joined = lookup_join(
            relabelled, mapping.toDF(name, "_chosen"), [name], skewed_like=df
        )
        relabelled = joined.withColumn(name, F.coalesce("_chosen", name)).select(
            *df.columns
        )
    return relabelled
