"""Connected components by iterative star contraction.

Each iteration runs the small-star and large-star steps of Kiveris et al., "Connected components in
MapReduce and beyond" (2014): a node picks its smallest neighbour as its parent, moves its other
edges to that parent, and then links to the parent's own parent. Path lengths halve with every
iteration and the edge count never grows. High-degree nodes are handled with an aggregation and a
salted join, so their edges are never collected into one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least

from ledgergate.operators.lookup import SkewSafeJoiner
from ledgergate.operators.partitioning import coalesce_by_input_size
from ledgergate.sources.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node it is connected to, as ``component``.

    ``edges`` is undirected and has two columns of the same orderable type. Self-loops and edges
    with a null endpoint are ignored. Isolated nodes and each component's smallest node are omitted.
    """
    edges = materialize(_orient_edges(edges.toDF("a", "b")), "edges")
    while True:
        edges = materialize(
            coalesce_by_input_size(_contract_edges(edges.drop("moved"))), "edges"
        )
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("node", "lower AS component")


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct each edge from its larger endpoint, ``node``, to its smaller endpoint, ``lower``."""
    endpoints = greatest("a", "b").alias("node"), least("a", "b").alias("lower")
    return edges.filter("a <> b").select(*endpoints, "*").drop("a", "b")


def _contract_edges(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("lower").alias("parent"))
    joiner = SkewSafeJoiner(edges, [["node"], ["lower"]], spread_by=edges.columns)
    edges = joiner.join(edges, parents, ["node"], "inner")
    edges = joiner.join(edges, parents.toDF("lower", "lowest"), ["lower"])
    rewired = edges.selectExpr(
        "if(lower = parent, node, parent) AS a",
        "coalesce(lowest, lower) AS b",
        "lower <> parent OR lowest IS NOT NULL AS moved",
    )
    return (
        _orient_edges(rewired)
        .groupBy("node", "lower")
        .agg(F.max("moved").alias("moved"))
    )
