"""Connected components by local contraction (Łącki, Mirrokni and Włodarczyk, 2018).

Each iteration assigns new random priorities and merges every node into the minimum-priority node
within two hops. Paths shrink by a constant factor per iteration and stars collapse in one, so the
number of iterations is logarithmic. Neighbourhoods are only ever aggregated with ``min``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, struct, xxhash64

from tillhouse.operators.joins import look_up
from tillhouse.session import materialize, scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Find the connected components of an undirected graph with ``node``-``other`` edges.

    Returns ``node`` and ``component``. Two nodes share a component if and only if they are
    connected. Nodes that have only self-loops are excluded.
    """
    with scratch(edges.sparkSession, "components") as checkpoint:
        edges, mappings = checkpoint(_simplify_edges(edges)), []
        while not edges.isEmpty():
            mapping = checkpoint(_label_by_two_hop_min(edges, seed=len(mappings)))
            contracted = _relabel_nodes(
                _relabel_nodes(edges, "node", mapping), "other", mapping
            )
            edges = checkpoint(_simplify_edges(contracted))
            mappings.append(mapping)

        # Later mappings are smaller, so composing them in reverse order is cheapest.
        labels = mappings.pop() if mappings else edges.toDF("node", "component")
        while mappings:
            labels = _relabel_nodes(mappings.pop(), "component", labels)
        return materialize(labels, "components")


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges."""
    ordered = edges.filter(col("node") != col("other")).select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )
    return ordered.distinct()


def _label_by_two_hop_min(edges: DataFrame, seed: int) -> DataFrame:
    def priority(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("draw"), col(name).alias("id"))

    symmetric_edges = edges.union(edges.select("other", "node"))
    one_hop_min = symmetric_edges.groupBy(col("node").alias("other")).agg(
        F.min(least(priority("node"), priority("other"))).alias("best")
    )
    return (
        look_up(symmetric_edges, one_hop_min, ["other"])
        .groupBy("node")
        .agg(F.min("best")["id"].alias("component"))
    )


def _relabel_nodes(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component label, if it has one."""
    replacements = labels.select(
        col("node").alias(node_col), col("component").alias("label")
    )
    joined = look_up(df, replacements, [node_col])
    return joined.withColumn(node_col, coalesce("label", node_col)).drop("label")
