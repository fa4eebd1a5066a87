"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwise.llm.storage import stored


def _toward_minimum(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Re-hang each node's neighbours on the smallest of them: the larger ones, or the smaller ones and itself."""
    if keep_larger:
        links = edges.union(edges.select("low", "high")).toDF("node", "other")
    else:
        links = edges.select(F.col("high").alias("node"), F.col("low").alias("other"))
    lowest = links.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("node", "lowest"))
    moved = links.join(lowest, "node")
    if keep_larger:
        moved = moved.filter("other > node").select("other", "lowest")
    else:
        moved = moved.select("other", "lowest").union(lowest.select("node", "lowest"))
    return moved.toDF("high", "low").filter("high > low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node with a link; the component is its smallest node.

    ``edges`` has two columns of the same ordered type, in any direction, repeats
    and self-links allowed. Alternates two steps that hang neighbours on their
    minimum until every component is a star; long chains take a logarithmic number
    of steps. Links stay in shuffled tables throughout.
    """
    a, b = edges.columns
    links = (edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .filter("high > low").distinct())
    links = stored(links, "components")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.hash("high", "low").cast("long"))).first()
        if state == before:
            break
        before = state
        links = stored(_toward_minimum(_toward_minimum(links, True), False), "components")
    roots = links.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(roots)


def smallest_in_component(nodes: DataFrame, members: DataFrame, value: str, result: str, ways: int = 16) -> DataFrame:
    """``nodes`` with ``component`` and, as ``result``, the smallest ``value`` of all nodes of the component.

    ``members`` are those of :func:`connected_components`; a ``node`` that isn't among them is
    a component of its own and needs no look at others. A component may hold a large part of
    all nodes, so its smallest value is found from partial minima and handed out in ``ways`` parts.
    """
    placed = nodes.join(members.withColumn("linked", F.lit(True)), "node", "left").withColumns(
        {"component": F.coalesce("component", "node"), "way": F.pmod(F.hash("node"), F.lit(ways))})
    smallest = (placed.filter("linked").groupBy("component").agg(F.min(value).alias("smallest"))
                .withColumn("way", F.explode(F.sequence(F.lit(0), F.lit(ways - 1)))))
    return placed.join(smallest, ["component", "way"], "left").select(
        *nodes.columns, "component", F.coalesce("smallest", value).alias(result))
