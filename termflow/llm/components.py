"""Connected components of a graph given by its links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termflow.llm.storage import saved


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Least reachable id of each linked id: columns ``id`` and ``component_id``.

    An id that is the least of its component has no row. Links are pairs of longs; nulls,
    repeats and links of an id with itself are ignored.

    Alternates two steps until nothing changes: each id hands its larger neighbours, then its
    smaller ones, to the least id it knows. Components so become stars in a number of rounds
    that grows with the logarithm of the component's size, and the number of links never grows.
    """
    first, second = F.col(a).cast("long"), F.col(b).cast("long")
    edges = links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
    edges = saved(edges.where((first != second)).distinct(), "components")
    state = _state(edges)
    while state[0]:
        edges = saved(_towards_least(_towards_least(_both_ways(edges)).transform(_both_ways), small=True), "components")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _towards_least(pairs: DataFrame, small: bool = False) -> DataFrame:
    """Link each id's larger (or smaller) neighbours to the least of itself and its neighbours."""
    if small:
        pairs = pairs.where("v < u")
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    handed = pairs.join(least, "u")
    if small:
        out = handed.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least.select("u", F.col("m").alias("v")))
    else:
        out = handed.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.distinct()
