"""Connected components of a large graph, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.sources.store import checkpoint_dir

MAX_ROUNDS = 60


def _lowest(edges: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours, over edges (u, v)."""
    return edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node: (node, component), for links (a, b).

    This is union-find by stars. In turn, every node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows, until each component is one star. Rounds
    grow with the logarithm of the graph's size. Minima are combined before they are
    shuffled, and every round is checkpointed. Nulls and links of a node to itself are
    left out, so a node without links is not in the result.
    """
    checkpoint_dir(links.sparkSession)
    edges = (
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .where("a is not null and b is not null and a <> b").distinct().checkpoint()
    )
    seen = None
    for _ in range(MAX_ROUNDS):
        both = edges.union(edges.select("v", "u"))
        large = (
            both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        small = large.join(_lowest(large), "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        edges = small.select("e.*").where("u > v").distinct().checkpoint()
        state = edges.agg(F.count("u"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen:
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
        seen = state
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
