"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, its least reachable id, for each id in ``links`` (a, b).

    In turns, every node links its larger neighbours, then its smaller ones, to the
    least id it knows. Chains halve in each turn, so few turns are needed, and no
    step gathers a node's neighbours. Each turn is written to the checkpoint folder.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder where the session does not
    edges = _ordered(links.select("a", "b")).checkpoint()
    before = None
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) != before:
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _ordered(larger)
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        smaller = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = _ordered(smaller.union(least.select("a", F.col("least").alias("b")))).checkpoint()
    own = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(own)


def _ordered(edges: DataFrame) -> DataFrame:
    """Each link once, from the larger to the smaller id."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
