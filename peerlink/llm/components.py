"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from peerlink.storage import Outputs


def _to_smallest(links: DataFrame) -> DataFrame:
    """Point the larger neighbours of every node at the smallest node next to it."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Point every node and its smaller neighbours at the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()


def connected_components(links: DataFrame, out: Outputs, name: str = "components") -> DataFrame:
    """Columns ``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two columns of node numbers; direction, repeats, self-links and
    nulls do not matter.  Links are rewired towards the smallest node until they
    form stars, which takes a number of steps logarithmic in the longest path.
    Every step is stored, so a lost executor costs one step at most, and the
    rewired links never outnumber the original ones by more than the nodes.
    """
    a, b = (F.col(c) for c in links.columns)
    step = 0
    table = out.save(
        links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), f"{name}-{step}"
    )
    state = None
    while True:
        now = table.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        step += 1
        table = out.save(_smaller_to_smallest(_to_smallest(table)), f"{name}-{step}")
    return table.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
        table.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
