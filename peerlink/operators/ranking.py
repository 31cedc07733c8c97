"""Ranking helpers: top-n with a rank column, and a global rank that stays distributed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from peerlink.storage import Outputs


def top_n(df: DataFrame, n: int, order: list[Column], columns: list[str]) -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` from 1.

    The limit compiles to a map-side top-k (``TakeOrderedAndProject``); only the
    ``n`` survivors are numbered.
    """
    kept = df.orderBy(*order).limit(n)
    return kept.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *columns)


def global_rank(df: DataFrame, order: list[Column], columns: list[str]) -> DataFrame:
    """Number every row of ``df`` from 1 in ``order`` without gathering it in one task.

    The rows are range-partitioned by the sort, numbered within each partition,
    and shifted by the row counts of the partitions before them (a table with one
    row per partition).  The sorted rows are stored with their partition first:
    a sort evaluated twice may draw its ranges differently.
    """
    parted = df.orderBy(*order).withColumn("_part", F.spark_partition_id())
    ordered = Outputs(df.sparkSession, None, "ranking").save(parted, "sorted")
    local = ordered.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    )
    sizes = local.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    )
    ranked = local.join(F.broadcast(offsets), "_part", "inner")
    return ranked.select(
        (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_local")).cast("bigint").alias("rank"), *columns
    )
