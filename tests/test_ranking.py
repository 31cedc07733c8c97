"""Rankings stay whole and exact when the rows are spread over many partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from peerlink.operators.ranking import global_rank, top_n


def test_global_rank_over_many_partitions_equals_a_sorted_count(spark):
    # Many ties on the first key, so the order depends on the tie-break column.
    df = spark.range(5000).select((F.col("id") % 37).alias("n"), F.format_string("k%05d", "id").alias("key"))
    ranked = global_rank(df.repartition(13), [F.desc("n"), F.asc("key")], ["key", "n"])
    got = [(r["rank"], r["key"]) for r in ranked.collect()]
    want = sorted(((r["n"], r["key"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))
    assert sorted(got) == [(i + 1, key) for i, (_, key) in enumerate(want)]


def test_top_n_keeps_n_rows_in_order(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("n"), F.col("id").cast("string").alias("key"))
    rows = top_n(df.repartition(5), 10, [F.desc("n"), F.asc("key")], ["key", "n"]).orderBy("rank").collect()
    assert [r["rank"] for r in rows] == list(range(1, 11))
    want = sorted(((r["n"], r["key"]) for r in df.collect()), key=lambda t: (-t[0], t[1]))[:10]
    assert [(r["n"], r["key"]) for r in rows] == want


def test_empty_inputs_rank_to_nothing(spark):
    df = spark.range(0).select(F.col("id").alias("n"), F.lit("x").alias("key"))
    assert global_rank(df, [F.desc("n")], ["key", "n"]).count() == 0
    assert top_n(df, 3, [F.desc("n")], ["key", "n"]).count() == 0


def test_a_million_rows_get_each_rank_once(spark):
    df = spark.range(1_000_000, numPartitions=16).select((F.col("id") % 1009).alias("n"), F.xxhash64("id").alias("key"))
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        ranked = global_rank(df, [F.desc("n"), F.asc("key")], ["key"])
        assert tuple(ranked.agg(F.count("*"), F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()) == (10**6, 10**6, 1, 10**6)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
