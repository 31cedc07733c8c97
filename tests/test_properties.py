"""Properties that hold for any input tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from peerlink.operators.extract import select_non_reviews, select_reviews
from peerlink.plans import catalog, edges
from peerlink.sources.tables import read_dump_records


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_distinct_doi_tails_get_distinct_codes(spark, data_root, table_set):
    codes = edges.doi_codes(spark, os.path.join(data_root, table_set)).withColumn("tail", F.substr("doi", F.lit(4)))
    per_code = codes.groupBy("code").agg(F.count_distinct("tail").alias("tails"))
    assert per_code.filter(F.col("tails") != 1).count() == 0
    per_tail = codes.groupBy("tail").agg(F.count_distinct("code").alias("codes"))
    assert per_tail.filter(F.col("codes") != 1).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_review_and_other_records_partition_the_dump(spark, data_root, table_set):
    records = read_dump_records(spark, os.path.join(data_root, table_set))
    reviews, others = select_reviews(records), select_non_reviews(records)
    assert reviews.count() + others.count() == records.count()
    assert reviews.intersect(others).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_found_plus_missing_is_total(spark, data_root, table_set):
    rows = catalog.catalog_coverage(spark, os.path.join(data_root, table_set)).collect()
    by = {(r["role"], r["measure"]): r["count"] for r in rows}
    for role in ("reviews", "works"):
        assert by[(role, "found")] + by[(role, "missing")] == by[(role, "total")]
        assert by[(role, "total")] > 0
