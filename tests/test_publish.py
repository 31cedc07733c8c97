"""Published outputs read back, and the shape of the physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from peerlink.operators.index import count_index_rows
from peerlink.operators.profile import column_profile
from peerlink.plans import index, rdf, release, venues
from peerlink.plans.build import IndexBuild
from peerlink.sources.csv import read_stage_table
from peerlink.sources.rdf import read_ntriples
from peerlink.storage import Publication, published


def test_rdf_document_parses_back_to_the_triples(spark, tiny, scratch_dir):
    triples = rdf.publish_rdf(spark, tiny, out_dir=scratch_dir, include_prov=True)
    back = read_ntriples(spark, published(spark, scratch_dir)["triples.nt"])
    assert triples.count() > 0
    assert triples.exceptAll(back).count() == 0 and back.exceptAll(triples).count() == 0


def test_rdf_is_refused_or_replaced(spark, tiny, scratch_dir):
    first = rdf.publish_rdf(spark, tiny, out_dir=scratch_dir)
    with pytest.raises(FileExistsError):
        rdf.publish_rdf(spark, tiny, out_dir=scratch_dir, include_data=False, include_prov=True)
    assert read_ntriples(spark, published(spark, scratch_dir)["triples.nt"]).count() == first.count()
    second = rdf.publish_rdf(spark, tiny, out_dir=scratch_dir, include_data=False, include_prov=True, overwrite=True)
    back = read_ntriples(spark, published(spark, scratch_dir)["triples.nt"])
    assert second.exceptAll(back).count() == 0 and back.exceptAll(second).count() == 0


def test_a_stopped_publication_changes_nothing(spark, scratch_dir):
    first = Publication(spark, scratch_dir)
    spark.range(3).write.parquet(first.path("numbers"))
    assert published(spark, scratch_dir) == {}
    first.finish()
    second = Publication(spark, scratch_dir, overwrite=True)
    spark.range(5).write.parquet(second.path("numbers"))
    assert spark.read.parquet(published(spark, scratch_dir)["numbers"]).count() == 3
    second.finish()
    assert spark.read.parquet(published(spark, scratch_dir)["numbers"]).count() == 5


def test_published_csv_has_every_value(spark, tiny, scratch_dir):
    release.publish_index_csv(spark, tiny, out_dir=scratch_dir)
    index = IndexBuild.from_tables(spark, tiny).index
    files = published(spark, scratch_dir)
    assert set(files) == {"citation", "provenance", "venue", "venue_counts"}
    for name, table in release.release_tables(index).items():
        written = table.select([F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in table.columns])
        back = read_stage_table(spark, files[name], table.columns).na.fill("")
        assert written.exceptAll(back).count() == 0 and back.exceptAll(written).count() == 0
    with pytest.raises(FileExistsError):
        release.publish_index_csv(spark, tiny, out_dir=scratch_dir)


def test_profile_of_an_empty_table(spark):
    tables = {"none": spark.createDataFrame([], "a STRING, b BIGINT"), "some": spark.createDataFrame([("",), (None,), ("NA",)], "a STRING")}
    found = sorted(map(tuple, column_profile(tables).collect()))
    assert found == [("none", "a", 0, 0, 0), ("none", "b", 0, 0, 0), ("some", "a", 3, 1, 1)]


def test_split_index_writes_three_tables(spark, tiny, scratch_dir):
    citation = index.split_index(spark, tiny, out_dir=scratch_dir)
    rows = citation.count()
    for name, width in (("citation", 9), ("provenance", 5), ("venue", 4)):
        table = spark.read.parquet(os.path.join(scratch_dir, name))
        assert table.count() == rows and len(table.columns) == width


def test_missing_input_fails(spark, scratch_dir):
    with pytest.raises(Exception):
        index.review_index(spark, scratch_dir)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_index_plan_has_no_python_and_no_cartesian_product(spark, tiny):
    plan = plan_text(IndexBuild.from_tables(spark, tiny).index)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_top_venues_is_a_top_k(spark, tiny):
    assert "TakeOrderedAndProject" in plan_text(venues.top_venues(spark, tiny))


def test_scan_reads_only_the_record_columns(spark, tiny):
    build = IndexBuild.from_tables(spark, tiny)
    plan = plan_text(build.works)
    assert "abstract" not in plan and "publisher" not in plan


def test_results_do_not_depend_on_partitioning(spark, tiny):
    a = IndexBuild.from_tables(spark, tiny).distinct_index
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = IndexBuild.from_tables(spark, tiny).distinct_index
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_venue_report_saves_the_counts_and_the_top_venues(spark, tiny, scratch_dir):
    counts = venues.venue_report(spark, tiny, out_dir=scratch_dir, n=5)
    top = spark.read.parquet(os.path.join(scratch_dir, "top_venues")).orderBy("rank").collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    best = counts.orderBy(F.desc("count")).first()["count"]
    assert top[0]["count"] == best
    assert spark.read.parquet(os.path.join(scratch_dir, "venue_counts")).count() == counts.count()


def test_a_hot_work_is_counted_before_the_join(spark):
    edges = spark.range(5000).selectExpr("concat('oci:', id) AS oci", "if(id % 5 > 0, '10.1/Hot.', concat('10.1/', id)) AS cited_doi")
    works = spark.createDataFrame([("10.1/hot", "A"), ("10.1/hot", "B"), ("10.1/HOT", "B"), ("10.1/5", "A")], "cited_doi STRING, cited_venue STRING")
    counts = count_index_rows(edges, works)
    assert sorted(map(tuple, counts.collect())) == [("10.1/5", 1), ("10.1/hot", 8000)]
    assert sorted(map(tuple, count_index_rows(edges, works, "cited_venue").collect())) == [
        ("10.1/5", "A", 1), ("10.1/hot", "A", 4000), ("10.1/hot", "B", 4000)
    ]
    plan = plan_text(counts)
    join = plan.index("Join")
    assert plan.index("HashAggregate", join) > join and "HashAggregate" not in plan[:join]


def test_reports_that_read_no_time_span_compute_none(spark, tiny):
    assert "Generate" not in plan_text(venues.top_venues(spark, tiny)).split("Exchange")[0]
    assert "_ts_" not in plan_text(venues.top_venues(spark, tiny))
