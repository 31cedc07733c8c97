"""Batch merges, resumable extraction and streams end equal to one pass over all records."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import DataFrame

from peerlink.operators.venues import venue_counts
from peerlink.plans import archive, incremental
from peerlink.plans.build import IndexBuild
from peerlink.sources.tables import read_dump_records
from peerlink.storage import SnapshotLog
from peerlink.streaming import jobs as streaming


def assert_equal(a: DataFrame, b: DataFrame) -> None:
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_edges_merge_equals_one_pass_and_reruns_change_nothing(spark, data_root, table_set, scratch_dir):
    tiny = os.path.join(data_root, table_set)
    edges = incremental.incremental_edges_merge(spark, tiny, out_dir=scratch_dir)
    log = SnapshotLog(spark, scratch_dir)
    version = log.latest()["version"]
    assert version == len(incremental.DEFAULT_CUTOFFS) + 1
    codebook = spark.read.parquet(log.latest()["tables"]["codebook"]).select("c", "code")
    assert_equal(edges, IndexBuild(spark, read_dump_records(spark, tiny), codebook).edges)
    again = incremental.incremental_edges_merge(spark, tiny, out_dir=scratch_dir)
    assert log.latest()["version"] == version
    assert_equal(again, edges)


def test_index_update_equals_one_pass(spark, tiny, scratch_dir):
    index = incremental.incremental_index_update(spark, tiny, out_dir=scratch_dir)
    assert_equal(index, IndexBuild.from_tables(spark, tiny).index)


def test_index_update_with_late_works(spark, tiny, scratch_dir):
    # Reviews first, then their works: every edge waits unmatched until its work arrives.
    log = SnapshotLog(spark, scratch_dir)
    records = read_dump_records(spark, tiny)
    base = spark.read.parquet(os.path.join(tiny, "codebook.parquet"))
    from peerlink.operators.incremental import apply_batch

    apply_batch(log, records.filter("type = 'peer-review'"), base, "reviews", with_index=True)
    assert log.read("index").count() == 0
    apply_batch(log, records.filter("type IS DISTINCT FROM 'peer-review'"), base, "works", with_index=True)
    assert not apply_batch(log, records.filter("type IS DISTINCT FROM 'peer-review'"), base, "works", with_index=True)
    assert_equal(log.read("index"), IndexBuild.from_tables(spark, tiny).index)


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_resume_after_stops_equals_a_clean_run(spark, data_root, table_set, scratch_dir):
    tiny = os.path.join(data_root, table_set)
    assert incremental.resume_archive_extraction(spark, tiny, out_dir=scratch_dir, members_per_batch=1,
                                                 stop_after_batches=1) is None
    assert incremental.resume_archive_extraction(spark, tiny, out_dir=scratch_dir, members_per_batch=1,
                                                 stop_after_batches=1) is None
    edges = incremental.resume_archive_extraction(spark, tiny, out_dir=scratch_dir, members_per_batch=1)
    assert_equal(edges, archive.archive_review_edges(spark, tiny))


def test_stream_restarts_from_its_checkpoint(spark, tiny, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    # The same rows cut into several files, so the stream sees several micro-batches.
    read_dump_records(spark, tiny).repartition(4).write.parquet(os.path.join(data, "dump_records.parquet"))
    spark.read.parquet(os.path.join(tiny, "codebook.parquet")).write.parquet(os.path.join(data, "codebook.parquet"))
    root = os.path.join(scratch_dir, "state")
    params = streaming.IndexParams()
    derived = {"venue_counts": venue_counts}
    log = streaming.run_stream(spark, data, root, True, params, derived, stop_after_batches=2)
    assert log.latest()["version"] == 2
    log = streaming.run_stream(spark, data, root, True, params, derived)
    assert log.latest()["version"] == 4
    build = IndexBuild.from_tables(spark, tiny)
    assert_equal(log.read("index"), build.index)
    assert_equal(log.read("edges"), build.edges)
    assert_equal(log.read("venue_counts"), venue_counts(build.index))


def test_stream_jobs_equal_batch_jobs(spark, tiny, scratch_dir):
    build = IndexBuild.from_tables(spark, tiny)
    assert_equal(streaming.stream_review_edges(spark, tiny, out_dir=os.path.join(scratch_dir, "e")), build.edges)


def test_a_small_batch_rewrites_only_the_buckets_it_touches(spark, tiny, scratch_dir):
    from peerlink.operators.incremental import apply_batch
    from peerlink.storage import bucket_paths

    log = SnapshotLog(spark, scratch_dir)
    records = read_dump_records(spark, tiny)
    base = spark.read.parquet(os.path.join(tiny, "codebook.parquet"))
    assert apply_batch(log, records, base, "all", with_index=True)
    before = log.latest()
    # One made-up review of a work already in the table.
    work = records.filter("type = 'journal-article' AND url IS NOT NULL").select("doi").first()["doi"]
    review = spark.createDataFrame(
        [("10.77777/new.review.1", "https://example.org/r", "peer-review", ("2023-05-01T00:00:00Z",),
          ([{"id": work}],), None, None, None)],
        "doi STRING, url STRING, type STRING, created STRUCT<date_time: STRING>, "
        "relation STRUCT<is_review_of: ARRAY<STRUCT<id: STRING>>>, "
        "author ARRAY<STRUCT<family: STRING, given: STRING, orcid: STRING>>, issn ARRAY<STRING>, "
        "container_title ARRAY<STRING>",
    )
    assert apply_batch(log, review, base, "one review", with_index=True)
    after = log.latest()
    for table in ("edges", "index"):
        old, new = bucket_paths(before, table), bucket_paths(after, table)
        changed = [b for b in new if old.get(b) != new[b]]
        assert len(changed) == 1 and len(new) > 4
    combined = records.select(*review.columns).unionByName(review)
    assert_equal(log.read("index"), IndexBuild(spark, combined, base).index)


def _part(spark, data: str, folder: str, name: str, condition: str) -> str:
    """A folder like ``data`` whose table ``name`` has only the rows of ``condition``."""
    for table in ("dump_records", "codebook", "archive_members"):
        rows = spark.read.parquet(os.path.join(data, f"{table}.parquet"))
        (rows.filter(condition) if table == name else rows).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def test_later_deposits_and_other_cutoffs_neither_lose_nor_repeat_records(spark, tiny, scratch_dir):
    early = _part(spark, tiny, os.path.join(scratch_dir, "early"), "dump_records", "deposited < '2023-04-10' and hash(doi) % 5 <> 0")
    state = os.path.join(scratch_dir, "state")
    incremental.incremental_index_update(spark, early, out_dir=state)
    index = incremental.incremental_index_update(spark, tiny, cutoff="2023-02-15", out_dir=state)
    assert_equal(index, IndexBuild.from_tables(spark, tiny).index)


def test_an_archive_that_arrives_later_is_extracted_too(spark, small, scratch_dir):
    some = _part(spark, small, os.path.join(scratch_dir, "some"), "archive_members", "position % 2 = 1")
    state = os.path.join(scratch_dir, "state")
    first = incremental.resume_archive_extraction(spark, some, out_dir=state)
    assert_equal(first, archive.archive_review_edges(spark, some))
    assert_equal(incremental.resume_archive_extraction(spark, small, out_dir=state), archive.archive_review_edges(spark, small))


def test_a_table_of_many_files_streams_in_few_batches(spark, tiny, scratch_dir):
    data, root = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "state")
    read_dump_records(spark, tiny).repartition(10).write.parquet(os.path.join(data, "dump_records.parquet"))
    spark.read.parquet(os.path.join(tiny, "codebook.parquet")).write.parquet(os.path.join(data, "codebook.parquet"))
    index = streaming.stream_review_index(spark, data, out_dir=root)
    assert 1 < SnapshotLog(spark, root).latest()["version"] <= streaming.BACKLOG_BATCHES
    assert_equal(index, IndexBuild.from_tables(spark, tiny).index)


def test_venue_counts_of_a_table_of_many_files(spark, tiny, scratch_dir):
    data, root = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "state")
    read_dump_records(spark, tiny).repartition(6).write.parquet(os.path.join(data, "dump_records.parquet"))
    spark.read.parquet(os.path.join(tiny, "codebook.parquet")).write.parquet(os.path.join(data, "codebook.parquet"))
    counts = streaming.stream_venue_counts(spark, data, out_dir=root)
    assert SnapshotLog(spark, root).latest()["version"] == 3
    assert_equal(counts, venue_counts(IndexBuild.from_tables(spark, tiny).index))


def test_many_archive_members_are_extracted_in_few_batches(spark, tiny, scratch_dir):
    data, root = os.path.join(scratch_dir, "data"), os.path.join(scratch_dir, "state")
    members = spark.read.parquet(os.path.join(tiny, "archive_members.parquet"))
    # Made-up further archives with the same members under other names.
    copies = members.crossJoin(spark.range(40)).selectExpr(
        "concat(id, '-', member) AS member", "concat(id, '-', archive) AS archive", "position", "payload"
    )
    copies.write.parquet(os.path.join(data, "archive_members.parquet"))
    spark.read.parquet(os.path.join(tiny, "codebook.parquet")).write.parquet(os.path.join(data, "codebook.parquet"))
    edges = incremental.resume_archive_extraction(spark, data, out_dir=root)
    # The last version holds the edges.
    assert 2 < SnapshotLog(spark, root).latest()["version"] <= incremental.EXTRACTION_BATCHES + 1
    assert_equal(edges, archive.archive_review_edges(spark, data))
