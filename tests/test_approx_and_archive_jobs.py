"""Jobs without SQL stating their result, checked against exact or brute-force answers."""

from __future__ import annotations

import gzip
import json
import math
import os
from collections import defaultdict

from pyspark.sql import functions as F

from peerlink.operators.extract import RECORD_FIELDS
from peerlink.operators.reports import review_lags
from peerlink.plans import archive, index
from peerlink.plans.build import IndexBuild
from peerlink.sources.tables import RECORD_SCHEMA, read_archive_members, read_codebook, read_dump_records


def test_approx_distinct_reviews_per_venue_within_bounds(spark, small):
    got = {r["cited_venue"]: r["estimate"] for r in index.approx_distinct_reviews_per_venue(spark, small).collect()}
    exact = defaultdict(set)
    for r in IndexBuild.from_tables(spark, small).distinct_index.select("cited_venue", "citing_doi").collect():
        exact[r["cited_venue"] or ""].add(r["citing_doi"])
    assert set(got) == set(exact)
    for venue, reviews in exact.items():
        n = len(reviews)
        if n <= 1000:
            assert got[venue] == n
        else:
            assert abs(got[venue] - n) <= 0.05 * n


def test_approx_lag_quantiles_within_rank_tolerance(spark, small):
    got = {r["cited_venue"]: r for r in index.approx_review_lag_quantiles(spark, small).collect()}
    lags = defaultdict(list)
    for r in review_lags(IndexBuild.from_tables(spark, small).distinct_index).collect():
        lags[r["cited_venue"]].append(r["lag"])
    assert set(got) == set(lags)
    for venue, values in lags.items():
        values.sort()
        n = len(values)
        assert got[venue]["pairs"] == n
        for p, column in ((0.5, "p50"), (0.9, "p90")):
            v = got[venue][column]
            assert v in values
            if n < 100:
                assert v == values[max(math.ceil(p * n) - 1, 0)]
            else:
                below = sum(1 for x in values if x <= v)
                assert abs(below - p * n) <= math.ceil(0.01 * n) + values.count(v)


def python_records(members):
    """Archive records read with gzip and json, keyed as the jobs name them."""
    out = []
    for m in sorted(members, key=lambda m: (m["archive"], m["position"])):
        if not m["member"].endswith(".json.gz"):
            continue
        try:
            data = json.loads(gzip.decompress(m["payload"]).decode("utf-8"))
        except ValueError:
            continue
        items = data.get("items") if isinstance(data, dict) else data if isinstance(data, list) else None
        for e in items if isinstance(items, list) else []:
            if not isinstance(e, dict):
                continue
            created = e.get("created") if isinstance(e.get("created"), dict) else None
            relation = e.get("relation") if isinstance(e.get("relation"), dict) else None
            targets = relation.get("is-review-of") if relation else None
            authors = e.get("author") if isinstance(e.get("author"), list) else None
            out.append((
                e.get("DOI"), e.get("URL"), e.get("type"),
                (created.get("date-time"),) if created is not None else None,
                ([({"id": t.get("id")} if isinstance(t, dict) else None) for t in targets],)
                if isinstance(targets, list) else (None,) if relation is not None else None,
                [(a.get("family"), a.get("given"), a.get("ORCID")) if isinstance(a, dict) else None for a in authors]
                if authors is not None else None,
                e.get("ISSN"), e.get("container-title"),
            ))
    return out


def test_archive_jobs_equal_the_dump_rules_on_python_read_records(spark, small):
    records = spark.createDataFrame(python_records(read_archive_members(spark, small).collect()), RECORD_SCHEMA)
    build = IndexBuild(spark, records, read_codebook(spark, small))
    for got, want in ((archive.archive_review_edges(spark, small), build.edges),
                      (archive.archive_work_rows(spark, small), build.works)):
        assert got.count() > 0
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_all_review_edges_deduplicates_across_both_sources(spark, small):
    combined = archive.all_review_edges(spark, small)
    assert combined.groupBy("oci").count().filter(F.col("count") > 1).count() == 0
    records = read_dump_records(spark, small).select(*RECORD_FIELDS).unionByName(
        archive.archive_records(spark, small).select(*RECORD_FIELDS)
    )
    want = IndexBuild(spark, records, read_codebook(spark, small)).edges
    assert combined.exceptAll(want).count() == 0 and want.exceptAll(combined).count() == 0
    assert combined.count() >= archive.archive_review_edges(spark, small).count()


def test_parse_archive_records_writes_member_status_counts(spark, small, scratch_dir):
    records = archive.parse_archive_records(spark, small, out_dir=scratch_dir)
    status = {r["status"]: r["members"] for r in spark.read.parquet(os.path.join(scratch_dir, "member_status")).collect()}
    assert status.get("malformed", 0) >= 1 and status.get("other_shape", 0) >= 1 and status.get("ignored", 0) >= 1
    assert records.count() == sum(
        r["records"] for r in archive.archive_member_inventory(spark, small).collect()
    )
