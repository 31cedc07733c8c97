"""From a dump's ZIP archives to published files, and reports from a stored index."""

from __future__ import annotations

import gzip
import json
import os
import random
import zipfile

from peerlink.functions.dois import normalize_doi
from peerlink.operators.changes import release_changes
from peerlink.operators.extract import dedupe_by_oci
from peerlink.operators.index import build_index, distinct_rows, split_index
from peerlink.plans import stored
from peerlink.plans.build import IndexBuild
from peerlink.plans.release import release_from_archives, release_tables
from peerlink.sources.archive import parse_records
from peerlink.sources.csv import read_stage_table
from peerlink.sources.rdf import read_ntriples
from peerlink.sources.tables import read_archive_members, read_codebook
from peerlink.storage import published


def same(a, b) -> bool:
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def pack(folder: str, members: list[tuple[str, bytes]], archives: int) -> list[str]:
    """Members dealt over ZIP files in the given order; returns the paths."""
    paths = [os.path.join(folder, f"part-{i}.zip") for i in range(archives)]
    for i, path in enumerate(paths):
        with zipfile.ZipFile(path, "w") as archive:
            for name, payload in members[i::archives]:
                archive.writestr(name, payload)
    return paths


def test_release_from_zip_files_alone(spark, tiny, tmp_path):
    codebook = read_codebook(spark, tiny)
    members = [(r["member"], bytes(r["payload"])) for r in read_archive_members(spark, tiny).collect()]
    expected = IndexBuild(spark, parse_records(read_archive_members(spark, tiny), strict=False), codebook).index
    assert expected.count() > 0
    for run, archives in enumerate((1, 3)):
        random.Random(run).shuffle(members)
        folder, out = tmp_path / f"zips-{run}", str(tmp_path / f"release-{run}")
        folder.mkdir()
        assert same(release_from_archives(spark, pack(str(folder), members, archives), codebook, out), expected)
        files = published(spark, out)
        assert set(files) == {"index", "citation", "provenance", "venue", "venue_counts", "member_status", "index.nt"}
        for name, table in release_tables(expected).items():
            assert read_stage_table(spark, files[name], table.columns).count() == table.count()
        assert same(read_stage_table(spark, files["citation"], split_index(expected)["citation"].columns), split_index(expected)["citation"])
        assert read_ntriples(spark, files["index.nt"]).count() > 0
        status = {r["status"]: int(r["members"]) for r in read_stage_table(spark, files["member_status"], ["status", "members"]).collect()}
        assert sum(status.values()) == len(members) and status["ignored"] > 0 and status["malformed"] > 0


def test_a_review_finds_its_work_in_another_archive(spark, tmp_path):
    # Made-up records: the review is in both archives, the work only in the second one.
    review = {"DOI": "10.1/r", "URL": "r", "type": "peer-review", "relation": {"is-review-of": [{"id": "10.1/W."}]}}
    work = {"DOI": "10.1/w", "URL": "w", "type": "journal-article", "container-title": ["A, \"B\""]}
    shard = lambda *items: gzip.compress(json.dumps({"items": items}).encode())
    members = [("0.json.gz", shard(review)), ("0.json.gz", shard(review, work)), ("1.json.gz", b"broken"), ("note.txt", b"")]
    codebook = spark.createDataFrame([("1", "00")], "c STRING, code STRING")
    rows = release_from_archives(spark, pack(str(tmp_path), members, 2), codebook, str(tmp_path / "out")).collect()
    assert [(r["citing_doi"], r["cited_doi"], r["cited_venue"]) for r in rows] == [("10.1/r", "10.1/w", 'A, "B"')]


def test_reports_need_only_the_stored_index(spark, tiny, tmp_path):
    first = stored.stored_index_reports(spark, tiny, str(tmp_path / "first"))
    again = stored.reports_from_index(spark, str(tmp_path / "first" / "index"), str(tmp_path / "again"))
    assert first.count() > 0 and same(first, again)


def test_reports_of_an_empty_index(spark, tiny, tmp_path):
    IndexBuild.from_tables(spark, tiny).index.limit(0).write.parquet(str(tmp_path / "index"))
    found = {tuple(r) for r in stored.reports_from_index(spark, str(tmp_path / "index"), str(tmp_path / "out")).select("report", "item", "count").collect()}
    fixed = {("time_span_signs", "negative"), ("time_span_signs", "positive"), ("anonymity_split", "known"), ("anonymity_split", "anonymous")}
    assert found == {(*f, 0) for f in fixed} | {("index_summary", item, 0) for item in ("citations", "reviews", "works")}


def test_changes_lead_from_one_release_to_the_next(spark):
    # Made-up edges and works; the flag tells whether the earlier release had the row.
    edges = spark.createDataFrame(
        [
            ("o1", "r1", "W", "2020-05-01", "u", "x", True),
            ("o1", "r1", "W", "2020-01-01", None, "x", False),  # smaller, so it replaces the row before
            ("o2", "r2", "w.", "2020-05-01", "u", "x", True),
            ("o2", "r2", "w.", "2021-05-01", "u", "x", False),  # greater, so nothing changes
            ("o3", "r3", "w", None, "u", "x", False),
        ],
        "oci STRING, citing_doi STRING, cited_doi STRING, citing_date STRING, citing_url STRING, author_info STRING, earlier BOOLEAN",
    )
    works = spark.createDataFrame(
        [("w", "u", "", "A", "2019", True), ("W", "u", "", "A", "2019", False), ("w", "u", None, "B", None, False)],
        "cited_doi STRING, cited_url STRING, cited_issn STRING, cited_venue STRING, cited_date STRING, earlier BOOLEAN",
    )
    build = lambda e, w: build_index(dedupe_by_oci(e), distinct_rows(w.withColumn("cited_doi", normalize_doi("cited_doi")))).distinct()
    later = build(edges.drop("earlier"), works.drop("earlier"))
    before = build(edges.where("earlier").drop("earlier"), works.where("earlier").drop("earlier"))
    changes = release_changes(edges, works, "earlier")
    added, removed = (changes.where(f"change = '{c}'").drop("change") for c in ("added", "removed"))
    assert removed.count() == 1 and added.count() == 5
    assert same(before.exceptAll(removed).unionByName(added), later)
