"""A hand-worked set of records through edges, index, reports and triples.

The records and the catalogue are made up for the test.  The codebook lists
digits, lower-case letters, 32 punctuation marks and the space, numbered by the
row rule, so upper-case letters are new characters.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from peerlink.operators import authors as au
from peerlink.operators import catalog as ct
from peerlink.operators import rdf
from peerlink.operators import reports as rp
from peerlink.operators import venues as vn
from peerlink.operators.index import one_row_per_review
from peerlink.plans.build import IndexBuild
from peerlink.sources.tables import RECORD_SCHEMA

# Codebook characters in row order: digits, a-z, punctuation, space.
CODEBOOK_CHARS = "0123456789abcdefghijklmnopqrstuvwxyz" + "/.:;<=>?@[\\]^_`!\"#$%&'()*+,-{|}~" + " "


def row_code(n: int) -> str:
    return "9" * (n // 90) + f"{n % 90:02d}"


def record(doi, url, type_, created, targets=None, authors=None, issn=None, titles=None):
    relation = None if targets is None else ([{"id": t} for t in targets],)
    return (doi, url, type_, (created,) if created is not None else None, relation, authors, issn, titles)


RECORDS = [
    record("10.1/r1", "https://doi.org/10.1/r1", "peer-review", "2021-03-15T10:00:00Z", ["10.1/a", "10.1/a"],
           [(" Doe ", "Jo", "http://orcid.org/0000-0001"), ("Roe", None, None)]),
    record("10.1/r2", "https://doi.org/10.1/r2", "peer-review", "2020-01-10T23:59:59Z", ["10.1/A.", "10.1/b"]),
    record("10.1/r3", "https://doi.org/10.1/r3", "peer-review", "2021-03-01T00:00:00Z", ["10.1/zz", None]),
    record("10.1/r4", "https://doi.org/10.1/r4", "peer-review", "2021-03-01T00:00:00Z"),
    record("10.1/a", "https://doi.org/10.1/a", "journal-article", "2020-01-10T00:00:00Z", None, None,
           ["1111-1111", "2222-2222"], ["Alpha"]),
    record("10.1/B", "https://doi.org/10.1/B", None, "2021-03-15T00:00:00Z", None, None, None, ["Beta"]),
    record("10.1/c", None, "book", None),
]


@pytest.fixture(scope="module")
def build(spark):
    records = spark.createDataFrame(
        [r[:5] + (r[5], r[6], r[7]) for r in RECORDS],
        RECORD_SCHEMA,
    )
    codebook = spark.createDataFrame([(c, row_code(i)) for i, c in enumerate(CODEBOOK_CHARS)], "c STRING, code STRING")
    return IndexBuild(spark, records, codebook, prov_date="2024-01-01T00:00:00Z")


def test_edges(build):
    assert build.edge_rows.count() == 5
    edges = {r["oci"]: r for r in build.edges.collect()}
    assert len(edges) == 4
    # 'A' is the first new character: row 69 of a 69-row codebook.
    assert "oci:02001362701-020013610" in edges
    assert "oci:02001362702-0200136" + "69" + "37" in edges
    r1 = edges["oci:02001362701-020013610"]
    assert r1["author_info"] == "Doe, Jo (ORCID: http://orcid.org/0000-0001); Roe"
    assert r1["citing_date"] == "2021-03-15"


def test_index(build):
    rows = sorted((r["citing_doi"], r["cited_doi"], r["cited_venue"], r["time_span"]) for r in build.index.collect())
    assert rows == [
        ("10.1/r1", "10.1/a", "Alpha", "P1Y2M5D"),
        ("10.1/r2", "10.1/a", "Alpha", "P0D"),
        ("10.1/r2", "10.1/b", "Beta", "-P1Y2M5D"),
    ]


def test_reports(build):
    index = build.distinct_index
    assert tuple(rp.index_summary(index).first()) == (3, 2, 2, 1.0)
    dist = sorted(tuple(r) for r in rp.review_count_distribution(rp.reviews_per_work(index)).collect())
    assert dist == [(1, 1, 1.5), (2, 1, 1.5)]
    signs = {r["sign"]: r["count"] for r in rp.time_span_signs(index).collect()}
    assert signs == {"negative": 1, "positive": 2}
    assert [tuple(r) for r in rp.negative_spans_by_venue(index).collect()] == [("Beta", 1)]
    counts = sorted(tuple(r) for r in vn.venue_counts(build.index).collect())
    assert counts == [("", None, "Beta", 1), ("1111-1111", "2222-2222", "Alpha", 2)]


def test_authors(build):
    reviews = one_row_per_review(build.index)
    split = {r["status"]: r["count"] for r in au.anonymity_split(reviews).collect()}
    assert split == {"known": 1, "anonymous": 1}
    stats = au.author_count_stats(au.review_author_counts(reviews)).first()
    assert stats["mean"] == 1.0 and stats["median"] == 1.0 and abs(stats["stddev"] - 2 ** 0.5) < 1e-9


def test_catalog(spark, build):
    catalog = spark.createDataFrame(
        [("omid:br/1 doi:10.1/a", "journal article"), ("doi:10.1/r2 omid:br/2", "peer review"),
         ("omid:br/3 pmid:9", "journal article"), ("doi:10.1/a", "journal article")],
        "id STRING, type STRING",
    )
    dois = ct.catalog_dois(catalog)
    assert ct.catalog_size(dois).first()["rows"] == 3
    index = build.distinct_index
    assert ct.rows_in_catalog(index, dois, "cited_doi").count() == 2
    assert ct.rows_in_catalog(index, dois, "citing_doi").count() == 2
    assert ct.rows_fully_in_catalog(index, dois).count() == 1
    cov = {(r["role"], r["measure"]): (r["count"], r["percent"]) for r in ct.catalog_coverage(index, dois).collect()}
    assert cov[("reviews", "found")] == (1, 50.0) and cov[("works", "found")] == (1, 50.0)


def test_triples(build):
    data = rdf.citation_triples(build.index)
    prov = rdf.provenance_triples(build.index)
    assert data.count() == 18 and prov.count() == 9
    assert data.filter(F.col("datatype").isNull()).count() == 12


def test_catalog_counts_modes(spark, build):
    catalog = spark.createDataFrame([("doi:10.1/a", "x"), ("doi:10.1/r2", "y"), ("doi:10.1/a", "x")], "id STRING, type STRING")
    dois = ct.catalog_dois(catalog)
    assert tuple(ct.catalog_counts(build.index, dois).first()) == (1, 1)
    assert tuple(ct.catalog_counts(build.index, dois, "peer").first()) == (1, None)
    assert tuple(ct.catalog_counts(build.index, dois, "article").first()) == (None, 1)


def test_venue_rows_in_index(spark, build):
    rows = spark.createDataFrame([("Alpha", 1), ("Gamma", 2), (None, 3)], "cited_venue STRING, n INT")
    assert [r["n"] for r in vn.venues_in_index(rows, build.index).collect()] == [1]


def test_rank_by_orcids(build):
    counts = au.review_author_counts(one_row_per_review(build.index))
    ranked = [tuple(r) for r in au.reviews_by_author_count(counts, 0, by="orcids").orderBy("rank").collect()]
    assert ranked == [(1, "10.1/r1", 2, 1), (2, "10.1/r2", 0, 0)]


def test_identifiers_with_thousands_of_characters(spark):
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 3000)]  # far more than the codebook lists
    records = spark.createDataFrame(
        [(f"10.{c}1", "u", "peer-review", None, ([(f"10.{c}2",)],), None, None, None) for c in letters], RECORD_SCHEMA
    )
    codebook = spark.createDataFrame([("1", "00"), ("2", "01")], "c STRING, code STRING")
    edges = IndexBuild(spark, records, codebook).edges.select("citing_doi", "oci").collect()
    codes = {c: "9" * (n // 90) + f"{n % 90:02d}" for n, c in enumerate(["1", "2", *letters])}
    assert {tuple(r) for r in edges} == {(f"10.{c}1", f"oci:020{codes[c]}00-020{codes[c]}01") for c in letters}


def test_review_rounds(spark):
    dois = ["10.1/A.r1", "10.1/a.R01", "10.1/a.r2/x", "10.1/a.r2b", "10.1/a.r1.r3", ".r1", "10.1/b.r", "10.1/a.r0"]
    index = spark.createDataFrame([("w", d) for d in dois + dois], "cited_doi STRING, citing_doi STRING")
    found = {tuple(r)[1:] for r in rp.review_rounds(index).collect()}
    assert found == {("10.1/a", 4, 3), ("10.1/a.r1", 1, 1), ("", 3, 0)}
