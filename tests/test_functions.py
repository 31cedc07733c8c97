"""Column functions: time spans, OCIs, author strings, DOIs, ISSNs, dates and IRIs."""

from __future__ import annotations

import datetime as dt

import pytest
from dateutil.relativedelta import relativedelta
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from peerlink.functions.authors import author_count, format_authors, orcid_count
from peerlink.functions.dates import date_precision, with_time_span
from peerlink.functions.dois import extract_doi, normalize_doi
from peerlink.functions.oci import code_map_literal, encode_doi
from peerlink.functions.rdf import escape_iri
from peerlink.functions.venues import issn_part, venue_label

SPAN_CASES = [
    ("2020-05-05", "2020-05-05", "P0D"),
    ("2021-02-28", "2021-01-31", "P1M"),
    ("2021-01-31", "2021-02-28", "-P28D"),
    ("2021-03-01", "2021-01-31", "P1M1D"),
    ("2021-02-28", "2020-02-29", "P1Y"),
    ("2020-02-29", "2021-02-28", "-P11M28D"),
    ("2021-03", "2020", "P1Y2M"),
    ("2021-03-01", "202", "Invalid dates"),
    ("2021-03-01", "2021-02-30", "Invalid dates"),
    ("2021-03-01", "", "Invalid dates"),
    ("2021-03-01", None, "Invalid dates"),
    (None, "2021-03-01", "Invalid dates"),
]


def spans(spark, pairs):
    df = spark.createDataFrame(pairs, "citing_date STRING, cited_date STRING")
    return [r["time_span"] for r in with_time_span(df, "citing_date", "cited_date").collect()]


def test_time_span_edge_cases(spark):
    assert spans(spark, [(a, b) for a, b, _ in SPAN_CASES]) == [want for _, _, want in SPAN_CASES]


def _relativedelta_span(a: dt.date, b: dt.date) -> str:
    d = relativedelta(a, b)
    parts = "".join(f"{abs(v)}{u}" for v, u in ((d.years, "Y"), (d.months, "M"), (d.days, "D")) if v)
    return ("-" if a < b else "") + "P" + (parts or "0D")


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)),
                          st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31))), min_size=50, max_size=200))
def test_time_span_equals_relativedelta(spark, pairs):
    got = spans(spark, [(a.isoformat(), b.isoformat()) for a, b in pairs])
    assert got == [_relativedelta_span(a, b) for a, b in pairs]


def test_month_ends_and_leap_days_equal_relativedelta(spark):
    days = [dt.date(2019, 12, 31) + dt.timedelta(days=i) for i in range(0, 800, 7)]
    ends = [dt.date(y, m, 1) - dt.timedelta(days=1) for y in (2020, 2021) for m in range(1, 13)]
    pairs = [(a, b) for a in ends for b in ends + days[:20]]
    got = spans(spark, [(a.isoformat(), b.isoformat()) for a, b in pairs])
    assert got == [_relativedelta_span(a, b) for a, b in pairs]


CODES = {"0": "00", "1": "01", "7": "07", "5": "05", "4": "04", "a": "10", "b": "11", "e": "14", "f": "15",
         "i": "18", "l": "21", "/": "36", ".": "37"}


def encode(spark, dois):
    df = spark.createDataFrame([(d,) for d in dois], "d STRING")
    return [r[0] for r in df.select(encode_doi(F.col("d"), code_map_literal(CODES.items()))).collect()]


def test_encode_doi(spark):
    assert encode(spark, ["10.7554/elife.1", "10.", "10.1/a", None]) == [
        "020070505043614211815143701", "020", "020013610", None
    ]


def test_encode_doi_raises_on_a_character_missing_from_the_codebook(spark):
    with pytest.raises(PySparkException):
        encode(spark, ["10.1/Z"])


def test_format_authors(spark):
    # Made-up author lists for the test.
    rows = [
        ([(" Doe ", "Jo", "http://orcid.org/0000-0001"), ("Roe", None, None)],),
        ([(None, "Only", None)],),
        ([(None, None, None), ("", " ", "")],),
        ([],),
        (None,),
        ([("　Li\t", " Wei ", None)],),
    ]
    df = spark.createDataFrame(rows, "author ARRAY<STRUCT<family: STRING, given: STRING, orcid: STRING>>")
    got = [r[0] for r in df.select(format_authors("author")).collect()]
    assert got == ["Doe, Jo (ORCID: http://orcid.org/0000-0001); Roe", "", "; ", "", "", "Li, Wei"]


def test_author_and_orcid_counts(spark):
    df = spark.createDataFrame([("A; B (ORCID: x)",), ("",), (None,), ("n/a",), ("; ",), ("orcid ORCID",)], "s STRING")
    got = [(r[0], r[1]) for r in df.select(author_count("s"), orcid_count("s")).collect()]
    assert got == [(2, 1), (0, 0), (0, 0), (0, 0), (2, 0), (1, 1)]


def test_normalize_and_extract_doi(spark):
    df = spark.createDataFrame([(".\n10.1/A.",), ("10.1/a ",), (None,)], "d STRING")
    assert [r[0] for r in df.select(normalize_doi("d")).collect()] == ["10.1/a", "10.1/a ", None]
    ids = spark.createDataFrame([("doi:10.1/a doi:10.1/b",), ("doi:10.1/a,b",), ("pmid:9",), ("omid:x doi:10.1/C",)],
                                "id STRING")
    assert [r[0] for r in ids.select(extract_doi("id")).collect()] == ["10.1/a", "10.1/a,b", "", "10.1/C"]


def test_issn_parts_and_labels(spark):
    df = spark.createDataFrame([("a, b, c",), ("a",), (None,), ("",)], "s STRING")
    got = [(r[0], r[1]) for r in df.select(issn_part("s", 0), issn_part("s", 1)).collect()]
    assert got == [("a", "b"), ("a", None), ("", None), ("", None)]
    titles = spark.createDataFrame([("NA",), ("",), (None,), ("None",)], "t STRING")
    assert [r[0] for r in titles.select(venue_label("t")).collect()] == ["NA", "None", "None", "None"]


def test_date_precision(spark):
    df = spark.createDataFrame([("2020",), ("2020-03",), ("2020-03-01",), ("202",), ("",), (None,)], "d STRING")
    assert [r[0] for r in df.select(date_precision("d")).collect()] == [
        "gYear", "gYearMonth", "date", None, None, None
    ]


def test_escape_iri(spark):
    df = spark.createDataFrame([("https://x.org/a b<c>\"d",), ("https://x.org/plain",)], "u STRING")
    assert [r[0] for r in df.select(escape_iri("u")).collect()] == [
        "https://x.org/a%20b%3Cc%3E%22d", "https://x.org/plain"
    ]


def test_split_issn(spark):
    from peerlink.functions.venues import split_issn

    df = spark.createDataFrame([("1111-1111, 2222-2222",), (None,)], "s STRING")
    assert [tuple(r[0]) for r in df.select(split_issn("s")).collect()] == [("1111-1111", "2222-2222"), ("", None)]
