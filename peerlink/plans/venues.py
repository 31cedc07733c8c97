"""Jobs that report index rows by venue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlink.functions.dois import non_empty
from peerlink.operators import venues as vn
from peerlink.operators.index import count_index_rows
from peerlink.plans.build import INDEX_CTES, IndexBuild
from peerlink.storage import Outputs


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return vn.venue_counts(IndexBuild.from_tables(spark, data_dir).matched)


def venue_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10) -> DataFrame:
    """Rows per venue and ISSN pair over the whole index.

    Writes the full count table and, beside it, the top ``n`` venues; returns the
    full table.
    """
    out = Outputs(spark, out_dir, "venue_report")
    counts = out.save(_counts(spark, data_dir), "venue_counts")
    out.save(vn.top_venues(counts, n), "top_venues")
    return counts


def top_venues(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` venue and ISSN groups with the most index rows."""
    return vn.top_venues(_counts(spark, data_dir), n)


def venues_without_issn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titled venues with no ISSN, ranked by index rows."""
    return vn.venues_without_issn(_counts(spark, data_dir))


def venue_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every venue count row with a printable label ('None' for an untitled venue)."""
    return vn.venue_labels(_counts(spark, data_dir))


def _listed_venues(build: IndexBuild, venues: list[str | None] | None, n: int) -> list[str | None]:
    if venues is not None:
        return list(venues)
    top = vn.top_venues(vn.venue_counts(build.matched), n).select("cited_venue").collect()
    return [r["cited_venue"] for r in top]


def index_in_venues(
    spark: SparkSession, data_dir: str, venues: list[str | None] | None = None, n: int = 10
) -> DataFrame:
    """Distinct index rows of the listed venues, by default the top ``n`` venues."""
    build = IndexBuild.from_tables(spark, data_dir)
    return vn.restrict_to_venues(build.distinct_index, _listed_venues(build, venues, n))


def work_venue_counts(
    spark: SparkSession, data_dir: str, venues: list[str | None] | None = None, n: int = 10
) -> DataFrame:
    """For the listed venues (default the top ``n``), index rows per reviewed work and venue."""
    build = IndexBuild.from_tables(spark, data_dir)
    counts = count_index_rows(build.edges, build.works, "cited_venue").filter(non_empty("cited_venue"))
    return vn.restrict_to_venues(counts, _listed_venues(build, venues, n))


# SQL (DuckDB) stating the results of the jobs above, for tests.
_COUNTS = INDEX_CTES + """
, vc AS (
  SELECT coalesce(string_split(cited_issn, ',')[1], '') AS issn1,
         trim(string_split(cited_issn, ',')[2]) AS issn2,
         coalesce(cited_venue, '') AS cited_venue, count(*) AS count
  FROM idx GROUP BY ALL)
"""
_TOP = """
, top AS (
  SELECT row_number() OVER (ORDER BY count DESC, issn1 NULLS FIRST, issn2 NULLS FIRST, cited_venue NULLS FIRST) AS rank,
         issn1, issn2, cited_venue, count
  FROM vc ORDER BY rank LIMIT 10)
"""
VENUE_REPORT_SQL = _COUNTS + "SELECT * FROM vc"
TOP_VENUES_SQL = _COUNTS + _TOP + "SELECT * FROM top"
VENUES_WITHOUT_ISSN_SQL = _COUNTS + """
SELECT row_number() OVER (ORDER BY count DESC, cited_venue) AS rank, cited_venue, count
FROM vc WHERE issn1 = '' AND issn2 IS NULL AND cited_venue <> ''"""
VENUE_LABELS_SQL = _COUNTS + """
SELECT *, CASE WHEN cited_venue IS NULL OR cited_venue = '' THEN 'None' ELSE cited_venue END AS label FROM vc"""
INDEX_IN_VENUES_SQL = _COUNTS + _TOP + """
SELECT * FROM dindex WHERE cited_venue IN (SELECT cited_venue FROM top)
   OR (cited_venue IS NULL AND EXISTS (SELECT 1 FROM top WHERE cited_venue IS NULL))"""
WORK_VENUE_COUNTS_SQL = _COUNTS + _TOP + """
SELECT cited_doi, cited_venue, count(*) AS count FROM dindex
WHERE cited_venue IN (SELECT cited_venue FROM top) AND cited_venue <> ''
GROUP BY cited_doi, cited_venue"""
