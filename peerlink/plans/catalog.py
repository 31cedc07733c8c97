"""Jobs that measure how much of the index a bibliographic catalogue holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlink.operators import catalog as ct
from peerlink.plans.build import INDEX_CTES, IndexBuild
from peerlink.sources.tables import read_catalog_additions, read_catalog_rows
from peerlink.sources.zipped import read_catalog
from peerlink.storage import Outputs


def _dois(spark: SparkSession, data_dir: str) -> DataFrame:
    return ct.catalog_dois(read_catalog_rows(spark, data_dir))


def catalog_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """The DOI of each catalogue entry (its first ``doi:`` identifier); repeats kept."""
    return _dois(spark, data_dir)


def catalog_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of catalogue DOI rows, repeats included."""
    return ct.catalog_size(_dois(spark, data_dir))


def catalog_dois_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct catalogue DOIs that are a review or a reviewed work of the index."""
    return ct.dois_by_role(IndexBuild.from_tables(spark, data_dir).matched, _dois(spark, data_dir))


def index_work_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index rows whose reviewed work is in the catalogue."""
    index = IndexBuild.from_tables(spark, data_dir).distinct_index
    return ct.rows_in_catalog(index, _dois(spark, data_dir), "cited_doi")


def index_review_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index rows whose review is in the catalogue."""
    index = IndexBuild.from_tables(spark, data_dir).distinct_index
    return ct.rows_in_catalog(index, _dois(spark, data_dir), "citing_doi")


def index_both_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index rows whose review and reviewed work are both in the catalogue."""
    index = IndexBuild.from_tables(spark, data_dir).distinct_index
    return ct.rows_fully_in_catalog(index, _dois(spark, data_dir))


def catalog_counts(spark: SparkSession, data_dir: str, mode: str = "all") -> DataFrame:
    """Distinct reviews and reviewed works of the index that the catalogue holds, as one row."""
    return ct.catalog_counts(IndexBuild.from_tables(spark, data_dir).matched, _dois(spark, data_dir), mode)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts ignore repeated rows, so the index needs no distinct here."""
    return ct.catalog_coverage(IndexBuild.from_tables(spark, data_dir).matched, _dois(spark, data_dir))


def catalog_gaps(
    spark: SparkSession, data_dir: str, archives: list[str] | None = None, out_dir: str | None = None
) -> DataFrame:
    """Reviews and reviewed works of the index that the catalogue lacks, to be submitted to it.

    ``archives`` are the ZIP files of the catalogue's CSV export; without them the
    catalogue table of ``data_dir`` is used.  The list is written as table ``gaps``.
    """
    dois = read_catalog(spark, archives) if archives else _dois(spark, data_dir)
    gaps = ct.catalog_gaps(IndexBuild.from_tables(spark, data_dir).matched, dois)
    return Outputs(spark, out_dir, "catalog_gaps").save(gaps, "gaps")


def catalog_type_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue entries, later additions included, that the index shows to have the wrong type."""
    rows = read_catalog_rows(spark, data_dir).unionByName(read_catalog_additions(spark, data_dir))
    return ct.type_disagreements(rows, IndexBuild.from_tables(spark, data_dir).matched)


def coverage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the index survives when its works, then both ends, must be in the catalogue."""
    index = IndexBuild.from_tables(spark, data_dir).distinct_index
    return ct.coverage_funnel(index, _dois(spark, data_dir))


def catalog_coverage_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue, the share of its reviewed works and of its reviews that the catalogue holds."""
    return ct.catalog_coverage_by_venue(IndexBuild.from_tables(spark, data_dir).index, _dois(spark, data_dir))


# SQL (DuckDB) stating the results of the jobs above, for tests.
_PCT = "CAST(100.0 * ({}) / NULLIF({}, 0) AS DOUBLE)"
_CAT = """
, cat AS (SELECT regexp_extract(id, 'doi:([^ ]*)', 1) AS doi FROM catalog_rows
          WHERE regexp_extract(id, 'doi:([^ ]*)', 1) <> ''),
catd AS (SELECT DISTINCT doi FROM cat)
"""
CATALOG_DOIS_SQL = INDEX_CTES + _CAT + "SELECT doi FROM cat"
CATALOG_SIZE_SQL = INDEX_CTES + _CAT + "SELECT count(*) AS rows FROM cat"
CATALOG_DOIS_BY_ROLE_SQL = INDEX_CTES + _CAT + """
SELECT doi, 'peer-review' AS role FROM catd WHERE doi IN (SELECT citing_doi FROM idx)
UNION ALL
SELECT doi, 'article' FROM catd WHERE doi IN (SELECT cited_doi FROM idx)"""
INDEX_WORK_IN_CATALOG_SQL = INDEX_CTES + _CAT + "SELECT * FROM dindex WHERE cited_doi IN (SELECT doi FROM catd)"
INDEX_REVIEW_IN_CATALOG_SQL = INDEX_CTES + _CAT + "SELECT * FROM dindex WHERE citing_doi IN (SELECT doi FROM catd)"
INDEX_BOTH_IN_CATALOG_SQL = INDEX_CTES + _CAT + """
SELECT * FROM dindex WHERE cited_doi IN (SELECT doi FROM catd) AND citing_doi IN (SELECT doi FROM catd)"""
CATALOG_COVERAGE_SQL = INDEX_CTES + _CAT + f"""
, k AS (SELECT DISTINCT citing_doi AS doi, 'reviews' AS role FROM dindex WHERE citing_doi IS NOT NULL
        UNION SELECT DISTINCT cited_doi, 'works' FROM dindex WHERE cited_doi IS NOT NULL),
t AS (SELECT r.role, count(k.doi) AS total, count(c.doi) AS found
      FROM (VALUES ('reviews'), ('works')) r(role) LEFT JOIN k ON k.role = r.role LEFT JOIN catd c ON c.doi = k.doi
      GROUP BY r.role)
SELECT role, 'total' AS measure, CAST(total AS BIGINT) AS count, {_PCT.format("total", "total")} AS percent FROM t
UNION ALL SELECT role, 'found', CAST(found AS BIGINT), {_PCT.format("found", "total")} FROM t
UNION ALL SELECT role, 'missing', CAST(greatest(total - found, 0) AS BIGINT),
                 {_PCT.format("greatest(total - found, 0)", "total")} FROM t"""
_FLAGS = """
, fl AS (SELECT *, cited_doi IN (SELECT doi FROM catd) AS wf, citing_doi IN (SELECT doi FROM catd) AS rf FROM dindex)
"""
COVERAGE_FUNNEL_SQL = INDEX_CTES + _CAT + _FLAGS + """
SELECT CAST(count_if(wf) AS BIGINT) AS work_rows, count(DISTINCT CASE WHEN wf THEN cited_doi END) AS work_works,
       CAST(100.0 * count_if(wf) / NULLIF(count(DISTINCT oci), 0) AS DOUBLE) AS work_pct,
       CAST(count_if(wf AND rf) AS BIGINT) AS both_rows,
       count(DISTINCT CASE WHEN wf AND rf THEN cited_doi END) AS both_works,
       count(DISTINCT CASE WHEN wf AND rf THEN citing_doi END) AS both_reviews,
       CAST(count_if(wf AND rf) AS DOUBLE) / NULLIF(count(DISTINCT CASE WHEN wf AND rf THEN cited_doi END), 0)
         AS both_rows_per_work
FROM fl"""
CATALOG_COVERAGE_BY_VENUE_SQL = INDEX_CTES + _CAT + _FLAGS + f"""
SELECT coalesce(cited_venue, '') AS cited_venue,
       count(DISTINCT cited_doi) AS works, count(DISTINCT CASE WHEN wf THEN cited_doi END) AS works_found,
       {_PCT.format("count(DISTINCT CASE WHEN wf THEN cited_doi END)", "count(DISTINCT cited_doi)")} AS works_pct,
       count(DISTINCT citing_doi) AS reviews, count(DISTINCT CASE WHEN rf THEN citing_doi END) AS reviews_found,
       {_PCT.format("count(DISTINCT CASE WHEN rf THEN citing_doi END)", "count(DISTINCT citing_doi)")} AS reviews_pct
FROM fl GROUP BY 1"""
CATALOG_COUNTS_SQL = INDEX_CTES + _CAT + """
SELECT CAST(count(*) FILTER (WHERE doi IN (SELECT citing_doi FROM idx)) AS BIGINT) AS "Peer Reviews",
       CAST(count(*) FILTER (WHERE doi IN (SELECT cited_doi FROM idx)) AS BIGINT) AS "Articles"
FROM catd"""
CATALOG_GAPS_SQL = INDEX_CTES + """
, found AS (SELECT DISTINCT regexp_extract(id, 'doi:([^ ]*)', 1) AS doi FROM catalog_rows),
ends AS (
  SELECT 'reviews' AS role, citing_doi AS doi, oci, citing_url AS url FROM dindex
  UNION ALL SELECT 'works', cited_doi, oci, cited_url FROM dindex)
SELECT role, doi, count(DISTINCT oci) AS citations, min(nullif(url, '')) AS url
FROM ends WHERE doi NOT IN (SELECT doi FROM found WHERE doi <> '') GROUP BY role, doi"""
CATALOG_TYPE_AGREEMENT_SQL = INDEX_CTES + """
, entries AS (
  SELECT DISTINCT id, type, regexp_extract(id, 'doi:([^ ]*)', 1) AS doi
  FROM (SELECT id, type FROM catalog_rows UNION ALL SELECT id, type FROM catalog_additions)),
roles AS (
  SELECT id, type, doi, doi IN (SELECT citing_doi FROM dindex) AS reviews, doi IN (SELECT cited_doi FROM dindex) AS reviewed
  FROM entries WHERE doi <> '')
SELECT id, type, doi, CASE WHEN reviews THEN 'peer-review' ELSE 'article' END AS role
FROM roles WHERE reviews <> reviewed AND (type IS NOT DISTINCT FROM 'peer review') <> reviews"""
