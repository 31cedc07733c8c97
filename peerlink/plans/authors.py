"""Jobs that analyse the authors of reviews: one index row per review is the basis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlink.operators import authors as au
from peerlink.operators import people
from peerlink.operators.index import one_row_per_review
from peerlink.plans.build import INDEX_CTES, IndexBuild, sql_strip
from peerlink.sources.tables import read_dump_records

DEFAULT_EDGES = [1, 2, 5, 10, 20, 10000]
DEFAULT_SHARE_EDGES = [10, 20, 100, 10000]


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    # The smallest row per review is the same over the index and its distinct rows.
    return one_row_per_review(IndexBuild.from_tables(spark, data_dir).index)


def _counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return au.review_author_counts(_reviews(spark, data_dir))


def index_with_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct index rows with the author table of the edges attached by OCI."""
    build = IndexBuild.from_tables(spark, data_dir)
    return au.attach_authors(build.distinct_index, build.edges.select("oci", "author_info"))


def review_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review: named authors and ORCID mentions in its author string."""
    return _counts(spark, data_dir)


def anonymity_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many reviews name their authors and how many are anonymous, with shares."""
    return au.anonymity_split(_reviews(spark, data_dir))


def anonymity_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue, anonymous and signed reviews with shares, plus a grand total row."""
    return au.anonymity_by_venue(_reviews(spark, data_dir))


def top_known_author_venues(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` venues with the most signed reviews, with their signed share."""
    return au.top_known_author_venues(anonymity_by_venue(spark, data_dir), n)


def anonymity_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of review creation, how many reviews are signed: the trend of open review."""
    return au.anonymity_by_year(_reviews(spark, data_dir))


def orcid_share_by_venue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per venue, how many reviews name at least one ORCID: identified reviewers by venue."""
    return au.orcid_share_by_venue(_reviews(spark, data_dir))


def author_count_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample standard deviation and exact median of authors per review."""
    return au.author_count_stats(_counts(spark, data_dir))


def author_count_distribution(spark: SparkSession, data_dir: str, min_authors: int = 0) -> DataFrame:
    """Reviews per number of authors, from ``min_authors`` up."""
    return au.count_distribution(_counts(spark, data_dir), "authors", min_authors)


def author_count_bins(
    spark: SparkSession, data_dir: str, edges: list[int] | None = None, basis: str = "all"
) -> DataFrame:
    """Reviews per range of author counts, with each range's share of all or of the binned reviews."""
    distribution = au.count_distribution(_counts(spark, data_dir), "authors")
    return au.author_count_bins(distribution, edges or DEFAULT_EDGES, basis)


def author_count_share_in_bin(spark: SparkSession, data_dir: str, edges: list[int] | None = None) -> DataFrame:
    """Each author count's share of the reviews in its author-count range."""
    distribution = au.count_distribution(_counts(spark, data_dir), "authors")
    return au.share_within_bin(distribution, edges or DEFAULT_SHARE_EDGES)


def orcid_count_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per number of ORCID mentions."""
    return au.count_distribution(_counts(spark, data_dir), "orcids")


def reviews_by_author_count(spark: SparkSession, data_dir: str, min_authors: int = 100) -> DataFrame:
    """Reviews with at least ``min_authors`` authors, ranked largest first."""
    return au.reviews_by_author_count(_counts(spark, data_dir), min_authors)


def reviewer_author_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who openly reviews whose work, by ORCID, so that self-reviews and mutual reviewing can be found."""
    return people.reviewer_author_links(read_dump_records(spark, data_dir))


# SQL (DuckDB) stating the results of the jobs above, for tests.
_MISSING = "(author_info IS NULL OR author_info IN ('', 'n/a'))"
_PCT = "CAST(100.0 * ({}) / NULLIF({}, 0) AS DOUBLE)"
_REVIEWS = INDEX_CTES + f"""
, rv AS (
  SELECT DISTINCT ON (citing_doi) * FROM dindex
  ORDER BY citing_doi, oci NULLS FIRST, cited_doi NULLS FIRST, citing_date NULLS FIRST, citing_url NULLS FIRST,
           author_info NULLS FIRST, cited_url NULLS FIRST, cited_issn NULLS FIRST, cited_venue NULLS FIRST,
           cited_date NULLS FIRST, prov_agent NULLS FIRST, source NULLS FIRST, prov_date NULLS FIRST,
           time_span NULLS FIRST),
ac AS (
  SELECT citing_doi,
         CAST(CASE WHEN {_MISSING} THEN 0 ELSE length(author_info) - length(replace(author_info, ';', '')) + 1 END
              AS BIGINT) AS authors,
         CAST(CASE WHEN {_MISSING} THEN 0
                   ELSE (length(author_info) - length(replace(author_info, 'ORCID', ''))) // 5 END AS BIGINT) AS orcids
  FROM rv)
"""
INDEX_WITH_AUTHORS_SQL = INDEX_CTES + """
SELECT coalesce(oci, 'n/a') AS oci, coalesce(citing_doi, 'n/a') AS citing_doi, coalesce(cited_doi, 'n/a') AS cited_doi,
       coalesce(citing_date, 'n/a') AS citing_date, coalesce(citing_url, 'n/a') AS citing_url,
       coalesce(author_info, 'n/a') AS author_info, coalesce(cited_url, 'n/a') AS cited_url,
       coalesce(cited_issn, 'n/a') AS cited_issn, coalesce(cited_venue, 'n/a') AS cited_venue,
       coalesce(cited_date, 'n/a') AS cited_date, coalesce(prov_agent, 'n/a') AS prov_agent,
       coalesce(source, 'n/a') AS source, coalesce(prov_date, 'n/a') AS prov_date,
       coalesce(time_span, 'n/a') AS time_span
FROM dindex"""
REVIEW_AUTHOR_COUNTS_SQL = _REVIEWS + "SELECT * FROM ac"
ANONYMITY_SPLIT_SQL = _REVIEWS + f"""
, s AS (SELECT count_if(NOT {_MISSING}) AS known, count(*) AS n FROM rv)
SELECT 'known' AS status, CAST(known AS BIGINT) AS count, {_PCT.format("known", "n")} AS percent FROM s
UNION ALL SELECT 'anonymous', CAST(n - known AS BIGINT), {_PCT.format("n - known", "n")} FROM s"""
_BY_VENUE = _REVIEWS + f"""
, g AS (
  SELECT CASE WHEN cited_venue IS NULL OR cited_venue = '' THEN 'n/a' ELSE cited_venue END AS cited_venue,
         false AS is_total, CAST(count_if({_MISSING}) AS BIGINT) AS anonymous,
         CAST(count_if(NOT {_MISSING}) AS BIGINT) AS known
  FROM rv GROUP BY 1),
gt AS (
  SELECT * FROM g
  UNION ALL
  SELECT 'Total', true, CAST(coalesce(sum(anonymous), 0) AS BIGINT), CAST(coalesce(sum(known), 0) AS BIGINT) FROM g),
bv AS (
  SELECT cited_venue, is_total, anonymous, known, anonymous + known AS total,
         {_PCT.format("anonymous", "anonymous + known")} AS anonymous_pct,
         {_PCT.format("known", "anonymous + known")} AS known_pct
  FROM gt)
"""
ANONYMITY_BY_VENUE_SQL = _BY_VENUE + "SELECT * FROM bv"
TOP_KNOWN_AUTHOR_VENUES_SQL = _BY_VENUE + """
SELECT row_number() OVER (ORDER BY known DESC, cited_venue) AS rank, cited_venue, known, known_pct
FROM bv WHERE NOT is_total ORDER BY known DESC, cited_venue LIMIT 10"""
AUTHOR_COUNT_STATS_SQL = _REVIEWS + """
SELECT CAST(avg(authors) AS DOUBLE) AS mean, CAST(stddev_samp(authors) AS DOUBLE) AS stddev,
       CAST(median(authors) AS DOUBLE) AS median
FROM ac"""
AUTHOR_COUNT_DISTRIBUTION_SQL = _REVIEWS + "SELECT authors, count(*) AS reviews FROM ac GROUP BY authors"
AUTHOR_COUNT_BINS_SQL = _REVIEWS + """
, bins(label, lo, hi) AS (VALUES ('[1, 2)', 1, 2), ('[2, 5)', 2, 5), ('[5, 10)', 5, 10), ('[10, 20)', 10, 20),
                                 ('[20, 10000)', 20, 10000))
SELECT b.label, CAST(b.lo AS BIGINT) AS lo, CAST(b.hi AS BIGINT) AS hi,
       CAST(count(a.authors) AS BIGINT) AS reviews,
       CAST(100.0 * count(a.authors) / NULLIF((SELECT count(*) FROM ac), 0) AS DOUBLE) AS percent
FROM bins b LEFT JOIN ac a ON a.authors >= b.lo AND a.authors < b.hi
GROUP BY b.label, b.lo, b.hi"""
AUTHOR_COUNT_SHARE_IN_BIN_SQL = _REVIEWS + """
, d AS (SELECT authors, count(*) AS reviews FROM ac GROUP BY authors),
bins(label, lo, hi) AS (VALUES ('[10, 20)', 10, 20), ('[20, 100)', 20, 100), ('[100, 10000)', 100, 10000)),
l AS (SELECT d.authors, d.reviews, b.label FROM d LEFT JOIN bins b ON d.authors >= b.lo AND d.authors < b.hi)
SELECT authors, reviews, label,
       CASE WHEN label IS NOT NULL THEN CAST(100.0 * reviews / sum(reviews) OVER (PARTITION BY label) AS DOUBLE) END
         AS share
FROM l"""
ORCID_COUNT_DISTRIBUTION_SQL = _REVIEWS + "SELECT orcids, count(*) AS reviews FROM ac GROUP BY orcids"
REVIEWS_BY_AUTHOR_COUNT_SQL = _REVIEWS + """
SELECT row_number() OVER (ORDER BY authors DESC, citing_doi) AS rank, citing_doi, authors, orcids
FROM ac WHERE authors >= 100"""
ANONYMITY_BY_YEAR_SQL = _REVIEWS + f"""
SELECT CASE WHEN regexp_full_match(substr(citing_date, 1, 4), '[0-9]{{4}}') THEN CAST(substr(citing_date, 1, 4) AS INTEGER) END
         AS year,
       count(*) AS reviews, CAST(count_if(NOT {_MISSING}) AS BIGINT) AS known,
       {_PCT.format("count_if(NOT " + _MISSING + ")", "count(*)")} AS known_pct
FROM rv GROUP BY 1"""
ORCID_SHARE_BY_VENUE_SQL = _REVIEWS + f"""
SELECT CASE WHEN cited_venue IS NULL OR cited_venue = '' THEN 'n/a' ELSE cited_venue END AS cited_venue,
       count(*) AS reviews,
       CAST(count_if(NOT {_MISSING} AND strpos(author_info, 'ORCID') > 0) AS BIGINT) AS with_orcid,
       {_PCT.format("count_if(NOT " + _MISSING + " AND strpos(author_info, 'ORCID') > 0)", "count(*)")} AS orcid_pct
FROM rv GROUP BY 1"""
_KEY = "lower(trim({}, chr(10) || '.'))"
REVIEWER_AUTHOR_LINKS_SQL = f"""WITH reviews AS (
  SELECT r.doi AS review, {_KEY.format("u.t.id")} AS work, lower({sql_strip("p.a.orcid")}) AS person
  FROM dump_records r, unnest(r.relation.is_review_of) AS u(t), unnest(r.author) AS p(a)
  WHERE r.type = 'peer-review' AND r.doi <> ''),
works AS (
  SELECT {_KEY.format("r.doi")} AS work, lower({sql_strip("p.a.orcid")}) AS person
  FROM dump_records r, unnest(r.author) AS p(a)
  WHERE r.type IS DISTINCT FROM 'peer-review' AND r.doi <> '' AND r.url <> ''),
links AS (
  SELECT r.person AS reviewer_orcid, w.person AS author_orcid, count(DISTINCT review) AS reviews, count(DISTINCT work) AS works
  FROM reviews r JOIN works w USING (work) WHERE r.person <> '' AND w.person <> '' GROUP BY ALL)
SELECT *, EXISTS (SELECT 1 FROM links o WHERE o.reviewer_orcid = l.author_orcid AND o.author_orcid = l.reviewer_orcid) AS mutual
FROM links l"""
