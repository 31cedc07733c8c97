"""Jobs that publish the index as RDF and count what was published."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from peerlink.config import CITO, DEFAULT_BASE_URL, DEFAULT_PROV_AGENT, DEFAULT_PROV_DATE, DEFAULT_SOURCE, INVALID_DATES, PROV, RDF_TYPE, XSD
from peerlink.operators import rdf
from peerlink.plans.build import INDEX_CTES, IndexBuild
from peerlink.sources.rdf import write_ntriples
from peerlink.storage import Outputs, Publication


def _index(spark: SparkSession, data_dir: str, prov_agent: str, source: str, prov_date: str) -> DataFrame:
    return IndexBuild.from_tables(
        spark, data_dir, prov_agent=prov_agent, source=source, prov_date=prov_date
    ).index


def citation_triples(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Distinct RDF data triples of the index rows."""
    return rdf.citation_triples(_index(spark, data_dir, DEFAULT_PROV_AGENT, DEFAULT_SOURCE, DEFAULT_PROV_DATE), base_url)


def provenance_triples(
    spark: SparkSession,
    data_dir: str,
    base_url: str = DEFAULT_BASE_URL,
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
) -> DataFrame:
    """Distinct RDF provenance triples of the index rows."""
    return rdf.provenance_triples(_index(spark, data_dir, prov_agent, source, prov_date), base_url)


def publish_rdf(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    include_data: bool = True,
    include_prov: bool = False,
    overwrite: bool = False,
) -> DataFrame:
    """Distinct data and/or provenance triples of the index, written as an N-Triples document.

    The triples are stored once as a table, which is returned, and published as
    ``triples.nt`` in ``out_dir``.  A folder with a published document is refused
    before any work, unless ``overwrite`` replaces it (see
    :class:`~peerlink.storage.Publication`).
    """
    out = Outputs(spark, None, "publish_rdf")
    release = Publication(spark, out_dir or out.path("release"), overwrite)
    index = _index(spark, data_dir, DEFAULT_PROV_AGENT, DEFAULT_SOURCE, DEFAULT_PROV_DATE)
    triples = out.save(rdf.index_triples(index, base_url, include_data, include_prov), "triples")
    write_ntriples(triples, release.path("triples.nt"))
    release.finish()
    return triples


def predicate_counts(spark: SparkSession, data_dir: str, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Published triples per predicate, in total, and per citation."""
    index = _index(spark, data_dir, DEFAULT_PROV_AGENT, DEFAULT_SOURCE, DEFAULT_PROV_DATE)
    return rdf.predicate_counts(rdf.index_triples(index, base_url, include_data=True, include_prov=True))


# SQL (DuckDB) stating the results of the jobs above, for tests.
_ILLEGAL = """'[\\x00-\\x20<>"{}|^`\\\\]'"""


def _iri_sql(expr: str) -> str:
    return (
        f"array_to_string(list_transform(string_split({expr}, ''), lambda ch: "
        f"CASE WHEN regexp_matches(ch, {_ILLEGAL}) THEN '%' || upper(hex(ch)) ELSE ch END), '')"
    )


def _nonempty(c: str) -> str:
    return f"({c} IS NOT NULL AND {c} <> '')"


_SUBJECT = _iri_sql(f"'{DEFAULT_BASE_URL}ci/' || substr(oci, 5)")
_PRECISION = (
    "CASE WHEN length(citing_date) >= 10 THEN 'date' WHEN length(citing_date) >= 7 THEN 'gYearMonth' "
    "WHEN length(citing_date) >= 4 THEN 'gYear' END"
)
_DATA = f"""
, data_t AS (
  SELECT {_SUBJECT} AS subject, '{RDF_TYPE}' AS predicate, '{CITO}Citation' AS object, CAST(NULL AS VARCHAR) AS datatype
  FROM idx
  UNION ALL SELECT {_SUBJECT}, '{CITO}hasCitationCharacterisation', '{CITO}reviews', NULL FROM idx
  UNION ALL SELECT {_SUBJECT}, '{CITO}hasCitingEntity', {_iri_sql("citing_url")}, NULL FROM idx
    WHERE {_nonempty("citing_url")}
  UNION ALL SELECT {_SUBJECT}, '{CITO}hasCitedEntity', {_iri_sql("cited_url")}, NULL FROM idx
    WHERE {_nonempty("cited_url")}
  UNION ALL SELECT {_SUBJECT}, '{CITO}hasCitationCreationDate', citing_date, '{XSD}' || {_PRECISION} FROM idx
    WHERE {_PRECISION} IS NOT NULL
  UNION ALL SELECT {_SUBJECT}, '{CITO}hasCitationTimeSpan', time_span, '{XSD}duration' FROM idx
    WHERE {_PRECISION} IS NOT NULL AND {_nonempty("time_span")} AND time_span <> '{INVALID_DATES}')
"""
_PROV = f"""
, prov_t AS (
  SELECT {_SUBJECT} AS subject, '{PROV}wasAttributedTo' AS predicate, {_iri_sql("prov_agent")} AS object,
         CAST(NULL AS VARCHAR) AS datatype FROM idx WHERE {_nonempty("prov_agent")}
  UNION ALL SELECT {_SUBJECT}, '{PROV}hadPrimarySource', {_iri_sql("source")}, NULL FROM idx WHERE {_nonempty("source")}
  UNION ALL SELECT {_SUBJECT}, '{PROV}generatedAtTime', prov_date, '{XSD}dateTime' FROM idx
    WHERE {_nonempty("prov_date")})
"""
CITATION_TRIPLES_SQL = INDEX_CTES + _DATA + "SELECT DISTINCT * FROM data_t"
PROVENANCE_TRIPLES_SQL = INDEX_CTES + _PROV + "SELECT DISTINCT * FROM prov_t"
PUBLISH_RDF_SQL = CITATION_TRIPLES_SQL
PREDICATE_COUNTS_SQL = INDEX_CTES + _DATA + _PROV + """
, t AS (SELECT DISTINCT * FROM (SELECT * FROM data_t UNION ALL SELECT * FROM prov_t)),
n AS (SELECT count(DISTINCT subject) AS subjects FROM t)
SELECT predicate, count(*) AS triples, CAST(count(*) AS DOUBLE) / NULLIF((SELECT subjects FROM n), 0) AS per_citation
FROM t GROUP BY predicate
UNION ALL
SELECT NULL, count(*), CAST(count(*) AS DOUBLE) / NULLIF((SELECT subjects FROM n), 0) FROM t"""
