"""The stages of one index build, each made lazily and at most once.

A build starts from registration records and a codebook and derives, in order,
the edge rows, the extended codebook, the deduplicated edges, the work rows, the
index and its distinct rows.  Every stage is a lazy DataFrame except the
codebook extension, which is collected once: it has one row per character, so
it is bounded by the alphabet, and inlining it as a map literal lets every edge
be encoded in the scan stage without a shuffle.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.config import (
    DEFAULT_PROV_AGENT,
    DEFAULT_PROV_DATE,
    DEFAULT_SOURCE,
    OCI_SUPPLIER_PREFIX,
)
from peerlink.operators.codebook import dois_chars, extend_codebook
from peerlink.operators.extract import RECORD_FIELDS, dedupe_by_oci, review_edge_rows, with_oci, work_rows
from peerlink.operators.index import build_index, distinct_rows, join_reviews_to_works
from peerlink.functions.dois import normalize_doi
from peerlink.functions.oci import code_map_literal, encode_doi
from peerlink.sources.tables import read_codebook, read_dump_records

EXTENDED_CODEBOOK_SCHEMA = "c STRING, code STRING, added BOOLEAN"


class IndexBuild:
    """Lazily built stages of the citation index over ``records``.

    ``extra_dois`` names DataFrames and columns whose characters the codebook
    extension must cover besides those of the review edges.
    """

    def __init__(
        self,
        spark: SparkSession,
        records: DataFrame,
        codebook: DataFrame,
        *,
        prefix: str = OCI_SUPPLIER_PREFIX,
        prov_agent: str = DEFAULT_PROV_AGENT,
        source: str = DEFAULT_SOURCE,
        prov_date: str = DEFAULT_PROV_DATE,
        extra_dois: list[tuple[DataFrame, str]] | None = None,
    ):
        self.spark = spark
        self.records = records.select(*RECORD_FIELDS)
        self.codebook = codebook
        self.prefix = prefix
        self.prov_agent = prov_agent
        self.source = source
        self.prov_date = prov_date
        self.extra_dois = extra_dois or []

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **params) -> "IndexBuild":
        """A build over the parsed dump and codebook tables of ``data_dir``."""
        return cls(spark, read_dump_records(spark, data_dir), read_codebook(spark, data_dir), **params)

    @cached_property
    def edge_rows(self) -> DataFrame:
        return review_edge_rows(self.records)

    def _characters(self) -> DataFrame:
        chars = dois_chars(self.edge_rows, "citing_doi", "cited_doi")
        for df, column in self.extra_dois:
            chars = chars.unionByName(dois_chars(df, column))
        return chars.distinct()

    @cached_property
    def _extension(self) -> tuple[DataFrame, Column]:
        rows = extend_codebook(self.codebook, self._characters()).collect()
        table = self.spark.createDataFrame(rows, EXTENDED_CODEBOOK_SCHEMA)
        return table, code_map_literal((r["c"], r["code"]) for r in rows)

    @property
    def extended_codebook(self) -> DataFrame:
        """``(c, code, added)``: the effective codebook and the codes of the characters it lacked."""
        return self._extension[0]

    @property
    def code_map(self) -> Column:
        return self._extension[1]

    def with_oci(self, edge_rows: DataFrame) -> DataFrame:
        """``edge_rows`` with their OCIs in this build's codebook; further columns stay."""
        return with_oci(edge_rows, self.code_map, self.prefix)

    @cached_property
    def oci_edge_rows(self) -> DataFrame:
        """Edge rows with their OCIs, before deduplication."""
        return self.with_oci(self.edge_rows)

    @cached_property
    def edges(self) -> DataFrame:
        """One edge per OCI: the smallest row in column order."""
        return dedupe_by_oci(self.oci_edge_rows)

    @cached_property
    def works(self) -> DataFrame:
        return work_rows(self.records)

    @cached_property
    def matched(self) -> DataFrame:
        """The index rows without provenance and time span, for reports that read neither."""
        return join_reviews_to_works(self.edges, self.works)

    @cached_property
    def index(self) -> DataFrame:
        return build_index(self.edges, self.works, self.prov_agent, self.source, self.prov_date)

    @cached_property
    def distinct_index(self) -> DataFrame:
        """The index without identical rows.

        Edges are unique by OCI, so rows repeat only where works do: these are made
        distinct before the join, which leaves it the last shuffle, and so its hot works can be split.
        """
        works = distinct_rows(self.works.withColumn("cited_doi", normalize_doi("cited_doi")))
        return build_index(self.edges, works, self.prov_agent, self.source, self.prov_date)

    def encode(self, df: DataFrame, column: str, alias: str = "code") -> DataFrame:
        """``df`` with the digit string of ``column`` under ``alias``, with this build's codebook."""
        return df.withColumn(alias, encode_doi(F.col(column), self.code_map, self.prefix))


# SQL (DuckDB dialect) stating the stages above, over tables registered as
# views under their names.  Queries append their own CTEs and a final SELECT.
# White space as Python's str.strip removes it, written out for RE2.
_SQL_SPACE = r"[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_SQL_SPACE}+|{_SQL_SPACE}+$', '', 'g')"


def _sql_span(a: str, b: str) -> str:
    return f"""CASE WHEN {a} IS NULL OR {b} IS NULL OR length(citing_date) < 4 OR length(cited_date) < 4
        THEN 'Invalid dates' ELSE
        (CASE WHEN {a} < {b} THEN '-' ELSE '' END) || 'P' ||
        CASE WHEN _parts = '' THEN '0D' ELSE _parts END END"""


def index_sql_ctes(
    extra_chars: str = "",
    prov_agent: str = DEFAULT_PROV_AGENT,
    source: str = DEFAULT_SOURCE,
    prov_date: str = DEFAULT_PROV_DATE,
    prefix: str = OCI_SUPPLIER_PREFIX,
) -> str:
    """``WITH`` clause defining eff, edge_rows, ext, oci_rows, edges, works, idx and dindex.

    ``extra_chars`` is a SQL ``UNION ALL SELECT ... AS ch`` fragment adding
    characters the codebook extension must cover.
    """
    family = sql_strip("a.family")
    given = sql_strip("a.given")
    name = (
        f"CASE WHEN coalesce({family}, '') <> '' AND coalesce({given}, '') <> '' "
        f"THEN {family} || ', ' || {given} ELSE coalesce({family}, '') END"
    )
    entry = f"CASE WHEN a.orcid IS NOT NULL AND a.orcid <> '' THEN ({name}) || ' (ORCID: ' || a.orcid || ')' ELSE ({name}) END"
    author = f"coalesce(array_to_string(list_transform(r.author, lambda a: CASE WHEN a IS NULL THEN '' ELSE {entry} END), '; '), '')"
    span_parts = """(CASE WHEN abs(_m) // 12 > 0 THEN CAST(abs(_m) // 12 AS VARCHAR) || 'Y' ELSE '' END) ||
        (CASE WHEN abs(_m) % 12 > 0 THEN CAST(abs(_m) % 12 AS VARCHAR) || 'M' ELSE '' END) ||
        (CASE WHEN _d > 0 THEN CAST(_d AS VARCHAR) || 'D' ELSE '' END)"""
    return f"""WITH
eff AS (
  SELECT c, arg_min(code, lpad(code, 40, '0')) AS code FROM codebook
  WHERE c IS NOT NULL AND c <> '' GROUP BY c),
edge_rows AS (
  SELECT r.doi AS citing_doi, u.t.id AS cited_doi, substr(r.created.date_time, 1, 10) AS citing_date,
         r.url AS citing_url, {author} AS author_info
  FROM dump_records r, unnest(r.relation.is_review_of) AS u(t)
  WHERE r.type = 'peer-review' AND r.doi IS NOT NULL AND r.doi <> ''
    AND u.t.id IS NOT NULL AND u.t.id <> ''),
chars AS (
  SELECT DISTINCT ch FROM (
    SELECT unnest(string_split(substr(citing_doi, 4), '')) AS ch FROM edge_rows
    UNION ALL SELECT unnest(string_split(substr(cited_doi, 4), '')) AS ch FROM edge_rows
    {extra_chars}) WHERE ch <> ''),
new_chars AS (
  SELECT ch AS c, (SELECT count(*) FROM codebook) + row_number() OVER (ORDER BY ch) - 1 AS n
  FROM chars WHERE ch NOT IN (SELECT c FROM eff)),
ext AS (
  SELECT c, code, false AS added FROM eff
  UNION ALL
  SELECT c, repeat('9', CAST(n // 90 AS INTEGER)) || lpad(CAST(n % 90 AS VARCHAR), 2, '0'), true FROM new_chars),
cmap AS (SELECT map_from_entries(list(struct_pack(k := c, v := code))) AS m FROM ext),
oci_rows AS (
  SELECT 'oci:{prefix}' || array_to_string(list_transform(string_split(substr(citing_doi, 4), ''), lambda ch: m[ch]), '')
         || '-{prefix}' || array_to_string(list_transform(string_split(substr(cited_doi, 4), ''), lambda ch: m[ch]), '') AS oci,
         citing_doi, cited_doi, citing_date, citing_url, author_info
  FROM edge_rows, cmap),
edges AS (
  SELECT DISTINCT ON (oci) oci, citing_doi, cited_doi, citing_date, citing_url, author_info FROM oci_rows
  ORDER BY oci, citing_doi NULLS FIRST, cited_doi NULLS FIRST, citing_date NULLS FIRST,
           citing_url NULLS FIRST, author_info NULLS FIRST),
works AS (
  SELECT doi AS cited_doi, url AS cited_url, coalesce(array_to_string(issn, ', '), '') AS cited_issn,
         coalesce(array_to_string(container_title, ', '), '') AS cited_venue,
         substr(created.date_time, 1, 10) AS cited_date
  FROM dump_records
  WHERE type IS DISTINCT FROM 'peer-review' AND doi IS NOT NULL AND doi <> '' AND url IS NOT NULL AND url <> ''),
joined AS (
  SELECT e.oci, e.citing_doi, lower(trim(e.cited_doi, chr(10) || '.')) AS cited_doi, e.citing_date, e.citing_url,
         e.author_info, w.cited_url, w.cited_issn, w.cited_venue, w.cited_date
  FROM edges e JOIN works w ON lower(trim(e.cited_doi, chr(10) || '.')) = lower(trim(w.cited_doi, chr(10) || '.'))),
span_dates AS (
  SELECT *, CAST(try_strptime(CASE length(substr(citing_date, 1, 10)) WHEN 4 THEN citing_date || '-01-01'
                 WHEN 7 THEN citing_date || '-01' ELSE substr(citing_date, 1, 10) END, '%Y-%m-%d') AS DATE) AS _a,
            CAST(try_strptime(CASE length(substr(cited_date, 1, 10)) WHEN 4 THEN cited_date || '-01-01'
                 WHEN 7 THEN cited_date || '-01' ELSE substr(cited_date, 1, 10) END, '%Y-%m-%d') AS DATE) AS _b
  FROM joined),
span_m0 AS (SELECT *, (year(_a) - year(_b)) * 12 + month(_a) - month(_b) AS _m0 FROM span_dates),
span_m AS (
  SELECT *, CASE WHEN _a >= _b AND CAST(_b + to_months(_m0) AS DATE) > _a THEN _m0 - 1
                 WHEN _a < _b AND CAST(_b + to_months(_m0) AS DATE) < _a THEN _m0 + 1 ELSE _m0 END AS _m
  FROM span_m0),
span_d AS (SELECT *, abs(datediff('day', CAST(_b + to_months(_m) AS DATE), _a)) AS _d FROM span_m),
span_parts AS (SELECT *, {span_parts} AS _parts FROM span_d),
idx AS (
  SELECT oci, citing_doi, cited_doi, citing_date, citing_url, author_info, cited_url, cited_issn, cited_venue,
         cited_date, '{prov_agent}' AS prov_agent, '{source}' AS source, '{prov_date}' AS prov_date,
         {_sql_span("_a", "_b")} AS time_span
  FROM span_parts),
dindex AS (SELECT DISTINCT * FROM idx)
"""


INDEX_CTES = index_sql_ctes()
