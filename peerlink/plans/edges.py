"""Jobs that extract review edges, work rows and identifier codes from the parsed dump.

Every job takes ``(spark, data_dir)`` and returns a DataFrame; ``data_dir`` holds
the input tables as Parquet.  Jobs that publish a table write it under
``out_dir``, by default a new folder under the session's ``spark.checkpoint.dir``,
and return the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.config import OCI_SUPPLIER_PREFIX
from peerlink.functions.dates import date_precision
from peerlink.operators.codebook import effective_codebook as effective_codes
from peerlink.plans.build import INDEX_CTES, IndexBuild, index_sql_ctes
from peerlink.sources.tables import read_codebook, read_dump_records
from peerlink.storage import Outputs


def effective_codebook(spark: SparkSession, data_dir: str) -> DataFrame:
    """One code per non-empty character of the codebook: that of its first listing."""
    return effective_codes(read_codebook(spark, data_dir))


def extended_codebook(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The codebook plus codes for every review-edge DOI character it lacks; written for later runs."""
    build = IndexBuild.from_tables(spark, data_dir)
    return Outputs(spark, out_dir, "extended_codebook").save(build.extended_codebook, "extended_codebook")


def review_edges(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, prefix: str = OCI_SUPPLIER_PREFIX
) -> DataFrame:
    """One edge per OCI from the dump's reviews; writes the extended codebook and the edges."""
    build = IndexBuild.from_tables(spark, data_dir, prefix=prefix)
    out = Outputs(spark, out_dir, "review_edges")
    out.save(build.extended_codebook, "extended_codebook")
    return out.save(build.edges, "edges")


def work_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every non-review record with a DOI and a URL as a flat work row; writes the works table."""
    build = IndexBuild.from_tables(spark, data_dir)
    return Outputs(spark, out_dir, "work_rows").save(build.works, "works")


def doi_codes(spark: SparkSession, data_dir: str, prefix: str = OCI_SUPPLIER_PREFIX) -> DataFrame:
    """The digit string of every distinct DOI of the dump.

    The codebook is extended over the characters of the review edges and of these
    DOIs together, so every DOI can be encoded.
    """
    dois = read_dump_records(spark, data_dir).select("doi").filter(F.col("doi").isNotNull()).distinct()
    build = IndexBuild.from_tables(spark, data_dir, prefix=prefix, extra_dois=[(dois, "doi")])
    return build.encode(dois, "doi", "code").select("doi", "code")


def citation_date_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each edge's review creation date with its precision: date, gYearMonth, gYear or null."""
    edges = IndexBuild.from_tables(spark, data_dir).edges
    return edges.select("oci", "citing_date", date_precision("citing_date").alias("precision"))


# SQL (DuckDB) stating the results of the jobs above, for tests.
EFFECTIVE_CODEBOOK_SQL = INDEX_CTES + "SELECT c, code FROM eff"
EXTENDED_CODEBOOK_SQL = INDEX_CTES + "SELECT c, code, added FROM ext"
REVIEW_EDGES_SQL = INDEX_CTES + "SELECT * FROM edges"
WORK_ROWS_SQL = INDEX_CTES + "SELECT * FROM works"
DOI_CODES_SQL = index_sql_ctes(
    extra_chars="UNION ALL SELECT unnest(string_split(substr(doi, 4), '')) AS ch FROM dump_records"
) + """
SELECT doi, '020' || array_to_string(list_transform(string_split(substr(doi, 4), ''), lambda ch: m[ch]), '') AS code
FROM (SELECT DISTINCT doi FROM dump_records WHERE doi IS NOT NULL), cmap"""
CITATION_DATE_PRECISION_SQL = INDEX_CTES + """
SELECT oci, citing_date,
       CASE WHEN length(citing_date) >= 10 THEN 'date' WHEN length(citing_date) >= 7 THEN 'gYearMonth'
            WHEN length(citing_date) >= 4 THEN 'gYear' END AS precision
FROM edges"""
