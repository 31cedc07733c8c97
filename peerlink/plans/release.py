"""Jobs that publish the index as files, from records or from the archives of a dump."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.config import DEFAULT_BASE_URL
from peerlink.operators.changes import release_changes
from peerlink.operators.extract import review_edge_rows, work_rows
from peerlink.operators.index import split_index
from peerlink.operators.profile import column_profile
from peerlink.operators.rdf import index_triples
from peerlink.operators.venues import venue_counts
from peerlink.plans.archive import member_status
from peerlink.plans.build import INDEX_CTES, IndexBuild
from peerlink.sources.archive import read_members, records_of
from peerlink.sources.csv import read_stage_table, write_table
from peerlink.sources.rdf import write_ntriples
from peerlink.sources.tables import read_dump_records
from peerlink.sources.zipped import read_archive
from peerlink.storage import Outputs, Publication


def release_tables(index: DataFrame) -> dict[str, DataFrame]:
    """The tables that a release of the index consists of."""
    return split_index(index) | {"venue_counts": venue_counts(index)}


def publish_index_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, overwrite: bool = False
) -> DataFrame:
    """Publish the citation, provenance and venue tables and the venue counts as CSV; profile the files.

    The result tells, for every table and column, how many rows, filled and distinct
    values a reader of the files finds.  ``out_dir`` is refused before any work if it has
    published files, unless ``overwrite`` replaces them (see
    :class:`~peerlink.storage.Publication`).
    """
    out = Outputs(spark, None, "publish_index_csv")
    release = Publication(spark, out_dir or out.path("release"), overwrite)
    index = out.save(IndexBuild.from_tables(spark, data_dir).index, "index")
    tables = {}
    for name, table in release_tables(index).items():
        path = release.path(name)
        write_table(table, path)
        tables[name] = read_stage_table(spark, path, table.columns)
    release.finish()
    return out.save(column_profile(tables), "profile")


def release_from_archives(
    spark: SparkSession,
    archives: list[str],
    codebook: DataFrame,
    out_dir: str | None = None,
    overwrite: bool = False,
    base_url: str = DEFAULT_BASE_URL,
    **index_params: str,
) -> DataFrame:
    """From the ZIP archives of a dump to a published index, in one run.

    ``archives`` are paths or URIs.  Every archive is read once: its records are
    stored, with a count of its members by status, and malformed members add
    nothing.  The index over the records of all archives is stored once too, and
    the CSV tables ``citation``, ``provenance``, ``venue`` and ``venue_counts`` and the
    triples ``index.nt`` are written from it; all are published together.  The
    order of archives and members changes no row.  ``index_params`` are those of
    :class:`~peerlink.plans.build.IndexBuild`.  Returns the published index.
    """
    out = Outputs(spark, None, "release_from_archives")
    release = Publication(spark, out_dir or out.path("release"), overwrite)
    members = out.save(read_members(read_archive(spark, archives, suffix=None)), "members")
    path = release.path("index")
    IndexBuild(spark, records_of(members), codebook, **index_params).index.write.parquet(path)
    index = spark.read.parquet(path)
    for name, table in (release_tables(index) | {"member_status": member_status(members)}).items():
        write_table(table, release.path(name))
    write_ntriples(index_triples(index, base_url), release.path("index.nt"))
    release.finish()
    return index


def index_release_changes(spark: SparkSession, data_dir: str, cutoff: str = "2023-04-01 00:00:00") -> DataFrame:
    """Index rows that came or went with the records deposited from ``cutoff`` on.

    The earlier release without the ``removed`` rows and with the ``added`` ones is
    the later release.  Both encode identifiers with the codebook of the later one.
    """
    build = IndexBuild.from_tables(spark, data_dir)
    records = read_dump_records(spark, data_dir)
    early = F.coalesce(F.col("deposited") < F.lit(cutoff).cast("timestamp_ntz"), F.lit(False))
    parts = {True: records.filter(early), False: records.filter(~early)}
    edges, works = (
        reduce(DataFrame.unionByName, [rows(part).withColumn("earlier", F.lit(was)) for was, part in parts.items()])
        for rows in (review_edge_rows, work_rows)
    )
    coded = build.with_oci(edges)
    return release_changes(coded, works, "earlier")


def _profile_sql() -> str:
    """SQL (DuckDB) that counts every column of the published tables."""
    tables = {
        "citation": ("idx", ["oci", "citing_doi", "cited_doi", "citing_date", "citing_url", "author_info", "cited_url", "cited_date", "time_span"]),
        "provenance": ("idx", ["oci", "author_info", "prov_agent", "source", "prov_date"]),
        "venue": ("idx", ["cited_doi", "author_info", "cited_issn", "cited_venue"]),
        "venue_counts": ("vc", ["issn1", "issn2", "cited_venue", "count"]),
    }
    counts = [
        f"""SELECT '{name}' AS table_name, '{c}' AS column_name, count(*) AS rows,
       count(nullif(CAST({c} AS VARCHAR), '')) AS filled, count(DISTINCT nullif(CAST({c} AS VARCHAR), '')) AS distinct_values
FROM {source}"""
        for name, (source, columns) in tables.items()
        for c in columns
    ]
    return INDEX_CTES + """
, vc AS (
  SELECT coalesce(string_split(cited_issn, ',')[1], '') AS issn1, trim(string_split(cited_issn, ',')[2]) AS issn2,
         coalesce(cited_venue, '') AS cited_venue, count(*) AS count
  FROM idx GROUP BY ALL)
""" + "\nUNION ALL\n".join(counts)


PUBLISH_INDEX_CSV_SQL = _profile_sql()

# The earlier release is the index over the older records, with the codes of all records.
_CODES, _TABLES = "codes AS (" + INDEX_CTES + "SELECT c, code FROM ext)", INDEX_CTES.removeprefix("WITH")
INDEX_RELEASE_CHANGES_SQL = f"""WITH {_CODES},
later AS ({INDEX_CTES} SELECT * FROM dindex),
earlier AS (
  WITH dump_records AS (SELECT * FROM main.dump_records WHERE deposited < TIMESTAMP '2023-04-01 00:00:00'),
       codebook AS (SELECT * FROM codes), {_TABLES}
  SELECT * FROM dindex)
SELECT 'added' AS change, * FROM (SELECT * FROM later EXCEPT SELECT * FROM earlier)
UNION ALL
SELECT 'removed', * FROM (SELECT * FROM earlier EXCEPT SELECT * FROM later)"""
