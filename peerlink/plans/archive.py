"""Jobs over dump archive members: records, member inventory, edges and works.

The edge and work rules are those of the parsed dump; only the records come
from gunzipped archive shards instead of the ``dump_records`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerlink.config import OCI_SUPPLIER_PREFIX
from peerlink.operators.extract import RECORD_FIELDS
from peerlink.plans.build import IndexBuild
from peerlink.sources.archive import first_members, inventory_of, is_shard, member_inventory, parse_records, read_members, records_of
from peerlink.sources.tables import read_archive_members, read_codebook, read_dump_records
from peerlink.storage import Outputs


def archive_records(spark: SparkSession, data_dir: str, max_members: int | None = None) -> DataFrame:
    """Records of the shard members of the archive member table, optionally only the first ``max_members``."""
    return parse_records(read_archive_members(spark, data_dir), max_members)


def parse_archive_records(
    spark: SparkSession, data_dir: str, max_members: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Records of the first ``max_members`` shard members (all by default).

    Writes the records and a count of members per status (``records``,
    ``malformed``, ``other_shape``, ``bad_gzip``, ``ignored``) beside them; returns
    the stored records.
    """
    members = read_archive_members(spark, data_dir)
    return records_of(_read_and_count(members, Outputs(spark, out_dir, "parse_archive_records"), max_members))


def member_status(read: DataFrame, others: DataFrame | None = None) -> DataFrame:
    """Members per status; ``read`` comes from :func:`~peerlink.sources.archive.read_members`, ``others`` has more statuses."""
    statuses = inventory_of(read).select("status")
    statuses = statuses if others is None else statuses.unionByName(others)
    return statuses.groupBy("status").agg(F.count(F.lit(1)).alias("members"))


def _read_and_count(members: DataFrame, out: Outputs, max_members: int | None = None) -> DataFrame:
    """Store what the members hold, each payload read once, and the number of members per status."""
    chosen = first_members(members, max_members)
    read = out.save(read_members(chosen, strict=True), "members")
    others = members.filter(~is_shard(F.col("member"))).select(F.lit("ignored").alias("status"))
    out.save(member_status(read, others), "member_status")
    return read


def archive_member_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive member: whether it yields records, how many, and why it yields none."""
    return member_inventory(read_archive_members(spark, data_dir))


def _archive_build(spark: SparkSession, data_dir: str, prefix: str = OCI_SUPPLIER_PREFIX) -> IndexBuild:
    return IndexBuild(spark, archive_records(spark, data_dir), read_codebook(spark, data_dir), prefix=prefix)


def archive_review_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Deduplicated review edges of the archive records, the codebook extended over them alone.

    Writes the edges and the member status counts (the skipped members counted).
    """
    out = Outputs(spark, out_dir, "archive_review_edges")
    members = read_archive_members(spark, data_dir)
    build = IndexBuild(spark, records_of(_read_and_count(members, out)), read_codebook(spark, data_dir))
    return out.save(build.edges, "edges")


def archive_work_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Work rows of the archive records, by the rules of the parsed dump; writes the works table."""
    return Outputs(spark, out_dir, "archive_work_rows").save(_archive_build(spark, data_dir).works, "works")


def all_review_edges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Edges of the parsed dump and of the archives together, deduplicated once across both.

    One codebook extension covers the DOIs of both sources.
    """
    records = read_dump_records(spark, data_dir).select(*RECORD_FIELDS).unionByName(
        archive_records(spark, data_dir).select(*RECORD_FIELDS)
    )
    build = IndexBuild(spark, records, read_codebook(spark, data_dir))
    return Outputs(spark, out_dir, "all_review_edges").save(build.edges, "edges")
