"""A Spark session configured for the index jobs.

The jobs are plain DataFrame plans and run on any session.  This helper only
collects the settings they are tuned for: adaptive execution (runtime join
choice, partition coalescing and splitting of skewed join partitions, which
matters because a few works draw reviews from the whole dump), UTC session time
and Arrow for reading archive members.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Archive members are gunzipped one Arrow batch at a time; input batches
    # are already capped at 64 MB, and a few hundred members per batch keeps the
    # decompressed text of one batch well inside a Python worker's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "peerlink", **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings; ``conf`` overrides them.

    Keys in ``conf`` use ``_`` for ``.`` (``spark_sql_shuffle_partitions="64"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), str(value))
    return builder.getOrCreate()
