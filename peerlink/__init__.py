"""peerlink: a Spark engine for building and analysing a citation index of peer reviews.

The library reads scholarly registration records (a parsed dump or the raw dump
archives), links every peer review to the work it reviews, gives each link an
open citation identifier (OCI), a calendar time span and provenance, publishes
the result as tables and RDF, and reports on it by work, venue, author and
coverage in a bibliographic catalogue.

Layout:

* ``functions``  -- column expressions (``Column -> Column``), all JVM built-ins.
* ``operators``  -- ``DataFrame -> DataFrame`` steps usable with ``DataFrame.transform``.
* ``sources``    -- readers and writers: Parquet tables, archive members, ZIP archives, CSV, N-Triples.
* ``streaming``  -- Structured Streaming versions of the edge, index and venue jobs.
* ``plans``      -- whole jobs of the form ``job(spark, data_dir, **params) -> DataFrame``.
* ``storage``    -- job output folders and the snapshot log of incremental and streaming jobs.
"""

__version__ = "0.1.0"
