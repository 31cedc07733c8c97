"""Every job against the SQL that states its result, run by DuckDB over the same tables.

Run on the smallest table set and on the copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from oracle import assert_same
from peerlink.plans import authors, catalog, chains, edges, incremental, index, rdf, release, stored, venues
from peerlink.streaming import jobs as streaming

MODULES = [edges, index, venues, authors, catalog, rdf, chains, release, stored]


def _cases():
    cases = []
    for module in MODULES:
        for name in dir(module):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                if hasattr(module, job):
                    cases.append((job, getattr(module, job), getattr(module, name)))
    cases.append(("incremental_index_update", incremental.incremental_index_update, index.REVIEW_INDEX_SQL))
    cases.append(("stream_review_edges", streaming.stream_review_edges, edges.REVIEW_EDGES_SQL))
    cases.append(("stream_review_index", streaming.stream_review_index, index.REVIEW_INDEX_SQL))
    cases.append(("stream_venue_counts", streaming.stream_venue_counts, venues.VENUE_REPORT_SQL))
    return cases


CASES = _cases()


def test_every_job_with_sql_is_covered():
    assert len(CASES) >= 60


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, data_root, table_set, name, job, sql):
    data_dir = os.path.join(data_root, table_set)
    assert_same(job(spark, data_dir), data_dir, sql)
