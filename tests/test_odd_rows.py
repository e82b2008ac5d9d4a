"""The small copy of the tables with nulls, repeated rows and repeated keys.

Queries that do not stage events must give their reference answers on it;
queries built on staged events must fail, because it holds kept records
whose event time cannot be parsed.
"""

from __future__ import annotations

import pytest

from eventmart import jobs
from eventmart.operators import ingest
from eventmart.sources import raw_json
from tests.compare import assert_same

WITHOUT_STAGING = {
    "null_id_check": ingest.NULL_ID_CHECK_SQL,
    "batch_quality_report": ingest.BATCH_QUALITY_REPORT_SQL,
    "duplicate_event_ids": ingest.DUPLICATE_EVENT_IDS_SQL,
    "stage_events_quarantine": ingest.STAGE_EVENTS_QUARANTINE_SQL,
    "land_raw_batches": raw_json.LAND_RAW_BATCHES_SQL,
}

STAGING_BASED = [
    "stage_events",
    "events_by_type",
    "activity_by_region",
    "kpi_summary",
    "late_events",
    "dim_users",
    "upsert_fact_events",
    "partitioned_fact_write",
]


@pytest.mark.parametrize("name", sorted(WITHOUT_STAGING))
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    assert_same(getattr(jobs, name)(spark, odd_dir), odd_dir, WITHOUT_STAGING[name])


@pytest.mark.parametrize("name", STAGING_BASED)
def test_staging_based_queries_fail_on_unparsable_times(spark, odd_dir, name):
    with pytest.raises(Exception, match="unparsable event time"):
        getattr(jobs, name)(spark, odd_dir).collect()
