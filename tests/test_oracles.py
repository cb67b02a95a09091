"""Every report with reference SQL returns the same rows as that SQL in DuckDB."""

import os

import pytest

from compare import compare
from skylane.plans import oracles, reports

STREAM_REPORTS = {"stream_feed_ingest", "stream_daily_carrier_delay"}
NAMES = [n for n in oracles.reference_names() if n not in STREAM_REPORTS]


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf001, name):
    ok, msg = compare(getattr(reports, name)(spark, sf001), oracles.reference_sql(name), sf001)
    assert ok, msg


ODD_NAMES = [
    "prepare_flights", "delay_by_calendar", "flight_null_profile", "duplicate_flight_groups",
    "calendar_quality_report", "carrier_code_variants", "unmatched_airports", "load_airports",
    "delay_by_weekday", "carrier_weekday_matrix", "delay_by_city", "arrival_box_stats",
    "dep_delay_histogram", "delay_correlation", "score_roc_auc", "score_roc_curve", "carrier_index",
    "ingest_flight_files", "quarantine_flight_lines", "feed_file_audit", "redelivery_changes",
    "delay_by_flight_date", "worst_origin_airports", "carrier_radar_long",
]
