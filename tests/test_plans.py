"""Physical plans: broadcast of the dimension, pushdown, pruning, no Python."""

from skylane.operators import cleaning, joins, summaries
from skylane.plans import reports
from skylane.sources.readers import read_airports, read_flights


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_airport_join_is_a_broadcast(spark, sf001):
    joined = joins.join_airports(read_flights(spark, sf001), read_airports(spark, sf001))
    assert "BroadcastHashJoin" in _plan(joined)


def test_calendar_filter_reaches_the_scan(spark, sf001):
    plan = _plan(cleaning.filter_calendar_bounds(read_flights(spark, sf001)))
    assert "PushedFilters: [IsNotNull(day_of_month), IsNotNull(day_of_week), LessThanOrEqual(day_of_month,31)" in plan


def test_carrier_summary_reads_only_three_columns(spark, sf001):
    plan = _plan(summaries.delay_by_carrier(read_flights(spark, sf001)))
    assert "ReadSchema: struct<carrier:string,dep_delay:int,arr_delay:int>" in plan


def test_no_report_evaluates_python_per_row(spark, sf001):
    for name in ("delay_by_calendar", "arrival_box_stats", "quarantine_flight_lines", "score_roc_curve", "split_flights"):
        plan = _plan(getattr(reports, name)(spark, sf001))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_airport_summaries_need_no_sort(spark, sf001):
    for name in ("delay_by_origin_airport", "worst_origin_airports"):
        assert "SortAggregate" not in _plan(getattr(reports, name)(spark, sf001)), name


def test_latest_delivery_filter_is_a_broadcast_semi_join(spark, sf001):
    from skylane.sources import feed as feedlib
    from skylane.sources.readers import read_feed

    plan = _plan(feedlib.latest_lines(read_feed(spark, sf001)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_stored_table_commit_is_invisible_until_done(spark, scratch_dir):
    from skylane.sources.store import TableStore

    store = TableStore(spark, f"{scratch_dir}/s")
    version = store.write_version(spark.range(4), "t")
    assert not store.exists("t")
    store.commit("t", version)
    assert store.read("t").count() == 4
