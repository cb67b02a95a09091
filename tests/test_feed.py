"""Decoding delivered lines, and restart safety of the incremental and stream loads."""

import datetime as dt

from compare import compare
from skylane.plans import feed_load, oracles
from skylane.sources import feed as feedlib
from skylane.sources.readers import read_feed
from skylane.sources.schemas import FEED_SCHEMA
from skylane.sources.store import TableStore
from skylane.streaming import feed_stream

T0 = dt.datetime(2026, 5, 2, 3, 0)
HEADER = "DayofMonth,DayOfWeek,Carrier,OriginAirportID,DestAirportID,DepDelay,ArrDelay,FlightDate"

# Made-up delivered lines, one per decoding rule.
LINES = [
    (1, "\ufeff" + HEADER + "\r", "header"),
    (2, '1,6,"AB",10100,10200,12.7,-3.9,2026-05-01\r', "valid"),
    (3, "1,6,AB,10100,10200,NA,,2026-05-01", "valid"),
    (4, ",6,AB,10100,10200,1,2,2026-05-01", "valid"),
    (5, "", "blank"),
    (6, "\r", "blank"),
    (7, "1,6,AB,10100", "field_count"),
    (8, "1,6,AB,10100,10200,1,2,2026-05-01,x", "field_count"),
    (9, "1,6,AB,10100,10200,n/a,2,2026-05-01", "bad_number"),
    (10, "1,6,AB,10100,10200,1O,2,2026-05-01", "bad_number"),
    (11, "1,6,AB,10100,10200,12:30,2,2026-05-01", "bad_number"),
    (12, "1.5,6,AB,10100,10200,1,2,2026-05-01", "bad_number"),
    (13, "1,6,AB,10100,10200,1,2,2026-02-30", "bad_date"),
    (14, "1,6,AB,10100,10200,1,2,2026-5-1", "bad_date"),
    (15, "#" + "x" * 300, "field_count"),
    (16, HEADER, "header"),
]


def _feed(spark, lines, name="ab_20260501_00000001.csv", at=T0):
    return spark.createDataFrame([(name, n, text, at) for n, text, _ in lines], FEED_SCHEMA)


def test_each_line_rule(spark):
    decoded = {r["line_no"]: r for r in feedlib.decode_lines(_feed(spark, LINES)).collect()}
    for n, _, expected in LINES:
        r = decoded[n]
        got = r["kind"] if r["kind"] != "rejected" else r["reason"]
        assert got == expected, (n, got)
    v = decoded[2]
    assert (v["carrier"], v["dep_delay"], v["arr_delay"], v["flight_date"]) == ("AB", 12, -3, dt.date(2026, 5, 1))
    assert decoded[3]["dep_delay"] is None and decoded[3]["arr_delay"] is None
    assert decoded[4]["day_of_month"] is None


def test_bom_only_counts_on_line_one(spark):
    lines = [(1, "x", "x"), (2, "\ufeff" + HEADER, "x")]
    decoded = {r["line_no"]: r["kind"] for r in feedlib.decode_lines(_feed(spark, lines)).collect()}
    assert decoded[2] == "rejected"


def test_later_delivery_replaces_earlier(spark):
    first = _feed(spark, LINES[:3])
    second = _feed(spark, [(2, "1,6,AB,10100,10200,5,5,2026-05-01", "valid")], at=T0 + dt.timedelta(hours=5))
    rows = feedlib.typed_rows(feedlib.decode_lines(feedlib.latest_lines(first.unionByName(second)))).collect()
    assert [(r["line_no"], r["dep_delay"]) for r in rows] == [(2, 5)]


def _ingest_sql_matches(spark, df, tables_dir):
    ok, msg = compare(df, oracles.reference_sql("ingest_flight_files"), tables_dir)
    assert ok, msg


def test_arrival_lags_do_not_depend_on_the_session_time_zone(spark, sf001):
    from skylane.operators import feed_reports

    feed = read_feed(spark, sf001)
    typed = feedlib.typed_rows(feedlib.decode_lines(feedlib.latest_lines(feed)))

    def both():
        a = sorted(tuple(r) for r in feed_reports.late_delivery_days(typed).collect())
        b = sorted(tuple(r)[:6] + tuple(r)[7:] for r in feed_reports.file_audit(feed).collect())
        return a, [x[-1] for x in b]

    before = both()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        after = both()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_a_delivery_that_reaches_runs_in_halves_is_whole(spark, scratch_dir):
    lines = _feed(spark, LINES)
    loader = feed_load.IncrementalFeedLoad(TableStore(spark, f"{scratch_dir}/halves"))
    first = loader.run(lines.where("line_no <= 8"))
    assert loader.run(lines.where("line_no <= 4")) is None
    second = loader.run(lines.where("line_no > 8"))
    assert second is not None and loader.run(lines) is None
    loaded_by = lambda: {r["line_no"]: r["run_id"] for r in loader.quarantine().collect()}
    before = loaded_by()
    assert before == {n: first if n <= 8 else second for n, _, kind in LINES if kind not in ("valid", "header")}
    assert loader.compact() is not None
    assert loaded_by() == before and loader.run(lines) is None


def test_compaction_leaves_large_runs_alone(spark, scratch_dir):
    loader = feed_load.IncrementalFeedLoad(TableStore(spark, f"{scratch_dir}/sizes"))
    name = lambda i: f"ab_20260501_{i:08d}.csv"
    row = "1,6,AB,10100,10200,{},{},2026-05-01"
    large = loader.run(_feed(spark, [(n, row.format(n, n), "valid") for n in range(1, 101)], name(0)))
    small = [loader.run(_feed(spark, [(1, row.format(i, i), "valid"), (2, "", "blank")], name(i))) for i in (1, 2, 3)]
    # A later delivery takes the place of a line in a small run, and of the whole large run.
    later = T0 + dt.timedelta(days=1)
    small.append(loader.run(_feed(spark, [(1, row.format(7, 7), "valid")], name(1), later)))
    views = lambda: (sorted((r["file_name"], r["dep_delay"]) for r in loader.current().collect()), sorted(map(tuple, loader.quarantine().collect())), sorted(map(tuple, loader.daily_carrier_delay().collect())))
    before = views()
    merged = loader.compact(small_run=0)
    assert loader.included_runs() == sorted([large, merged]) and views() == before
    assert loader.compact(small_run=0) is None
    for i in (4, 5):
        loader.run(_feed(spark, [(n, row.format(i, i), "valid") for n in range(1, 31)], name(i)))
    before = views()
    # Compacting works a second time, and now the small runs have grown to the large one's size.
    assert loader.compact(small_run=0) is not None
    assert len(loader.included_runs()) == 1 and views() == before
