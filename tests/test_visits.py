"""Visits from a stream: finished while it runs, right after late rows and restarts. The events are made up."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from emporion.operators import behavior
from emporion.operators.behavior import visitor_sessions
from emporion.plans import queries as Q
from emporion.sources.store import TableStore
from emporion.streaming.visits import stream_visits, streaming_visitor_sessions
from test_plans import plan

MINUTE = 60_000
COLUMNS = "timestamp long, visitorid long, event string, itemid long, transactionid double"


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_late_events_change_finished_visits(spark, tmp_path):
    at = lambda visitor, *minutes: [(m * MINUTE, visitor, "view", 1, None) for m in minutes]
    files = [
        at(1, 0, 30, 100) + at(2, 0), at(3, 1000), at(3, 2000),
        # Joins two finished visits, opens one, and repeats a row of a visit that is not finished yet.
        at(1, 60, 90) + at(4, 5) + at(3, 2000), at(3, 3000),
    ]
    source, store = tmp_path / "in", TableStore(spark, str(tmp_path / "store"))
    source.mkdir()
    arrived = []
    for i, rows in enumerate(files):
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        next((tmp_path / f"part{i}").glob("*.parquet")).rename(source / f"{i}.web_events.parquet")
        arrived += rows
        _, tables = stream_visits(spark, str(source), store, "*.web_events.parquet", late_minutes=60)
        assert _rows(tables.current()) == _rows(visitor_sessions(spark.createDataFrame(arrived, COLUMNS)))
        if i == 2:
            assert sorted((r.visitor_id, r.event_count) for r in tables.finished().collect()) == [(1, 1), (1, 2), (2, 1), (3, 1)]
            assert tables.changes().count() == 0
    assert sorted((r.visitor_id, r.event_count, r.change) for r in tables.changes().collect()) == [
        (1, 1, "replaced"), (1, 2, "replaced"), (1, 5, "new"), (4, 1, "new")]
    # A run without new files adds nothing.
    stream_visits(spark, str(source), store, "*.web_events.parquet", late_minutes=60)
    assert tables.finished().count() == 5


def test_changes_move_with_one_time_and_keep_it_in_any_zone(spark, tmp_path):
    """Read as New York's, the times run into the hour that clocks there skipped on 10 March 2019."""
    skipped = 1_552_183_200_000
    rows = [(skipped - 10 * MINUTE, 1, "view", 1, None), (skipped + 10 * MINUTE, 1, "view", 1, None), (None, 2, "view", 1, None)]
    source, store, late = tmp_path / "in", TableStore(spark, str(tmp_path / "store")), skipped + 10_000 * MINUTE
    source.mkdir()
    for i, part in enumerate(([(late, 3, "view", 1, None)], rows)):
        spark.createDataFrame(part, COLUMNS).coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        next((tmp_path / f"part{i}").glob("*.parquet")).rename(source / f"{i}.web_events.parquet")
        _, tables = stream_visits(spark, str(source), store, "*.web_events.parquet", late_minutes=60)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        changes = tables.changes()
        got = [tuple(map(str, r)) for r in changes.select("visitor_id", "session_start", "session_end", "change").collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [("1", "2019-03-10 01:50:00", "2019-03-10 02:10:00", "new")]
    moved = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(visitor_id#\d+L, \d+\)", plan(changes))
    assert any("extra#" in columns for columns in moved) and not any("session_end#" in columns for columns in moved)


def test_more_events_make_more_tasks_not_larger_ones(spark, monkeypatch):
    monkeypatch.setattr(behavior, "EVENTS_PER_TASK", 50)
    events = spark.range(1500).selectExpr("id * 60000 AS timestamp", "id % 300 AS visitorid", "'view' AS event")
    visits = visitor_sessions(events)
    sizes = visits.groupBy(F.spark_partition_id()).count().collect()
    assert visits.count() == 1500 and len(sizes) > 20 and max(r["count"] for r in sizes) < 200


def test_stream_equals_batch(spark, odd):
    streamed = streaming_visitor_sessions(spark, odd)
    assert _rows(streamed) == _rows(Q.visitor_sessions(spark, odd).select(*streamed.columns))
    # The visits are worked out once: the result and the report read them as stored.
    assert "Exchange" not in plan(streamed) and _rows(TableStore(spark).read("reports", "visits")) == _rows(streamed)
