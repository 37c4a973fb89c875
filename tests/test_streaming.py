"""Streaming jobs: restarts neither lose nor repeat rows, late and repeated
rows count, and the results equal the batch jobs."""

from __future__ import annotations

from compare import diff_rows
from emporion.operators import intermediate as I
from emporion.operators import marts as M
from emporion.operators import staging as S
from emporion.sources.store import TableStore
from emporion.sources.tables import read_table
from emporion.streaming import clickstream as ST


def _split_source(spark, sf001, folder, parts):
    """The clickstream cut into ``parts`` files, in stored row order."""
    ev = read_table(spark, sf001, "web_events")
    rows = ev.collect()
    step = -(-len(rows) // parts)
    for i in range(parts):
        chunk = rows[i * step:(i + 1) * step]
        spark.createDataFrame(chunk, ev.schema).coalesce(1).write.parquet(str(folder / f"part{i}"))
    return ev


def test_stream_funnels_restart_equal_batch(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    src = tmp_path / "incoming"
    src.mkdir()
    ev = _split_source(spark, sf001, tmp_path, 3)
    pattern = "*.web_events.parquet"
    for name in ("part0", "part1", "part2"):
        for f in (tmp_path / name).glob("*.parquet"):
            f.rename(src / f"{name}.web_events.parquet")
        _, log = ST.stream_visitor_day_partials(spark, str(src), store, pattern=pattern)
    _, log = ST.stream_visitor_day_partials(spark, str(src), store, pattern=pattern)
    batch_vd = I.int_funnel_events(S.stg_events(ev))
    got = ST.visitor_day_funnel(log)
    assert not diff_rows([tuple(r) for r in got.select(*batch_vd.columns).collect()], [tuple(r) for r in batch_vd.collect()])
    daily = M.fact_events(got)
    assert not diff_rows([tuple(r) for r in daily.collect()], [tuple(r) for r in M.fact_events(batch_vd).collect()])


def test_replayed_batch_is_recorded_once(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    log = ST.BatchLog(store, str(tmp_path / "store" / "log"))
    df = spark.createDataFrame([(1, None, 1, 0, 0, 1)], ST.PARTIAL_SCHEMA)
    log.write(df, 0)
    log.write(df, 0)
    log.write(df, 1)
    assert log.read(ST.PARTIAL_SCHEMA).count() == 2


def test_compaction_keeps_totals(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    src = tmp_path / "incoming"
    src.mkdir()
    ev = _split_source(spark, sf001, tmp_path, 3)
    pattern = "*.web_events.parquet"
    batch_vd = [tuple(r) for r in I.int_funnel_events(S.stg_events(ev)).collect()]
    for i, name in enumerate(("part0", "part1", "part2")):
        for f in (tmp_path / name).glob("*.parquet"):
            f.rename(src / f"{name}.web_events.parquet")
        _, log = ST.stream_visitor_day_partials(spark, str(src), store, pattern=pattern)
        if i < 2:
            assert ST.compact_visitor_day(log) is not None
    cols = ["visitor_id", "event_date", "view_count", "addtocart_count", "transaction_count", "max_funnel_stage"]
    got = [tuple(r) for r in ST.visitor_day_funnel(log).select(*cols).collect()]
    assert not diff_rows(got, batch_vd)
    assert ST.compact_visitor_day(log) == max(log.committed())
    got = [tuple(r) for r in ST.visitor_day_funnel(log).select(*cols).collect()]
    assert not diff_rows(got, batch_vd)


def test_reading_some_days_prunes_the_others(spark, sf001, tmp_path):
    import contextlib
    import io

    store = TableStore(spark, str(tmp_path / "store"))
    src = tmp_path / "incoming"
    src.mkdir()
    ev = _split_source(spark, sf001, tmp_path, 1)
    for f in (tmp_path / "part0").glob("*.parquet"):
        f.rename(src / "part0.web_events.parquet")
    _, log = ST.stream_visitor_day_partials(spark, str(src), store, pattern="*.web_events.parquet")
    day = S.stg_events(ev).select("event_date").first()[0]
    got = ST.visitor_day_funnel(log, days=[day])
    expected = I.int_funnel_events(S.stg_events(ev)).filter(f"event_date = DATE'{day}'")
    cols = expected.columns
    assert not diff_rows([tuple(r) for r in got.select(*cols).collect()], [tuple(r) for r in expected.collect()])
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        got.explain("formatted")
    assert "PartitionFilters: [isnotnull(event_date" in buf.getvalue()


def test_snapshots_are_taken_inside_the_stream(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    source = str(tmp_path / "in")
    events = read_table(spark, sf001, "web_events").limit(3000)
    events.repartition(5).write.parquet(f"{source}/web_events.parquet")
    _, log = ST.stream_visitor_day_partials(spark, source, store, max_files_per_trigger=1, compact_every=2)
    assert log.latest_snapshot()[0] == 3 and max(log.committed()) == 4
    want = I.int_funnel_events(S.stg_events(read_table(spark, source, "web_events")))
    got = ST.visitor_day_funnel(log).select(*want.columns)
    assert not diff_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_both_funnels_run_side_by_side(spark, odd):
    from concurrent.futures import ThreadPoolExecutor

    from emporion.plans import queries as Q

    with ThreadPoolExecutor(2) as pool:
        by_visitor, by_day = pool.map(lambda f: f(spark, odd), (ST.streaming_visitor_day_funnel, ST.streaming_daily_funnel))
    assert sorted(map(tuple, by_day.collect())) == sorted(map(tuple, Q.fact_events(spark, odd).collect()))
    assert sorted(map(tuple, by_visitor.collect())) == sorted(map(tuple, Q.int_funnel_events(spark, odd).collect()))
