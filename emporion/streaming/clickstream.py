"""Structured Streaming jobs over the clickstream.

* :func:`stream_events_to_raw` appends standardised events to the raw
  ``events`` table through Spark's file sink, whose commit log makes the append
  exactly-once: a restart resumes from the checkpoint and neither loses nor
  repeats rows.
* :func:`stream_visitor_day_partials` rolls each micro-batch up to per
  (visitor, day) partial counts and records them in a :class:`BatchLog`, an
  idempotent per-batch changelog.  Summing partials gives the visitor-day
  funnel, and rolling that up gives the daily funnel.  Rows arriving days
  late simply add to their own day; no watermark is needed and no state
  store grows with the number of visitor-days, because the running state is
  the changelog itself.  Every so many batches :func:`compact_visitor_day`
  folds the changelog into a snapshot, so reads stay proportional to the
  visitor-days plus the newest batches.

Checkpoints lie beside the output that they describe.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporion.operators.intermediate import int_funnel_events
from emporion.operators.marts import fact_events
from emporion.operators.staging import stg_events
from emporion.sources.loaders import LOADED_EVENTS_SCHEMA, standardise_clickstream
from emporion.sources.schemas import RAW_SCHEMAS
from emporion.sources.store import VERSION_PREFIX, TableStore, new_version

PARTIAL_SCHEMA = T.StructType([
    T.StructField("visitor_id", T.LongType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("view_count", T.LongType()),
    T.StructField("addtocart_count", T.LongType()),
    T.StructField("transaction_count", T.LongType()),
    T.StructField("max_funnel_stage", T.IntegerType()),
])


def checkpoint_root(spark: SparkSession, store: TableStore) -> str:
    """Progress lies beside the output it describes, so both are kept or moved together."""
    return f"{store.root}/_checkpoints"


def stream_id(source_dir: str, pattern: str, store: TableStore, name: str = "") -> str:
    """Key of one stream: its source, its output root and its name, so a
    checkpoint always pairs with the output it describes, and streams of
    different names run side by side."""
    fs, path = store._fs_path(source_dir)
    key = f"{fs.makeQualified(path).toString()}|{pattern}|{store.root}|{name}"
    return hashlib.sha1(key.encode()).hexdigest()[:12]


def read_event_stream(spark: SparkSession, source_dir: str, pattern: str = "web_events.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """The clickstream under ``source_dir`` as a stream: the files matching
    ``pattern``, or those in the folder of that name."""
    r = spark.readStream.schema(RAW_SCHEMAS["web_events"])
    folder = f"{source_dir.rstrip('/')}/{pattern}"
    fs, path = TableStore(spark)._fs_path(folder)
    if "*" not in pattern and fs.exists(path) and fs.getFileStatus(path).isDirectory():
        source_dir = folder
    else:
        r = r.option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(source_dir)


class BatchLog:
    """Per-micro-batch output folders with idempotent commits.

    Batch ``n`` is written to ``<dir>/batch=<n>/attempt=<id>/``; a batch that
    already has a complete attempt is skipped, so a batch replayed after a
    failure is recorded once.  Reading takes one complete attempt per batch.
    """

    def __init__(self, store: TableStore, path: str, partition_by: list[str] | None = None):
        self.store = store
        self.path = path.rstrip("/")
        self.partition_by = partition_by or []

    def _batch_dir(self, batch_id: int) -> str:
        return f"{self.path}/batch={batch_id:012d}"

    def _complete_attempts(self, batch_dir: str) -> list[str]:
        fs, p = self.store._fs_path(batch_dir)
        if not fs.exists(p):
            return []
        jvm = self.store.spark.sparkContext._jvm
        return sorted(
            st.getPath().toString()
            for st in fs.listStatus(p)
            if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        bdir = self._batch_dir(batch_id)
        if self._complete_attempts(bdir):
            return
        if self.partition_by:
            # Otherwise every task would write a file for each partition value.
            df = df.hint("rebalance", *self.partition_by)
        df.write.mode("errorifexists").partitionBy(*self.partition_by).parquet(f"{bdir}/attempt={uuid.uuid4().hex}")

    def committed(self, after: int = -1) -> dict[int, str]:
        """Batch id -> path of its first complete attempt, for ids above ``after``."""
        fs, p = self.store._fs_path(self.path)
        out = {}
        if fs.exists(p):
            for st in fs.listStatus(p):
                name = st.getPath().getName()
                if st.isDirectory() and name.startswith("batch=") and int(name.split("=", 1)[1]) > after:
                    done = self._complete_attempts(st.getPath().toString())
                    if done:
                        out[int(name.split("=", 1)[1])] = done[0]
        return out

    def read(self, schema: T.StructType, after: int = -1, upto: int | None = None) -> DataFrame:
        """Rows of every committed batch with an id above ``after`` (and at
        most ``upto``)."""
        spark = self.store.spark
        paths = [path for bid, path in sorted(self.committed(after).items()) if upto is None or bid <= upto]
        if not paths:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).option("basePath", self.path).parquet(*paths).select(*schema.fieldNames())

    def _snapshot_dir(self) -> str:
        return f"{self.path}/_snapshots"

    def latest_snapshot(self) -> tuple[int, str] | None:
        """(last batch id covered, path) of the newest complete snapshot."""
        fs, p = self.store._fs_path(self._snapshot_dir())
        if not fs.exists(p):
            return None
        jvm = self.store.spark.sparkContext._jvm
        best = None
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if st.isDirectory() and name.startswith("upto=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")
            ):
                upto = int(name.split("=", 1)[1].split("-", 1)[0])
                if best is None or upto > best[0]:
                    best = (upto, st.getPath().toString())
        return best

    def write_snapshot(self, df: DataFrame, upto: int) -> str:
        path = f"{self._snapshot_dir()}/upto={upto:012d}-{uuid.uuid4().hex[:8]}"
        w = df.write.mode("errorifexists")
        if self.partition_by:
            w = w.partitionBy(*self.partition_by)
        w.parquet(path)
        return path


def stream_events_to_raw(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                         pattern: str = "web_events.parquet", trigger: dict | None = None,
                         max_files_per_trigger: int | None = None, await_end: bool = True):
    """Append standardised clickstream rows to the raw ``events`` table.

    While the current version of the table is this stream's own, a restart goes
    on with it.  Over any other version, such as that of a one-shot load, the
    stream starts a new one from the first row of its source.

    Returns the running query (``await_end=False``) or, once every available
    file is processed, the table as committed.  A session that reads
    ``raw.events`` beside a running stream sees new rows after ``REFRESH TABLE``.
    """
    store = store or TableStore(spark)
    mark = f"-stream-{stream_id(source_dir, pattern, store)}"
    sink = store.current_path("raw", "events")
    if sink is None or not sink.endswith(mark):
        sink = f"{store.table_dir('raw', 'events')}/{VERSION_PREFIX}{new_version()}{mark}"
    ckpt = f"{sink}/_checkpoint"
    events = standardise_clickstream(read_event_stream(spark, source_dir, pattern, max_files_per_trigger))
    w = events.writeStream.format("parquet").outputMode("append").option("checkpointLocation", ckpt)
    store.register("raw", "events", sink, LOADED_EVENTS_SCHEMA)
    q = w.trigger(**(trigger or {"availableNow": True})).start(sink)
    if not await_end:
        return q
    q.awaitTermination()
    spark.catalog.refreshTable("raw.events")
    return spark.read.schema(LOADED_EVENTS_SCHEMA).parquet(sink)


def _partials_log(store: TableStore, sid: str) -> BatchLog:
    # Partials are laid out by day, so reading some days skips the others.
    return BatchLog(store, f"{store.root}/streams/{sid}/visitor_day_partials", partition_by=["event_date"])


def stream_visitor_day_partials(spark: SparkSession, source_dir: str, store: TableStore | None = None,
                                pattern: str = "web_events.parquet", trigger: dict | None = None,
                                max_files_per_trigger: int | None = None, await_end: bool = True,
                                compact_every: int = 50, name: str = ""):
    """Roll each micro-batch of events up to per (visitor, day) partial
    counts and record them once per batch, with a new snapshot every
    ``compact_every`` batches.  Returns the query and its log.  Only one query
    may run under a ``name`` at a time; each name has its own progress and log."""
    store = store or TableStore(spark)
    sid = stream_id(source_dir, pattern, store, name)
    log = _partials_log(store, sid)
    ckpt = f"{checkpoint_root(spark, store)}/emporion-visitor-day-{sid}"

    def record(batch: DataFrame, batch_id: int) -> None:
        log.write(int_funnel_events(stg_events(batch)), batch_id)
        if (batch_id + 1) % compact_every == 0:
            compact_visitor_day(log)

    stream = read_event_stream(spark, source_dir, pattern, max_files_per_trigger)
    w = stream.writeStream.foreachBatch(record).option("checkpointLocation", ckpt)
    q = w.trigger(**(trigger or {"availableNow": True})).start()
    if await_end:
        q.awaitTermination()
    return q, log


def _sum_partials(p: DataFrame) -> DataFrame:
    return p.groupBy("visitor_id", "event_date").agg(
        F.sum("view_count").alias("view_count"),
        F.sum("addtocart_count").alias("addtocart_count"),
        F.sum("transaction_count").alias("transaction_count"),
        F.max("max_funnel_stage").alias("max_funnel_stage"),
    )


def visitor_day_funnel(log: BatchLog, days=None) -> DataFrame:
    """Current per visitor and day counts: the newest compacted snapshot plus
    every partial recorded after it, summed per key.  With ``days`` (dates)
    only those days are read; the day filter prunes whole folders."""
    snap = log.latest_snapshot()
    parts = log.read(PARTIAL_SCHEMA, after=snap[0] if snap else -1)
    if snap is not None:
        parts = log.store.spark.read.schema(PARTIAL_SCHEMA).parquet(snap[1]).unionByName(parts)
    if days is not None:
        parts = parts.filter(F.col("event_date").isin(list(days)))
    return _sum_partials(parts)


def compact_visitor_day(log: BatchLog) -> int | None:
    """Fold the committed partials into a new snapshot, so later reads scan
    one row per visitor-day plus only the batches recorded since.

    The snapshot covers exactly the batches committed when compaction starts
    (its name records the last one); batches committed meanwhile are read
    after it, never twice.  Older snapshots and partials stay in place
    (nothing is deleted); they are simply no longer read.  Returns the last
    batch id covered, or None when there is nothing to compact.
    """
    snap = log.latest_snapshot()
    batches = log.committed(snap[0] if snap else -1)
    if not batches:
        return snap[0] if snap else None
    upto = max(batches)
    parts = log.read(PARTIAL_SCHEMA, after=snap[0] if snap else -1, upto=upto)
    if snap is not None:
        parts = log.store.spark.read.schema(PARTIAL_SCHEMA).parquet(snap[1]).unionByName(parts)
    log.write_snapshot(_sum_partials(parts).select(*PARTIAL_SCHEMA.fieldNames()), upto)
    return upto


def stream_clickstream_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the clickstream into the raw events table; return the table."""
    return stream_events_to_raw(spark, data_dir)


def streaming_visitor_day_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the available clickstream and return the visitor-day funnel."""
    _, log = stream_visitor_day_partials(spark, data_dir)
    return visitor_day_funnel(log)


def streaming_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the available clickstream and return the daily funnel."""
    _, log = stream_visitor_day_partials(spark, data_dir, name="daily")
    return fact_events(visitor_day_funnel(log))
