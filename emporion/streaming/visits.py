"""Visits kept from the event stream.

Two streams read the same source. One stores every event as it arrives. The other
holds the open visits in session windows and writes each once no event can belong to
it any more, going by a watermark. Events that come later than that cannot reach a
written visit, so reading all stored events again tells what they changed. Both write
through Spark's file sink: a restart resumes without losing or repeating rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from emporion.functions.columns import count_where, epoch_ms_to_ntz, event_label, funnel_stage
from emporion.operators.behavior import task_count, visitor_sessions
from emporion.sources.store import TableStore
from emporion.streaming.clickstream import read_event_stream, stream_id

ARRIVED = "visitorid long, timestamp long, event string"
VISITS = ("visitor_id long, session_start timestamp_ntz, session_end timestamp_ntz, event_count long, view_count long, "
          "addtocart_count long, transaction_count long, max_funnel_stage int")


@dataclass
class VisitStream:
    """The tables that the streams of one source write."""

    store: TableStore
    folder: str
    gap_minutes: int
    late_minutes: int

    def _read(self, name: str, schema: str) -> DataFrame:
        spark, path = self.store.spark, f"{self.folder}/{name}"
        if not self.store.exists(f"{path}/_spark_metadata"):
            return spark.createDataFrame([], T._parse_datatype_string(schema))
        return spark.read.schema(schema).parquet(path)

    def finished(self) -> DataFrame:
        """Visits as written when they were finished."""
        return self._read("finished", VISITS)

    def current(self) -> DataFrame:
        """All visits, open and finished, with every event so far, however late."""
        return visitor_sessions(self._read("arrived", ARRIVED), self.gap_minutes)

    def changes(self, current: DataFrame | None = None) -> DataFrame:
        """What late events did to finished visits: those that no longer stand as written
        (``replaced``), and those that took their place or were opened late (``new``).
        If the current visits have been stored, ``current`` saves working them out again."""
        columns = [x.name for x in T._parse_datatype_string(VISITS)]
        arrived = self._read("arrived", ARRIVED)
        # A visit is finished when its gap has passed before the watermark, the latest time less the allowed lateness.
        wait = self.late_minutes + self.gap_minutes
        latest = arrived.select(epoch_ms_to_ntz(F.max("timestamp"))).scalar()
        over = F.col("session_end") < latest - F.expr(f"INTERVAL '{wait}' MINUTE")
        written, extra = self.finished().withColumn("extra", F.lit(1)), F.col("extra")
        current = self.current() if current is None else current
        visits = written.union(current.select(*columns, F.lit(-1).alias("extra")))
        # A length, mostly 0, takes far less room in the shuffle than a second time.
        visits = visits.withColumn("length", F.col("session_end") - F.col("session_start")).drop("session_end").repartition(
            task_count(arrived), "visitor_id").withColumn("session_end", F.col("session_start") + F.col("length"))
        differing = visits.groupBy(*columns).agg(F.sum("extra").alias("extra")).filter((extra > 0) | (extra < 0) & over)
        change = F.when(extra > 0, "replaced").otherwise("new")
        return differing.select(*columns, F.explode(F.array_repeat(change, F.abs(extra).cast("int"))).alias("change"))


def stream_visits(spark: SparkSession, source_dir: str, store: TableStore | None = None, pattern: str = "web_events.parquet",
                  gap_minutes: int = 30, late_minutes: int = 24 * 60, trigger: dict | None = None,
                  max_files_per_trigger: int | None = None, await_end: bool = True) -> tuple[list, VisitStream]:
    """Start both streams; return their queries and the tables they write.

    A pause of more than ``gap_minutes`` ends a visit.  Events may come up to
    ``late_minutes`` behind the latest one before visits are finished without them.
    """
    store = store or TableStore(spark)
    sid = stream_id(source_dir, pattern, store, f"visits|{gap_minutes}|{late_minutes}")
    tables = VisitStream(store, f"{store.root}/streams/{sid}", gap_minutes, late_minutes)
    events = read_event_stream(spark, source_dir, pattern, max_files_per_trigger).select("visitorid", "timestamp", "event")
    kind = event_label("event")
    # A pause of exactly the gap still belongs to the visit, which session windows would end there.
    window = F.session_window("at", f"{gap_minutes} minutes 1 millisecond")
    visits = events.withColumn("at", F.timestamp_millis("timestamp")).withWatermark("at", f"{late_minutes} minutes").groupBy(
        F.col("visitorid").alias("visitor_id"), window).agg(
        epoch_ms_to_ntz(F.min("timestamp")).alias("session_start"), epoch_ms_to_ntz(F.max("timestamp")).alias("session_end"),
        F.count(F.lit(1)).alias("event_count"), *(count_where(kind == x).alias(f"{x}_count") for x in ("view", "addtocart", "transaction")),
        F.max(funnel_stage(kind)).alias("max_funnel_stage")).drop("session_window")
    queries = []
    for name, rows in (("arrived", events), ("finished", visits)):
        path = f"{tables.folder}/{name}"
        writer = rows.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{path}/_checkpoint")
        queries.append(writer.trigger(**(trigger or {"availableNow": True})).start(path))
    if await_end:
        for query in queries:
            query.awaitTermination()
    return queries, tables


def streaming_visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the available clickstream, report what late rows changed, and return all visits.

    The visits are stored as ``reports.visits`` and the changes as ``reports.late_visit_changes``.
    """
    _, tables = stream_visits(spark, data_dir)
    path, _ = tables.store.write(tables.current(), "reports", "visits")
    visits = spark.read.schema(VISITS).parquet(path)
    tables.store.write(tables.changes(visits), "reports", "late_visit_changes")
    return visits
