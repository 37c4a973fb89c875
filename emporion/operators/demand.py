"""Demand of items over time: the days on which it shifted."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporion.functions.columns import epoch_ms_to_ntz, event_label

#: Totals that differ by less count as equal.
EQUAL = 1e-9


def steady_periods(day: np.ndarray, views: np.ndarray, length: int, penalty: float) -> tuple[np.ndarray, ...]:
    """The best split of days 0 to ``length`` - 1 for many series at once.

    Each row of ``day`` lists a series' days with views in order. Returns, per period:
    the row of its series, its first day, the day after its last, and its views.

    A period with v views in d days adds v ln(v / d), and each change costs
    ``penalty`` (above 0). Between two days with views the total is lowest inside
    the gap, so changes lie only next to days with views. Going backwards, each
    place keeps its best way to the end; between equal ones fewer periods decide,
    then the earlier change.
    """
    n, last = len(day), 2 * day.shape[1] + 1
    edge = np.concatenate((np.zeros((n, 1), np.int64), np.stack((day, day + 1), axis=2).reshape(n, -1), np.full((n, 1), length)), axis=1)
    seen = np.repeat(np.concatenate((np.zeros((n, 1), np.int64), np.cumsum(views, axis=1)), axis=1), 2, axis=1)
    # Counted against the mean of all days, which shifts every total alike and keeps numbers small.
    mean = seen[:, last:] / length
    total, periods, then = np.zeros((n, last + 1)), np.zeros((n, last + 1), np.int64), np.zeros((n, last + 1), np.int64)
    total[:, last] = penalty
    every = np.arange(n)
    for i in range(last - 1, -1, -1):
        v, d = seen[:, i + 1 :] - seen[:, i : i + 1], edge[:, i + 1 :] - edge[:, i : i + 1]
        ways = v * np.log(np.maximum(v, 1) / (np.maximum(d, 1) * mean)) - penalty + total[:, i + 1 :]
        # Neighbouring days with views share an edge; no period lies between its copies.
        ways[d == 0] = -np.inf
        equal = ways >= ways.max(axis=1, keepdims=True) - EQUAL
        best = np.where(equal, periods[:, i + 1 :], last + 2).argmin(axis=1)
        then[:, i] = best + i + 1
        total[:, i], periods[:, i] = ways[every, best], periods[every, then[:, i]] + 1
    out, at = [], np.zeros(n, np.int64)
    while len(every):
        to = then[every, at]
        out.append((every, edge[every, at], edge[every, to], seen[every, to] - seen[every, at]))
        more = to < last
        every, at = every[more], to[more]
    return tuple(map(np.concatenate, zip(*out)))


def item_demand_changes(events: DataFrame, penalty: float = 8) -> DataFrame:
    """Per item with a view, its periods of steady demand, from raw events.

    All items share the days from the first to the last view in the table; a day
    without views counts as zero. Views without an item or time belong to no period.
    Events are counted per item and day before anything else, so what a task holds
    of an item grows with the number of days, not of events.
    """
    day = F.unix_date(F.to_date(epoch_ms_to_ntz("timestamp")))
    daily = events.filter(event_label("event") == "view").groupBy(F.col("itemid").alias("item_id"), day.alias("day")).agg(
        F.count(F.lit(1)).alias("views")).filter("day IS NOT NULL")
    series = daily.filter("item_id IS NOT NULL").groupBy("item_id").agg(F.sort_array(F.collect_list(F.struct("day", "views"))).alias("series"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            item, first, last = (batch[x].to_numpy() for x in ("item_id", "first", "last"))
            day, views = (x.to_numpy().astype(np.int64) for x in batch["series"].flatten().flatten())
            size = batch["series"].value_lengths().to_numpy()
            start, length = np.cumsum(size) - size, int(last[0] - first[0]) + 1
            parts = []
            for n in np.unique(size).tolist():
                own = np.flatnonzero(size == n)
                cells = start[own][:, None] + np.arange(n)
                series, begin, end, seen = steady_periods(day[cells] - first[0], views[cells], length, penalty)
                parts.append((item[own[series]], first[0] + begin, first[0] + end - 1, seen))
            columns = map(np.concatenate, zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x.astype(t)) for x, t in zip(columns, (np.int64, np.int32, np.int32, np.int64))], ["item_id", "begin", "end", "views"])

    bounds = [daily.select(f("day")).scalar().alias(name) for f, name in ((F.min, "first"), (F.max, "last"))]
    periods = series.select("*", *bounds).mapInArrow(split, "item_id bigint, begin int, end int, views bigint")
    return periods.select(
        "item_id", F.date_from_unix_date("begin").alias("period_start"), F.date_from_unix_date("end").alias("period_end"),
        "views", (F.col("views") / (F.col("end") - F.col("begin") + 1)).alias("views_per_day"))
