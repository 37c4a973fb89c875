"""Exact quantile tiles (``ntile``) without a window over all rows.

A tile is known by comparing a row with the first key of every tile but the
lowest, so only those few cut keys are needed. Each is searched for in a
bracket of keys: samples narrow the brackets, one count tells where they lie,
and once they are small their rows are ranked. The sort key ends in a unique
column, so rows of equal value still have an order, and a bracket can always
be narrowed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a bracket that one task ranks, and the session setting for it.
ROWS_PER_BRACKET = 1_000_000
ROWS_PER_BRACKET_CONF = "emporion.rank.rowsPerBracket"
# Keys that a sample brings to the driver for all brackets, about.
SAMPLE_KEYS = 20_000


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it once to the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``), so the several passes that
    follow read it back instead of recomputing its joins, and a lost executor
    re-reads it rather than redoing them.  Without a checkpoint folder the
    plan is returned unchanged and simply recomputed."""
    try:
        has_dir = df.sparkSession.sparkContext.getCheckpointDir() is not None
    except Exception:
        has_dir = False
    return df.checkpoint(eager=True) if has_dir else df


def _key_struct(order: Sequence[tuple[str, bool]]) -> Column:
    """A struct whose ascending order is the requested order.

    ``order`` lists (column, ascending); descending columns must be numeric
    and are negated.  Key columns must not be NULL.
    """
    fields = []
    for i, (name, ascending) in enumerate(order):
        c = F.col(name) if ascending else -F.col(name)
        fields.append(c.alias(f"k{i}"))
    return F.struct(*fields)


def _cut_positions(n: int, tiles: int) -> list[int]:
    """Zero-based position of the first row of tiles 2, 3, ... as SQL NTILE deals them."""
    q, m = divmod(n, tiles)
    return [p for i in range(1, tiles) if (p := i * q + min(i, m)) < n]


def _literal(key, dtype) -> Column:
    return F.struct(*[F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(key, dtype.fields)])


def _cut_keys(df: DataFrame, keys: dict[str, Column], cuts: list[int], n: int, most: int, seed: int) -> dict[str, list[Column]]:
    """For each sort key, the keys at the positions ``cuts``."""
    types = {name: df.select(k.alias("k")).schema["k"].dataType for name, k in keys.items()}
    # (name, position) -> lowest and highest key of the bracket, rows before it, rows in it.
    brackets = {(name, cut): (None, None, 0, n) for name in keys for cut in cuts}

    def inside(name, lo, hi) -> Column:
        above = F.lit(True) if lo is None else keys[name] >= _literal(lo, types[name])
        return above if hi is None else above & (keys[name] <= _literal(hi, types[name]))

    while wide := {b: x for b, x in brackets.items() if x[3] > most}:
        reach = F.lit(False)
        for (name, _), (lo, hi, _, _) in wide.items():
            reach = reach | inside(name, lo, hi)
        share = min(1.0, SAMPLE_KEYS / max(x[3] for x in wide.values()))
        sample = df.where(reach).sample(False, share, seed).select(*[k.alias(name) for name, k in keys.items()]).collect()
        seed += 1
        tried = {}
        for (name, cut), (lo, hi, before, size) in wide.items():
            own = sorted(k for k in (tuple(r[name]) for r in sample) if (lo is None or k >= lo) and (hi is None or k <= hi))
            if own:
                middle, margin = (cut - before) * len(own) / size, 3 * len(own) ** 0.5 + 1
                # A sample of everything holds the key itself.
                a, b = (int(middle - margin), int(middle + margin)) if share < 1 else (cut - before, cut - before)
                tried[name, cut] = (own[a] if a >= 0 else lo, own[b] if b < len(own) else hi)
        counts = df.agg(F.lit(0).alias("none"), *[c.alias(f"{kind}{i}") for i, ((name, _), (lo, hi)) in enumerate(tried.items()) for kind, c in (
            ("before", F.count_if(F.lit(False) if lo is None else keys[name] < _literal(lo, types[name]))), ("size", F.count_if(inside(name, lo, hi))))]).first()
        for i, (b, (lo, hi)) in enumerate(tried.items()):
            before, size = counts[f"before{i}"], counts[f"size{i}"]
            if before <= b[1] < before + size:
                brackets[b] = (lo, hi, before, size)

    # Cuts that share a bracket are read off one ranking of its rows, and all rankings run in one job.
    wanted: dict[tuple, list[int]] = {}
    for (name, cut), (lo, hi, before, _) in brackets.items():
        wanted.setdefault((name, lo, hi), []).append(cut - before)
    ranked = []
    for name in keys:
        own = [(lo, hi, at) for (key, lo, hi), at in wanted.items() if key == name]
        if own:
            parts = F.array(*(F.when(inside(name, lo, hi), F.struct(F.lit(i).alias("i"), keys[name].alias("k"))) for i, (lo, hi, _) in enumerate(own)))
            rank = F.row_number().over(Window.partitionBy("i").orderBy("k")) - 1
            at = F.element_at(F.array(*(F.array(*map(F.lit, x)) for _, _, x in own)), F.col("i") + 1)
            rows = df.select(F.explode(F.array_compact(parts)).alias("x")).select("x.*").withColumn("rank", rank).where(F.array_contains(at, F.col("rank")))
            ranked.append(rows.select(*(F.col("k").alias(x) if x == name else F.lit(None).cast(types[x]).alias(x) for x in keys)))
    found: dict[str, list[Column]] = {name: [] for name in keys}
    for row in reduce(DataFrame.union, ranked).collect() if ranked else []:
        for name in keys:
            if row[name] is not None:
                found[name].append(_literal(tuple(row[name]), types[name]))
    return found


def exact_ntiles(
    df: DataFrame,
    specs: dict[str, Sequence[tuple[str, bool]]],
    tiles: int = 5,
    rows_per_bracket: int | None = None,
    seed: int = 17,
) -> DataFrame:
    """Add one tile column per entry of ``specs`` (output name -> sort order).

    Each sort order must end in a unique, non-NULL column so that the order is
    total; the result is then the same as ``ntile(tiles)`` over that order,
    for any partitioning of ``df``.
    """
    df = materialize(df)
    most = rows_per_bracket or int(df.sparkSession.conf.get(ROWS_PER_BRACKET_CONF, str(ROWS_PER_BRACKET)))
    n = df.count()
    keys = {name: _key_struct(order) for name, order in specs.items()}
    cuts = _cut_keys(df, keys, _cut_positions(n, tiles), n, most, seed)
    columns = {}
    for name, key in keys.items():
        tile = F.lit(1)
        for cut in cuts[name]:
            tile = tile + (key >= cut).cast("int")
        columns[name] = tile.cast("bigint")
    return df.withColumns(columns)
