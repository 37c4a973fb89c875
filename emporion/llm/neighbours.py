"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and sends every vector to a leaf. A
search visits leaves best-bin-first: a priority queue holds the branches not
yet taken, nearest centre first. How many leaves a search visits is calibrated:
the number is widened until sample queries reach the wanted recall.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporion.llm.tables import written

#: Vectors that the tree is fitted on at most, and sample queries that calibrate a search.
SAMPLE, CALIBRATION = 20_000, 300
BRANCHES = 8
#: Sample vectors below which a node is not divided further.
LEAF_SAMPLE = 80
#: Rows above which a leaf is divided by a tree of its own, and vectors that such a tree is fitted on, about.
LEAF_ROWS = 5_000
#: Rows or queries of a leaf that one task takes at a time.
BLOCK_ROWS = 20_000
#: Leaves within a leaf are numbered from its number times this.
STEP = 1 << 14


class KMeansTree:
    """Centres of a tree of clusters over unit vectors."""

    def __init__(self, sample: np.ndarray, seed: int = 1):
        self.random = np.random.default_rng(seed)
        self.centres: list[np.ndarray] = []
        self.children: list[list[int]] = []
        self.leaves = 0
        self.leaf: list[int] = []
        self._grow(sample)

    def _grow(self, rows: np.ndarray) -> int:
        node = len(self.children)
        self.children.append([])
        self.centres.append(np.zeros((0, rows.shape[1])))
        self.leaf.append(-1)
        groups, centres = self._divide(rows) if len(rows) > LEAF_SAMPLE else ([], None)
        if len(groups) < 2:
            self.leaf[node] = self.leaves
            self.leaves += 1
        else:
            self.centres[node] = centres
            self.children[node] = [self._grow(x) for x in groups]
        return node

    def _divide(self, rows: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
        centres = rows[self.random.choice(len(rows), BRANCHES, replace=False)]
        for _ in range(12):
            own = (rows @ centres.T).argmax(axis=1)
            kept = np.unique(own)
            centres = np.array([rows[own == i].mean(axis=0) for i in kept])
            centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
        own = (rows @ centres.T).argmax(axis=1)
        kept = np.unique(own)
        return [rows[own == i] for i in kept], centres[kept]

    def assign(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: the nearest centre at every node."""
        out = np.empty(len(rows), np.int32)
        open_ = [(0, np.arange(len(rows)))]
        while open_:
            node, own = open_.pop()
            if self.leaf[node] >= 0:
                out[own] = self.leaf[node]
            elif len(own):
                nearest = (rows[own] @ self.centres[node].T).argmax(axis=1)
                open_ += [(child, own[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                yield self.leaf[node]
            else:
                for far, child in zip((-(self.centres[node] @ query)).tolist(), self.children[node]):
                    heapq.heappush(queue, (far, child))


def leaves_for_recall(tree: KMeansTree, sample: np.ndarray, k: int, recall: float) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their k nearest."""
    leaf = tree.assign(sample)
    queries = np.linspace(0, len(sample) - 1, min(CALIBRATION, len(sample))).astype(int)
    needed = []
    for i in queries.tolist():
        score = sample @ sample[i]
        score[i] = -2
        nearest = np.argsort(-score)[: min(k, len(sample) - 1)]
        place = {x: n for n, x in enumerate(tree.visits(sample[i]), 1)}
        needed += [place[x] for x in leaf[nearest].tolist()]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _fit(k: int, recall: float):
    """The tree of one leaf, with the number of its leaves to visit and their sampled rows."""

    def run(sample: pa.Table) -> pa.Table:
        vectors = _unit(sample["vector"])
        tree = KMeansTree(vectors)
        held = tree, leaves_for_recall(tree, vectors, k, recall), np.bincount(tree.assign(vectors), minlength=tree.leaves)
        return pa.table({"leaf": sample["leaf"][:1], "tree": pa.array([pickle.dumps(held)], pa.binary())})

    return run


def _send(visiting: bool, k: int):
    """Moves rows of a leaf to the leaf within that holds them, or queries to those that they visit.

    A leaf that cannot be divided, as its vectors are all alike, gets a negative number.
    """

    def run(table: pa.Table, trees: pa.Table) -> pa.Table:
        at, leaves = np.arange(len(table)), np.zeros(len(table), np.int64)
        if len(table):
            leaf = table["leaf"][0].as_py()
            tree, least, sizes = pickle.loads(trees["tree"][0].as_py())
            if tree.leaves == 1:
                leaves[:] = -1 - leaf
            elif visiting:
                met = [list(_visited(tree, vector, least, sizes, k)) for vector in _unit(table["vector"])]
                at, leaves = np.repeat(at, [len(x) for x in met]), leaf * STEP + 1 + np.concatenate(met)
            else:
                leaves = leaf * STEP + 1 + tree.assign(_unit(table["vector"]))
        rows = table.select(["id", "vector"]).take(pa.array(at))
        return rows.append_column("leaf", pa.array(leaves, pa.int64()))

    return run


def _visited(tree: KMeansTree, vector: np.ndarray, least: int, sizes: np.ndarray, k: int) -> Iterator[int]:
    """The ``least`` best leaves, and more until they hold over k rows."""
    met = 0
    for n, leaf in enumerate(tree.visits(vector)):
        if n >= least and met > k:
            break
        met += sizes[leaf]
        yield leaf


def _blocks(count: str):
    return F.greatest(F.ceil(F.coalesce(F.col(count), F.lit(0)) / BLOCK_ROWS), F.lit(1)).cast("int")


def _block(count: str):
    return F.pmod(F.xxhash64("id", "vector"), _blocks(count)).cast("int")


def _each_block(count: str):
    return F.explode(F.sequence(F.lit(0), _blocks(count) - 1))


def _leaf_counts(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """leaf, with the number of its rows and of the queries that visit it."""
    own, met = (x.groupBy("leaf").agg(F.count(F.lit(1)).alias(n)) for x, n in ((rows, "rows"), (asked, "queries")))
    return own.join(met, "leaf")


def _small_leaves(rows: DataFrame, asked: DataFrame, k: int, recall: float) -> tuple[DataFrame, DataFrame]:
    """Divides leaves until none holds over LEAF_ROWS different vectors. Leaves that no query visits stay as they are."""
    while True:
        large = written(_leaf_counts(rows, asked).where((F.col("leaf") >= 0) & (F.col("rows") > LEAF_ROWS)))
        if large.isEmpty():
            break
        sample = rows.join(large, "leaf").where(F.rand(1) * F.col("rows") < LEAF_ROWS)
        trees = written(sample.select("leaf", "vector").groupBy("leaf").applyInArrow(_fit(k, recall), "leaf bigint, tree binary")).join(large, "leaf")
        parts = []
        for table, count, visiting in ((rows, "rows", False), (asked, "queries", True)):
            own = table.join(large, "leaf").withColumn("block", _block(count)).select("id", "vector", "leaf", "block").groupBy("leaf", "block")
            held = trees.select("leaf", "tree", _each_block(count).alias("block")).groupBy("leaf", "block")
            sent = own.cogroup(held).applyInArrow(_send(visiting, k), "id bigint, vector array<double>, leaf bigint")
            parts.append(written(table.join(large, "leaf", "left_anti").select("id", "vector", "leaf").unionByName(sent)))
        rows, asked = parts
    # Of equal vectors only the first k besides the query's own can be among the nearest.
    nth = F.row_number().over(Window.partitionBy("leaf", "vector").orderBy("id"))
    alike = rows.where("leaf < 0").withColumn("nth", nth).where(F.col("nth") <= k + 1).drop("nth")
    return rows.where("leaf >= 0").unionByName(alike), asked


def _unit(column: pa.Array) -> np.ndarray:
    rows = np.array(column.to_pylist(), np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _compare(k: int):
    """The k best rows of one block for each query that visits its leaf."""

    def run(rows: pa.Table, queries: pa.Table) -> pa.Table:
        found = []
        if len(rows) and len(queries):
            ids, vectors = rows["id"].to_numpy(), np.array(rows["vector"].to_pylist(), np.float64)
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            for query, vector in zip(queries["id"].to_pylist(), np.array(queries["vector"].to_pylist(), np.float64)):
                # Row by row in one fixed order of additions, so that equal vectors score alike in every block.
                score = (vectors * vector).sum(axis=1) / (lengths * np.sqrt((vector * vector).sum()))
                score[ids == query] = -np.inf
                near = np.arange(len(score))
                if len(score) > k:
                    near = np.flatnonzero(score >= np.partition(score, -k)[-k])
                near = near[np.lexsort((ids[near], -score[near]))][:k]
                found += [(query, int(ids[i]), float(score[i])) for i in near.tolist() if score[i] > -np.inf]
        columns = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(x, t) for x, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    return run


def nearest_neighbours(vectors: DataFrame, queries: str, k: int = 5, recall: float = 0.98) -> DataFrame:
    """query_id, rank, vec_id and score: the k largest cosines found for each query.

    ``vectors`` has vec_id and embedding; the rows where the condition
    ``queries`` holds are searched for among all rows with another vec_id. Ties
    go to the smaller vec_id. Rows without id, and vectors that are NULL, zero,
    of another length than most, or hold NULL or non-finite numbers take no
    part. A search goes on until it has met k rows, if there are so many.
    """
    spark = vectors.sparkSession
    as_double = F.col("embedding").cast("array<double>")
    known = vectors.where("vec_id IS NOT NULL AND embedding IS NOT NULL").select("vec_id", as_double.alias("vector")).where("""
        forall(vector, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity')) AND exists(vector, x -> x <> 0)""")
    width = known.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    if width is None:
        return spark.createDataFrame([], schema)
    known = known.where(F.size("vector") == width.n)
    sample = known.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toArrow()
    sample = _unit(sample["vector"])
    tree = KMeansTree(sample)
    least = leaves_for_recall(tree, sample, k, recall)
    held = spark.sparkContext.broadcast(tree)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                leaves = pa.array(held.value.assign(_unit(batch["vector"])), pa.int64())
                yield pa.RecordBatch.from_arrays([*batch.columns, leaves], ["id", "vector", "leaf"])

    schema = "id bigint, vector array<double>, leaf bigint"
    rows = written(known.mapInArrow(assign, schema))
    sizes = np.zeros(tree.leaves, np.int64)
    for row in rows.groupBy("leaf").count().collect():
        sizes[row.leaf] = row["count"]

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                met = [list(_visited(held.value, vector, least, sizes, k)) for vector in _unit(batch["vector"])]
                at = pa.array(np.repeat(np.arange(len(batch)), [len(x) for x in met]))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(at), batch["vector"].take(at), pa.array(np.concatenate(met), pa.int64())], ["id", "vector", "leaf"])

    asked = written(rows.withColumnRenamed("id", "vec_id").where(queries).select(F.col("vec_id").alias("id"), "vector").mapInArrow(visit, schema))
    rows, asked = _small_leaves(rows, asked, k, recall)
    # A leaf's rows and queries meet block by block.
    split = _leaf_counts(rows, asked).where((F.col("rows") > BLOCK_ROWS) | (F.col("queries") > BLOCK_ROWS))
    rows, asked = (x.join(split, "leaf", "left") for x in (rows, asked))
    rows = rows.withColumn("row_block", _block("rows")).withColumn("query_block", _each_block("queries"))
    asked = asked.withColumn("query_block", _block("queries")).withColumn("row_block", _each_block("rows"))
    cell = ["leaf", "row_block", "query_block"]
    found = rows.select("id", "vector", *cell).groupBy(*cell).cogroup(asked.select("id", "vector", *cell).groupBy(*cell)).applyInArrow(
        _compare(k), "query_id bigint, vec_id bigint, score double")
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("far"), "vec_id", "score"))), 1, k)
    return (
        found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best"))
        .select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), "col.vec_id", "col.score")
    )
