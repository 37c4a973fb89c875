"""A folder-based table store with atomic replacement.

Each table lives at ``<root>/<layer>/<name>/v=<version>/``.  A write goes to a
fresh version folder; Spark's committer marks it complete with ``_SUCCESS``.
The current table is the newest complete version, so replacing a table is a
single new version becoming visible: readers never see half-written data, a
job stopped part-way leaves the previous copy current, and a rerun never
doubles rows.  The store never deletes anything; expiring old versions is an
operator's housekeeping decision.

The root comes from the session: ``emporion.warehouse.dir`` when set, else
``<spark.sql.warehouse.dir>/emporion`` (a shared location on a cluster).
"""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

ROOT_CONF = "emporion.warehouse.dir"
# How many independent table writes one job submits at once.
PARALLEL_WRITES_CONF = "emporion.parallelWrites"
VERSION_PREFIX = "v="


def default_root(spark: SparkSession) -> str:
    root = spark.conf.get(ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/emporion"


def run_concurrently(spark: SparkSession, tasks: list) -> list:
    """Run independent Spark actions (zero-argument callables) from a few
    threads so their jobs share the cluster; results in task order.

    Small tables leave most executors idle when written one after another;
    Spark schedules jobs from several threads side by side.
    """
    workers = max(1, int(spark.conf.get(PARALLEL_WRITES_CONF, "4")))
    if workers == 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def new_version() -> str:
    """Sortable, unique version label: nanosecond clock plus a random suffix."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or default_root(spark)).rstrip("/")

    # file system helpers (Hadoop FileSystem, so any cluster store works)
    def _fs_path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def exists(self, path: str) -> bool:
        fs, p = self._fs_path(path)
        return bool(fs.exists(p))

    def table_dir(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, layer: str, name: str) -> list[str]:
        """Complete versions of a table, oldest first.  A version that a stream
        writes counts from its first committed batch on."""
        fs, p = self._fs_path(self.table_dir(layer, name))
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            child = st.getPath()
            if st.isDirectory() and child.getName().startswith(VERSION_PREFIX):
                path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path
                batches = path(child, "_spark_metadata")
                if fs.exists(path(child, "_SUCCESS")) or fs.exists(batches) and len(fs.listStatus(batches)) > 0:
                    out.append(child.toString())
        return sorted(out)

    def current_path(self, layer: str, name: str) -> str | None:
        v = self.versions(layer, name)
        return v[-1] if v else None

    def has(self, layer: str, name: str) -> bool:
        return self.current_path(layer, name) is not None

    def write(self, df: DataFrame, layer: str, name: str, fmt: str = "parquet",
              options: dict | None = None, partition_by: list[str] | None = None) -> tuple[str, int]:
        """Write ``df`` as a new version of ``layer.name``; return its path and
        the rows written (counted while writing, no second pass)."""
        path = f"{self.table_dir(layer, name)}/{VERSION_PREFIX}{new_version()}"
        obs = Observation(f"rows_{layer}_{name}_{uuid.uuid4().hex[:6]}")
        w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").format(fmt)
        for k, v in (options or {}).items():
            w = w.option(k, v)
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        return path, int(obs.get.get("rows", 0))

    def export(self, df: DataFrame, name: str, partition_by=None) -> int:
        """Write ``df`` as the plain Parquet folder ``export/<name>``, replacing
        its content, and return the rows written."""
        obs = Observation(f"rows_export_{name}_{uuid.uuid4().hex[:6]}")
        w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(self.table_dir("export", name))
        return int(obs.get.get("rows", 0))

    def register(self, layer: str, name: str, path: str, schema=None) -> None:
        """Make ``path`` the table ``layer.name`` of the session's catalog. The data of
        an earlier registration stays."""
        self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer}")
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{name}")
        self.spark.catalog.createTable(f"{layer}.{name}", path=path, source="parquet", schema=schema)

    def read(self, layer: str, name: str, fmt: str = "parquet", schema=None,
             options: dict | None = None) -> DataFrame:
        """The current version."""
        path = self.current_path(layer, name)
        if path is None:
            raise FileNotFoundError(f"table {layer}.{name} has no complete version under {self.root}")
        r = self.spark.read.format(fmt)
        if schema is not None:
            r = r.schema(schema)
        for k, v in (options or {}).items():
            r = r.option(k, v)
        return r.load(path)


class StoreRawTables:
    """Raw tables read from a :class:`TableStore` (same interface as
    :class:`emporion.sources.tables.RawTables`)."""

    def __init__(self, store: TableStore):
        self.store = store
        self.spark = store.spark

    def __getattr__(self, name: str) -> DataFrame:
        from emporion.sources.schemas import RAW_SCHEMAS

        if name not in RAW_SCHEMAS:
            raise AttributeError(name)
        return self.store.read("raw", name, schema=RAW_SCHEMAS[name])

    def all(self) -> dict[str, DataFrame]:
        from emporion.sources.schemas import RAW_TABLES

        return {n: getattr(self, n) for n in RAW_TABLES}
