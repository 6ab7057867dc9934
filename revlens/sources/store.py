"""A versioned table store on a shared file system.

Every write goes to a new folder ``<root>/<table>/run=<run_id>``; a table
becomes visible only when a manifest entry for it is appended to
``<root>/_manifest``. A job stopped half way therefore never exposes a
partial table: its folders stay unreferenced and a rerun writes fresh ones.
Nothing is ever deleted.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType([
    StructField("table_name", StringType()),
    StructField("path", StringType()),
    StructField("row_count", LongType()),
    StructField("run_id", StringType()),
])


def new_run_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables under ``root``; ``database`` is where they are published, by default one that no other folder uses."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or f"revlens_{hashlib.sha1(self.root.encode()).hexdigest()[:12]}"

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def write(self, name: str, df: DataFrame, run_id: str, fmt: str = "parquet", **options) -> str:
        """Write ``df`` to a fresh folder for this run; return its path."""
        path = f"{self.root}/{name}/run={run_id}"
        df.write.mode("errorifexists").format(fmt).options(**options).save(path)
        return path

    def count_written(self, path: str, fmt: str = "parquet", **options) -> int:
        # Parquet row counts come from file footers; no data is re-read.
        return self.spark.read.format(fmt).options(**options).load(path).count()

    def join_parts(self, parts: str, header: str, folder: str, file_name: str) -> str:
        """Make ``<root>/<folder>/<file_name>`` of a header and the files that this run wrote to ``parts``; return its folder.

        HDFS links the parts' blocks together without moving a byte. Where the
        file system can't do that, bytes are copied through a small buffer.
        """
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        hadoop = jvm.org.apache.hadoop
        source, target = hadoop.fs.Path(parts), hadoop.fs.Path(f"{self.root}/{folder}")
        fs = source.getFileSystem(conf)
        files = sorted((s.getPath() for s in fs.listStatus(source) if s.getPath().getName().startswith("part-")), key=lambda p: p.getName())
        first, joined = hadoop.fs.Path(source, "_header"), hadoop.fs.Path(source, "_joined")
        out = fs.create(first)
        out.write(bytearray(header.encode()))
        out.close()
        files.insert(0, first)
        out = fs.create(joined)
        if fs.hasPathCapability(joined, "fs.capability.paths.concat"):
            out.close()
            paths = self.spark.sparkContext._gateway.new_array(hadoop.fs.Path, len(files))
            for i, file in enumerate(files):
                paths[i] = file
            fs.concat(joined, paths)
        else:
            for file in files:
                part = fs.open(file)
                hadoop.io.IOUtils.copyBytes(part, out, conf, False)
                part.close()
            out.close()
        fs.mkdirs(target)
        fs.rename(joined, hadoop.fs.Path(target, file_name))
        return f"{self.root}/{folder}"

    def commit(self, run_id: str, entries: list[tuple[str, str, int]]) -> DataFrame:
        """Append manifest entries for tables written by ``run_id``.

        One small file is appended per commit, so the entries of one run
        become visible together.
        """
        rows = [(n, p, int(c), run_id) for n, p, c in entries]
        df = self.spark.createDataFrame(rows, MANIFEST_SCHEMA)
        df.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return df.select("table_name", "row_count")

    def manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def current(self) -> dict[str, tuple[str, int]]:
        """Latest committed (path, row_count) per table name."""
        m = self.manifest()
        if m is None:
            return {}
        latest = m.groupBy("table_name").agg(F.max(F.struct("run_id", "path", "row_count")).alias("v"))
        return {r["table_name"]: (r["v"]["path"], r["v"]["row_count"]) for r in latest.collect()}

    def publish(self, names: list[str]) -> None:
        """Offer committed tables as ``<database>.<name>`` to every session that shares the catalog.

        A published table is a view of the last committed folder. Replacing it
        is one step, so a query sees one whole version of a table, and a run
        that stops before it has committed leaves the last version in place.
        """
        current = self.current()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}`")
        for name in names:
            self.spark.sql(f"CREATE OR REPLACE VIEW `{self.database}`.`{name}` AS SELECT * FROM parquet.`{current[name][0]}`")

    def read(self, name: str, fmt: str = "parquet") -> DataFrame:
        cur = self.current()
        if name not in cur:
            raise KeyError(f"no committed table {name!r} under {self.root}")
        return self.spark.read.format(fmt).load(cur[name][0])


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs keep their outputs, progress and lineage cuts there; a node-local
    temporary folder would not survive the loss of an executor.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return d.rstrip("/")
