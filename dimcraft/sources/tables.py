"""Partitioned Parquet tables: declare, write by partition, read back.

A ``PartitionedTable`` is a folder of Parquet files partitioned by one or more
columns (usually the period). Writes replace only the partitions present in the
written DataFrame (dynamic partition overwrite), so rerunning a period is safe
and leaves every other period in place. Each write is one Spark job whose
output is committed at job end, so a stopped job leaves no half-written
partition behind and a rerun simply repeats it.

Scratch and lineage-cutting output goes under the folder that the cluster names
in ``spark.checkpoint.dir``; see :func:`work_dir`.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from itertools import takewhile
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without that setting gets a fresh private folder; on a cluster
    the setting is required, since a machine-local folder is not shared by executors.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if d:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(d)
        return d.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    d = tempfile.mkdtemp(prefix="dimcraft-work-")
    spark.sparkContext.setCheckpointDir(d)
    spark.conf.set("spark.checkpoint.dir", d)
    return d


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under :func:`work_dir` for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def subfolders(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the entries of a folder in any file system that Spark reads; None if it doesn't exist."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [entry.getPath().getName() for entry in store.listStatus(folder)] if store.exists(folder) else None


def existing(spark: SparkSession, folders: list[str]) -> list[str]:
    """Those of ``folders`` that exist; each parent folder is listed once."""
    names = {parent: set(subfolders(spark, parent) or []) for parent in {f.rpartition("/")[0] for f in folders}}
    return [f for f in folders if f.rpartition("/")[2] in names[f.rpartition("/")[0]]]


@dataclass
class PartitionedTable:
    """A Parquet table at ``path`` partitioned by ``partition_by``.

    ``schema`` (optional) is the declared schema: writes cast to it by column name,
    so a result with the right names but wider or narrower types lands correctly.
    """

    path: str
    partition_by: list[str]
    schema: T.StructType | None = None
    sort_within: list[str] = field(default_factory=list)
    rebalance: bool = True

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast to the declared types."""
        if self.schema is None:
            return df
        return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schema.fields])

    def create(self, spark: SparkSession) -> None:
        """Create the table empty (the seed of a first cumulative step) if it does not exist."""
        if self.exists(spark):
            return
        if self.schema is None:
            raise ValueError("creating an empty table needs a declared schema")
        empty = spark.createDataFrame([], self.schema)
        empty.write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def layout(self, df: DataFrame) -> DataFrame:
        """Arrange rows for writing.

        With ``rebalance`` (the default) rows are shuffled by the partition columns
        under Spark's ``REBALANCE`` hint: adaptive execution splits large partitions
        and merges small ones to the advisory size, so each table partition gets a
        few files of even size rather than one small file per writing task. Each task
        then sorts by the partition columns and keeps one open file at a time.
        """
        if self.rebalance:
            df = df.hint("rebalance", *self.partition_by)
        return df.sortWithinPartitions(*self.partition_by, *self.sort_within)

    def write(self, df: DataFrame) -> None:
        """Replace the partitions present in ``df``; keep all others."""
        out = self.layout(self.conform(df))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.partition_by)
            .parquet(self.path)
        )

    def replace(self, df: DataFrame) -> None:
        """Replace every value of the first partition column that ``df`` covers as a whole.

        Unlike :meth:`write`, this also drops deeper partitions of such a value that ``df`` no
        longer has. One job per value, each committed at its end; ``df`` is computed once.
        """
        work_dir(df.sparkSession)
        first, *deeper = self.partition_by
        if self.schema is not None:
            self.create(df.sparkSession)
        rows = self.conform(df).checkpoint()
        periods = [row[0] for row in rows.select(first).distinct().collect()]  # few, whatever the table's size

        def put(value) -> None:
            part = rows.where(F.col(first).eqNullSafe(F.lit(value))).drop(first)
            if deeper:
                part = part.hint("rebalance", *deeper).sortWithinPartitions(*deeper, *self.sort_within)
            writer = part.write.mode("overwrite").option("partitionOverwriteMode", "static")
            (writer.partitionBy(*deeper) if deeper else writer).parquet(self.folder([value]))

        with ThreadPoolExecutor(4) as pool:
            list(pool.map(put, periods))

    def append(self, df: DataFrame) -> None:
        """Append rows (new files) without touching existing ones."""
        self.layout(self.conform(df)).write.mode("append").partitionBy(*self.partition_by).parquet(self.path)

    def folder(self, values: Sequence) -> str:
        """Where rows with these values of the first partition columns lie."""
        names = ["__HIVE_DEFAULT_PARTITION__" if v is None else quote(str(v), safe=" ") for v in values]
        return "/".join([self.path, *(f"{c}={n}" for c, n in zip(self.partition_by, names))])

    def rewrite(self, df: DataFrame, touched: DataFrame) -> None:
        """Replace the partitions of ``df`` and those of ``touched``; one that ``df`` has no rows for is left empty.

        ``df`` must not read the files that it replaces, so checkpoint it first. A rerun completes a stopped rewrite.
        """
        self.write(df)
        keys = self.partition_by
        left = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
        filled = df.select([F.col(c).alias(f"_{c}") for c in keys]).distinct()
        unfilled = touched.select(*keys).distinct().join(filled, left, "left_anti").collect()
        emptied = existing(df.sparkSession, [self.folder(values) for values in unfilled])
        nothing = self.conform(df).drop(*keys).limit(0)

        def clear(folder: str) -> None:
            nothing.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(folder)

        with ThreadPoolExecutor(8) as pool:  # one small job for each
            list(pool.map(clear, emptied))

    def read_touched(self, spark: SparkSession, touched: DataFrame) -> DataFrame:
        """All rows of the partitions that occur in ``touched``, NULL included.

        ``touched`` has the first partition column, and may have the ones after it. Only the folders of
        its values are listed and read; a table has few partitions, whatever its size.
        """
        keys = list(takewhile(lambda c: c in touched.columns, self.partition_by))
        if self.schema is None:
            raise ValueError("reading single partitions needs a declared schema")
        folders = [self.folder(row) for row in touched.select(*keys).distinct().collect()]
        held = existing(spark, folders)
        if not held:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).option("basePath", self.path).parquet(*held)

    def exists(self, spark: SparkSession) -> bool:
        try:
            spark.read.parquet(self.path).schema
            return True
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
                return False
            raise

    def read(self, spark: SparkSession) -> DataFrame:
        reader = spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self.path)

    def partition_values(self, spark: SparkSession) -> list[str]:
        """Values of the first partition column that have been written, from the folder names alone."""
        start = f"{self.partition_by[0]}="
        names = [unquote(n.removeprefix(start)) for n in subfolders(spark, self.path) or [] if n.startswith(start)]
        return sorted(n for n in names if n != "__HIVE_DEFAULT_PARTITION__")
