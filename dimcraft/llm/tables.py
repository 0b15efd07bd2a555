"""Reading the corpus tables, and shared column checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The table ``name`` of ``source_dir``, stored as one Parquet file or as a folder of them."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def in_fold(id_col: Column, folds: int = 5) -> Column:
    """True for rows whose crc32 of the id's decimal text is divisible by ``folds``: the held-out rows."""
    return F.crc32(id_col.cast("string").cast("binary")) % folds == 0
