"""Reading a corpus folder and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.session import apply_defaults, new_workspace, shared_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder, with the session settings the library needs."""
    apply_defaults(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and read it back.

    Later stages then start from files that every executor can read, so a lost
    executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` cut off from its lineage, keeping its partitions and their order."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def fold(doc_id, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds`` (NULL id: NULL)."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def block_count(df: DataFrame, bytes_per_block: int) -> int:
    """How many blocks of about ``bytes_per_block`` the optimizer's size estimate of ``df`` makes."""
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return max(1, min(1_000_000, int(str(size)) // bytes_per_block + 1))
