"""Readers for chat messages: the exported history and the live delivery stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletflow.schemas import MESSAGE_SCHEMA, WATCHED_CHANNELS_SCHEMA


def scan_message_archive(spark: SparkSession, path: str, format: str = "parquet",
                         before_id: int | None = None) -> DataFrame:
    """Read exported channel history with the declared message schema.

    With ``before_id`` only messages with ``message_id < before_id`` are read;
    the comparison reaches the Parquet scan as a pushed filter, so a resumed
    load skips row groups the first run already covered.
    """
    df = spark.read.schema(MESSAGE_SCHEMA).format(format).load(path)
    if before_id is not None:
        df = df.filter(F.col("message_id") < F.lit(before_id))
    return df


def stream_messages(spark: SparkSession, path: str, format: str = "parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Read live deliveries as an unbounded stream of files with the message schema.

    Each file that lands under ``path`` is read once; progress is tracked by
    the checkpoint of the query that consumes the stream.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(format)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(_stream_path(spark, path))


def _stream_path(spark: SparkSession, path: str) -> str:
    """The file source watches folders; a single file is named by a glob matching only itself."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile() and not any(ch in path for ch in "*?[]{}"):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_watched_channels(spark: SparkSession, path: str) -> DataFrame:
    """Read the channel configuration table."""
    return spark.read.schema(WATCHED_CHANNELS_SCHEMA).parquet(path)


def tracked_channel(spark: SparkSession, path: str) -> tuple[int, int]:
    """(channel_id, listener_id) of the one channel marked ``is_tracked``.

    The configuration table holds one row per watched channel, so this reads
    at most two rows to check there is exactly one tracked channel.
    """
    rows = (read_watched_channels(spark, path).filter(F.col("is_tracked"))
            .select("channel_id", "listener_id").limit(2).collect())
    if len(rows) != 1:
        raise ValueError(f"expected exactly one tracked channel in {path}, found {len(rows)}")
    return int(rows[0]["channel_id"]), int(rows[0]["listener_id"])
