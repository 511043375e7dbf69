"""Writers: landing files, raw-table loads, result tables and the message outbox.

All writes are partition-wise from the executors; nothing is gathered on the
driver.  Dynamic partition overwrite makes reruns replace exactly the
partitions they touch.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrilens.operators.incremental import keyed_upsert
from agrilens.sources.tables import path_exists, shared_dir


def _dynamic(writer):
    return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")


def jsonl_landing(df: DataFrame, root: str, keys: Sequence[str], balance: bool = True,
                  one_file_per_task: bool = False, has_rows: bool | None = None) -> bool:
    """Land rows as gzipped UTF-8 JSON Lines, one folder per value combination of ``keys``.

    Writing a folder again replaces that folder only.  Non-ASCII text is not
    escaped.  An empty input writes nothing; returns whether anything was
    written.  Rows are rebalanced on the folder keys first, so each folder
    gets few files, and adaptive execution splits a folder that holds a
    large share of the rows over several tasks.  Pass ``balance=False`` when
    the caller has already partitioned the rows as it needs, and
    ``one_file_per_task`` to keep each task's rows of a folder in a single
    file whatever ``spark.sql.files.maxRecordsPerFile`` says.  A caller that
    knows whether there are rows says so with ``has_rows``: asking rows that are
    already partitioned would shuffle all of them once more.
    """
    if not has_rows if has_rows is not None else df.isEmpty():
        return False
    balanced = df.hint("rebalance", *keys) if balance else df
    writer = _dynamic(balanced.write.partitionBy(*keys)).option("encoding", "UTF-8").option("compression", "gzip")
    if one_file_per_task:
        writer = writer.option("maxRecordsPerFile", 0)
    _json_times(writer).json(root)
    return True


def one_task_per_folder(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Hash-partition rows on the folder keys, so every folder is written by one task.

    Writing many small folders is bound by file-system latency rather than
    CPU, so the partition count is a few times the cluster's cores to keep
    several writes in flight per core.
    """
    n = 4 * df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *keys)


# Times are written and read with microseconds and an explicit offset, so a
# landed row reads back equal to the row that was landed.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def _json_times(io):
    return io.option("timestampFormat", TIMESTAMP_FORMAT).option("timestampNTZFormat", TIMESTAMP_NTZ_FORMAT)


def json_reader(spark: SparkSession, schema: T.StructType):
    """A reader of landed JSON Lines that fails on a line it can't read."""
    return _json_times(spark.read.schema(schema).option("mode", "FAILFAST"))


def read_landing(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Read a landing written by ``jsonl_landing``; folder values come back as text.

    A landing that nothing was written to is empty.
    """
    full = T.StructType(schema.fields + [T.StructField(k, T.StringType()) for k in keys])
    if not path_exists(spark, root):
        return spark.createDataFrame([], full)
    return json_reader(spark, full).json(root)


def upsert_partitions(spark: SparkSession, df_batch: DataFrame, path: str, keys: Sequence[str],
                      partition_col: str, scratch: str) -> None:
    """Merge a batch into a table partitioned by ``partition_col``, touching only its partitions.

    Target rows of the batch's partitions whose key equals a batch row's key
    are replaced; every batch row is inserted; other partitions are neither
    read nor rewritten (the partition filter is a semi join on the batch's
    partition values, which Spark turns into partition pruning).  The merged
    partitions are written to ``scratch`` first, because Spark cannot
    overwrite a path it is reading in the same job, and then swapped in with
    dynamic partition overwrite.  Each call uses a new folder below
    ``scratch``.  Assumes a single writer.
    """
    scratch = posixpath.join(scratch, uuid.uuid4().hex)
    touched = df_batch.select(F.col(partition_col).alias("_touched")).distinct()
    if path_exists(spark, path):
        current = spark.read.schema(df_batch.schema).parquet(path).select(*df_batch.columns)
        current = current.join(touched, F.col(partition_col).eqNullSafe(F.col("_touched")), "left_semi")
        merged = keyed_upsert(current, df_batch, keys)
    else:
        merged = df_batch
    merged.hint("rebalance", partition_col).write.partitionBy(partition_col).parquet(scratch)
    _dynamic(spark.read.schema(df_batch.schema).parquet(scratch).select(*df_batch.columns)
             .hint("rebalance", partition_col).write.partitionBy(partition_col)).parquet(path)


def load_replace(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df`` (the table holds the latest snapshot only)."""
    df.write.mode("overwrite").parquet(path)


def load_append(df: DataFrame, path: str) -> None:
    """Append ``df`` to the table at ``path``; nothing is de-duplicated."""
    df.write.mode("append").parquet(path)


def table_materialize(df: DataFrame, name: str, path: str) -> DataFrame:
    """Store ``df`` as the named table ``name`` (files at ``path``), replacing old content.

    Returns the stored table as consumers read it.
    """
    spark = df.sparkSession
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)


def partitioned_write(df: DataFrame, path: str, date_col: str = "date_time") -> None:
    """Store ``df`` partitioned by the date column; rewritten dates replace only themselves.

    Partition by a date, never by a raw timestamp: one folder per day.  Rows are
    rebalanced on the date first, so a day gets few files.
    """
    if dict(df.dtypes)[date_col] != "date":
        raise TypeError(f"{date_col} must be a DATE column to partition by")
    _dynamic(df.hint("rebalance", date_col).write.partitionBy(date_col)).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table written by ``partitioned_write`` with its original column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


class Publisher:
    """Interface of a message publisher used on executors.

    ``open()`` is called once per task and returns an object with
    ``send(topic, data: bytes)`` and ``close()``.
    """

    def open(self):
        return self

    def send(self, topic: str, data: bytes) -> None:
        raise NotImplementedError

    def close(self) -> None:
        pass


class OutboxOnly(Publisher):
    """Publisher that sends nothing: the outbox itself is the delivery record."""

    def send(self, topic: str, data: bytes) -> None:
        return None


def message_publish(
    messages: DataFrame,
    topic: str,
    outbox: str,
    batch_id: int | str,
    publisher: Publisher | None = None,
) -> bool:
    """Record every message in the outbox under ``batch_id``, then publish it.

    The outbox partition of the batch is overwritten, so a retried batch
    never records a message twice, and one that turns out empty records none.  Publishing reads the recorded partition
    and sends from the executors (``foreachPartition``); delivery to the
    topic is at least once.  Empty input records and sends nothing; returns
    whether anything was sent.
    """
    spark = messages.sparkSession
    own = posixpath.join(outbox, f"batch_id={batch_id}")
    shared_dir(spark)
    # Computed once, whatever is asked of it below.
    rows = messages.select(F.lit(topic).alias("topic"), "value").checkpoint()
    empty = rows.isEmpty()
    if not empty or path_exists(spark, own):
        rows.write.mode("overwrite").parquet(own)
    if empty:
        return False
    pub = publisher or OutboxOnly()
    recorded = spark.read.schema(rows.schema).parquet(own)

    def send_partition(it, pub=pub):
        conn = pub.open()
        try:
            for r in it:
                conn.send(r["topic"], r["value"].encode("utf-8"))
        finally:
            conn.close()

    if not isinstance(pub, OutboxOnly):
        recorded.select("topic", "value").foreachPartition(send_partition)
    return True


def append_by_date(df: DataFrame, path: str, date_col: str) -> None:
    """Append ``df`` to the table at ``path``, which is partitioned by the date column."""
    df.hint("rebalance", date_col).write.mode("append").partitionBy(date_col).parquet(path)


def read_outbox(spark: SparkSession, outbox: str, batch_id: int | str | None = None) -> DataFrame:
    """Every message recorded in the outbox (or by one batch), with its topic."""
    schema = T.StructType(
        [T.StructField("topic", T.StringType()), T.StructField("value", T.StringType()),
         T.StructField("batch_id", T.StringType())]
    )
    recorded = spark.read.schema(schema).parquet(outbox)
    if batch_id is not None:
        recorded = recorded.where(F.col("batch_id") == str(batch_id))
    return recorded.select("topic", "value")


