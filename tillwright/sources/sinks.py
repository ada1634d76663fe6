"""Table writers: idempotent overwrite and the layouts of the fact by month and by day."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.dates import month_key_of_date_key


def shared_folder(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Tables, checkpoints and intermediate results of the jobs go below it;
    a folder on one machine's local disk would be lost with that machine.
    Only a local-mode session without the setting gets a fresh temporary
    folder, since there the driver's disk is the only disk.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared "
                               "by all executors (HDFS, S3, a network file system)")
        folder = tempfile.mkdtemp(prefix="tillwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path below the shared folder."""
    return f"{shared_folder(spark)}/tillwright/{purpose}-{uuid.uuid4().hex[:12]}"


def overwrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return it read back.

    Overwrite makes reruns idempotent: the table never accumulates a
    second copy of the same rows.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def with_month_key(fact: DataFrame) -> DataFrame:
    """The fact with ``month_key`` = yyyyMM of its ``date_key``."""
    return fact.withColumn("month_key", month_key_of_date_key("date_key"))


def write_monthly(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by ``month_key`` and return it read back.

    One folder per month means a filter on ``month_key`` opens only the
    matching months' files.  Rows are sorted by month and customer within
    each write task, which keeps files few per month and row groups
    selective on customer.
    """
    laid_out = with_month_key(fact).sortWithinPartitions("month_key", "customer_key")
    laid_out.write.mode("overwrite").partitionBy("month_key").parquet(path)
    read = fact.sparkSession.read.parquet(path)
    return read.select(*fact.columns, "month_key")


def write_fact_layout(fact: DataFrame, path: str) -> DataFrame:
    """Write the fact partitioned by ``month_key``, then ``date_key``, and return it read back.

    A filter on either, also a range of dates, opens only the files of
    matching days.  Rows are dealt to the write tasks by ranges of dates,
    so a day has one file, or a few if it alone fills several tasks.  Suits
    facts whose days fill whole files; smaller ones are read faster from
    :func:`write_monthly`.
    """
    dealt = with_month_key(fact).repartitionByRange("date_key", "sales_key").sortWithinPartitions("date_key")
    dealt.write.mode("overwrite").partitionBy("month_key", "date_key").parquet(path)
    read = fact.sparkSession.read.parquet(path)
    return read.select(*fact.columns, "month_key")
