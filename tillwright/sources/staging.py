"""Raw export lines: the fixed all-text staging schema and its readers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Columns of one export line, in file order, then the name of the file it came in.
EXPORT_COLUMNS = ("invoice", "stock_code", "description", "quantity",
                  "invoice_date", "price", "customer_id", "country")
STAGING_COLUMNS = EXPORT_COLUMNS + ("source_file",)

# Header line of an export file (the CSV columns above, as the export names them).
EXPORT_HEADER = ("Invoice", "StockCode", "Description", "Quantity",
                 "InvoiceDate", "Price", "Customer ID", "Country")

EXPORT_SCHEMA = StructType([StructField(c, StringType(), True) for c in EXPORT_COLUMNS])
STAGING_SCHEMA = StructType([StructField(c, StringType(), True) for c in STAGING_COLUMNS])

# CSV dialect of the export: RFC 4180 quoting with doubled quotes, UTF-8.
# An empty unquoted field is NULL and a quoted empty field is empty text:
# the parser hands back ``nullValue`` for the former and ``emptyValue``
# for the latter, so ``nullValue`` is a NUL character no export contains.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\u0000",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
}


def csv_reader(spark: SparkSession):
    """A DataFrameReader set up for export files: fixed schema, nothing inferred."""
    return spark.read.schema(EXPORT_SCHEMA).options(**CSV_OPTIONS)


def with_source_file(df: DataFrame) -> DataFrame:
    """Add the base name of the file each line was read from."""
    return df.select(*EXPORT_COLUMNS, F.col("_metadata.file_name").alias("source_file"))


def load_staging_csv(spark: SparkSession, paths: str | Sequence[str], split_above: int = 128 << 20) -> DataFrame:
    """Read export CSV files into staging rows: nine text columns, values untouched.

    Columns are taken by position under the fixed schema, the header line
    of every file is skipped, quoted fields keep their commas, quotes and
    line breaks, an empty unquoted field is NULL and a quoted empty field
    is empty text.  ``source_file`` is the base name of the file.

    A file of up to ``split_above`` bytes is read by one task.  Larger ones
    are read in blocks by many tasks, see :func:`read_in_blocks`.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    size = F.col("_metadata.file_size")
    small = with_source_file(csv_reader(spark).csv(paths).where(size <= split_above))
    return small.unionByName(read_in_blocks(spark, paths, split_above))


def read_in_blocks(spark: SparkSession, paths: list[str], larger_than: int) -> DataFrame:
    """Staging rows of the files of more than ``larger_than`` bytes, each file read by many tasks.

    A line break is part of a field if an odd number of quotes stands
    before it in the file.  So each block counts its lines with an odd
    number of quotes, the counts are summed over the blocks of a file, and
    then every block can tell by itself where its records start.  Only
    records with line breaks are put together from their lines, wherever
    these lie.  This needs quotes to stand in quoted fields only, as the
    export writes them.
    """
    block, before = ["path", "start"], Window.unboundedPreceding
    lines = (spark.read.option("lineSep", "\n").text(paths).where(F.col("_metadata.file_size") > larger_than)
             .select("value", F.col("_metadata.file_path").alias("path"),
                     F.col("_metadata.file_name").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("start"),
                     F.monotonically_increasing_id().alias("at"),
                     (F.length(F.regexp_replace("value", '[^"]', "")) % 2).alias("odd")))
    in_file = Window.partitionBy("path").orderBy("start").rowsBetween(before, -1)
    blocks = (lines.groupBy(*block).agg(F.sum("odd").alias("odd_lines"))
              .select(*block, F.coalesce(F.sum("odd_lines").over(in_file), F.lit(0)).alias("earlier")))
    in_block = Window.partitionBy(*block).orderBy("at")
    opened = F.col("earlier") + F.coalesce(F.sum("odd").over(in_block.rowsBetween(before, -1)), F.lit(0))
    lines = (lines.join(blocks, block)
             .withColumns({"opened": opened,
                           "header": (F.col("start") == 0) & (F.row_number().over(in_block) == 1)})
             # Number of the record with line breaks that a line belongs to; NULL for a record of one line.
             .withColumn("broken", F.when(F.col("opened") % 2 == 1, F.col("opened"))
                         .when(F.col("odd") == 1, F.col("opened") + 1)))
    whole = lines.where("broken is null and not header").select("source_file", "value")
    parts = F.array_sort(F.collect_list(F.struct("start", "at", "value")))
    joined = (lines.where("broken is not null").groupBy("path", "source_file", "broken")
              .agg(F.array_join(parts["value"], "\n").alias("value"), F.max("header").alias("header"))
              .where("not header").select("source_file", "value"))
    records = whole.unionByName(joined).withColumn("value", F.regexp_replace("value", "\r$", "")).where("value != ''")
    schema = ", ".join(f"{c} string" for c in EXPORT_COLUMNS)
    return (records.select(F.from_csv("value", schema, CSV_OPTIONS).alias("line"), "source_file")
            .select("line.*", "source_file"))


def read_staging_table(spark: SparkSession, path: str) -> DataFrame:
    """Staging rows kept as a Parquet table, projected to the staging columns."""
    return spark.read.parquet(path).select(*STAGING_COLUMNS)
