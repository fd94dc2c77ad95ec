"""Discovery of exports among landing files, which are either rows in a file store or files in a folder."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shiftledger.feeds import FEEDS, Feed
from shiftledger.operators.ordering import number_rows
from shiftledger.sources.staging import HadoopFileSystem
from shiftledger.sources.tasks import LISTING_SCHEMA, list_files, save_files

EXPORT_FOLDER = "exports"

# Per-folder manifest of downloaded files.
_DOWNLOADS_FILE = "downloads.parquet"
_LISTING_SPARK_SCHEMA = from_arrow_schema(LISTING_SCHEMA)


def filter_delivered_files(
    file_store_df: DataFrame, folder_name: str = EXPORT_FOLDER
) -> DataFrame:
    """Return the file store rows that are in the delivery folder and not trashed."""
    return file_store_df.where(
        (F.col("folder_name") == folder_name) & ~F.col("trashed")
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List each file's ``file_id``, ``file_name``, relative ``path``, size and modification time.

    Files directly in the folder are identified by a hash of their name. Files saved by ``download_exports``
    come from its manifest and may have duplicate names. Other subfolders are ignored. A single task lists the
    folder once, since file systems cannot parallelize a directory listing. Raises if the folder is missing.
    """
    fs = HadoopFileSystem(spark, folder)
    folder = fs.qualified(folder)
    if not fs.exists(folder):
        raise FileNotFoundError(f"There is no folder {folder}.")
    listing_df = (
        spark.range(1, numPartitions=1)
        .select(F.lit(folder).alias("folder"))
        .mapInArrow(list_files, _LISTING_SPARK_SCHEMA)
    )
    listing_df = listing_df.withColumn("file_id", F.xxhash64("file_name"))
    if not fs.exists(f"{folder}/{_DOWNLOADS_FILE}"):
        return listing_df
    downloads_by_file = (
        spark.read.schema(_LISTING_SPARK_SCHEMA)
        .parquet(f"{folder}/{_DOWNLOADS_FILE}")
        .groupBy("file_id", "file_name")
    )
    return listing_df.union(
        downloads_by_file.agg(
            F.max_by(F.struct(*_LISTING_SPARK_SCHEMA.names), "modified_ns").alias("it")
        ).select("it.*")
    )


def download_exports(
    file_store_df: DataFrame, folder: str, feeds: Sequence[Feed] = FEEDS
) -> str:
    """Save a file store's delivered exports to ``folder`` from the executors and return the folder's qualified path."""
    fs = HadoopFileSystem(file_store_df.sparkSession, folder)
    folder = fs.qualified(folder)
    fs.make_folder(folder)
    exports_df = filter_delivered_files(file_store_df).where(is_export(feeds))
    manifest_df = exports_df.select(
        "file_id", "file_name", "file_bytes", F.spark_partition_id().alias("part")
    ).mapInArrow(partial(save_files, folder=folder), _LISTING_SPARK_SCHEMA)
    manifest_df.write.parquet(f"{folder}/{_DOWNLOADS_FILE}", mode="append")
    return folder


def is_export(feeds: Sequence[Feed] = FEEDS) -> Column:
    """Return a predicate that is true when ``file_name`` contains any feed's keyword."""
    return F.size(_matching_feed_kinds(feeds)) > 0


def classify_export_files(
    files_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Match file names against feed keywords and return one row per match, tagged with the feed's ``kind``."""
    return files_df.withColumn("kind", F.explode(_matching_feed_kinds(feeds)))


def number_files(exports_df: DataFrame, first_only: bool = False) -> DataFrame:
    """Add ``file_no``, a row number per ``kind`` ordered by file name. ``first_only`` keeps each kind's first file."""
    numbered_df = number_rows(
        exports_df, ["file_name", "file_id"], "file_no", within=["kind"]
    )
    return numbered_df.where(F.col("file_no") == 1) if first_only else numbered_df


def _matching_feed_kinds(feeds: Sequence[Feed]) -> Column:
    file_name = F.col("file_name")
    return F.array_compact(
        F.array(
            *(F.when(file_name.contains(feed.keyword), feed.kind) for feed in feeds)
        )
    )
