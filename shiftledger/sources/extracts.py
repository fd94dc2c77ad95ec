"""JSON Lines extracts of the report, partitioned by fiscal week, for consumers that cannot read Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.dates import iso_date
from shiftledger.schemas import FISCAL_WEEK_COLUMNS, REPORT_SCHEMA, TEXT, schema
from shiftledger.sources.staging import StagingArea

_ISO_DATE_COLUMNS = ("work_date", "action_time")

EXTRACT_SCHEMA = schema(
    **{
        field.name: TEXT if field.name in _ISO_DATE_COLUMNS else field.dataType
        for field in REPORT_SCHEMA
    }
)


def publish_extracts(report_df: DataFrame, location: str) -> None:
    """Write a full extract to staging, then replace the previous extract once the write completes."""
    staging = StagingArea(report_df.sparkSession, location)
    draft_path = staging.new_draft()
    extract_df = report_df.withColumns(
        {name: iso_date(F.col(name)) for name in _ISO_DATE_COLUMNS}
    )
    extract_df.hint("rebalance", *FISCAL_WEEK_COLUMNS).write.partitionBy(
        *FISCAL_WEEK_COLUMNS
    ).json(draft_path, ignoreNullFields=False)
    staging.swap_whole(draft_path)


def read_extracts(spark: SparkSession, location: str) -> DataFrame:
    """Read a published extract using ``EXTRACT_SCHEMA``."""
    return (
        spark.read.schema(EXTRACT_SCHEMA)
        .json(location, mode="FAILFAST")
        .select(*EXTRACT_SCHEMA.names)
    )
