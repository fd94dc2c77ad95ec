"""Approximate analytics on the clock history, using sketches that trade a bounded error for much cheaper jobs."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.feeds import CLOCKINGS
from shiftledger.functions.punches import worked_minutes
from shiftledger.operators.bloom import BloomFilter
from shiftledger.operators.cleaning import clean_export
from shiftledger.operators.dedup import distinct_rows
from shiftledger.operators.staff_days import get_worked_days
from shiftledger.schemas import CLOCK_DAYS_SCHEMA, STAFF_DAY_KEYS
from shiftledger.sources.dataset import Dataset
from shiftledger.sources.table import Table

SHIFT_PERCENTILES = (5, 25, 50, 75, 95, 99)
FREQUENT_COMMENT_DIVISOR = 200

# Limits the rank error to 0.1%.
_PERCENTILE_ACCURACY = 1000
# Limits HyperLogLog sketches to 16 KB, with a standard error of 0.8%.
_SKETCH_LOG_SIZE = 14


def daily_staff_sketches(clockings: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``staff`` sketch per payroll group and day. Sketches can be merged over any period."""
    daily_groups = clockings.dropna(subset=STAFF_DAY_KEYS).groupBy(
        "payroll_group", "work_date"
    )
    return daily_groups.agg(
        F.hll_sketch_agg("staff_no", _SKETCH_LOG_SIZE).alias("staff")
    )


def estimate_staff_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct staff per payroll group and month, per group, and overall, using only the daily sketches."""
    rollup_level = F.when(F.grouping("payroll_group") == 1, "total").when(
        F.grouping("month_start") == 1, "group"
    )
    return (
        sketches.withColumn("month_start", F.trunc("work_date", "month"))
        .rollup("payroll_group", "month_start")
        .agg(
            rollup_level.otherwise("month").alias("rollup_level"),
            F.size(F.collect_set("work_date")).cast("bigint").alias("days_covered"),
            F.hll_sketch_estimate(F.hll_union_agg("staff")).alias("staff_estimate"),
        )
        .select(
            "rollup_level",
            "payroll_group",
            "month_start",
            "days_covered",
            "staff_estimate",
        )
    )


def approx_staff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily sketches of the clock history in ``data_dir`` and run ``estimate_staff_counts`` on them."""
    dataset = Dataset(spark, data_dir)
    sketch_table = dataset.new_store().table("daily_staff_sketches")
    sketch_table.replace(daily_staff_sketches(dataset.clockings))
    return estimate_staff_counts(sketch_table.read())


def estimate_shift_length_quantiles(clockings: DataFrame) -> DataFrame:
    """Estimate percentiles of minutes worked on complete days, per payroll group."""
    quantiles = [percentile / 100 for percentile in SHIFT_PERCENTILES]
    estimates = F.percentile_approx(
        worked_minutes("steps"), quantiles, _PERCENTILE_ACCURACY
    )
    percentiles = F.lit(list(SHIFT_PERCENTILES)).cast("array<bigint>")
    return (
        get_worked_days(clockings)
        .filter("complete")
        .groupBy("payroll_group")
        .agg(
            F.count("*").alias("staff_days"),
            F.map_from_arrays(percentiles, estimates).alias("estimates"),
        )
        .select("*", F.explode("estimates").alias("pct", "minutes_estimate"))
        .select("payroll_group", "pct", "staff_days", "minutes_estimate")
    )


def approx_shift_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``estimate_shift_length_quantiles`` on the clock history in ``data_dir``."""
    return estimate_shift_length_quantiles(Dataset(spark, data_dir).clockings)


def find_frequent_comments(clockings: DataFrame) -> DataFrame:
    """Return comments that make up at least 0.5% of all comments, as candidates for standard reason codes.

    The counts are exact. Frequent comments are partially aggregated before the shuffle, so a sketch would save little.
    """
    normalized_comment = F.lower(F.trim("comment_text")).alias("comment_text")
    comments = clockings.filter(F.trim("comment_text") != "")
    counts = comments.groupBy(normalized_comment).agg(
        F.count("*").alias("count_estimate")
    )
    return counts.filter(
        F.col("count_estimate") * FREQUENT_COMMENT_DIVISOR >= comments.count()
    )


def frequent_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_frequent_comments`` on the clock history in ``data_dir``."""
    return find_frequent_comments(Dataset(spark, data_dir).clockings)


def build_bloom_filter(
    bloom_table: Table, clockings: DataFrame, capacity: int | None = None
) -> None:
    """Build and store a Bloom filter of the given clock rows. ``capacity`` defaults to twice the row count."""
    bloom_filter = BloomFilter.for_rows(
        CLOCK_DAYS_SCHEMA.names, capacity or 2 * clockings.count()
    )
    bloom_table.replace(bloom_filter.words(clockings), asdict(bloom_filter))


def update_bloom_filter(bloom_table: Table, clockings: DataFrame) -> None:
    """Add newly loaded rows to a stored Bloom filter without reading the history."""
    bloom_table.replace(
        BloomFilter(**bloom_table.notes).words(clockings, bloom_table.read()),
        bloom_table.notes,
    )


def probe_bloom_filter(bloom_table: Table, clockings: DataFrame) -> DataFrame:
    """Add a ``maybe_stored`` flag. Rows where it is false can be appended without checking the history."""
    return BloomFilter(**bloom_table.notes).screen(
        clockings, bloom_table.read(), "maybe_stored"
    )


def screen_seen_clockings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the deduplicated clock export against a stored Bloom filter of the history."""
    dataset = Dataset(spark, data_dir)
    bloom_table = dataset.new_store().table("seen_clockings")
    build_bloom_filter(bloom_table, dataset.clockings)
    export_rows = distinct_rows(clean_export(CLOCKINGS, dataset.export(CLOCKINGS)))
    return probe_bloom_filter(bloom_table, export_rows).select(
        "seq", *STAFF_DAY_KEYS, "maybe_stored"
    )
