"""Staff identity resolution and group membership history, derived from the clock and audit histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftledger.functions.text import comparable_name
from shiftledger.operators.graphs import connected_components
from shiftledger.operators.joins import join_null_safe, lookup_as_of
from shiftledger.operators.similarity import fuzzy_match_names
from shiftledger.operators.staff_days import get_staff_names
from shiftledger.schemas import STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset


def find_name_conflicts(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Return staff IDs with multiple names, which split their audit groups, and the most frequent name for each."""
    staff_names = get_staff_names(clockings, audits).filter(F.trim("name") != "")
    name_counts = staff_names.groupBy("staff_no", "name").count()
    name_stats = name_counts.groupBy("staff_no").agg(
        F.count("*").alias("spellings"),
        F.count_distinct(comparable_name("name")).alias("distinct_names"),
        F.min(F.struct(-F.col("count"), "name"))["name"].alias("preferred_name"),
        F.max("count").alias("preferred_rows"),
    )
    return name_stats.filter("spellings > 1")


def staff_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_name_conflicts`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_name_conflicts(dataset.audits, dataset.clockings)


def suggest_staff_ids(clockings: DataFrame) -> DataFrame:
    """Suggest a staff ID for each named clocking without one, by closest name match within its organisation group."""
    join_keys = ["organisation_group", "name"]
    normalized_name = comparable_name("staff_name").alias("name")
    named_rows = clockings.filter(F.trim("staff_name") != "")
    raw_names = named_rows.select(
        "organisation_group", "staff_name", "staff_no"
    ).dropna(subset="organisation_group")
    staff = materialize(
        raw_names.distinct().select("organisation_group", normalized_name, "staff_no")
    )
    staff_with_id = staff.dropna(subset="staff_no")

    best_match = F.min(F.struct("distance", "staff_no"))
    suggestions = (
        fuzzy_match_names(
            staff.filter("staff_no is null"), staff_with_id, "organisation_group"
        )
        .join(
            staff_with_id.withColumnRenamed("name", "known_name"),
            ["organisation_group", "known_name"],
        )
        .groupBy(*join_keys)
        .agg(
            best_match["staff_no"].alias("suggested_staff_no"),
            best_match["distance"].cast("bigint").alias("name_distance"),
            F.count_distinct("staff_no").alias("candidate_count"),
        )
    )
    rows_without_id = named_rows.filter("staff_no is null").select(
        "seq", "organisation_group", normalized_name
    )
    return (
        join_null_safe(rows_without_id, suggestions, join_keys)
        .drop(*join_keys)
        .fillna({"candidate_count": 0})
    )


def suggest_missing_staff_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``suggest_staff_ids`` on the clock history in ``data_dir``."""
    return suggest_staff_ids(Dataset(spark, data_dir).clockings)


def resolve_identities(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Cluster staff IDs by shared names to identify probable individuals across rehires and name changes."""
    raw_names = get_staff_names(clockings, audits).distinct()
    normalized_names = materialize(
        raw_names.withColumn("name", comparable_name("name"))
    )

    # Link each ID to the minimum ID with the same name, which connects them all without generating every pair.
    valid_names = normalized_names.filter(F.col("name") != "")
    min_ids = valid_names.groupBy("name").agg(F.min("staff_no").alias("lowest"))
    edges = join_null_safe(valid_names, min_ids, ["name"], "inner").select(
        "staff_no", "lowest"
    )
    non_root_members = connected_components(edges).toDF("staff_no", "cluster_id")

    cluster_sizes = non_root_members.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    staff = (
        normalized_names.select("staff_no")
        .distinct()
        .join(non_root_members, "staff_no", "left")
    )
    clustered = staff.withColumn("cluster_id", F.coalesce("cluster_id", "staff_no"))
    return join_null_safe(clustered, cluster_sizes, ["cluster_id"]).fillna(
        {"cluster_size": 1}
    )


def staff_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``resolve_identities`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return resolve_identities(dataset.audits, dataset.clockings)


def get_latest_daily_attributes(clockings: DataFrame, *attributes: str) -> DataFrame:
    """Return ``attributes`` as the struct ``held``, from each staff day's latest row where all of them are non-null."""
    complete_rows = clockings.dropna(subset=[*STAFF_DAY_KEYS, *attributes])
    return complete_rows.groupBy(*STAFF_DAY_KEYS).agg(
        F.max_by(F.struct(*attributes), "seq").alias("held")
    )


def spells(clockings: DataFrame, *attributes: str) -> DataFrame:
    """Collapse each staff member's clocked days into validity intervals with unchanged ``attributes`` (SCD Type 2)."""
    daily_attributes = get_latest_daily_attributes(clockings, *attributes)
    staff_window = Window.partitionBy("staff_no").orderBy("work_date")
    intervals = (
        daily_attributes.withColumn(
            "moved", F.col("held") != F.lag("held").over(staff_window)
        )
        .withColumn("spell", F.count_if("moved").over(staff_window))
        .groupBy("staff_no", "spell", "held")
        .agg(F.min("work_date").alias("valid_from"), F.count("*").alias("days_seen"))
    )
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("staff_no").orderBy("valid_from")
    )
    return intervals.select(
        "staff_no", "valid_from", valid_to.alias("valid_to"), "held.*", "days_seen"
    )


def staff_group_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staff member's organisation and payroll group history. ``valid_to`` is exclusive."""
    return spells(
        Dataset(spark, data_dir).clockings, "organisation_group", "payroll_group"
    )


def join_groups_as_of(audits: DataFrame, clockings: DataFrame) -> DataFrame:
    """Join each audit record to its subject's organisation group as of the work date and the action date."""
    date_to_group_col = {
        "item_date": "group_on_work_day",
        "action_time": "group_on_action_day",
    }
    lookup_keys = audits.select(
        "cascade_id", F.explode(F.array(*date_to_group_col))
    ).toDF(*STAFF_DAY_KEYS)
    matches = lookup_as_of(
        lookup_keys,
        get_latest_daily_attributes(clockings, "organisation_group"),
        *STAFF_DAY_KEYS,
    )
    group_lookup = materialize(
        matches.select(*STAFF_DAY_KEYS, "before.held.organisation_group")
    )

    enriched = audits
    for date_col, group_col in date_to_group_col.items():
        enriched = enriched.join(
            group_lookup.toDF("cascade_id", date_col, group_col),
            ["cascade_id", date_col],
            "left",
        )
    group_changed = F.expr("group_on_work_day != group_on_action_day").eqNullSafe(True)
    return enriched.select(
        "seq", "cascade_id", *date_to_group_col.values(), group_changed.alias("moved")
    )


def audits_with_group_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``join_groups_as_of`` on the audit and clock histories in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return join_groups_as_of(dataset.audits, dataset.clockings)
