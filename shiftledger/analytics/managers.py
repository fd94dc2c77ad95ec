"""Line-management hierarchy analytics: reporting lines, stored path consistency and punch change rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.functions.text import as_text, comparable_name
from shiftledger.operators.dedup import distinct_rows
from shiftledger.operators.graphs import find_roots, shortest_paths, aggregate_subtrees
from shiftledger.operators.joins import join_null_safe
from shiftledger.operators.staff_days import (
    is_punch_change,
    mark_changed_days,
    get_staff_names,
)
from shiftledger.schemas import NULL_SENTINEL, STAFF_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset


def direct_manager(path_col: str) -> Column:
    """Return the direct manager's id, which is the last element of a top-down manager path."""
    return F.substring_index(path_col, "/", -1)


def line_managers(manager_paths: DataFrame) -> DataFrame:
    """Explode the stored paths into distinct ``(employee_id, manager_id)`` pairs."""
    ancestors = manager_paths.select(
        "employee_id", F.explode(F.split("lm_path", "/")).alias("manager_id")
    )
    return ancestors.filter(F.col("manager_id") != "").distinct()


def change_rates(
    audits: DataFrame, clockings: DataFrame, manager_paths: DataFrame
) -> DataFrame:
    """Compute the fraction of clocked days with punch changes across each manager's direct and indirect reports."""
    staff_days = mark_changed_days(
        clockings.select(*STAFF_DAY_KEYS).dropna().distinct(), audits
    )
    staff_totals = staff_days.groupBy(
        as_text(F.col("staff_no")).alias("employee_id")
    ).agg(
        F.count("*").alias("clocked_days"), F.count_if("changed").alias("changed_days")
    )
    return (
        line_managers(manager_paths)
        .join(staff_totals, "employee_id")
        .groupBy("manager_id")
        .agg(
            F.count("*").alias("staff_count"),
            F.sum("clocked_days").alias("clocked_days"),
            F.sum("changed_days").alias("changed_days"),
            (F.sum("changed_days") / F.sum("clocked_days")).alias("change_rate"),
        )
    )


def edit_rate_by_manager(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``change_rates`` on the audit and clock histories and manager lookup in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return change_rates(dataset.audits, dataset.clockings, dataset.manager_paths)


def find_non_manager_changes(
    audits: DataFrame, clockings: DataFrame, manager_paths: DataFrame
) -> DataFrame:
    """Count punch changes made by actors outside the employee's management chain, per actor and employee.

    The audit trail identifies actors only by name, so an actor matches every staff id ever recorded under that
    name. Employees without a line manager in the lookup cannot be checked and are excluded.
    """
    changes = audits.filter(is_punch_change() & ~F.col("actor").isin("", NULL_SENTINEL))
    pairs = (
        distinct_rows(changes)
        .groupBy("actor", "cascade_id")
        .agg(
            F.count("*").alias("changes"),
            F.min("item_date").alias("first_day"),
            F.max("item_date").alias("last_day"),
        )
    )
    raw_names = get_staff_names(clockings, audits).distinct()
    names = raw_names.select(
        as_text(F.col("staff_no")).alias("manager_id"),
        comparable_name("name").alias("name"),
    )
    candidates = pairs.withColumns(
        {"employee_id": as_text(F.col("cascade_id")), "name": comparable_name("actor")}
    )
    return (
        candidates.join(line_managers(manager_paths), "employee_id")
        .join(
            names.distinct().withColumn("is_actor", F.lit(True)),
            ["manager_id", "name"],
            "left",
        )
        .groupBy(*pairs.columns)
        .agg(F.count("is_actor").alias("matches"))
        .filter("matches = 0")
        .drop("matches")
    )


def changes_outside_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_non_manager_changes`` on the audit and clock histories and manager lookup in ``data_dir``."""
    dataset = Dataset(spark, data_dir)
    return find_non_manager_changes(
        dataset.audits, dataset.clockings, dataset.manager_paths
    )


def find_stale_paths(manager_paths: DataFrame) -> DataFrame:
    """Find stored paths that differ from the chain of direct managers, or whose chain contains a cycle."""
    stored_paths = (
        manager_paths.filter(
            F.col("employee_id").isNotNull() & (F.col("lm_path") != "")
        )
        .groupBy(F.col("employee_id").alias("node"))
        .agg(F.min("lm_path").alias("stored_path"))
    )
    edges = stored_paths.withColumns(
        dict.fromkeys(["parent", "trail"], direct_manager("stored_path"))
    )
    chains = stored_paths.join(
        find_roots(edges, lambda prefix, suffix: F.concat_ws("/", prefix, suffix)),
        "node",
    )
    return chains.filter(~F.col("trail").eqNullSafe(F.col("stored_path"))).select(
        F.col("node").alias("employee_id"),
        F.when(F.col("trail").isNull(), "loop").otherwise("differs").alias("status"),
        "stored_path",
        F.col("trail").alias("rebuilt_path"),
    )


def stale_manager_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_stale_paths`` on the manager lookup in ``data_dir``."""
    return find_stale_paths(Dataset(spark, data_dir).manager_paths)


def compute_spans_of_control(manager_paths: DataFrame) -> DataFrame:
    """Compute each manager's number of reports and hierarchy depth, using only direct-manager edges.

    Nearly all employees have a single manager. Subtrees made up entirely of these are aggregated at any depth into
    the parent manager's team. The shortest-path search only runs upward from employees with multiple managers
    and around cycles.
    """
    edges = manager_paths.select(
        F.col("employee_id").alias("source"), direct_manager("lm_path").alias("target")
    )
    edges = edges.filter("target != '' and source != target").distinct()
    edges = materialize(
        join_null_safe(
            edges,
            edges.groupBy("source").agg(F.expr("count(*) = 1 as sole")),
            ["source"],
        )
    )
    endpoints = edges.selectExpr(
        "stack(2, source, if(sole, target, null), false, target, null, not sole)"
    )
    by_node = endpoints.toDF("node", "parent", "shares").groupBy("node")
    subtrees = aggregate_subtrees(
        by_node.agg(F.max("parent").alias("parent"), F.max("shares").alias("marked"))
    )
    edges = materialize(
        edges.join(subtrees.withColumnRenamed("node", "source"), "source")
    )

    is_tree_edge = F.col("sole") & ~F.col("marked")
    managers = edges.groupBy(F.col("target").alias("manager_id")).agg(
        F.count("*").alias("direct_reports"),
        F.sum(F.when(is_tree_edge, F.col("size")).otherwise(0)).alias("team"),
        F.max(F.when(is_tree_edge, F.col("height") + 1).otherwise(0)).alias(
            "team_levels"
        ),
    )
    non_tree_reports = (
        shortest_paths(edges.filter(~is_tree_edge))
        .join(managers.withColumnRenamed("manager_id", "source"), "source", "left")
        .fillna(0)
        .groupBy(F.col("target").alias("manager_id"))
        .agg(
            F.sum(F.col("team") + 1).alias("people"),
            F.max(F.col("steps") + F.col("team_levels")).alias("depth"),
        )
    )
    return managers.join(non_tree_reports, "manager_id", "left").select(
        "manager_id",
        "direct_reports",
        (F.col("team") + F.zeroifnull("people")).alias("all_reports"),
        F.greatest("depth", "team_levels").alias("levels"),
    )


def manager_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``compute_spans_of_control`` on the manager lookup in ``data_dir``."""
    return compute_spans_of_control(Dataset(spark, data_dir).manager_paths)
