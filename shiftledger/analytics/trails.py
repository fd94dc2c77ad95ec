"""Audit trail analyses: reverted edits, edit chains and mutual edit rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftledger.operators.dedup import distinct_rows
from shiftledger.operators.graphs import find_roots, strongly_connected_components
from shiftledger.operators.joins import join_null_safe
from shiftledger.operators.ordering import with_previous_value
from shiftledger.operators.staff_days import is_punch_change
from shiftledger.schemas import AUDIT_DAY_KEYS
from shiftledger.session import materialize
from shiftledger.sources.dataset import Dataset

_EDIT_KEY = (*AUDIT_DAY_KEYS, "from_value", "to_value")


def _filter_edits(audits: DataFrame) -> DataFrame:
    return audits.filter(F.col("action_name") == "Edit").dropna(subset=_EDIT_KEY)


def _as_of_join(left: DataFrame, right: DataFrame, join_keys: list[str]) -> DataFrame:
    """Add ``previous`` to each ``left`` row: the ``offer`` of the last matching ``right`` row with a lower ``seq``."""
    combined = left.unionByName(right, allowMissingColumns=True).withColumn(
        "offers", F.col("offer").isNotNull()
    )
    return with_previous_value(combined, join_keys, ["seq", "offers"], "offer").filter(
        "not offers"
    )


def find_reverts(audits: DataFrame) -> DataFrame:
    """Return each edit that restored a punch's previous value, paired with the latest earlier edit it reverted."""
    edits = distinct_rows(_filter_edits(audits).filter("from_value != to_value"))
    reversed_edits = edits.select(
        *AUDIT_DAY_KEYS,
        F.col("to_value").alias("from_value"),
        F.col("from_value").alias("to_value"),
        "seq",
        F.struct("seq", "actor").alias("offer"),
    )
    edit_pairs = _as_of_join(
        edits.select(*_EDIT_KEY, "seq", "actor"), reversed_edits, list(_EDIT_KEY)
    )
    return edit_pairs.dropna(subset="previous").select(
        "seq",
        *AUDIT_DAY_KEYS,
        F.col("previous.seq").alias("undone_seq"),
        F.col("to_value").alias("restored_value"),
        F.coalesce(F.col("actor") == F.col("previous.actor"), F.lit(False)).alias(
            "same_actor"
        ),
    )


def reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_reverts`` on the audit history in ``data_dir``."""
    return find_reverts(Dataset(spark, data_dir).audits)


def build_edit_chains(audits: DataFrame) -> DataFrame:
    """Trace each edit back to its original value through the earlier edits that produced its ``from_value``."""
    edits = distinct_rows(_filter_edits(audits).select("seq", *_EDIT_KEY))
    node = F.struct("seq", "from_value")
    parent_candidates = edits.select(
        *AUDIT_DAY_KEYS,
        F.col("to_value").alias("from_value"),
        "seq",
        node.alias("offer"),
    )
    linked_edits = materialize(
        _as_of_join(edits, parent_candidates, [*AUDIT_DAY_KEYS, "from_value"]).select(
            node.alias("node"), F.col("previous").alias("parent"), "to_value"
        )
    )
    edges = linked_edits.dropna(subset="parent").withColumn(
        "trail", F.lit(1).cast("bigint")
    )
    chains = linked_edits.join(
        find_roots(edges, lambda ancestor_hops, hops: ancestor_hops + hops),
        "node",
        "left",
    )
    root = F.coalesce("top", "node")
    return chains.select(
        "node.seq",
        root["seq"].alias("root_seq"),
        root["from_value"].alias("original_value"),
        "to_value",
        (F.coalesce("trail", F.lit(0)) + 1).alias("chain_length"),
        (F.col("to_value") == root["from_value"]).alias("back_to_original"),
    )


def trace_edit_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_edit_chains`` on the audit history in ``data_dir``."""
    return build_edit_chains(Dataset(spark, data_dir).audits)


def find_edit_rings(audits: DataFrame) -> DataFrame:
    """Find strongly connected components of people who change each other's punches, directly or transitively."""
    changes = audits.filter(is_punch_change())
    raw_edges = changes.select(
        F.col("actor").alias("source"), F.col("subject_name").alias("target")
    )
    edges = materialize(
        raw_edges.filter(
            "source != '' and target != '' and source != target"
        ).distinct()
    )

    scc_edges = strongly_connected_components(edges)
    members = scc_edges.groupBy(F.col("source").alias("person"), "component").agg(
        F.count("*").alias("members_changed")
    )
    rings = members.groupBy("component").agg(
        F.min("person").alias("ring_id"), F.count("*").alias("ring_size")
    )
    return join_null_safe(members, rings, ["component"]).select(
        "person", "ring_id", "ring_size", "members_changed"
    )


def mutual_edit_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``find_edit_rings`` on the audit history in ``data_dir``."""
    return find_edit_rings(Dataset(spark, data_dir).audits)
