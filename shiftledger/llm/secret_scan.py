"""Detect credentials and classify each by its distribution across owners in the corpus.

A key shared by many unrelated owners comes from documentation or a template. A random-looking key confined to one
owner is probably live. The scan uses only built-in Spark functions and never outputs an unhashed secret.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftledger.llm.text import let, text_or_empty
from shiftledger.operators.joins import join_null_safe
from shiftledger.session import materialize


@dataclass(frozen=True)
class Detector:
    """A rule that keeps the leftmost non-overlapping matches of ``pattern`` whose ``value_group`` matches ``accepts``.

    Matches from a ``base`` detector are always reported; others only when ownership suggests a live credential.
    """

    kind: str
    pattern: str
    value_group: int = 0
    accepts: str = ""
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        accepts="^.{8}",
        base=True,
    ),
    Detector("access", "AKIA[A-Z0-9]{12,}", base=True),
    Detector("hex", "[0-9a-f]{32,}", base=True),
    # Documented token prefixes for GitHub, GitLab, Slack, Stripe and Google APIs.
    Detector(
        "vendor",
        r"(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[A-Za-z0-9_-]{20,}",
    ),
    Detector("url", r"://[^\s:/@]+:([^\s/@]+)@", value_group=1, accepts="^.{8}"),
    Detector("bearer", r"Bearer\x20+([A-Za-z0-9+/_.=~-]{20,})", value_group=1),
    Detector(
        "opaque",
        "[A-Za-z0-9]{32,}",
        accepts="^(?=.*[a-z])(?=.*[A-Z])(?:[A-Za-z]*+[0-9]){3}",
    ),
)

# Common placeholders used instead of real credentials.
_PLACEHOLDER = (
    r"(?i)example|sample|dummy|change_?me|placeholder|redacted|your[_-]|xxxx|12345678"
)
_DIGIT_OR_MIXED_CASE = "[0-9]|[a-z][A-Z]"
_MIN_DISTINCT_CHARACTERS = 6


@dataclass(frozen=True)
class OwnershipThresholds:
    """Thresholds for classifying a candidate as owner-specific or as a widely copied example."""

    owner_share: float = 0.8
    example_owners: int = 3
    example_repositories: int = 5

    def verdict(self) -> Column:
        """Classify as ``placeholder``, ``owner_specific``, ``example`` or ``shared`` (too rare to be an example)."""
        has_dominant_owner = (
            F.col("largest_holding") >= F.col("repositories") * self.owner_share
        )
        is_widespread = (F.col("owners") >= self.example_owners) & (
            F.col("repositories") >= self.example_repositories
        )
        return (
            F.when(is_widespread & ~has_dominant_owner, "example")
            .when(~F.col("looks_live"), "placeholder")
            .when(has_dominant_owner, "owner_specific")
            .otherwise("shared")
        )


def scan_secrets(
    docs: DataFrame,
    *,
    repository: str = "doc_id",
    owner: str = "source",
    ownership: OwnershipThresholds = OwnershipThresholds(),
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``findings``, with findings sorted by start offset and then by detector.

    Each finding has the ``start`` and ``end`` of the full match (zero-based code points, end exclusive), its
    ``kind``, a ``base`` detector flag, the value's SHA-256 as ``secret``, the counts of distinct ``repositories``
    and ``owners`` with that value, and the ``verdict`` from ``ownership``. ``repository`` and ``owner`` are column
    names; by default, each document is treated as a repository owned by its source.

    Null and empty texts have no findings, and texts are never truncated. Null owners count as a single owner, and
    null repositories as a single repository per owner. Duplicate rows each get their findings but are counted once.
    Other columns are ignored and may have any name. Empty input produces empty output.
    """
    candidate_array = F.concat(
        *(
            _extract_candidates(text_or_empty(), rank, detector)
            for rank, detector in enumerate(detectors)
        )
    )
    ownership_cols = F.col(owner).alias("owner"), F.col(repository).alias("repository")
    scanned = materialize(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            *ownership_cols,
            candidate_array.alias("candidates"),
        )
    )
    candidates = scanned.select(
        "row", "doc_id", "owner", "repository", F.inline("candidates")
    )

    with_ownership = join_null_safe(
        candidates, _aggregate_ownership(candidates), ["secret"], "inner"
    )
    finding = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "base",
        "secret",
        "repositories",
        "owners",
        "verdict",
    )
    is_reported = F.col("base") | F.col("verdict").isin("owner_specific", "shared")
    reports = (
        with_ownership.withColumn("verdict", ownership.verdict())
        .groupBy("row", "doc_id")
        .agg(
            F.sort_array(F.collect_list(F.when(is_reported, finding))).alias("findings")
        )
    )
    return reports.drop("row").union(
        scanned.filter(F.size("candidates") == 0).select("doc_id", F.array())
    )


def _aggregate_ownership(candidates: DataFrame) -> DataFrame:
    """Count repositories and owners per secret, aggregating in stages to avoid skew from very common values."""
    owner_counts = (
        candidates.select("secret", "owner", "repository")
        .distinct()
        .groupBy("secret", "owner")
        .count()
    )
    return owner_counts.groupBy("secret").agg(
        F.sum("count").alias("repositories"),
        F.count("*").alias("owners"),
        F.max("count").alias("largest_holding"),
    )


def _extract_candidates(text: Column, rank: int, detector: Detector) -> Column:
    """Extract one detector's candidate secrets and their offsets.

    Spark does not return match positions, so they are computed from the cumulative lengths of matches and gaps.
    """
    pattern = F.lit(detector.pattern)

    def locate_candidates(matches: Column) -> Column:
        gaps = F.slice(F.split(text, detector.pattern), 1, F.size(matches))
        ends = _prefix_sums(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            )
        )
        values = F.regexp_extract_all(text, pattern, detector.value_group)
        hits = F.arrays_zip(
            matches.alias("match"), ends.alias("end"), values.alias("value")
        )
        accepted = F.filter(hits, lambda hit: hit["value"].rlike(detector.accepts))
        return F.when(
            F.size(matches) > 0, F.transform(accepted, build_candidate)
        ).otherwise(F.array())

    def build_candidate(hit: Column) -> Column:
        return F.struct(
            (hit["end"] - F.length(hit["match"])).alias("start"),
            F.lit(rank).alias("rank"),
            hit["end"].alias("end"),
            F.lit(detector.kind).alias("kind"),
            F.lit(detector.base).alias("base"),
            F.sha2(hit["value"], 256).alias("secret"),
            _is_plausible_secret(hit["value"]).alias("looks_live"),
        )

    return let(F.regexp_extract_all(text, pattern, 0), locate_candidates)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling the stride on each pass. Appending one element at a time would be quadratic."""

    def add_shifted(sums: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return F.transform(
            sums,
            lambda value, index: value
            + F.coalesce(F.get(sums, index - stride), F.lit(0)),
        )

    return let(
        values,
        lambda initial: F.aggregate(
            F.sequence(F.lit(0), F.ceil(F.log2(F.size(initial)))), initial, add_shifted
        ),
    )


def _is_plausible_secret(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        value.rlike(_DIGIT_OR_MIXED_CASE)
        & ~value.rlike(_PLACEHOLDER)
        & has_enough_distinct_chars
    )
