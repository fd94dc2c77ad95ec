"""Tests that approximate and sampling queries stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from shiftledger.analytics import summaries
from shiftledger.analytics.edits import sample_audits_for_review
from shiftledger.operators.sql import (
    AUDIT_COLUMNS,
    CLOCK_COLUMNS,
    IS_CHANGE,
    TYPED_CLOCKINGS,
    WORKED_DAYS,
)
from shiftledger.plans.sql import UNSEEN_CLOCKINGS
from tests.builders import make_dataframe
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def sorted_by_key(pairs):
    values_by_key = defaultdict(list)
    for key, value in collect_sorted_rows(pairs):
        values_by_key[key].append(value)
    return values_by_key


def test_approx_staff_counts_within_tolerance(spark, tables):
    exact_sql = """
        SELECT ['month', 'group', NULL, 'total'][grouping(payroll_group, month_start) + 1], payroll_group, month_start,
               count(DISTINCT work_date), count(DISTINCT staff_no)
        FROM (SELECT *, date_trunc('month', work_date)::DATE AS month_start FROM clock_history)
        WHERE staff_no IS NOT NULL AND work_date IS NOT NULL GROUP BY ROLLUP (payroll_group, month_start)
    """
    pairs = zip(
        collect_sorted_rows(summaries.approx_staff_counts(spark, tables)),
        collect_sorted_rows(run_sql(exact_sql, tables)),
        strict=True,
    )
    for (*key, estimate), (*exact_key, exact_count) in pairs:
        assert key == exact_key and abs(estimate - exact_count) <= max(
            2, 0.05 * exact_count
        )


def test_approx_shift_length_quantiles_within_rank_tolerance(spark, tables):
    complete_days_sql = f"SELECT payroll_group, worked_minutes FROM ({WORKED_DAYS}) WHERE punch_count % 2 = 0"
    lengths_by_group = sorted_by_key(run_sql(complete_days_sql, tables))
    estimates = collect_sorted_rows(
        summaries.approx_shift_length_quantiles(spark, tables)
    )
    assert len(estimates) == 6 * len(lengths_by_group)
    for group, percentile, day_count, estimate in estimates:
        minutes = lengths_by_group[group]
        rank_tolerance = 0.005 * day_count + 1
        assert day_count == len(minutes) and estimate in minutes
        assert (
            bisect_left(minutes, estimate) + 1 - rank_tolerance
            <= day_count * percentile / 100
        )
        assert (
            bisect_right(minutes, estimate) + rank_tolerance
            >= day_count * percentile / 100
        )


def test_frequent_comments(spark, tables):
    comments = collect_sorted_rows(
        run_sql(
            "SELECT comment_text FROM clock_history WHERE trim(comment_text, ' ') <> ''",
            tables,
        )
    )
    counts = Counter(comment.strip(" ").lower() for (comment,) in comments)
    expected = {
        comment: count
        for comment, count in counts.items()
        if count >= 0.005 * len(comments)
    }
    assert (
        dict(collect_sorted_rows(summaries.frequent_comments(spark, tables)))
        == expected
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, tables):
    first_seqs = collect_sorted_rows(
        run_sql(
            f"SELECT min(seq) FROM ({TYPED_CLOCKINGS}) GROUP BY {CLOCK_COLUMNS}", tables
        )
    )
    unseen_seqs = set(run_sql(UNSEEN_CLOCKINGS, tables)["seq"].to_pylist())
    flags = dict(
        collect_sorted_rows(
            summaries.screen_seen_clockings(spark, tables), "seq", "maybe_stored"
        )
    )
    assert [(seq,) for seq in flags] == first_seqs
    assert all(flags[seq] for seq in flags.keys() - unseen_seqs)
    unseen_flags = [flags[seq] for seq in flags.keys() & unseen_seqs]
    assert sum(unseen_flags) <= 0.02 * len(unseen_flags) + 5


def test_bloom_filter_updates_incrementally(spark, store):
    bloom_table = store.table("seen")
    initial_df = make_dataframe(spark, "clock_history", {})
    new_df = make_dataframe(spark, "clock_history", {"seq": 2, "comment_text": None})
    summaries.build_bloom_filter(bloom_table, initial_df)
    assert collect_sorted_rows(
        summaries.probe_bloom_filter(bloom_table, new_df), "maybe_stored"
    ) == [(False,)]
    summaries.update_bloom_filter(bloom_table, new_df)
    assert collect_sorted_rows(
        summaries.probe_bloom_filter(bloom_table, initial_df.union(new_df)),
        "maybe_stored",
    ) == [(True,), (True,)]


def test_review_sample_has_exact_size_and_is_uniform_and_deterministic(spark, tables):
    distinct_changes_sql = f"SELECT actor, min(seq) FROM audit_history WHERE {IS_CHANGE} GROUP BY {AUDIT_COLUMNS}"
    changes_by_actor = sorted_by_key(run_sql(distinct_changes_sql, tables))
    sample = collect_sorted_rows(sample_audits_for_review(spark, tables))
    expected_sizes = {
        actor: math.ceil(len(seqs) / 20) for actor, seqs in changes_by_actor.items()
    }
    assert Counter(row[1] for row in set(sample)) == expected_sizes

    first_half_count = 0
    for seq, actor, population, sample_size in sample:
        assert (population, sample_size) == (
            len(changes_by_actor[actor]),
            expected_sizes[actor],
        )
        first_half_count += min(
            max(population / 2 - changes_by_actor[actor].index(seq), 0), 1
        )
    assert abs(first_half_count - len(sample) / 2) <= 2 * math.sqrt(len(sample))
    assert collect_sorted_rows(sample_audits_for_review(spark, tables)) == sample
    assert (
        collect_sorted_rows(sample_audits_for_review(spark, tables, seed=1)) != sample
    )
