"""Tests for model accuracy on held-out dates and for data leakage."""

import itertools
import math
from datetime import date, timedelta

import pyarrow.parquet as pq
import pytest

from shiftledger.models.changed_days import predict_changed_days
from shiftledger.models.comment_topics import comment_topics
from shiftledger.models.forecast import forecast_group_attendance
from shiftledger.models.quality import compute_roc_auc
from shiftledger.models.shift_length import estimate_missing_out_punch
from shiftledger.models.shift_patterns import shift_pattern_clusters
from shiftledger.models.unusual_weeks import unusual_actor_weeks
from shiftledger.operators.sql import IS_CHANGE, WORKED_DAYS
from tests.builders import MONDAY, write_tables
from tests.support import assert_matches_sql, collect_sorted_rows, run_sql

SPANS_SQL = f"""
SELECT staff_no, work_date, if(punch_count % 2 = 0, date_diff('minute', first_punch, last_punch), NULL) AS span_minutes
FROM ({WORKED_DAYS})
"""


def write_transformed_tables(source_dir, folder, **queries):
    """Run each query against the source tables, write the results to ``folder`` and return its path."""
    for name, sql in queries.items():
        pq.write_table(run_sql(sql, source_dir), folder / f"{name}.parquet")
    return str(folder)


def test_changed_day_predictions_meet_auc_threshold(spark, medium_tables):
    scored_df = predict_changed_days(spark, medium_tables)
    labels_sql = f"""
        SELECT DISTINCT staff_no, work_date,
               EXISTS (FROM audit_history WHERE {IS_CHANGE} AND cascade_id = staff_no AND item_date = work_date) changed
        FROM clock_history WHERE staff_no IS NOT NULL AND work_date >= '2025-02-01'
    """
    assert_matches_sql(scored_df.drop("score"), labels_sql, medium_tables)
    pdf = scored_df.toPandas()
    positives = pdf.changed.sum()
    auc = (pdf.score.rank()[pdf.changed].sum() - positives * (positives + 1) / 2) / (
        positives * (len(pdf) - positives)
    )
    assert auc >= 0.70
    assert compute_roc_auc(scored_df, "changed", "score")[
        "area_under_roc"
    ] == pytest.approx(auc, abs=0.001)


def test_scores_ignore_later_versions_and_audits_of_scored_days(
    spark, small_tables, tmp_path
):
    point_in_time_tables = write_transformed_tables(
        small_tables,
        tmp_path,
        audit_history="FROM audit_history WHERE item_date < '2025-02-01'",
        clock_history="""FROM clock_history
                         QUALIFY work_date < '2025-02-01' OR seq = min(seq) OVER (PARTITION BY staff_no, work_date)""",
    )
    full_rows, point_in_time_rows = (
        collect_sorted_rows(predict_changed_days(spark, tables))
        for tables in (small_tables, point_in_time_tables)
    )
    assert [row[3] for row in point_in_time_rows] == pytest.approx(
        [row[3] for row in full_rows], abs=1e-6
    )


def test_shift_length_estimates_beat_median_baseline(spark, medium_tables):
    estimates_df = estimate_missing_out_punch(spark, medium_tables)
    assert_matches_sql(
        estimates_df.drop("predicted_minutes"),
        f"{SPANS_SQL} WHERE work_date >= '2025-02-01'",
        medium_tables,
    )
    median = (
        run_sql(f"{SPANS_SQL} WHERE work_date < '2025-02-01'", medium_tables)
        .to_pandas()
        .span_minutes.median()
    )
    pdf = estimates_df.toPandas()
    assert (pdf.span_minutes - pdf.predicted_minutes).abs().mean() <= 0.75 * (
        pdf.span_minutes - median
    ).abs().mean()


def test_shift_length_estimate_uses_only_first_punch(spark, tmp_path):
    train_rows = [
        {"work_date": MONDAY + timedelta(days), "clockings": "2200 0600"}
        for days in range(3)
    ]
    punches_by_staff = {7: "2210", 8: "2210 2215", 9: "0900"}
    test_rows = [
        {"work_date": date(2025, 2, 1), "staff_no": staff_no, "clockings": punches}
        for staff_no, punches in punches_by_staff.items()
    ]
    estimates_df = estimate_missing_out_punch(
        spark, write_tables(tmp_path, clock_history=train_rows + test_rows)
    )
    assert collect_sorted_rows(estimates_df, "staff_no", "predicted_minutes") == [
        (7, 470),
        (8, 470),
        (9, 480),
    ]


def test_forecast_beats_recent_mean_without_data_leakage(
    spark, medium_tables, tmp_path
):
    baseline_sql = """
        SELECT organisation_group, count(DISTINCT (staff_no, work_date)) / 56 FROM clock_history
        WHERE staff_no IS NOT NULL AND clockings <> '' AND DATE '2025-03-31' - work_date BETWEEN 1 AND 56 GROUP BY ALL
    """
    baseline = dict(collect_sorted_rows(run_sql(baseline_sql, medium_tables)))
    forecasts = collect_sorted_rows(forecast_group_attendance(spark, medium_tables))
    total_error = sum(abs(actual - predicted) for _, _, actual, predicted in forecasts)
    assert total_error <= 0.8 * sum(
        abs(actual - baseline.get(group, 0)) for group, _, actual, _ in forecasts
    )

    train_tables = write_transformed_tables(
        medium_tables,
        tmp_path,
        clock_history="FROM clock_history WHERE work_date < '2025-03-31'",
    )
    assert collect_sorted_rows(forecast_group_attendance(spark, train_tables)) == [
        (group, day, 0, predicted) for group, day, _, predicted in forecasts
    ]


def test_shift_patterns_have_low_within_cluster_variance(spark, medium_tables):
    staff_pdf = shift_pattern_clusters(spark, medium_tables).toPandas()
    features = staff_pdf[["start_cos", "start_sin", "span_ratio"]]
    centroids = features.groupby(staff_pdf.cluster_id).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)
    assert (
        squared_distances[staff_pdf.index, staff_pdf.cluster_id].sum()
        <= 0.15 * ((features - features.mean()) ** 2).values.sum()
    )
    assert (squared_distances.argmin(axis=1) == staff_pdf.cluster_id).mean() >= 0.95


def test_related_comments_share_topic_without_common_words(spark, tmp_path):
    travel_phrases = itertools.product(
        ["bus late", "road closed", "train cancelled"], ["rang ahead", "walked instead"]
    )
    badge_phrases = itertools.product(
        ["reader broken", "badge lost", "card rejected"],
        ["signed sheet", "told security"],
    )
    comment_groups = [
        [", ".join(parts) for parts in group]
        for group in (travel_phrases, badge_phrases)
    ]
    rows = [
        {"comment_text": comment}
        for comment in [*comment_groups[0], *comment_groups[1], "123", " ", None]
    ]
    topics_df = comment_topics(
        spark, write_tables(tmp_path, clock_history=rows), topics=2
    )
    topics = dict(collect_sorted_rows(topics_df, "comment_text", "topic_id"))
    assert sorted(
        [topics.pop(comment) for comment in group] for group in comment_groups
    ) == [[0] * 6, [1] * 6]
    assert topics == {"123": -1}


def test_every_comment_gets_topic_when_vocabulary_exceeds_buckets(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("shiftledger.models.comment_topics.WORD_BUCKETS", 64)
    rare_words = [
        "q" + "".join(letters) for letters in itertools.product("bcdfghjklm", repeat=4)
    ][:5000]
    comments = [
        f"{word} {next_word}" for word, next_word in zip(rare_words, rare_words[1:])
    ] + ["zebra crossing"] * 2000
    topics_df = comment_topics(
        spark,
        write_tables(
            tmp_path, clock_history=[{"comment_text": text} for text in comments]
        ),
    )
    topics = collect_sorted_rows(topics_df, "topic_id", "topic_words")
    assert len(topics) == len(comments) and topics[0][0] == 0
    assert any("zebra" in label for _, label in topics)


def test_five_distinct_shift_patterns_use_all_five_clusters(spark, tmp_path):
    pattern_counts = {
        "0800 1600": 3000,
        "2000 0400": 3000,
        "0830 1630": 1500,
        "2010 0410": 100,
        "0800 1601": 1,
    }
    punches = [
        pattern
        for pattern, staff_count in pattern_counts.items()
        for _ in range(staff_count)
    ]
    rows = [
        {"staff_no": staff_no, "clockings": pattern}
        for staff_no, pattern in enumerate(punches)
    ]
    cluster_sizes_df = (
        shift_pattern_clusters(spark, write_tables(tmp_path, clock_history=rows))
        .groupBy("cluster_id")
        .count()
    )
    cluster_ids, sizes = zip(*collect_sorted_rows(cluster_sizes_df))
    assert cluster_ids == (0, 1, 2, 3, 4) and sorted(sizes) == sorted(
        pattern_counts.values()
    )


def test_deletion_spike_outranks_consistently_busy_actor(spark, tmp_path):
    def make_date_fields(week):
        return dict.fromkeys(
            ["item_date", "action_time"], MONDAY + timedelta(weeks=week)
        )

    baseline_rows = [
        make_date_fields(week) | {"actor": actor, "cascade_id": staff_no}
        for week in range(20)
        for actor, team_size in (("Busy", 40), ("Calm", 3), ("Other", 4))
        for staff_no in range(team_size)
    ]
    spike_rows = [
        make_date_fields(9)
        | {"actor": "Calm", "cascade_id": staff_no, "action_name": "Delete"}
        for staff_no in range(12)
    ]
    ranked_df = unusual_actor_weeks(
        spark, write_tables(tmp_path, audit_history=baseline_rows + spike_rows)
    )
    ranks = collect_sorted_rows(
        ranked_df, "overall_rank", "actor", "week_number", "main_reason"
    )
    assert ranks[0] == (1, "Calm", 11, "deletes")
    assert [row[0] for row in ranks] == list(range(1, 61))


@pytest.mark.parametrize(
    ("query", "answer"),
    [
        (predict_changed_days, "score"),
        (estimate_missing_out_punch, "predicted_minutes"),
        (forecast_group_attendance, "predicted_staff"),
        (shift_pattern_clusters, "cluster_id"),
        (comment_topics, "topic_id"),
        (unusual_actor_weeks, "anomaly_score"),
    ],
)
def test_models_handle_edge_case_and_empty_tables(
    spark, awkward_tables, tmp_path, query, answer
):
    predictions = collect_sorted_rows(query(spark, awkward_tables), answer)
    assert predictions and all(
        math.isfinite(value) and value >= 0 for (value,) in predictions
    )
    assert query(spark, write_tables(tmp_path)).isEmpty()
