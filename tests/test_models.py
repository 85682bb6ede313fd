"""Test that models score the right population, beat baselines on held-out weeks and have no data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from rollcall import School
from rollcall.plans.models import (
    dropout_risk_model,
    engagement_segments,
    lesson_progress_forecast,
    track_recommendations,
    weekly_active_forecast,
)
from rollcall.sql_specs import spec_sql
from tests.comparing import assert_results_equal, to_sorted_rows, run_sql
from tests.schools import to_epoch

PREDICTION_CASES = [
    (dropout_risk_model, "dropout_outcomes", "risk"),
    (lesson_progress_forecast, "lesson_gains", "predicted_gain"),
    (weekly_active_forecast, "branch_baselines", "forecast"),
    (engagement_segments, "engagement_features", "segment"),
]


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("school", ["small", "awkward"])
@pytest.mark.parametrize(("job", "observed", "learned"), PREDICTION_CASES)
def test_observed_columns_match_sql_and_predictions_are_finite(
    spark, request, school, job, observed, learned
):
    source = request.getfixturevalue(school)
    result = job(spark, source)
    assert_results_equal(result.drop(learned), run_sql(source, spec_sql(observed)))
    assert all(
        0 <= value < float("inf") for (value,) in result.select(learned).collect()
    )


@pytest.mark.parametrize(
    "job", [job for job, _, _ in PREDICTION_CASES] + [track_recommendations]
)
def test_models_handle_minimal_history(spark, tiny, tiny_settings, job):
    weeks_later = 12 if job is track_recommendations else 5
    result = job(
        spark,
        tiny,
        tiny_settings.on(tiny_settings.run_date + pd.Timedelta(weeks=weeks_later)),
    ).toPandas()
    assert len(result)
    assert result.notna().all(axis=None)


@pytest.mark.parametrize(
    ("job", "cutoff", "columns"),
    [
        (dropout_risk_model, "2024-05-19", ["user_id", "risk"]),
        (
            lesson_progress_forecast,
            "2024-05-19",
            ["user_id", "track_id", "predicted_gain"],
        ),
        (weekly_active_forecast, "2024-05-19", ["branch_id", "week_start", "forecast"]),
        (
            track_recommendations,
            "2024-04-07",
            ["user_id", "place", "track_id", "score"],
        ),
    ],
)
def test_holdout_events_do_not_leak_into_predictions(
    spark, medium, job, cutoff, columns
):
    school = School(spark, medium)
    pre_cutoff = school.with_table(
        "activity",
        school.table("activity").where(col("event_epoch") < to_epoch(cutoff)),
    ).source
    assert_results_equal(
        job(spark, pre_cutoff).select(columns), job(spark, medium).select(columns)
    )


def test_dropout_risk_beats_idle_days_and_constant_baselines(spark, medium):
    members = dropout_risk_model(spark, medium).toPandas()
    assert members.risk.between(0, 1).all()
    assert area_under_curve(members.risk, members.dropped) > area_under_curve(
        members.idle_days, members.dropped
    )
    assert ((members.risk - members.dropped) ** 2).mean() < members.dropped.var(ddof=0)


def test_predicted_gain_beats_constant_baseline(spark, medium):
    learners = lesson_progress_forecast(spark, medium).toPandas()
    assert (
        (learners.predicted_gain - learners.actual_gain) ** 2
    ).mean() < learners.actual_gain.var(ddof=0)


@pytest.mark.parametrize("school", ["medium", "large"])
def test_forecast_beats_mean_baseline(spark, request, school):
    weeks = weekly_active_forecast(spark, request.getfixturevalue(school)).toPandas()
    assert (weeks.forecast - weeks.actual_users).abs().sum() < (
        weeks.baseline - weeks.actual_users
    ).abs().sum()


@pytest.mark.parametrize("school", ["medium", "awkward"])
def test_segments_have_lower_inertia_than_active_day_quintiles(spark, request, school):
    users = (
        engagement_segments(spark, request.getfixturevalue(school))
        .orderBy("active_days", "user_id")
        .toPandas()
    )
    counts = users[["active_days", "active_weeks", "track_count"]]
    features = np.log1p(counts).join(users[["idle_days", "weekend_share"]])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(users.segment).mean()
    nearest = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest == users.segment).mean() >= 0.95
    assert compute_inertia(users.segment) < compute_inertia(
        np.arange(len(users)) * 5 // len(users)
    )


def get_track_histories(school):
    """Return two mappings from user to the offered tracks they took: before the cutoff, and on or after it."""
    taken = run_sql(school, spec_sql("track_histories")).to_pandas()
    return (
        taken[taken.is_history == flag].groupby("user_id").track_id.agg(set).to_dict()
        for flag in (True, False)
    )


def test_recommendations_are_unseen_tracks_ranked_by_score(spark, awkward):
    history, holdout = get_track_histories(awkward)
    candidates = set().union(*history.values())
    recommendations = to_sorted_rows(track_recommendations(spark, awkward))
    assert {row[0] for row in recommendations} <= history.keys()
    for user_id, tracks in history.items():
        user_recs = [row[1:] for row in recommendations if row[0] == user_id]
        assert [rank for rank, *_ in user_recs] == list(
            range(1, min(3, len(candidates - tracks)) + 1)
        )
        assert user_recs == sorted(user_recs, key=lambda rec: (-rec[2], rec[1]))
        assert len(
            {track_id for _, track_id, _, _ in user_recs} & (candidates - tracks)
        ) == len(user_recs)
        assert all(
            taken == (track_id in holdout.get(user_id, ()))
            for _, track_id, _, taken in user_recs
        )


def test_recommendations_beat_popularity_baseline(spark, medium):
    history, holdout = get_track_histories(medium)
    popularity = pd.Series(
        [track for tracks in history.values() for track in tracks]
    ).value_counts()
    baseline_hits = sum(
        bool(
            holdout.get(user_id, set())
            & set([track for track in popularity.index if track not in tracks][:3])
        )
        for user_id, tracks in history.items()
    )
    assert (
        track_recommendations(spark, medium)
        .where("taken")
        .select("user_id")
        .distinct()
        .count()
        > baseline_hits
    )
