"""Four-week dropout risk and lesson progress predictions for recently active members.

Both models compute features as of two cutoffs, four weeks apart, in a single pass over the log.
The earlier cutoff is used for training and the later one for scoring. All training labels are fully
observed by the scoring cutoff.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    greatest,
    least,
    lit,
    log1p,
    signum,
    when,
    zeroifnull,
)

from rollcall.operators.attendance import active_days, aggregate_track_days
from rollcall.operators.events import event_date, lesson_events, usable_events
from rollcall.periods import DAY
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

HORIZON_DAYS = 28
_RECENT_WEEKS = range(HORIZON_DAYS // 7)


def dropout_risk_model(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict dropout ``risk`` for each member active in the four weeks before ``cutoff``.

    Dropout means no events in the four weeks starting at the cutoff. The model is a logistic regression on
    attendance recency, frequency and tenure. The cutoff defaults to the latest Sunday with four complete
    weeks of outcomes.
    """
    school = School(spark, source)
    daily_activity = active_days(usable_events(school, settings), settings).join(
        school.table("members"), "user_id", "left_semi"
    )
    members = materialize(
        _expand_by_cutoff(daily_activity, "day", settings, cutoff)
        .groupBy("user_id", "training")
        .agg(*_attendance_aggregates(), (F.min("age") > 0).alias("dropped"))
        .filter(col("idle_days") <= HORIZON_DAYS)
    )
    scored = _fit_and_score(members, _attendance_features(), col("dropped"), "binomial")
    return scored.select(
        "user_id", "idle_days", "dropped", col("prediction").alias("risk")
    )


def lesson_progress_forecast(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    cutoff: date | None = None,
) -> DataFrame:
    """Predict the four-week lesson gain for each learner active in a track in the four weeks before ``cutoff``.

    The model is a linear regression on attendance, recent progress and the lessons remaining in the track.
    """
    lesson_no = col("lesson_no")
    age = col("age")
    current_lesson = col("current_lesson").cast("bigint")
    daily_activity = aggregate_track_days(
        lesson_events(School(spark, source), settings).withColumn(
            "lesson_date", event_date(settings)
        )
    )
    learners = materialize(
        _expand_by_cutoff(daily_activity, "lesson_date", settings, cutoff)
        .groupBy("user_id", "track_id", "training")
        .agg(
            *_attendance_aggregates(),
            F.max(when(age > 0, lesson_no)).alias("current_lesson"),
            F.max(when(age > HORIZON_DAYS, lesson_no)).alias("earlier_lesson"),
            F.max(lesson_no).alias("final_lesson"),
        )
        .filter(col("idle_days") <= HORIZON_DAYS)
        .withColumn("actual_gain", col("final_lesson") - current_lesson)
    )
    track_max_lessons = learners.groupBy("track_id", "training").agg(
        F.max(current_lesson).alias("frontier")
    )
    remaining_lessons = least(col("frontier") - current_lesson, lit(6))
    recent_gain = current_lesson - zeroifnull("earlier_lesson")
    active_last_week = signum("days_in_week_0")
    features = [
        *_attendance_features(),
        remaining_lessons,
        recent_gain,
        remaining_lessons * active_last_week,
        recent_gain * active_last_week,
    ]
    model_input = materialize(
        learners.join(track_max_lessons, ["track_id", "training"])
    )
    predicted_gain = greatest("prediction", lit(0.0)).alias("predicted_gain")
    return _fit_and_score(model_input, features, col("actual_gain"), "gaussian").select(
        "user_id", "track_id", "current_lesson", "actual_gain", predicted_gain
    )


def _expand_by_cutoff(
    daily_activity: DataFrame, date_col: str, settings: Settings, cutoff: date | None
) -> DataFrame:
    """Replicate each row for the training and scoring cutoffs, dropping rows beyond the prediction horizon.

    ``age`` is the number of days before the cutoff, so it is positive only for activity observed by then.
    """
    cutoff = cutoff or settings.current_week - DAY * HORIZON_DAYS
    as_of_date = when(col("training"), cutoff - DAY * HORIZON_DAYS).otherwise(cutoff)
    return (
        daily_activity.withColumn("training", explode(lit([True, False])))
        .withColumn("age", datediff(as_of_date, date_col))
        .filter(col("age") > -HORIZON_DAYS)
    )


def _attendance_aggregates() -> list[Column]:
    """Return attendance aggregates that use only activity before the cutoff, to avoid data leakage."""
    age = col("age")
    return [
        F.min(when(age > 0, age)).alias("idle_days"),
        F.max(when(age > 0, age)).alias("tenure_days"),
        count_if(age > 0).alias("active_days"),
        *(
            count_if(age.between(7 * week + 1, 7 * week + 7)).alias(
                f"days_in_week_{week}"
            )
            for week in _RECENT_WEEKS
        ),
    ]


def _attendance_features() -> list[Column]:
    weekly_days = [col(f"days_in_week_{week}") for week in _RECENT_WEEKS]
    return [
        col("idle_days"),
        greatest(col("idle_days") - 7, lit(0)),
        log1p("tenure_days"),
        log1p("active_days"),
        log1p(sum(weekly_days)),
        *(signum(days) for days in weekly_days),
    ]


def _fit_and_score(
    df: DataFrame, features: Sequence[Column], label: Column, family: str
) -> DataFrame:
    """Fit a GLM on the ``training`` rows and return the remaining rows with a ``prediction`` column.

    If the training label is constant, predict that value. If there are no training rows, predict 0.
    """
    feature_cols = {
        f"feature_{idx}": feature.cast("double") for idx, feature in enumerate(features)
    }
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    examples = assembler.transform(
        df.withColumns(feature_cols | {"label": label.cast("double")})
    )
    training_set = examples.filter("training")
    scoring_set = examples.filter(~col("training"))
    min_label, max_label = training_set.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return scoring_set.withColumn("prediction", lit(min_label or 0.0))
    return (
        GeneralizedLinearRegression(family=family, regParam=1e-3, tol=1e-3)
        .fit(training_set)
        .transform(scoring_set)
    )
