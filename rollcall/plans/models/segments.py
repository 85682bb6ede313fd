"""User segmentation by study behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    lit,
    log1p,
    weekday,
)

from rollcall.functions.dates import week_start
from rollcall.operators.attendance import active_days
from rollcall.operators.events import usable_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize

_COUNT_FEATURES = ("active_days", "active_weeks", "track_count")


def engagement_segments(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    segments: int = 5,
) -> DataFrame:
    """Cluster users by activity frequency, track count, recency and share of weekend activity.

    Uses k-means on standardised features. Counts are log-transformed so that an outlier, such as a shared
    account, doesn't form its own cluster. Segment ids are arbitrary.
    """
    user_features = materialize(
        _build_user_features(usable_events(School(spark, source), settings), settings)
    )
    if user_features.isEmpty():
        return user_features.withColumn("segment", lit(0))

    log_features = {f"log_{name}": log1p(name) for name in _COUNT_FEATURES}
    assembler = VectorAssembler(
        inputCols=[*log_features, "idle_days", "weekend_share"], outputCol="raw"
    )
    assembled = assembler.transform(user_features.withColumns(log_features))
    scaled = (
        StandardScaler(inputCol="raw", outputCol="features", withMean=True)
        .fit(assembled)
        .transform(assembled)
    )
    model = KMeans(
        k=segments, maxIter=50, tol=1e-2, seed=0, predictionCol="segment"
    ).fit(scaled)
    return model.transform(scaled).select(*user_features.columns, "segment")


def _build_user_features(events: DataFrame, settings: Settings) -> DataFrame:
    """Build per-user engagement features.

    Distinct days and weeks are counted by comparing each row with the previous one, avoiding an extra shuffle.
    """
    day = col("day")
    user_window = Window.partitionBy("user_id")
    previous_day = lag(day).over(user_window.orderBy(day))
    change_flags = {
        "new_day": ~previous_day.eqNullSafe(day),
        "new_week": ~week_start(previous_day).eqNullSafe(week_start(day)),
    }
    weekend_days = count_if(col("new_day") & (weekday(day) >= 5))
    return (
        active_days(events, settings, ["track_id"])
        .withColumns(change_flags)
        .groupBy("user_id", "track_id")
        .agg(
            count_if("new_day").alias("days"),
            count_if("new_week").alias("weeks"),
            weekend_days.alias("weekend_days"),
            F.max(day).alias("day"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("days").alias("active_days"),
            F.sum("weeks").alias("active_weeks"),
            count("track_id").alias("track_count"),
            datediff(lit(settings.run_date), F.max(day)).alias("idle_days"),
            (F.sum("weekend_days") / F.sum("days")).alias("weekend_share"),
        )
    )
