"""Generate alerts for branches about inactive members."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_set,
    date_add,
    get,
    posexplode,
    sort_array,
)

from rollcall.operators.events import event_date, usable_events
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.streaming.job import TableLayout, StreamJob

INACTIVITY_DAYS = 21


def stream_inactivity_alerts(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the log through :class:`InactivityAlerts` and return the alerts due by the run date."""
    return InactivityAlerts(spark, source, settings, folder).replay()


class InactivityAlerts(StreamJob):
    """Maintain an alert for each activity gap of three weeks or more, and close it when the member returns.

    The state is each user's set of active days, which grows by at most one entry per calendar day. When it changes,
    all of that member's alerts are replaced, which can open, close, reschedule or retract them. The alert following
    their latest active day is written in advance, so it becomes due without a new event.
    """

    layouts = {
        "alerts": TableLayout(
            "user_id bigint, branch_id bigint, last_active date, alert_date date, returned_date date, bucket int",
            partition_by=["bucket"],
            key=["user_id"],
        )
    }

    def transform(self, stream_source: School) -> DataFrame:
        active_days = sort_array(collect_set(event_date(self.settings)))
        return (
            usable_events(stream_source, self.settings)
            .groupBy("user_id")
            .agg(active_days.alias("days"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        returned_date = col("returned_date")
        self.tables["alerts"].add(
            self.with_bucket(batch_df)
            .join(self.school.table("members"), "user_id")
            .select(
                "user_id",
                "bucket",
                "branch_id",
                "days",
                posexplode("days").alias("position", "last_active"),
            )
            .withColumn("alert_date", date_add("last_active", INACTIVITY_DAYS))
            .withColumn("returned_date", get("days", col("position") + 1))
            .filter(returned_date.isNull() | (returned_date > col("alert_date")))
        )

    def result(self, today: date | None = None) -> DataFrame:
        """Return the alerts due on or before ``today``, which defaults to the run date."""
        alerts = self.tables["alerts"].read().drop("bucket")
        return alerts.filter(col("alert_date") <= (today or self.settings.run_date))
