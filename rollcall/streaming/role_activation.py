"""Track which users are active within a week of a role assignment, using two streams."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, sequence, when

from rollcall.functions.dates import WEEK_SECONDS, day_number, in_period, weeks_spanned
from rollcall.operators.events import usable_events
from rollcall.operators.roles import filter_role_holders
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School
from rollcall.storage.scratch import cached
from rollcall.streaming.job import TableLayout, StreamJob

_GRANT_KEY = ["user_id", "role_id", "modified_epoch"]


def stream_role_activation(
    spark: SparkSession,
    source: SourceLike,
    settings: Settings = DEFAULT_SETTINGS,
    folder: str | None = None,
) -> DataFrame:
    """Replay the activity and role assignment logs through :class:`RoleActivation` and return the result."""
    return RoleActivation(spark, source, settings, folder).replay()


class RoleActivation(StreamJob):
    """Maintain each role grant with the user's first event and active day count in the week starting at the grant.

    Either stream can arrive arbitrarily late, so a stream-stream join could never evict its state.
    Instead, event times are stored partitioned by week and bucket. Each micro-batch recomputes its new grants
    and the stored grants that its events may affect, reading only the relevant partitions.
    """

    logs = ("activity", "role_assignments")
    layouts = {
        "event_times": TableLayout(
            "user_id bigint, epoch bigint, week_start date, bucket int",
            partition_by=["week_start", "bucket"],
        ),
        "grants": TableLayout(
            "user_id bigint, role_id bigint, modified_epoch bigint, first_epoch bigint, active_days bigint, "
            "week_start date, bucket int",
            partition_by=["week_start", "bucket"],
            key=_GRANT_KEY,
        ),
    }

    def transform(self, live: School) -> DataFrame:
        """Union both logs into one stream of ``user_id, epoch, role_id``, with a null ``role_id`` for events."""
        events = usable_events(live, self.settings).select(
            "user_id", col("event_epoch").alias("epoch")
        )
        grants = (
            filter_role_holders(live.table("role_assignments"))
            .filter(in_period(col("modified_epoch"), self.settings.history))
            .withColumnRenamed("modified_epoch", "epoch")
        )
        return events.unionByName(grants, allowMissingColumns=True)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        event_times = self.tables["event_times"]
        epoch = col("epoch")
        grant_epoch = col("modified_epoch")
        with cached(batch.distinct()) as deduplicated:
            events = deduplicated.filter(col("role_id").isNull())
            new_grants = deduplicated.filter(
                col("role_id").isNotNull()
            ).withColumnRenamed("epoch", "modified_epoch")
            # An event time that arrives in two batches is stored twice, which does not affect the matches.
            event_times.add(self._locate(events, epoch, epoch), batch_id)
            with cached(
                new_grants.unionByName(self._grants_before(events)).distinct()
            ) as grants:
                partitions = event_times.partitions_of(
                    self._locate(grants, grant_epoch, grant_epoch + WEEK_SECONDS - 1)
                )
                matched = match_grants(
                    grants, event_times.read(partitions), self.settings.time_zone
                )
                self.tables["grants"].add(
                    self._locate(matched, grant_epoch, grant_epoch), batch_id
                )

    def result(self) -> DataFrame:
        return self.tables["grants"].read().drop("week_start", "bucket")

    def _locate(
        self, df: DataFrame, first_epoch: Column, last_epoch: Column
    ) -> DataFrame:
        """Add the partition columns, emitting one row for each week that the time range overlaps."""
        return self.with_bucket(df).withColumn(
            "week_start", explode(weeks_spanned(first_epoch, last_epoch))
        )

    def _grants_before(self, events: DataFrame) -> DataFrame:
        """Return each user's stored grants from the calendar weeks that overlap an event's seven-day lookback."""
        grants = self.tables["grants"]
        epoch = col("epoch")
        lookup_keys = self._locate(events, epoch - WEEK_SECONDS + 1, epoch).select(
            "user_id", "week_start", "bucket"
        )
        candidates = grants.read(grants.partitions_of(lookup_keys)).join(
            lookup_keys.distinct(), lookup_keys.columns, "left_semi"
        )
        return candidates.select(*_GRANT_KEY)


def match_grants(
    grants: DataFrame, event_times: DataFrame, time_zone: str
) -> DataFrame:
    """Add ``first_epoch`` and ``active_days`` to distinct grants, without a many-to-many join to events.

    Each grant is exploded into one probe row per day of its week, and a window over probes and events finds the
    user's next event on that day. The row count stays linear even for a user with many grants and events.
    """
    grant_epoch = col("modified_epoch")
    epoch = col("epoch")
    days = sequence(
        day_number(grant_epoch, time_zone),
        day_number(grant_epoch + WEEK_SECONDS - 1, time_zone),
    )
    probes = grants.withColumn("day", explode(days))
    events = event_times.select(
        "user_id", epoch, day_number(epoch, time_zone).alias("day")
    )
    events = events.join(probes, ["user_id", "day"], "left_semi")
    lookahead_window = Window.partitionBy("user_id", "day").orderBy(
        coalesce(epoch, grant_epoch).desc()
    )
    matched_epoch = when(
        col("next_event") < grant_epoch + WEEK_SECONDS, col("next_event")
    )
    # Unmatched days do not affect the aggregates. Keep the first day so that every grant has an output row.
    is_first_day = col("day") == day_number(grant_epoch, time_zone)
    return (
        probes.unionByName(events, allowMissingColumns=True)
        .withColumn("next_event", F.min(epoch).over(lookahead_window))
        .filter(matched_epoch.isNotNull() | is_first_day)
        .groupBy(*_GRANT_KEY)
        .agg(
            F.min(matched_epoch).alias("first_epoch"),
            count(matched_epoch).alias("active_days"),
        )
    )
