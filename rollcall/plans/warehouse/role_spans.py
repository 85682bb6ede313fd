"""Build an SCD Type 2 history of each user's highest role from the role assignment log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lead, row_number

from rollcall.operators.roles import is_staff, join_role_names, ranked_assignments
from rollcall.settings import DEFAULT_SETTINGS, Settings
from rollcall.sources.connectors import SourceLike
from rollcall.sources.school import School


def role_history(
    spark: SparkSession, source: SourceLike, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per validity interval of each user's highest role. ``valid_to`` is null for the current row.

    Role end times are not recorded, so an interval starts only when a higher role is assigned. Only a role's
    first assignment can start one, so the window sorts at most one row per user and role.
    """
    school = School(spark, source)
    user_window = Window.partitionBy("user_id").orderBy("valid_from", desc("role_id"))
    running_max_role = F.max("role_id").over(
        user_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    role_intervals = (
        ranked_assignments(school, settings)
        .filter(col("modified_epoch").isNotNull())
        .groupBy("user_id", "role_id")
        .agg(F.min("modified_epoch").alias("valid_from"))
        .withColumn("is_promotion", col("role_id") == running_max_role)
        .filter("is_promotion")
        .withColumns(
            {
                "version": row_number().over(user_window),
                "valid_to": lead("valid_from").over(user_window),
            }
        )
    )
    return join_role_names(role_intervals, school).select(
        "user_id",
        "version",
        "role_id",
        "role_name",
        is_staff(settings).alias("is_staff"),
        "valid_from",
        "valid_to",
    )
