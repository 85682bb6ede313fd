"""Derive each member's highest role and staff flag from the role assignment log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from rollcall.functions.text import yes_no
from rollcall.settings import Settings
from rollcall.sources.school import School
from rollcall.storage.scratch import materialize


def demote_roles(role_id: Column, tag_roles: Sequence[int]) -> Column:
    """Map tag-only roles to 0 so that they never outrank a regular role."""
    return when(role_id.isin(*tag_roles), 0).otherwise(role_id)


def filter_role_holders(assignments: DataFrame) -> DataFrame:
    """Keep assignments with a non-null ``user_id`` and ``role_id``."""
    return assignments.filter(col("user_id").isNotNull() & col("role_id").isNotNull())


def ranked_assignments(school: School, settings: Settings) -> DataFrame:
    """Return role assignments with tag roles demoted, so that a larger ``role_id`` means a higher role."""
    assignments = filter_role_holders(school.table("role_assignments"))
    return assignments.withColumn(
        "role_id", demote_roles(col("role_id"), settings.tag_roles)
    )


def highest_role(assignments: DataFrame) -> DataFrame:
    """Return each user's maximum ``role_id``, regardless of when it was assigned."""
    return assignments.groupBy("user_id").agg(F.max("role_id").alias("role_id"))


def join_role_names(df: DataFrame, school: School) -> DataFrame:
    """Add ``role_name``, null for an unknown role."""
    return df.join(
        school.lookup(school.table("role_names"), "role_names"), "role_id", "left"
    )


def join_member_roles(
    df: DataFrame, school: School, settings: Settings, staff_only: bool = False
) -> DataFrame:
    """Add the user's highest ``role_id`` and its ``role_name``, keeping users without a role.

    With ``staff_only``, a non-staff highest role is left null, which is sufficient for :func:`staff_flag`.
    Staff roles are then materialized, so Spark knows their size and can broadcast them instead of shuffling ``df``.
    """
    roles = highest_role(ranked_assignments(school, settings))
    if staff_only:
        roles = materialize(
            join_role_names(roles, school)
            .filter(is_staff(settings))
            .select(*roles.columns)
        )
    return join_role_names(df.join(roles, "user_id", "left"), school)


def is_staff(settings: Settings) -> Column:
    """Return whether the row's ``role_name`` is a staff role. Never null."""
    return col("role_name").isin(*settings.staff_roles).eqNullSafe(True)


def staff_flag(settings: Settings) -> Column:
    """Return the ``staff`` column, formatted for reports as ``Yes`` or ``No``."""
    return yes_no(is_staff(settings)).alias("staff")
