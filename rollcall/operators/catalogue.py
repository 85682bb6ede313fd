"""Filters and lookup joins for the lesson, track and branch dimension tables.

The ``join_*`` functions broadcast a catalogue table only after its size has been checked.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list

from rollcall.settings import Settings
from rollcall.sources.school import School

MAX_PAIRED_TRACKS = 10_000


def is_offered_track(settings: Settings) -> Column:
    """Return whether a track's category, type and id are all non-null and not excluded. Never null."""
    return (
        _known_and_not_in("category", settings.excluded_categories)
        & _known_and_not_in("track_type", settings.excluded_track_types)
        & _known_and_not_in("track_id", settings.excluded_tracks)
    )


def is_counted_branch(settings: Settings) -> Column:
    """Return whether reports include a branch. ``active`` need only be non-null, so closed branches keep history."""
    return (
        _known_and_not_in("type_id", settings.excluded_branch_types)
        & col("active").isNotNull()
    )


def filter_tracks(tracks: DataFrame, settings: Settings) -> DataFrame:
    return tracks.filter(is_offered_track(settings))


def filter_branches(branches: DataFrame, settings: Settings) -> DataFrame:
    return branches.filter(is_counted_branch(settings))


def filter_numbered_lessons(lessons: DataFrame) -> DataFrame:
    """Drop supplementary pages, which have no ``lesson_no``."""
    return lessons.filter(col("lesson_no").isNotNull())


def join_branch_types(branches: DataFrame, school: School) -> DataFrame:
    """Keep branches whose type exists in ``branch_types``."""
    return branches.join(
        school.lookup(school.table("branch_types"), "branch_types"),
        "type_id",
        "left_semi",
    )


def join_lessons(events: DataFrame, school: School) -> DataFrame:
    """Keep events for numbered lessons, and add ``lesson_no``."""
    return events.join(
        school.lookup(filter_numbered_lessons(school.table("lessons")), "lessons"),
        "lesson_id",
    )


def join_tracks(df: DataFrame, school: School, settings: Settings) -> DataFrame:
    """Keep rows for offered tracks."""
    offered_tracks = filter_tracks(school.table("tracks"), settings)
    return df.join(school.lookup(offered_tracks, "tracks"), "track_id", "left_semi")


def join_branches(df: DataFrame, school: School, settings: Settings) -> DataFrame:
    """Keep rows for branches included in reports."""
    counted_branches = join_branch_types(
        filter_branches(school.table("branches"), settings), school
    )
    return df.join(
        school.lookup(counted_branches, "branches"), "branch_id", "left_semi"
    )


def join_branch_details(df: DataFrame, school: School, *columns: str) -> DataFrame:
    """Add the given branch columns, which are null if the branch is unknown."""
    details = school.table("branches").select("branch_id", *columns)
    return df.join(school.lookup(details, "branches"), "branch_id", "left")


def join_track_names(df: DataFrame, school: School) -> DataFrame:
    """Add the display name as ``track``, or null if there is none. Several tracks can share a name."""
    names = school.lookup(school.table("track_names"), "track_names")
    named_tracks = (
        school.table("tracks").join(names, "name_id").select("track_id", "track")
    )
    return df.join(
        school.lookup(named_tracks, "tracks", "track_names"), "track_id", "left"
    )


def _known_and_not_in(column: str, excluded_codes: Sequence[int]) -> Column:
    return col(column).isNotNull() & ~col(column).isin(*excluded_codes)


def collect_tracks(tracks: DataFrame, entry: Column) -> Column:
    """Collect one ``entry`` per track into an array, for cross-joining the catalogue with itself.

    The array is sent to every task, so the row count is checked first.
    """
    if tracks.count() > MAX_PAIRED_TRACKS:
        raise ValueError(
            f"Over {MAX_PAIRED_TRACKS} tracks are too many to pair each with every other"
        )
    return tracks.agg(collect_list(entry)).scalar()
