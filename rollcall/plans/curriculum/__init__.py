"""Analytics on learner progression through tracks and lessons, for course authors and planners."""

from rollcall.plans.curriculum.combinations import track_combinations
from rollcall.plans.curriculum.completion import track_completion_odds, track_survival
from rollcall.plans.curriculum.funnel import lesson_funnel, lesson_pace
from rollcall.plans.curriculum.paths import (
    lesson_centrality,
    lesson_transitions,
    track_sequels,
)

__all__ = [
    "lesson_centrality",
    "lesson_funnel",
    "lesson_pace",
    "lesson_transitions",
    "track_combinations",
    "track_completion_odds",
    "track_sequels",
    "track_survival",
]
