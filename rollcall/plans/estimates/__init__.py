"""Approximate aggregations using mergeable sketches, whose size is bounded regardless of event volume."""

from rollcall.plans.estimates.audiences import (
    approx_active_rollup,
    approx_track_overlap,
)
from rollcall.plans.estimates.traffic import (
    approx_heavy_accounts,
    approx_return_gap_quantiles,
)

__all__ = [
    "approx_active_rollup",
    "approx_heavy_accounts",
    "approx_return_gap_quantiles",
    "approx_track_overlap",
]
