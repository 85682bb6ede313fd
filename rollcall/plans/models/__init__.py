"""Machine learning and forecasting models for members and branches.

The predictive jobs are backtests: they predict from a cutoff some weeks before the run date, use only
events before that cutoff, and return the actual outcome alongside each prediction.
"""

from rollcall.plans.models.branch_forecast import weekly_active_forecast
from rollcall.plans.models.outlook import dropout_risk_model, lesson_progress_forecast
from rollcall.plans.models.recommendations import track_recommendations
from rollcall.plans.models.segments import engagement_segments

__all__ = [
    "dropout_risk_model",
    "engagement_segments",
    "lesson_progress_forecast",
    "track_recommendations",
    "weekly_active_forecast",
]
