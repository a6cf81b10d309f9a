"""Predict session attendance from each person's attendance history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.models.logistic import fit_probability_column
from cohortflow.plans.attendance.presence import attendance_per_person_evening
from cohortflow.storage import materialize

_WINDOW_TEMPLATE = "OVER (PARTITION BY {} ORDER BY session_date ROWS BETWEEN {} PRECEDING AND 1 PRECEDING)"
_PRIOR_SESSIONS_WINDOW = _WINDOW_TEMPLATE.format("email", "UNBOUNDED")

# Each feature is the smoothed log-odds of attendance over a window of prior sessions.
_FEATURE_WINDOWS = {
    "overall": _PRIOR_SESSIONS_WINDOW,
    "same_weekday": _WINDOW_TEMPLATE.format(
        "email, weekday(session_date)", "UNBOUNDED"
    ),
    "last_four": _WINDOW_TEMPLATE.format("email", 4),
    "last_one": _WINDOW_TEMPLATE.format("email", 1),
}


def forecast_attendance(checklists: DataFrame, session_date: date) -> DataFrame:
    """Predict attendance ``probability`` per person on ``session_date`` from prior sessions."""
    history = attendance_per_person_evening(
        checklists.filter(F.col("session_date") <= session_date)
    ).selectExpr(
        "*",
        f"count(*) {_PRIOR_SESSIONS_WINDOW} AS earlier_evenings",
        *(
            f"ln((count_if(came) {window} + 1) / (count_if(NOT came) {window} + 1)) AS {name}"
            for name, window in _FEATURE_WINDOWS.items()
        ),
    )
    history = materialize(history, "attendance-features")
    train_df = history.filter(F.col("session_date") < session_date)
    probability = fit_probability_column(train_df, "came", list(_FEATURE_WINDOWS))
    return history.filter(F.col("session_date") == session_date).select(
        "email", "earlier_evenings", "came", probability.alias("probability")
    )
