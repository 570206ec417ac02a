"""Default dates for the named queries, fixed so that results are reproducible."""

from datetime import date, datetime

CLOSED_MONTH = "2025-12"
CLOSE_TIME = datetime(2026, 1, 1, 2)
LOAD_TIME = datetime(2026, 4, 1, 2)

LAST_FORECAST_TRAINING_MONTH = date(2025, 9, 1)
LAST_LOSS_TRAINING_MONTH = date(2025, 6, 1)
REFUSAL_TRAINING_END = datetime(2026, 1, 1)
