"""Default parameters. Jobs never use the system clock or an unseeded random generator, so runs are reproducible."""

from datetime import date

RUN_DATE = date(2025, 8, 15)
SEED = 42
RECENT_TRAINING_DAYS = 365
REVIEW_HISTORY_MONTHS = 18
