"""Column expressions shared by the operators: fingerprints, calendar keys
and change tests. All are built-in Spark expressions, so they stay inside
whole-stage code generation."""

from dimkit.functions.calendar import (
    date_key, date_key_of_day, day_of, hour_minute_key, in_calendar, sunday_based_weekday,
)
from dimkit.functions.compare import differs, same
from dimkit.functions.hashing import row_hash

__all__ = [
    "date_key", "date_key_of_day", "day_of", "hour_minute_key", "in_calendar",
    "sunday_based_weekday", "differs", "same", "row_hash",
]
