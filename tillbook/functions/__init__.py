"""Column expressions shared by the jobs: missing values, parsers, calendars."""

from tillbook.functions.calendar import week_of_year, weekday_name, seven_day_period
from tillbook.functions.missing import MISSING_TOKENS, is_missing, null_if_missing
from tillbook.functions.parsing import (
    CANCELLATION_REASONS,
    cancellation_reason,
    distance_km,
    duration_min,
    id_list,
    id_list_well_formed,
    minutes_between,
    pickup_timestamp,
)

__all__ = [
    "CANCELLATION_REASONS", "MISSING_TOKENS", "cancellation_reason", "distance_km",
    "duration_min", "id_list", "id_list_well_formed", "is_missing", "minutes_between",
    "null_if_missing", "pickup_timestamp", "seven_day_period", "week_of_year", "weekday_name",
]
