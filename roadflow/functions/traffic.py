"""Shared definitions for traffic metrics."""

from pyspark.sql import Column
from pyspark.sql.functions import hour, lower, trim, try_divide

from roadflow.functions.times import day_type

CONGESTED_BELOW_KMH = 20.0
# Detectors report error codes, such as 255, as speeds.
MAX_PLAUSIBLE_KMH = 220.0

TIME_SLOT = ("day_type", "hour")

_UUID = r"\A\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}\z"


def is_congested(speed: Column, threshold: float = CONGESTED_BELOW_KMH) -> Column:
    return speed < threshold


def congestion_index(vehicle_count: Column, avg_speed: Column) -> Column:
    """Return vehicles per unit of speed. Adding 1 handles zero speed; an invalid speed of -1 returns null."""
    return try_divide(vehicle_count, avg_speed + 1.0)


def time_slot(timestamp: Column) -> dict[str, Column]:
    """Return the ``TIME_SLOT`` columns, which group timestamps that are expected to have similar traffic."""
    return {"day_type": day_type(timestamp), "hour": hour(timestamp)}


def is_uuid(text: Column) -> Column:
    return text.rlike(_UUID)


def normalized(text: Column) -> Column:
    """Trim and lowercase ``text``."""
    return lower(trim(text))
