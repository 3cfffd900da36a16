"""Column expressions shared by the operators: time parsing, status tests, JSON."""

from machine_health.functions.status import anomaly_flag, is_exactly, not_exactly
from machine_health.functions.timestamps import parse_reading_time, seconds_between

__all__ = ["anomaly_flag", "is_exactly", "not_exactly", "parse_reading_time", "seconds_between"]
