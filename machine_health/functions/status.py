"""Status label tests.

Labels are never validated, so each test says exactly how it treats NULL and
unknown text.  ``is_exactly`` is false for NULL; ``not_exactly`` is true for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from machine_health.schema import NORMAL, STATUS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exactly(label: str, status: Column | str = STATUS) -> Column:
    """True when the status text equals ``label`` exactly; false (not NULL) for NULL."""
    return _col(status).eqNullSafe(F.lit(label))


def not_exactly(label: str, status: Column | str = STATUS) -> Column:
    """True when the status is anything but ``label``, NULL included."""
    return ~_col(status).eqNullSafe(F.lit(label))


def anomaly_flag(status: Column | str = STATUS) -> Column:
    """0 for exactly ``NORMAL``, else 1 -- a missing status counts as an anomaly."""
    return not_exactly(NORMAL, status).cast("int")
