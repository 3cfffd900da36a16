"""Reading-time parsing.

Loggers write ``yyyy-MM-dd HH:mm:ss`` with an optional fraction of up to six
digits, as wall-clock time without a zone.  Everything else (empty text,
``N/A``, impossible dates such as February 30th) becomes NULL, never an error,
so one bad stamp cannot fail a job that runs under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a reading time: date, one space, time, optional fraction.
READING_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"

# The same rule in DuckDB SQL, for checking results against an independent engine.
READING_TIME_SQL = (
    "CASE WHEN regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?') "
    "THEN try_cast({col} AS TIMESTAMP) END"
)


def parse_reading_time(text: Column | str) -> Column:
    """Text -> ``timestamp_ntz``; NULL for anything that is not a valid reading time.

    The pattern test fixes the layout; ``try_cast`` then rejects impossible
    calendar dates and times.  Casting to ``timestamp_ntz`` never consults the
    session time zone, so daylight-saving gaps cannot shift a reading.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(READING_TIME_PATTERN), col.try_cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Seconds from ``start`` to ``end`` as a double, fractions kept."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", s, e) / F.lit(1_000_000.0)
