"""Client time text to UTC timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layouts of client times, all read as UTC with millisecond precision.
CLIENT_TIME_FORMATS = (
    "yyyy-MM-dd HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss.SSS",
    "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss",
    "yyyy-MM-dd'T'HH:mm:ss'Z'",
)


def parse_client_time(text: Column) -> Column:
    """First layout that parses; null for null, empty or impossible times, never an error.

    The session time zone must be UTC (see :mod:`sessionlens.runtime`).
    """
    return F.coalesce(*[F.try_to_timestamp(text, F.lit(fmt)) for fmt in CLIENT_TIME_FORMATS])
