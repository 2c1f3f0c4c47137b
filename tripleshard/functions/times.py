"""Timestamp expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(timestamp_col: str) -> Column:
    micros = f"unix_micros(`{timestamp_col}`)"
    return F.expr(
        f"date_from_unix_date(int(({micros} - pmod({micros}, {_MICROS_PER_DAY})) DIV {_MICROS_PER_DAY}))"
    )
