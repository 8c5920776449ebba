"""Calendar fields in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    micros_per_day = F.lit(MICROS_PER_DAY)
    epoch_days = F.call_function(
        "div", micros - F.pmod(micros, micros_per_day), micros_per_day
    )
    return F.date_from_unix_date(epoch_days.cast("int"))


def week_start(date: Column) -> Column:
    """Return the Monday of the week containing ``date``."""
    return F.date_sub(date, F.weekday(date))
