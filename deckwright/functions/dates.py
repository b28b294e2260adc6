"""Date expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def parse_strict_date(text: Column) -> Column:
    """Parse `text` as yyyy-MM-dd, returning null for other formats and invalid dates."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def to_utc_date(instant: Column) -> Column:
    """Convert a timestamp to its UTC date."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date: Column) -> Column:
    """Return the Monday on or before `date`."""
    return F.date_sub(date, F.weekday(date))
