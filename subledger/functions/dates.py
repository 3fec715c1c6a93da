"""Date and time expressions that are independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def utc_date(ts: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({ts}) / {SECONDS_PER_DAY}) AS INT))"
    )


def local_date(ts: str, zone: str) -> Column:
    """Return the date of a timestamp column in the given time zone."""
    return utc_date(f"from_utc_timestamp({ts}, '{zone}')")


def ceil_to_utc_date(ts: str) -> Column:
    """Return the first date whose UTC midnight is at or after the timestamp."""
    return utc_date(f"timestamp_micros(unix_micros({ts}) + {MICROS_PER_DAY - 1})")


def utc_hour(ts: str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), 3600))"
    )


def age_in_days(date_col: str, today: date) -> Column:
    """Return the number of days from `date_col` to `today`."""
    return F.datediff(F.lit(today), date_col)


def weeks_since(ts: str, origin: datetime) -> Column:
    """Return the weeks from `origin` to a timestamp, rounded down (-1 for the seven days before `origin`)."""
    elapsed_micros = (
        f"(unix_micros({ts}) - unix_micros(TIMESTAMP '{origin.isoformat()}'))"
    )
    micros_per_week = 7 * MICROS_PER_DAY
    return F.expr(
        f"({elapsed_micros} - pmod({elapsed_micros}, {micros_per_week})) DIV {micros_per_week}"
    )


def explode_date_range(start_date: date, end_date: date) -> Column:
    """Generate one row per date from `start_date` to `end_date`, inclusive."""
    return F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))


def event_sort_key(ts: str) -> Column:
    """Build a numeric sort key that orders events by timestamp (nulls last), then by `event_id`.

    A struct would give the same ordering, but `min_by` on a struct requires sort-based aggregation,
    whereas a decimal lets Spark use hash aggregation.
    """
    nulls_last_sentinel = 4 * 10**18
    return F.expr(
        f"CAST(least(unix_micros({ts}), {nulls_last_sentinel}) AS DECIMAL(19)) * {2**64} + event_id"
    )
