"""As-of time for reports. Reports never read the wall clock, so every run is reproducible."""

from dataclasses import dataclass
from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

# Ad networks report daily spend in this time zone, so install cohort dates use it too.
DEFAULT_ZONE = "America/New_York"

Instant = datetime | date | str


def to_instant(value: Instant) -> datetime:
    """Convert a date, datetime or ISO 8601 string to a UTC datetime. Naive values are treated as UTC."""
    if isinstance(value, str):
        try:
            value = datetime.fromisoformat(value)
        except ValueError:
            raise ValueError(f"not an ISO 8601 date or time: {value!r}") from None
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)


@dataclass(frozen=True)
class Clock:
    """A report's as-of timestamp and the time zone used for install cohort dates.

    `as_of` is the reference time for lookback windows and ages. It does not filter out later events.
    """

    as_of: datetime
    zone: str = DEFAULT_ZONE

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", to_instant(self.as_of))
        try:
            ZoneInfo(self.zone)
        except KeyError:
            raise ValueError(f"unknown time zone: {self.zone!r}") from None

    @property
    def today(self) -> date:
        """The UTC date of `as_of`."""
        return self.as_of.date()

    @property
    def local_today(self) -> date:
        """The date of `as_of` in the reporting time zone."""
        return self.as_of.astimezone(ZoneInfo(self.zone)).date()

    def day(self, offset: int) -> date:
        """Return the UTC date `offset` days from `today`."""
        return self.today + timedelta(days=offset)

    def instant(self, offset: int) -> datetime:
        """Return `as_of` shifted by `offset` 24-hour days."""
        return self.as_of + timedelta(days=offset)
