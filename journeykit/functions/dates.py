"""Strict date parsing, date keys and the reporting calendar.

These helpers are independent of the session time zone and locale, and never raise on invalid data.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARLIEST_DATE = date(1900, 1, 1)


def parse_date(
    column: str, min_date: date = EARLIEST_DATE, max_date: date = date.max
) -> Column:
    """Parse a strict YYYY-MM-DD string, returning null if it is invalid or out of range."""
    # A plain cast would also accept "2026-4-7" and trailing text. The length check is needed
    # because "$" matches before a trailing newline.
    return expr(f"""CASE WHEN {column} BETWEEN '{min_date}' AND '{max_date}'
                  AND length({column}) = 10
                  AND {column} RLIKE '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$'
            THEN try_cast({column} AS DATE) END""")


def date_key(column: str) -> Column:
    """Convert a date to a YYYYMMDD integer key."""
    return expr(f"year({column}) * 10000 + month({column}) * 100 + day({column})")


@dataclass(frozen=True)
class Calendar:
    """The date range covered by the warehouse. Facts dated outside it are rejected.

    Leads are expected during the first ``lead_window_days``; the remaining days allow for
    conversion lag. Campaigns with no end date are assumed to run until the lead window ends.
    """

    first_day: date = date(2026, 1, 1)
    days: int = 365
    lead_window_days: int = 180

    @property
    def last_day(self) -> date:
        return self.first_day + timedelta(days=self.days - 1)

    @property
    def lead_window_end(self) -> date:
        return self.first_day + timedelta(days=self.lead_window_days - 1)

    def parse(self, column: str) -> Column:
        """Parse a YYYY-MM-DD string, returning null if it is invalid or outside this calendar."""
        return parse_date(column, self.first_day, self.last_day)


DEFAULT_CALENDAR = Calendar()
