"""Parse the store's release date formats and extract calendar parts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    pmod,
    quarter,
    regexp_extract,
    regexp_replace,
    timestamp_micros,
    trim,
    try_to_date,
    unix_micros,
    weekday,
    when,
)

MONTHS = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

# Years outside this range are treated as typos.
FIRST_YEAR, LAST_YEAR = 1678, 2261

# Matches a full or abbreviated month name and captures its first three letters.
_MONTH = (
    "(?=(?:" + "|".join(f"{name}|{name[:3]}" for name in MONTHS) + ")[ ,])(...)[a-z]*+"
)
_DAY, _YEAR = "([0-9]{1,2})", "([0-9]{4})"

# 'Mar 4, 2019', '4 Mar, 2019', 'Mar 2019', '2019' or '2019-03-04'. Any other text matches but captures nothing.
_DATE_PATTERN = rf"(?is)\A(?:(?:{_MONTH} {_DAY}, |{_DAY} {_MONTH}, |{_MONTH} )?{_YEAR}|([0-9]{{4}}(?:-[0-9]{{2}}){{2}})|.*)\z"
_DATE_REPLACEMENT = "$6$7 $1$4$5 $2$3"


def parse_release_date(text: Column) -> Column:
    """Parse a release date. A missing day or month defaults to 1; vague or invalid dates become null."""
    year = regexp_extract(text, _YEAR, 1).try_cast("int")
    normalized = trim(regexp_replace(trim(text), _DATE_PATTERN, _DATE_REPLACEMENT))
    return when(
        year.between(FIRST_YEAR, LAST_YEAR),
        try_to_date(normalized, "yyyy[ MMM[ d]][-MM-dd]"),
    )


def calendar_parts(date: Column) -> dict[str, Column]:
    """Return the year, month, quarter and weekday (Monday = 0) of a release date, keyed by column name."""
    return {
        "release_year": F.year(date),
        "release_month": F.month(date),
        "release_quarter": quarter(date),
        "release_dow": weekday(date),
    }


def month_name(month: Column) -> Column:
    """Return the abbreviation (``Jan`` to ``Dec``) for months 1 to 12, or null for any other value."""
    return get(lit([name[:3] for name in MONTHS]), month - 1)


def truncate_to_utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour, regardless of the session time zone."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(3_600_000_000)))
