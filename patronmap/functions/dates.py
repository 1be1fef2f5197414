"""Expressions for invoice dates, which arrive as strings like 7-Mar-23. Parsing is independent of session config."""

from itertools import product

MONTH_NAMES = (
    "JAN",
    "FEB",
    "MAR",
    "APR",
    "MAY",
    "JUN",
    "JUL",
    "AUG",
    "SEP",
    "OCT",
    "NOV",
    "DEC",
)

# Two-digit years at or above this value map to the 1900s.
TWO_DIGIT_YEAR_PIVOT = 69

SECONDS_PER_DAY = 86_400

# Match valid calendar dates only. Between 1969 and 2068 every fourth year is a leap year.
_VALID_DATE_PATTERNS = (
    f"(?:0?[1-9]|1[0-9]|2[0-8])-(?:{'|'.join(MONTH_NAMES)})-[0-9][0-9]",
    "(?:29|30)-(?:JAN|MAR|APR|MAY|JUN|JUL|AUG|SEP|OCT|NOV|DEC)-[0-9][0-9]",
    "31-(?:JAN|MAR|MAY|JUL|AUG|OCT|DEC)-[0-9][0-9]",
    "29-FEB-(?:[02468][048]|[13579][26])",
)

# The twelve month names, repeated for every letter-case combination. A lookup is faster than Spark's Unicode `upper`.
_MONTH_CASE_VARIANTS = ",".join(
    "".join(case_fn(letter) for case_fn, letter in zip(case_fns, name))
    for case_fns in product(
        (str.upper, str.lower), (str.lower, str.upper), (str.lower, str.upper)
    )
    for name in MONTH_NAMES
)


def is_valid_date(date_str: str) -> str:
    """Check whether a string is a valid day-month-year date, ignoring case. False for null."""
    return rf"({date_str} IS NOT NULL AND {date_str} RLIKE r'(?i)\A(?:{'|'.join(_VALID_DATE_PATTERNS)})\z')"


def parse_readable_date(date_str: str) -> str:
    """Parse a string that passes `is_valid_date`. Invalid input never raises an error."""
    year = f"if(substring({date_str}, -2) >= '{TWO_DIGIT_YEAR_PIVOT}', '19', '20') || substring({date_str}, -2)"
    month = f"string((find_in_set(substring({date_str}, -6, 3), '{_MONTH_CASE_VARIANTS}') - 1) % 12 + 1)"
    day = f"substring_index({date_str}, '-', 1)"
    return f"try_cast(concat_ws('-', {year}, {month}, {day}) AS date)"


def to_utc_date(timestamp: str) -> str:
    """Convert a timestamp to its UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / {SECONDS_PER_DAY})))"
