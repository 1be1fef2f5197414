"""SQL expression builders for strings. Input is not trimmed, case-folded or normalised before matching."""

from string import ascii_lowercase, ascii_uppercase

from patronmap.functions.numbers import finite_or_null

_WORD_BOUNDARY = r"(?<=[a-z0-9])(?=[A-Z])|(?<=[A-Z])(?=[A-Z][a-z])|-"
_WHOLE_NUMBER = r"\A[+-]?[0-9]+(?:\.0*)?\z"
_DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def is_all_digits(text: str) -> str:
    """Check whether the text consists only of Unicode decimal digits; false if null or empty."""
    return rf"({text} IS NOT NULL AND {text} RLIKE r'\A\p{{Nd}}+\z')"


def has_letter(text: str) -> str:
    """Check whether the text contains an ASCII letter."""
    return f"({text} RLIKE '[A-Za-z]')"


def letter_prefix(text: str) -> str:
    """Extract the leading ASCII letters, or an empty string if there are none."""
    return rf"regexp_extract({text}, r'\A[A-Za-z]*', 0)"


def snake_case(name: str) -> str:
    """Convert a name to snake case, e.g. CustomerID to customer_id."""
    return f"translate(regexp_replace({name}, r'{_WORD_BOUNDARY}', '_'), '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_whole_number(text: str) -> str:
    """Parse text such as 12 or 12.0 as a bigint without losing precision; null for anything else."""
    return f"if({text} RLIKE r'{_WHOLE_NUMBER}', try_cast(substring_index({text}, '.', 1) AS bigint), NULL)"


def parse_decimal_number(text: str) -> str:
    """Parse text such as 2.5, -3 or 4e-3 as a finite double; null for anything else."""
    return f"if({text} RLIKE r'{_DECIMAL_NUMBER}', {finite_or_null(f'try_cast({text} AS double)')}, NULL)"
