"""Numeric expressions."""

MONEY_DECIMALS = 6
SCORE_DECIMALS = 9


def double(number: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(number)!r}D)"


def is_finite(number: str) -> str:
    """Check that a number is not null, NaN or infinite. Spark orders NaN above infinity."""
    return f"({number} IS NOT NULL AND abs({number}) < double('Infinity'))"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"if(abs({number}) < double('Infinity'), {number}, NULL)"


def round_half_even(number: str, decimals: int) -> str:
    """Round half to even by scaling, applying `rint` and scaling back. Spark's `round` uses a slow string conversion."""
    return f"(rint(({number}) * 1e{decimals}) / 1e{decimals} + 0D)"


def round_money(total: str) -> str:
    """Round a monetary total to remove order-dependent floating-point error, so a full refund nets to exactly 0."""
    return round_half_even(total, MONEY_DECIMALS)


def round_for_report(number: str) -> str:
    """Round to two decimal places for reporting."""
    return round_half_even(number, 2)


def round_score(score: str) -> str:
    """Round a score to the precision used to detect ties."""
    return round_half_even(score, SCORE_DECIMALS)


def sample_skew(value: str) -> str:
    """Aggregate: bias-corrected skewness. Null for fewer than three values, 0 if all are equal."""
    n = f"double(count({value}))"
    return _guard_shape_statistic(
        value, f"skewness({value}) * sqrt({n} * ({n} - 1)) / ({n} - 2)", least_count=3
    )


def sample_kurtosis(value: str) -> str:
    """Aggregate: bias-corrected excess kurtosis. Null for fewer than four values, 0 if all are equal."""
    n = f"double(count({value}))"
    return _guard_shape_statistic(
        value,
        f"(({n} + 1) * kurtosis({value}) + 6) * ({n} - 1) / (({n} - 2) * ({n} - 3))",
        least_count=4,
    )


def random_fraction(key: str, seed: int) -> str:
    """Hash the key and seed to a pseudo-random number in [0, 1) that is deterministic across retries."""
    return f"(shiftrightunsigned(xxhash64({key}, {seed}), 11) / pow(2, 53))"


def _guard_shape_statistic(value: str, statistic: str, least_count: int) -> str:
    return f"if(count({value}) < {least_count}, NULL, if(min({value}) < max({value}), {statistic}, 0D))"
