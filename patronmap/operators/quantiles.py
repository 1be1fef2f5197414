"""Distributed exact quantiles. Unlike Spark's `percentile`, this avoids collecting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from patronmap.functions.numbers import double
from patronmap.functions.rows import aggregate, explode_records
from patronmap.operators.relational import join_lookup, with_position
from patronmap.workspace import materialise

SKETCH_ACCURACY = 10_000

# Maximum number of values within a quantile's bounds to sort in a single task.
VALUES_PER_TASK = 1_000_000


def compute_exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    quantiles: Sequence[float],
    accuracy: int = SKETCH_ACCURACY,
    only: str = "true",
) -> DataFrame:
    """Compute exact quantiles of each group's non-null `value`s, as rows of `by`, `quantile` and `value`.

    A quantile q is interpolated linearly at 0-based position q * (n - 1) of the sorted values.
    The first pass estimates lower and upper bounds with a sketch whose rank error is at most n / `accuracy`.
    The second pass counts the values on either side of the bounds and sorts only the distinct values within them.
    `only` is a SQL predicate that selects which (group, `quantile`) pairs to compute.
    """
    df = df.filter("value IS NOT NULL")
    key_cols = [*by, "quantile", "place"]
    bounds = materialise(
        _estimate_quantile_bounds(df, by, quantiles, accuracy).filter(only)
    )
    bucketed = join_lookup(df, bounds, by).selectExpr(
        "*",
        "value < low AS is_below",
        "if(value BETWEEN low AND high, value, NULL) AS inside",
    )
    # A target rank is at most one position outside the bounds, so only the closest value on each side is needed.
    value_counts = aggregate(
        bucketed.groupBy(*key_cols, "is_below", "inside"),
        value="if(is_below, max(value), min(value))",
        copies="count(*)",
    )
    if bounds.filter(f"most_inside > {VALUES_PER_TASK}").isEmpty():
        cumulative = value_counts.selectExpr(
            "*",
            f"sum(copies) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY value) AS covered",
        )
    else:
        cumulative = with_position(
            value_counts, ["value"], key_cols, weight="copies"
        ).selectExpr("*", "position + copies AS covered")
    return aggregate(
        cumulative.groupBy(*key_cols),
        below="min(value) FILTER (WHERE covered > floor(place))",
        above="min(value) FILTER (WHERE covered > ceil(place))",
    ).selectExpr(
        *by, "quantile", "below + (above - below) * (place - floor(place)) AS value"
    )


def _estimate_quantile_bounds(
    df: DataFrame, by: Sequence[str], quantiles: Sequence[float], accuracy: int
) -> DataFrame:
    margin = 3 / accuracy
    probabilities = ", ".join(
        double(min(max(q + offset, 0), 1))
        for q in quantiles
        for offset in (-margin, margin)
    )
    sketch_expr = f"percentile_approx(value, array({probabilities}), {accuracy})"
    approx_quantiles = aggregate(df.groupBy(*by), n="count(*)", edges=sketch_expr)
    bounds = [
        {
            "quantile": double(q),
            "place": f"(n - 1) * {double(q)}",
            "low": f"edges[{2 * index}]",
            "high": f"edges[{2 * index + 1}]",
        }
        for index, q in enumerate(quantiles)
    ]
    return approx_quantiles.selectExpr(
        *by,
        f"n * {double(2 * (margin + 1 / accuracy))} AS most_inside",
        explode_records(bounds),
    )
