"""Feature scaling: (value - shift) / scale, fitted on one table and applicable to any other."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from patronmap.functions.numbers import double
from patronmap.functions.rows import alias_expressions


def all_finite(numbers: Sequence[float | None]) -> bool:
    """Return True if no number is None, NaN or infinite."""
    return all(number is not None and math.isfinite(number) for number in numbers)


@dataclass(frozen=True)
class Scaler:
    """A fitted scaler with a shift and a scale for each feature."""

    features: Sequence[str]
    shifts: Sequence[float]
    scales: Sequence[float]

    def __post_init__(self) -> None:
        if not (
            0 < len(self.features) == len(self.shifts) == len(self.scales)
            and all(self.features)
        ):
            raise ValueError(
                "Malformed model: it needs features, and one shift and scale for each"
            )
        if not all_finite([*self.shifts, *self.scales]) or 0 in self.scales:
            raise ValueError(
                "Malformed model: shifts and scales must be finite, and no scale may be 0"
            )

    @classmethod
    def identity(cls, features: Sequence[str]) -> "Scaler":
        """Create a scaler that leaves the features unchanged."""
        return cls(features, [0.0] * len(features), [1.0] * len(features))

    def widened(self, features: Sequence[str]) -> "Scaler":
        """Return a scaler extended to `features`, leaving any new features unscaled."""
        fitted_params = dict(zip(self.features, zip(self.shifts, self.scales)))
        return Scaler(
            features, *zip(*(fitted_params.get(name, (0.0, 1.0)) for name in features))
        )

    def formulas(self) -> list[str]:
        """Return the SQL scaling expression for each feature."""
        return [
            f"({name} - {double(shift)}) / {double(scale)}"
            for name, shift, scale in zip(self.features, self.shifts, self.scales)
        ]

    def transform(self, df: DataFrame, prefix: str = "") -> DataFrame:
        """Replace the feature columns with their scaled values, or add new columns if `prefix` is given."""
        self.require_features(df)
        scaled_exprs = {
            prefix + name: expr for name, expr in zip(self.features, self.formulas())
        }
        return df.selectExpr(
            *alias_expressions({**{name: name for name in df.columns}, **scaled_exprs})
        )

    def require_features(self, df: DataFrame) -> None:
        """Raise ValueError if any feature column is missing from `df`."""
        missing = [name for name in self.features if name not in df.columns]
        if missing:
            raise ValueError(
                f"The model needs features that the table lacks: {', '.join(missing)}"
            )


def fit_standard_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that standardises to mean 0 and population standard deviation 1. Constant features map to 0."""
    stats = _compute_feature_stats(df, features)
    shifts = [stat.mean if stat.high > stat.low else stat.low for stat in stats]
    return Scaler(
        features,
        shifts,
        [stat.deviation if stat.high > stat.low else 1.0 for stat in stats],
    )


def fit_min_max_scaler(df: DataFrame, features: Sequence[str]) -> Scaler:
    """Fit a scaler that rescales to the range [0, 1]. Constant features map to 0."""
    stats = _compute_feature_stats(df, features)
    return Scaler(
        features,
        [stat.low for stat in stats],
        [stat.high - stat.low or 1.0 for stat in stats],
    )


def _compute_feature_stats(df: DataFrame, features: Sequence[str]) -> Row:
    """Compute `low`, `high`, `mean` and `deviation` for each feature. All are 0 for an empty DataFrame."""
    agg_functions = {
        "low": "min",
        "high": "max",
        "mean": "avg",
        "deviation": "stddev_pop",
    }

    def stats_expr(feature: str) -> str:
        fields = (
            f"coalesce({function}(double({feature})), 0D) AS {name}"
            for name, function in agg_functions.items()
        )
        return f"struct({', '.join(fields)}) AS {feature}"

    return df.selectExpr(*map(stats_expr, features)).first()
