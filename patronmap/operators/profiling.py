"""Column profiling and summary statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

from patronmap.functions.numbers import double, sample_kurtosis, sample_skew
from patronmap.functions.rows import aggregate, explode_records
from patronmap.operators.quantiles import compute_exact_quantiles
from patronmap.operators.relational import create_literal_table, unpivot_features

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def column_profile(
    df: DataFrame, stages: Mapping[str, str], dates: Sequence[str] = ()
) -> DataFrame:
    """Count rows, nulls and exact distinct values per column, over the rows that match each stage's condition.

    Null counts as a distinct value. `dates` lists the columns that hold dates, regardless of their data type.
    Value counts for all columns are computed in a single scan.
    """
    columns = df.columns
    numeric_columns = get_numeric_columns(df)
    flagged = df.selectExpr(
        "*", *(f"{condition} AS in_{stage}" for stage, condition in stages.items())
    )
    value_counts = aggregate(
        flagged.groupingSets([[name] for name in columns], *columns),
        **{f"{stage}_rows": f"count_if(in_{stage})" for stage in stages},
    )

    def build_stat_exprs(stage: str, name: str) -> dict[str, str]:
        # The grouping sets count every row once per column.
        row_count = f"nvl(sum({stage}_rows), 0) DIV {len(columns)}"
        null_count = f"{row_count} - nvl(sum(if({name} IS NULL, 0, {stage}_rows)), 0)"
        return {
            "stage": f"'{stage}'",
            "column_name": f"'{name}'",
            "kind": (
                "'date'"
                if name in dates
                else "'numeric'" if name in numeric_columns else "'categorical'"
            ),
            "row_count": row_count,
            "null_count": null_count,
            "distinct_values": f"count_if({name} IS NOT NULL AND {stage}_rows > 0) + least({null_count}, 1)",
        }

    return value_counts.selectExpr(
        explode_records(
            [build_stat_exprs(stage, name) for stage in stages for name in columns]
        )
    )


def describe(
    df: DataFrame, columns: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per requested column (`feature`) with its count, range, moments and exact named quantiles."""
    unpivoted = unpivot_features(df, columns)
    moments = aggregate(
        unpivoted.groupBy("feature"),
        count="count(value)",
        min="min(value)",
        max="max(value)",
        mean="avg(value)",
        population_std="stddev_pop(value)",
        sample_std="stddev_samp(value)",
        skew=sample_skew("value"),
        kurtosis=sample_kurtosis("value"),
    )
    quantile_values = aggregate(
        compute_exact_quantiles(
            unpivoted, ["feature"], list(quantiles.values())
        ).groupBy("feature"),
        **{
            name: f"max(value) FILTER (WHERE quantile = {double(q)})"
            for name, q in quantiles.items()
        },
    )
    features = create_literal_table(
        df.sparkSession, [[name] for name in columns], "feature string"
    )
    return (
        features.join(moments, "feature", "left")
        .join(quantile_values, "feature", "left")
        .fillna({"count": 0})
    )


def sketch_columns(df: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Count non-null values and estimate distinct counts and quartiles per column, in one scan and fixed memory."""
    numeric_columns = get_numeric_columns(df)

    def build_stat_exprs(name: str) -> dict[str, str]:
        sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {DISTINCT_SKETCH_BITS})"
        quartiles = _sketch_quantiles(name, QUARTILES, rank_error)
        return {
            "column_name": f"'{name}'",
            "non_null": f"count({name})",
            "distinct_values": f"hll_sketch_estimate({sketch})",
            **(
                quartiles
                if name in numeric_columns
                else dict.fromkeys(quartiles, "double(NULL)")
            ),
        }

    return df.selectExpr(
        explode_records([build_stat_exprs(name) for name in df.columns])
    )


def sketch_cluster_quantiles(
    customers: DataFrame,
    features: Sequence[str],
    quantiles: Mapping[str, float],
    rank_error: float = 0.002,
) -> DataFrame:
    """Estimate the named quantiles of each feature per cluster in one pass."""
    grouped = unpivot_features(customers, features, keep=["cluster"]).groupBy(
        "cluster", "feature"
    )
    return aggregate(
        grouped,
        customers="count(*)",
        **_sketch_quantiles("value", quantiles, rank_error),
    )


def _sketch_quantiles(
    column: str, quantiles: Mapping[str, float], rank_error: float
) -> dict[str, str]:
    probabilities = ", ".join(map(double, quantiles.values()))
    sketch = f"percentile_approx(double({column}), array({probabilities}), {round(1 / rank_error)})"
    return {label: f"{sketch}[{index}]" for index, label in enumerate(quantiles)}
