"""Bootstrap confidence intervals for group means, with each resample distributed across tasks."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import (
    list_column_to_matrix,
    columns_to_matrix,
    matrix_to_list_array,
    column_to_numpy,
)
from patronmap.operators.blocks import get_block_count, random_block_id
from patronmap.operators.relational import unpivot_features


def bootstrap_mean_intervals(
    customers: DataFrame,
    group_column: str,
    features: Sequence[str],
    num_resamples: int = 1000,
    confidence: float = 0.95,
    seed: int = 42,
) -> DataFrame:
    """Return the `customers` count, exact `mean` and percentile interval (`low`, `high`) per group and `feature`."""
    tail_probability = (1 - confidence) / 2
    bounds = (
        unpivot_features(
            _resampled_sums(customers, group_column, features, num_resamples, seed),
            features,
            keep=[group_column, "resample"],
        )
        .groupBy(group_column, "feature", "resample")
        .agg(F.sum("value").alias("total"))
        .groupBy(group_column, "feature")
        .agg(
            F.percentile("total", [tail_probability, 1 - tail_probability]).alias(
                "bounds"
            )
        )
    )
    exact_stats = (
        unpivot_features(customers, features, keep=[group_column])
        .groupBy(group_column, "feature")
        .agg(
            *map(
                F.expr,
                (
                    "count(*) AS n",
                    "avg(value) AS mean",
                    "min(value) AS min",
                    "max(value) AS max",
                ),
            )
        )
    )
    # A mean must lie within [min, max]; clamp it so that floating-point summation error cannot push it outside.
    mean_exprs = {"mean": "mean", "low": "bounds[0] / n", "high": "bounds[1] / n"}
    clamped_exprs = (
        f"least(greatest({expr}, min), max) AS {name}"
        for name, expr in mean_exprs.items()
    )
    return exact_stats.join(bounds, [group_column, "feature"]).selectExpr(
        group_column, "feature", "n AS customers", *clamped_exprs
    )


def _resampled_sums(
    customers: DataFrame,
    group_column: str,
    features: Sequence[str],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Compute each block's partial feature sums per group and `resample`.

    Each resample is drawn with replacement and has the same size as its group. Draws are first allocated to the
    group's blocks using a multinomial weighted by block size; each block then samples its allocation.
    """

    def allocate_draws(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by("block")
        sizes = column_to_numpy(blocks, "count")
        draw_counts = np.random.default_rng(seed).multinomial(
            sizes.sum(), sizes / sizes.sum(), num_resamples
        )
        return blocks.select([group_column, "block"]).append_column(
            "draws", matrix_to_list_array(draw_counts.T)
        )

    def resample_block(block: pa.Table, allocation: pa.Table) -> pa.Table:
        values = columns_to_matrix(block.sort_by("customer_id"), features)
        rng = np.random.default_rng([seed, block["block"][0].as_py(), len(values)])
        sums = [
            np.bincount(
                rng.integers(len(values), size=draw_count), minlength=len(values)
            )
            @ values
            for draw_count in list_column_to_matrix(allocation, "draws")[0]
        ]
        group_keys = pa.repeat(block[group_column][0], num_resamples)
        return pa.table(
            {
                group_column: group_keys,
                "resample": np.arange(num_resamples),
                **dict(zip(features, np.transpose(sums))),
            }
        )

    num_blocks = get_block_count(customers.count())
    with_block = customers.select(
        group_column,
        random_block_id(num_blocks).alias("block"),
        "customer_id",
        *features,
    )
    group_ddl = f"{group_column} {dict(with_block.dtypes)[group_column]}"
    block_sizes = with_block.groupBy(group_column, "block").count()
    allocations = block_sizes.groupBy(group_column).applyInArrow(
        allocate_draws, f"{group_ddl}, block int, draws array<bigint>"
    )
    grouped_customers, grouped_allocations = (
        df.repartition(num_blocks, group_column, "block").groupBy(group_column, "block")
        for df in (with_block, allocations)
    )
    sums_ddl = ", ".join(f"{name} double" for name in features)
    return grouped_customers.cogroup(grouped_allocations).applyInArrow(
        resample_block, f"{group_ddl}, resample bigint, {sums_ddl}"
    )
