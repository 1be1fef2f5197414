"""Skew-tolerant joins, row numbering and reshaping."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from patronmap.functions.rows import aggregate, explode_records
from patronmap.workspace import materialise, parallelism

BROADCAST_BYTES = 32 * 2**20

# Keys with more rows than this are salted. They are detected from a sample with about 100 rows per salt.
ROWS_PER_SALT = 1_000_000
SAMPLED_PER_SALT = 100

# Bloom filter sizing: keys per 64-bit word, with the word count capped so the filter can be broadcast.
KEYS_PER_WORD = 8
MAX_FILTER_WORDS = 2**20


def is_broadcastable(df: DataFrame) -> bool:
    """Scan a materialised DataFrame and return whether its estimated size is within the broadcast threshold."""
    row_bytes = " + ".join(
        [
            "16L",
            *(_estimated_size_expr(field.name, field.dataType) for field in df.schema),
        ]
    )
    return df.selectExpr(f"nvl(sum({row_bytes}), 0)").first()[0] <= BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialised DataFrame if it is within the broadcast threshold."""
    return F.broadcast(df) if is_broadcastable(df) else df


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `rows`, whose join keys may be skewed, to a materialised `lookup` that has few rows per key.

    Uses a broadcast join if the lookup is small and a salted join otherwise: each hot key is split across
    as many salts as it needs, and its lookup rows are replicated for each salt. The salt is a hash of the row
    and its partition ID, so duplicate rows are also distributed and salting is deterministic across task retries.
    """
    on = list(on)
    if is_broadcastable(lookup):
        return rows.join(F.broadcast(lookup), on, how)
    sampled = rows.sample(SAMPLED_PER_SALT / ROWS_PER_SALT, seed=0)
    hot_keys = materialise(
        aggregate(
            sampled.groupBy(on), salts=f"ceil(count(*) / {SAMPLED_PER_SALT})"
        ).filter("salts > 1")
    )
    salted = rows.join(broadcast_if_small(hot_keys), on, "left").selectExpr(
        *rows.columns,
        "pmod(hash(hash(*), spark_partition_id()), nvl(salts, 1)) AS salt",
    )
    replicated_lookup = lookup.join(hot_keys, on, "left").selectExpr(
        *lookup.columns, "explode(sequence(0L, nvl(salts, 1) - 1)) AS salt"
    )
    return salted.join(replicated_lookup.hint("merge"), [*on, "salt"], how).drop("salt")


def semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join `rows` to the materialised `keys` table on all columns of `keys`.

    If `keys` is too large to broadcast, a broadcast Bloom filter drops most unmatched rows before the shuffle.
    """
    if is_broadcastable(keys):
        return rows.join(F.broadcast(keys), keys.columns, "left_semi")
    # Cast the join keys first: equal values only hash identically if they have the same type.
    cast_keys = (
        f"try_cast({name} AS {rows.schema[name].dataType.simpleString()})"
        for name in keys.columns
    )
    key_hash = f"xxhash64({', '.join(cast_keys)})"
    word_index = f"pmod({key_hash} >> 12, {min(keys.count() // KEYS_PER_WORD + 1, MAX_FILTER_WORDS)})"
    bitmask = f"((1L << int({key_hash} & 63)) | (1L << int(({key_hash} >> 6) & 63)))"
    bloom_filter = aggregate(
        keys.groupBy(F.expr(word_index).alias("filter_word")),
        filter_bits=f"bit_or({bitmask})",
    )
    might_contain = F.expr(
        f"filter_word = {word_index} AND ({bitmask} & ~filter_bits) = 0"
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "left_semi").join(
        keys, keys.columns, "left_semi"
    )


def with_position(
    rows: DataFrame,
    order: Sequence[Column | str],
    within: Sequence[str] = (),
    weight: str = "1",
) -> DataFrame:
    """Add `position`: the sum of `weight` over the group's preceding rows in `order`, by default a 0-based index.

    Scales to groups of any size. Rows are range partitioned, numbered within each partition,
    and then offset by the total of the preceding partitions.
    """
    partitioned = materialise(
        rows.repartitionByRange(*within, *order).selectExpr(
            "*", "spark_partition_id() AS range_no"
        )
    )

    def sum_preceding(
        value: str, partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.expr(f"sum({value})").over(window), F.lit(0))

    key_cols = [*within, "range_no"]
    sizes = aggregate(partitioned.groupBy(key_cols), size=f"sum({weight})")
    offsets = sizes.select(
        *key_cols, sum_preceding("size", within, ["range_no"]).alias("range_start")
    )
    numbered = partitioned.withColumn(
        "range_place", sum_preceding(weight, key_cols, order)
    )
    return numbered.join(offsets, key_cols).selectExpr(
        *rows.columns, "range_start + range_place AS position"
    )


def spread(customers: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Repartition customers across all cores. Spark sizes tasks by bytes, under-parallelising small, CPU-heavy rows."""
    return customers.repartition(
        max(parallelism(customers.sparkSession), min_tasks), "customer_id"
    )


def get_top_rows(
    rows: DataFrame, order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the top `count` rows by `order` with a leading 0-based `position`. Each task keeps only `count` rows."""
    position = F.row_number().over(Window.orderBy(*order)) - 1
    return rows.orderBy(*order).limit(count).select(position.alias("position"), "*")


def unpivot_features(
    rows: DataFrame, names: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the named numeric columns to long format: the `keep` columns, `feature` and `value`."""
    return rows.selectExpr(
        *keep,
        explode_records(
            [{"feature": f"'{name}'", "value": f"double({name})"} for name in names]
        ),
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a local relation of settings or fitted parameters. It is embedded in the plan and needs no task to read."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _estimated_size_expr(value: str, kind: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16L",
                *(
                    _estimated_size_expr(f"{value}.{field.name}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        return f"nvl(aggregate({value}, 24L, (total, item) -> total + {_estimated_size_expr('item', kind.elementType)}), 8)"
    return (
        f"8 + nvl(octet_length({value}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8"
    )
