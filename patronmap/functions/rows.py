"""SQL expression helpers for aliasing columns, aggregating and generating rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list from a mapping of column names to SQL expressions."""
    return [f"{expression} AS {name}" for name, expression in expressions.items()]


def aggregate(grouped: GroupedData, **expressions: str) -> DataFrame:
    """Return one row per group, with a column for each named SQL aggregate expression."""
    return grouped.agg(*map(F.expr, alias_expressions(expressions)))


def explode_records(records: Sequence[Mapping[str, str]]) -> str:
    """Build a SQL generator that explodes each input row into one row per name-to-expression mapping."""
    structs = (f"struct({', '.join(alias_expressions(record))})" for record in records)
    return f"inline(array({', '.join(structs)}))"
