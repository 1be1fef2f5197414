"""Helpers for building small synthetic corpora and reading the sample tables."""

import random
from collections import Counter

import duckdb
import pyarrow.parquet as pq

from patronmap.operators.relational import create_literal_table

# Column names that the operators use internally, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "document",
        "digest",
        "salt",
        "line",
        "root",
        "fingerprint",
        "kept",
        "shard",
        "score",
        "rejected",
    ),
    *(
        "statistics",
        "n_words",
        "hit_words",
        "before",
        "host",
        "verdict",
        "section",
        "a.b",
        "odd `name`",
    ),
)


def prose(seed, n_words, alphabet="abcdefghijklmnopqrstuvwxyz"):
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_edge_case_rows():
    """Return (doc_id, text) rows that cover edge cases.

    Includes null, empty, blank, whitespace-free and very long texts; null, negative and duplicate ids;
    and a duplicate row.
    """
    return [
        (1, None),
        (2, ""),
        (3, " \n\t\n"),
        (4, prose(4, 40)),
        (4, prose(4, 40)),
        (5, prose(5, 30)),
        (5, prose(6, 30)),
        (None, prose(7, 25)),
        (None, None),
        (-8, "12 34 !?"),
        (9, "ÉTÉ Été 你好 \U0001f642 e\u0301\u00a0x\x00y <|endoftext|> it's"),
        (10, "\n".join(prose(100 + line, 600) for line in range(50))),
        (2**40, "z" * 3000),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    df = create_literal_table(spark, rows, schema).repartition(3)
    return df.selectExpr(
        "*",
        *(
            f"'extra' AS `{name.replace('`', '``')}`"
            for name in CONFLICTING_COLUMN_NAMES
        ),
    )


def counted(df, *columns):
    """Collect the selected columns into a Counter of rows for order-independent comparison."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def read_sample_table(data_dir, name):
    """Read a sample table as a list of dicts."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_matches_duckdb(df, statement, data_dir):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB statement."""
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(statement)
        assert df.columns == expected.columns
        assert counted(df, "*") == Counter(expected.fetchall())
