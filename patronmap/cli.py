"""Command-line interface: `python -m patronmap train ...` and `python -m patronmap predict ...`."""

import argparse
import logging
import os
from collections.abc import Sequence
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from patronmap import commands
from patronmap.session import build_session
from patronmap.sources.database import (
    JDBC_URL_SETTING,
    CatalogTable,
    SqlTable,
    get_sql_table,
)
from patronmap.sources.models import load_model, load_named_model

PASSWORD_ENV_VAR = "PATRONMAP_JDBC_PASSWORD"


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse a case-insensitive command and its options. Print the usage and exit on invalid arguments."""
    parser = argparse.ArgumentParser(
        prog="patronmap", description="Train a customer segment model, or apply it."
    )
    parser.add_argument("command", type=str.lower, choices=("train", "predict"))
    parser.add_argument(
        "--input",
        required=True,
        help="a CSV export, a folder of them, or a Parquet table",
    )
    parser.add_argument(
        "--format",
        choices=get_args(commands.InputFormat),
        default="csv",
        help="what --input holds",
    )
    parser.add_argument(
        "--model", required=True, help="the folder in which train saves the model"
    )
    parser.add_argument(
        "--model-name",
        help="predict with this row of saved_models.parquet in the --model folder",
    )
    parser.add_argument(
        "--table", default="scored_customers", help="the table that predict replaces"
    )
    target_group = parser.add_mutually_exclusive_group()
    target_group.add_argument(
        "--jdbc-url",
        help=f"the database of that table, if not the session's {JDBC_URL_SETTING}",
    )
    target_group.add_argument(
        "--catalog",
        action="store_true",
        help="keep that table in Spark's catalog and warehouse",
    )
    parser.add_argument(
        "--jdbc-option",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="NAME=VALUE",
        help=f"a connection option such as user=shop; a password is best given in {PASSWORD_ENV_VAR}",
    )
    parser.add_argument(
        "--output", help="the folder below which unreadable input is set aside"
    )
    return parser.parse_args(argv)


def run_command(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    needs_target: bool = False,
) -> DataFrame:
    """Run `train` or `predict`, and return the labelled customers.

    With `needs_target`, `predict` exits instead of falling back to a table that may not outlive this process.
    """
    args = parse_arguments(argv)
    spark = spark or build_session()

    def load_lines() -> DataFrame:
        return commands.load_invoice_lines(spark, args.input, args.format, args.output)

    if args.command == "train":
        return commands.train(load_lines(), args.model)
    table = _resolve_target_table(spark, args, needs_target)
    if args.model_name:
        model = load_named_model(spark, args.model, args.model_name)
    else:
        model = load_model(spark, args.model)
    return commands.predict(load_lines(), model, table)


def main() -> None:
    """Run the CLI and log the number of labelled customers."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("patronmap").setLevel(logging.INFO)
    logging.getLogger(__name__).info(
        "Labelled %d customers", run_command(needs_target=True).count()
    )


def _resolve_target_table(
    spark: SparkSession, args: argparse.Namespace, needs_target: bool
) -> SqlTable:
    if args.catalog:
        return CatalogTable(args.table)
    if needs_target and not (args.jdbc_url or spark.conf.get(JDBC_URL_SETTING, None)):
        raise SystemExit(
            f"predict needs somewhere to publish: give --jdbc-url or --catalog, or set {JDBC_URL_SETTING}"
        )
    password_option = (
        {"password": os.environ[PASSWORD_ENV_VAR]}
        if PASSWORD_ENV_VAR in os.environ
        else {}
    )
    return get_sql_table(
        spark, args.table, args.jdbc_url, {**password_option, **dict(args.jdbc_option)}
    )


def _parse_key_value(option: str) -> tuple[str, str]:
    key, value = option.split("=", 1)
    return key, value
