"""Aggregate customer totals incrementally, without rescanning earlier invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.functions.rows import aggregate
from patronmap.operators.features import COMBINED_TOTALS, aggregate_customer_totals
from patronmap.sources.keyed import KeyedTable
from patronmap.workspace import materialise


class RunningTotals:
    """Per-customer running totals, and the distinct invoices and products already counted in them.

    Invoices and products are stored one per row rather than as a set per customer, to avoid skew from
    large resellers. Totals are also retained for excluded customers, who may qualify again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.totals = KeyedTable(spark, f"{folder}/totals", ["customer_id"])
        self.counted = KeyedTable(
            spark, f"{folder}/counted", ["customer_id", "is_product", "code"]
        )

    def add(self, ledger: DataFrame, version: int) -> DataFrame:
        """Merge a batch's ledger into the state preceding `version` and return the affected customers' totals."""
        entries = materialise(
            ledger.selectExpr(
                "*",
                "product IS NOT NULL AS is_product",
                "coalesce(product, invoice_no) AS code",
            )
        )
        existing_keys = self.counted.read(before=version, keys_of=entries)
        if existing_keys is None:
            entries = entries.withColumn("is_first", F.lit(True))
        else:
            joined = entries.join(
                existing_keys.withColumn("is_first", F.lit(False)),
                self.counted.key,
                "left",
            )
            entries = materialise(joined.fillna({"is_first": True}))
        self.counted.upsert(
            entries.filter("is_first").select(self.counted.key), version
        )

        updated_totals = materialise(
            aggregate_customer_totals(entries, is_new="is_first")
        )
        previous_totals = self.totals.read(before=version, keys_of=updated_totals)
        if previous_totals is not None:
            updated_totals = materialise(
                aggregate(
                    previous_totals.unionByName(updated_totals).groupBy("customer_id"),
                    **COMBINED_TOTALS,
                )
            )
        self.totals.upsert(updated_totals, version)
        return updated_totals
