"""Customer tables updated incrementally from a stream or named batches of invoice lines.

Any purchase can change every customer's recency. The tables therefore store each customer's last date and
compute recency at read time, so a batch only rewrites the customers it contains.
"""

from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession

from patronmap.functions.dates import to_utc_date
from patronmap.operators import features
from patronmap.operators.cleaning import (
    SALE_COLUMNS,
    clean_lines,
    filter_usable_lines,
    deduplicate_feed,
)
from patronmap.operators.relational import create_literal_table
from patronmap.operators.scoring import SegmentModel
from patronmap.sources.files import (
    list_committed_folders,
    write_committed_folder,
    write_table,
)
from patronmap.sources.keyed import KeyedTable
from patronmap.streaming.runner import create_empty_batch, run_on_new_lines
from patronmap.streaming.totals import RunningTotals
from patronmap.workspace import materialise, new_folder_path

# Invoice line columns that no feature depends on.
_UNUSED_COLUMNS = ("sent_at", "description", "country", "unit_price")


def track_rfm(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert customer totals for each micro-batch and return the current baseline features for all customers."""
    state = RunningTotals(feed.sparkSession, folder)
    lines = filter_usable_lines(feed).drop("stock_code", *_UNUSED_COLUMNS)
    run_on_new_lines(
        lines,
        lambda new_lines, batch_id: state.add(
            features.build_order_ledger(new_lines), batch_id
        ),
        folder,
        trigger_interval,
    )
    totals = state.totals.read() or features.aggregate_customer_totals(
        features.build_order_ledger(create_empty_batch(lines))
    )
    metrics = features.compute_baseline_metrics(totals).selectExpr(
        "* EXCEPT (avg_ticket)", "last_day AS last_date"
    )
    return features.with_recency(metrics)


def track_clusters(
    history: DataFrame,
    feed: DataFrame,
    model: SegmentModel,
    folder: str,
    trigger_interval: str | None = None,
) -> DataFrame:
    """Backfill the cluster table from `history`, rescore each micro-batch's customers, and return the table.

    Customers who become heavy returners are deleted, and reinserted if later purchases requalify them.
    """
    if "recency_days" in model.scaler.features:
        raise ValueError(
            "A model that uses recency_days would have to rescore every customer in every batch"
        )
    state = RunningTotals(feed.sparkSession, folder)
    clusters = KeyedTable(feed.sparkSession, f"{folder}/clusters", ["customer_id"])

    def rescore(lines: DataFrame, version: int) -> None:
        buyer_metrics = features.compute_buyer_metrics(
            state.add(features.build_full_ledger(lines), version)
        )
        clusters.upsert(
            model.transform(buyer_metrics),
            version,
            delete_if=features.IS_HEAVY_RETURNER,
        )

    if not clusters.exists():
        rescore(clean_lines(history), version=0)
    run_on_new_lines(
        clean_lines(feed).drop(*_UNUSED_COLUMNS),
        lambda new_lines, batch_id: rescore(new_lines, batch_id + 1),
        folder,
        trigger_interval,
    )
    return clusters.read().select("customer_id", *model.scaler.features, "cluster")


class FeatureTable:
    """The customer feature table, built incrementally from named batches of raw lines merged in any order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._log = f"{folder}/batches"
        self._state = RunningTotals(spark, folder)
        self._features = KeyedTable(spark, f"{folder}/features", ["customer_id"])
        self._seen = KeyedTable(spark, f"{folder}/seen_lines", ["line_id"])

    def batches(self) -> list[str]:
        """Return the names of the merged batches in commit order."""
        return [
            unquote(folder.partition("-")[2])
            for folder in list_committed_folders(self._spark, self._log)
        ]

    def merge(self, lines: DataFrame, batch_name: str) -> None:
        """Upsert or delete the customers in a batch. Do nothing if `batch_name` has already been merged."""
        if batch_name not in self.batches():
            self._apply(
                lines,
                batch_name,
                create_literal_table(self._spark, [], "line_id bigint"),
            )

    def merge_months(self, feed: DataFrame) -> None:
        """Merge feed lines with an unseen `line_id`, in one batch per UTC month of `sent_at`.

        Lines may arrive at any time. Late-arriving lines for an already merged month form an additional batch.
        """
        lines_with_month = feed.selectExpr(
            "line_id",
            *SALE_COLUMNS,
            f"trunc({to_utc_date('sent_at')}, 'month') AS month",
        )
        pending_lines = materialise(deduplicate_feed(lines_with_month))
        seen_lines = self._seen.read(before=len(self.batches()), keys_of=pending_lines)
        if seen_lines is not None:
            pending_lines = pending_lines.join(seen_lines, "line_id", "left_anti")
        # Stage the feed partitioned by month so that each batch scans only its own partition.
        staged_lines = write_table(
            pending_lines,
            new_folder_path(self._spark, "months"),
            partition_by=["month"],
        )
        for (month,) in sorted(staged_lines.select("month").distinct().collect()):
            lines = staged_lines.filter(f"month = DATE '{month}'")
            self._apply(lines, str(month), lines.select("line_id"))

    def read(self) -> DataFrame:
        """Return the features of every qualifying customer, equivalent to a full recompute over all merged lines."""
        version = len(self.batches())
        if not version:
            raise LookupError("No batch has been merged into the feature table")
        reference_date = features.get_max_date_literal(
            self._state.totals.read(before=version), "last_purchase"
        )
        return features.with_recency(
            self._features.read(before=version), reference_date
        )

    def _apply(self, lines: DataFrame, batch_name: str, line_ids: DataFrame) -> None:
        """Apply a batch, then commit it to the log. Uncommitted writes are invisible and the next batch overwrites them."""
        version = len(self.batches())
        self._seen.upsert(line_ids, version)
        buyer_metrics = features.compute_buyer_metrics(
            self._state.add(features.build_full_ledger(clean_lines(lines)), version)
        )
        self._features.upsert(
            buyer_metrics, version, delete_if=features.IS_HEAVY_RETURNER
        )
        log_entry = create_literal_table(
            self._spark, [[version, batch_name]], "version bigint, batch string"
        )
        write_committed_folder(
            log_entry, f"{self._log}/{version:012d}-{quote(batch_name, safe='')}"
        )
