"""Running data quality metrics for the feed, aggregated by the UTC date of `sent_at`."""

from pyspark.sql import DataFrame

from patronmap.functions.dates import is_valid_date, parse_readable_date, to_utc_date
from patronmap.functions.rows import aggregate, alias_expressions
from patronmap.operators.cleaning import CLEANING_RULES, IS_CLEAN
from patronmap.sources.keyed import KeyedTable
from patronmap.streaming.runner import create_empty_batch, run
from patronmap.workspace import materialise

COUNTED_RULES = (
    "no_customer",
    "unreadable_date",
    "price_not_positive",
    "code_not_digits",
)

# Each metric counts the distinct lines matching its predicate. A line can match several predicates.
LINE_COUNTS = {
    "line_count": "true",
    **{rule: CLEANING_RULES[rule] for rule in COUNTED_RULES},
    "backdated": f"{is_valid_date('invoice_date')} AND {parse_readable_date('invoice_date')} < {to_utc_date('sent_at')}",
    "kept": IS_CLEAN,
}


def monitor_feed(
    feed: DataFrame, folder: str, trigger_interval: str | None = None
) -> DataFrame:
    """Upsert daily metrics for each micro-batch, including arbitrarily late data, and return the current table.

    Each `sent_day` row has the total `deliveries`, including duplicates, and the `LINE_COUNTS` metrics.
    """
    seen_lines = KeyedTable(feed.sparkSession, f"{folder}/seen_lines", ["line_id"])
    quality_table = KeyedTable(feed.sparkSession, f"{folder}/quality", ["sent_day"])
    flagged_lines = feed.selectExpr(
        "line_id",
        f"{to_utc_date('sent_at')} AS sent_day",
        *alias_expressions(LINE_COUNTS),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_counts = materialise(
            _compute_daily_counts(batch_df, seen_lines.insert_new(batch_df, batch_id))
        )
        previous_counts = quality_table.read(before=batch_id, keys_of=batch_counts)
        quality_table.upsert(
            (
                batch_counts
                if previous_counts is None
                else _sum_counts_by_day(previous_counts.unionByName(batch_counts))
            ),
            batch_id,
        )

    run(flagged_lines.writeStream.foreachBatch(process_batch), folder, trigger_interval)
    return quality_table.read() or _compute_daily_counts(
        create_empty_batch(flagged_lines), create_empty_batch(flagged_lines)
    )


def _compute_daily_counts(
    delivered_lines: DataFrame, new_lines: DataFrame
) -> DataFrame:
    delivery_counts = delivered_lines.selectExpr("sent_day", "1 AS deliveries")
    line_counts = new_lines.selectExpr(
        "sent_day", *(f"int({name}) AS {name}" for name in LINE_COUNTS)
    )
    return _sum_counts_by_day(
        delivery_counts.unionByName(line_counts, allowMissingColumns=True)
    )


def _sum_counts_by_day(counts: DataFrame) -> DataFrame:
    sum_exprs = {name: f"nvl(sum({name}), 0)" for name in ("deliveries", *LINE_COUNTS)}
    return aggregate(counts.groupBy("sent_day"), **sum_exprs)
