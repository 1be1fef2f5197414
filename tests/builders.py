"""Test data builders. All customers, products and sales are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from patronmap.operators.relational import create_literal_table
from patronmap.sources.tables import LINE_COLUMNS, to_ddl_schema

ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}
LINE_SCHEMA = pa.schema(
    {name: ARROW_TYPES[dtype] for name, dtype in LINE_COLUMNS.items()}
)
FEED_SCHEMA = pa.schema(
    [("line_id", pa.int64()), ("sent_at", pa.timestamp("us", "UTC")), *LINE_SCHEMA]
)
XY = ("x", "y")

# Seventeen invoice lines that together cover every cleaning rule and every branch of the feature logic.
SHOP_EXPORT = """\
InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country,
1001,100,MUG,2,1-Dec-16,5.0,1,United Kingdom,
1001,200,CAFÉ SET,4,1-Dec-16,2.5,1,United Kingdom,
1002,100,MUG,6,11-Dec-16,5.0,1,United Kingdom,
C1003,100,MUG,-1,12-Dec-16,5.0,1,United Kingdom,
1004,300,,3,21-Dec-16,4.0,2,France,
C1005,100,MUG,-2,15-Jan-17,5.0,3,France,
1006,100,MUG,20,31-Dec-16,5.0,4,Germany,
C1007,100,MUG,-19,2-Jan-17,5.0,4,Germany,
1008,100,MUG,1,5-Dec-16,5.0,,Spain,
1009,POST,POSTAGE,1,6-Dec-16,18.0,5,Spain,
1009,100A,MUG RED,1,6-Dec-16,5.0,5,Spain,
1009,400,SAMPLE,9,6-Dec-16,0.0,5,Spain,
1010,200,CAFÉ SET,2,7-Dec-16,2.5,6,Spain,
1010,200,CAFÉ SET,2,7-Dec-16,2.5,6,Spain,
1011,200,CAFÉ SET,-1,9-Dec-16,2.5,6,Spain,
1012,300,PLATE,1,8-Dec-16,4.0,7,Spain,
C1013,300,PLATE,-2,9-Dec-16,4.0,7,Spain,
"""


def line(customer_id=1, invoice_no="1", **overrides) -> dict:
    """Build a valid invoice line with optional column overrides."""
    defaults = {
        "stock_code": "100",
        "description": "mug",
        "quantity": 1,
        "invoice_date": "7-Mar-23",
        "unit_price": 2.5,
    }
    return {
        "invoice_no": invoice_no,
        **defaults,
        "customer_id": customer_id,
        "country": "Northland",
        **overrides,
    }


def make_feed_line(line_id: int, sent_at: str, *key, **overrides) -> dict:
    """Build an invoice feed record, interpreting `sent_at` as UTC."""
    return {
        "line_id": line_id,
        "sent_at": datetime.fromisoformat(sent_at).replace(tzinfo=UTC),
        **line(*key, **overrides),
    }


def make_lines_df(spark, lines):
    return create_literal_table(
        spark,
        [[row[name] for name in LINE_COLUMNS] for row in lines],
        to_ddl_schema(LINE_COLUMNS),
    )


def write_rows(path: Path, rows, schema: pa.Schema) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def points_frame(
    spark, points: np.ndarray, columns=XY, labels: np.ndarray | None = None
):
    """Build a DataFrame of points with sequential customer ids starting at 0, in random row order."""
    data = {
        "customer_id": np.arange(len(points)),
        **dict(zip(columns, np.asarray(points, dtype=float).T)),
    }
    if labels is not None:
        data["labels"] = pa.array(np.asarray(labels).tolist(), pa.list_(pa.int32()))
    return spark.createDataFrame(
        pa.table(data).take(np.random.default_rng(0).permutation(len(points)))
    )


def make_blobs(n_points: int, seed: int = 0, crowd: int = 0) -> np.ndarray:
    """Generate five imbalanced Gaussian clusters, a few outliers and `crowd` copies of one point, in random order."""
    rng = np.random.default_rng(seed)
    centres = np.array([[0, 0], [9, 1], [2, 14], [25, 20], [60, -5]])
    inliers = centres[
        rng.choice(5, n_points, p=[0.4, 0.25, 0.2, 0.1, 0.05])
    ] + rng.normal(size=(n_points, 2))
    outliers = rng.uniform(-40, 80, (n_points // 30, 2))
    return rng.permutation(
        np.concatenate([inliers, outliers, np.repeat(inliers[:1], crowd, axis=0)])
    )


def to_pandas_by_customer(df):
    return df.toArrow().sort_by("customer_id").to_pandas()
