"""Customer similarity: random forests, nearest neighbours and 2D customer embeddings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronmap.operators.embedding import forest
from patronmap.operators.embedding.graph import build_fuzzy_graph
from patronmap.operators.embedding.layout import LayoutSettings, compute_layout
from patronmap.operators.embedding.metrics import Euclidean, LeafMismatch
from patronmap.operators.embedding.neighbours import Neighbours, find_nearest_neighbours
from patronmap.operators.embedding.regression import (
    ForestSettings,
    RegressionForest,
    fit_forest,
)
from patronmap.operators.embedding.relevance import compute_feature_relevance
from patronmap.operators.features import (
    BEHAVIOUR_FEATURES,
    CUSTOMER_FEATURES,
    RFM_RETURN_FEATURES,
    RFM_TICKET_FEATURES,
)
from patronmap.plans.customers import (
    customer_features_strict,
    minmax_scale,
    rfm_ticket_features,
)
from patronmap.sources.files import write_csv, write_table
from patronmap.sources.models import load_forest
from patronmap.sources.tables import read_customer_map
from patronmap.workspace import output_path

# Number of nearest neighbours (k) for each embedding type.
FEATURE_NEIGHBOURS = 7
LEAF_NEIGHBOURS = 15
SCALED_FEATURE_NEIGHBOURS = 80

# Approximate search tolerance: how much farther a returned neighbour may be than the exact one.
SEARCH_SLACK = 0.5

REVENUE_FOREST_SETTINGS = ForestSettings(
    trees=500, max_depth=10, min_leaf_rows=10, features_per_split=2, seed=42
)
LAYOUT_SETTINGS = LayoutSettings(seed=42)


def fit_revenue_forest(customers: DataFrame) -> RegressionForest:
    """Fit a random forest that predicts gross revenue from the five behaviour features."""
    return fit_forest(
        customers, BEHAVIOUR_FEATURES, "gross_revenue", REVENUE_FOREST_SETTINGS
    )


def compute_leaf_embedding(customers: DataFrame, model: forest.Forest) -> DataFrame:
    """Compute a 2D embedding that places customers with the most shared leaves close together."""
    return compute_layout(
        find_nearest_neighbours(customers, LeafMismatch(model), LEAF_NEIGHBOURS),
        LAYOUT_SETTINGS,
    )


def revenue_forest_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the revenue forest, write the leaf assignments, and return actual and predicted revenue."""
    customers = customer_features_strict(spark, data_dir)
    predictions = fit_revenue_forest(customers).predict(
        customers, keep=["gross_revenue"]
    )
    return write_table(
        predictions, output_path(spark, output_dir, "revenue_forest_leaves")
    ).drop("leaves")


def feature_relevance_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the customer features that predict revenue better than permuted (shadow) features.

    Net revenue is excluded because it leaks the target. Revenue is log-transformed: otherwise a single
    reseller accounts for nearly all of the error, and any feature that isolates that outlier looks important.
    """
    customers = customer_features_strict(spark, data_dir).withColumn(
        "log_revenue", F.log1p("gross_revenue")
    )
    candidates = [
        name
        for name in CUSTOMER_FEATURES
        if name not in ("gross_revenue", "net_revenue")
    ]
    return compute_feature_relevance(customers, candidates, "log_revenue")


def forest_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's leaf assignment for every tree in the saved forest."""
    return forest.assign_leaves(
        customer_features_strict(spark, data_dir), load_forest(spark, data_dir)
    )


def one_hot_leaves(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each customer's leaf assignments in the saved forest as a sparse vector."""
    return forest.one_hot_leaves(
        customer_features_strict(spark, data_dir), load_forest(spark, data_dir)
    )


def feature_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's 7 exact nearest neighbours by revenue, recency, frequency and line ticket."""
    return _find_ticket_neighbours(spark, data_dir).rows()


def fuzzy_neighbour_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the symmetric weighted k-NN graph (k=7) used to embed the RFM and ticket features."""
    return build_fuzzy_graph(
        _find_ticket_neighbours(spark, data_dir).lists(), FEATURE_NEIGHBOURS
    )


def approx_feature_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's 80 approximate nearest neighbours on the scaled purchase and return features."""
    return _find_scaled_neighbours(spark, data_dir, SEARCH_SLACK).rows()


def leaf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's 15 exact nearest neighbours by shared leaves, with leaf vector distances."""
    return _find_leaf_neighbours(spark, data_dir, slack=0.0)


def approx_leaf_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each customer's 15 approximate nearest neighbours by shared leaves."""
    return _find_leaf_neighbours(spark, data_dir, SEARCH_SLACK).drop("distance")


def embed_features_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed customers in 2D by revenue, recency, frequency and line ticket."""
    return compute_layout(_find_ticket_neighbours(spark, data_dir), LAYOUT_SETTINGS)


def embed_scaled_features_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a more global 2D embedding from exact k-NN (k=80) on the scaled purchase and return features."""
    return compute_layout(
        _find_scaled_neighbours(spark, data_dir, slack=0.0), LAYOUT_SETTINGS
    )


def embed_leaves_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Embed customers in 2D by shared leaves in the saved forest."""
    return compute_leaf_embedding(
        customer_features_strict(spark, data_dir), load_forest(spark, data_dir)
    )


def embedding_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the stored customer embedding to CSV at full precision and read it back."""
    return write_csv(
        read_customer_map(spark, data_dir),
        output_path(spark, output_dir, "embedding_csv"),
    )


def _find_ticket_neighbours(spark: SparkSession, data_dir: str) -> Neighbours:
    metric = Euclidean(RFM_TICKET_FEATURES, decimals=6)
    return find_nearest_neighbours(
        rfm_ticket_features(spark, data_dir), metric, FEATURE_NEIGHBOURS
    )


def _find_scaled_neighbours(
    spark: SparkSession, data_dir: str, slack: float
) -> Neighbours:
    metric = Euclidean(RFM_RETURN_FEATURES, decimals=9)
    return find_nearest_neighbours(
        minmax_scale(spark, data_dir), metric, SCALED_FEATURE_NEIGHBOURS, slack
    )


def _find_leaf_neighbours(
    spark: SparkSession, data_dir: str, slack: float
) -> DataFrame:
    model = load_forest(spark, data_dir)
    knn = find_nearest_neighbours(
        customer_features_strict(spark, data_dir),
        LeafMismatch(model),
        LEAF_NEIGHBOURS,
        slack,
    )
    return knn.rows().selectExpr(
        "customer_id",
        "position",
        "neighbour_id",
        f"int({len(model.tree_ids)} - distance) AS shared_leaves",
        "sqrt(2 * distance) AS distance",
    )
