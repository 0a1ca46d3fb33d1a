"""Find each security's peers from its financial ratios, since the listings have no sector information."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quotesieve.functions.numbers import (
    clip_to_unit_range,
    finite_or_null,
    zero_if_null,
)
from quotesieve.operators.kmeans import with_clusters
from quotesieve.operators.neighbours import find_nearest_neighbours
from quotesieve.operators.quotes import latest_quotes

PROFILE_FEATURES = ("payout", "margin", "leverage", "foreign_held")


def build_profiles(quotes: DataFrame) -> DataFrame:
    """Build yield, margin, leverage and foreign ownership features from each operating firm's latest quote.

    Features are scaled so that a 5% yield, a 25% margin, 100% leverage and 50% foreign ownership each map to 1.
    """
    scaled_features = (
        zero_if_null("dividend") / col("price") * 20,
        zero_if_null("operating_profit") / col("revenue") * 4,
        zero_if_null("total_debt") / col("total_assets"),
        zero_if_null(finite_or_null(col("foreign_ratio"))) / 50,
    )
    eligible_df = latest_quotes(quotes).filter(
        "price > 0 and revenue > 0 and total_assets > 0"
    )
    return eligible_df.select(
        "code",
        "quote_id",
        *[
            clip_to_unit_range(value).alias(name)
            for name, value in zip(PROFILE_FEATURES, scaled_features)
        ]
    )


def find_similar_securities(quotes: DataFrame, n_neighbours: int = 5) -> DataFrame:
    """Find each firm's ``n_neighbours`` nearest neighbours using the features from :func:`build_profiles`."""
    neighbours_df = find_nearest_neighbours(
        build_profiles(quotes), "code", PROFILE_FEATURES, n_neighbours
    )
    return neighbours_df.withColumnRenamed("neighbour", "peer_code")


def cluster_peers(quotes: DataFrame, n_clusters: int = 8) -> DataFrame:
    """Cluster firms with k-means on the :func:`build_profiles` features; ``distance`` is measured to the centroid."""
    return with_clusters(
        build_profiles(quotes), "code", PROFILE_FEATURES, n_clusters
    ).drop(*PROFILE_FEATURES)
