"""Joins of the review model.

No side is broadcast by hint: product and user dimensions grow with the data.
Adaptive query execution turns a join into a broadcast only when the measured
size of a side is below the session's threshold, and splits skewed partitions
(a hot product) when a sort-merge join remains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def enrich_product_stats(reviews: DataFrame, stats: DataFrame, key: str = "product_id") -> DataFrame:
    """Left-join each review to its product's statistics; the row count is unchanged
    because ``stats`` holds one row per key."""
    return reviews.join(stats, on=key, how="left")


def star_join(fact: DataFrame, dim_date: DataFrame, dim_product: DataFrame,
              dim_user: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Attach the four dimensions to every fact row.

    Each dimension is unique on its join key, so the row count equals the fact's.
    The product dimension's grain is (product, category), so it is matched on
    both, with null categories matching each other.
    """
    f = fact.alias("f")
    d = dim_date.select("date_key", "is_weekend", "quarter").alias("d")
    p = dim_product.select("product_id", "category",
                           F.col("avg_rating").alias("product_avg_rating")).alias("p")
    u = dim_user.select("user_id", F.col("reviews").alias("user_reviews")).alias("u")
    c = dim_category.select("category",
                            F.col("pct_positive").alias("category_pct_positive")).alias("c")
    out = (f.join(d, F.col("f.date_key") == F.col("d.date_key"), "left")
             .join(p, (F.col("f.product_id") == F.col("p.product_id"))
                   & F.col("f.category").eqNullSafe(F.col("p.category")), "left")
             .join(u, F.col("f.user_id") == F.col("u.user_id"), "left")
             .join(c, F.col("f.category") == F.col("c.category"), "left"))
    return out.select(
        "f.event_id", "f.user_id", "f.product_id", "f.date_key", "f.category", "f.rating",
        "f.sentiment", "d.is_weekend", "d.quarter", "p.product_avg_rating", "u.user_reviews",
        "c.category_pct_positive",
    )
