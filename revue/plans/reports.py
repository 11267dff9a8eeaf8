"""Dashboard reports over the Gold star schema.

Each report is a grouped aggregate over the fact (or a dimension); shares are
computed from the exact counts and rounded half up to two decimals. The
aggregates have few groups, so any window over their results runs on a
handful of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revue.functions import rounded_ratio
from revue.plans.gold import DIM_CATEGORY_SQL, DIM_DATE_SQL, FACT_REVIEWS_SQL, fact_row_condition
from revue.plans.silver import RATING_DECIMAL, SILVER_CLEAN_SQL
from revue.plans.sqltext import round_half_up
from revue.schemas import FACT_COLUMNS

def _one():
    return F.lit(1)


def _count(name: str = "reviews"):
    return F.count(_one()).alias(name)


def yearly_trend(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year", "category", "sentiment").agg(_count())


def reviews_by_year_category(fact: DataFrame) -> DataFrame:
    return fact.groupBy("year", "category").agg(_count())


def category_list(dim_category: DataFrame) -> DataFrame:
    return dim_category.select("category").where(F.col("category").isNotNull()).distinct()


def year_list(dim_date: DataFrame) -> DataFrame:
    return dim_date.select("year").distinct()


def _share_of_total(counts: DataFrame, partition: Sequence[str] = ()) -> DataFrame:
    """Add ``pct``: each row's share of all rows (or of its ``partition`` group).

    The totals are a grouped aggregate joined back (one row overall, or one per
    group), so no single task ever has to hold every group.
    """
    if not partition:
        total = counts.agg(F.sum("reviews").alias("_total"))
        joined = counts.crossJoin(total)
    else:
        total = counts.groupBy(*partition).agg(F.sum("reviews").alias("_total"))
        cond = [counts[c].eqNullSafe(total[c]) for c in partition]
        joined = counts.join(total, cond, "inner").select(counts["*"], total["_total"])
    return joined.withColumn("pct", rounded_ratio(F.col("reviews") * 100, "_total")).drop("_total")


def sentiment_share(fact: DataFrame) -> DataFrame:
    """Reviews and percent of all fact rows per sentiment (three result rows)."""
    return _share_of_total(fact.groupBy("sentiment").agg(_count()))


def rating_distribution(fact: DataFrame) -> DataFrame:
    return _share_of_total(fact.groupBy("rating").agg(_count()))


def sentiment_by_category(fact: DataFrame) -> DataFrame:
    """Sentiment counts and their share within each category (null a group)."""
    return _share_of_total(fact.groupBy("category", "sentiment").agg(_count()), ["category"])


def verified_share(fact: DataFrame) -> DataFrame:
    g = fact.agg(_count(), F.count_if(F.col("verified_purchase_flag") == 1).alias("verified"))
    return g.select("reviews", "verified",
                    rounded_ratio(F.col("verified") * 100, "reviews").alias("pct"))


def category_ratings(dim_category: DataFrame) -> DataFrame:
    return dim_category.select("category", "avg_rating", "reviews")


def operational_kpis(fact: DataFrame) -> DataFrame:
    """Distinct reviewers and products, mean helpful votes and the modal rating.

    The mode comes from a grouped count per rating, the lowest rating winning a
    tie, so no single task ever holds more than one row per rating.
    """
    totals = fact.agg(
        F.count_distinct("user_id").alias("users"),
        F.count_distinct("product_id").alias("products"),
        rounded_ratio(F.sum("helpful_vote"), F.count("helpful_vote")).alias("avg_helpful_votes"),
    )
    per_rating = (fact.where(F.col("rating").isNotNull()).groupBy("rating").agg(_count("n")))
    mode = per_rating.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("rating")))
                          .alias("m")).select(F.col("m.rating").alias("mode_rating"))
    return totals.crossJoin(mode).select("users", "products", "avg_helpful_votes", "mode_rating")


def top_products(fact: DataFrame, products: DataFrame | None = None, k: int = 10) -> DataFrame:
    """The ``k`` products with most fact rows, ties by id, with catalog titles.

    The limit runs before the title lookup, so only ``k`` ids meet the catalog.
    """
    counts = fact.groupBy("product_id").agg(_count())
    top = counts.orderBy(F.col("reviews").desc(), F.col("product_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("reviews").desc(), F.col("product_id").asc())))
    if products is None:
        ranked = ranked.withColumn("title", F.lit(None).cast("string"))
    else:
        titles = products.select("product_id", "title")
        # The left side holds at most k rows: broadcast it and stream the catalog.
        titles = titles.join(F.broadcast(ranked.select("product_id")), "product_id", "left_semi")
        ranked = ranked.join(titles, "product_id", "left")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "product_id", "title", "reviews")


def executive_kpis(fact: DataFrame) -> DataFrame:
    g = fact.agg(
        _count(),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("_rating_sum"),
        F.count("rating").alias("_rating_n"),
        F.count_if(F.col("sentiment") == "positive").alias("_positive"),
        F.count_if(F.col("verified_purchase_flag") == 1).alias("_verified"),
    )
    return g.select(
        "reviews",
        rounded_ratio("_rating_sum", "_rating_n").alias("avg_rating"),
        rounded_ratio(F.col("_positive") * 100, "reviews").alias("pct_positive"),
        rounded_ratio(F.col("_verified") * 100, "reviews").alias("pct_verified"),
    )


# Default dashboard filters of the sliced report.
DEFAULT_SLICE = {"sentiments": ("positive", "negative"), "years": (2021, 2022),
                 "categories": ("Electronics",)}


def slice_fact(fact: DataFrame, sentiments: Sequence[str] | None = None,
               years: Sequence[int] | None = None,
               categories: Sequence[str] | None = None) -> DataFrame:
    """Apply the dashboard filters; an absent filter keeps everything and nulls never match."""
    cond = F.lit(True)
    if sentiments is not None:
        cond = cond & F.col("sentiment").isin(list(sentiments))
    if years is not None:
        cond = cond & F.col("year").isin(list(years))
    if categories is not None:
        cond = cond & F.col("category").isin(list(categories))
    return fact.where(F.coalesce(cond, F.lit(False)))


def sliced_report(fact: DataFrame, sentiments=DEFAULT_SLICE["sentiments"],
                  years=DEFAULT_SLICE["years"], categories=DEFAULT_SLICE["categories"]) -> DataFrame:
    return yearly_trend(slice_fact(fact, sentiments, years, categories))


def completeness(fact: DataFrame, columns: Sequence[str] = FACT_COLUMNS) -> DataFrame:
    """Non-null count and percentage of every fact column, from one aggregate."""
    g = fact.agg(_count("_rows"), *[F.count(c).alias(c) for c in columns])
    long = g.unpivot(["_rows"], list(columns), "column_name", "non_null")
    return long.select("column_name", "non_null",
                       rounded_ratio(F.col("non_null") * 100, "_rows").alias("pct"))


def category_volume(clean: DataFrame) -> DataFrame:
    """Reviewers and reviews per category (null a group) plus one total row."""
    g = clean.rollup("category").agg(
        F.grouping("category").alias("_g"),
        F.count_distinct("user_id").alias("users"),
        _count(),
    )
    return g.select("category", (F.col("_g") == 1).alias("is_total"), "users", "reviews")


def layer_counts(bronze: DataFrame, clean: DataFrame, fact: DataFrame) -> DataFrame:
    parts = [df.agg(F.count(_one()).alias("rows")).select(F.lit(name).alias("layer"), "rows")
             for name, df in (("bronze", bronze), ("silver", clean), ("gold", fact))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def daily_review_volume(fact: DataFrame) -> DataFrame:
    """Reviews per UTC day and category, with each category's running total.

    The window runs over the per-day counts (one row per day and category),
    never over review rows.
    """
    daily = fact.groupBy(F.to_date("event_datetime").alias("date"), "category").agg(_count())
    w = (Window.partitionBy("category").orderBy("date")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return daily.withColumn("running_reviews", F.sum("reviews").over(w))


def product_rating_trend(fact: DataFrame) -> DataFrame:
    """Per product and month: reviews, average rating and its change from the
    product's previous month with reviews.

    Months are aggregated first (map-side partial sums, so a hot product is
    no costlier), and the ``lag`` window then runs over one row per month.
    """
    monthly = fact.groupBy("product_id", F.date_format("event_datetime", "yyyy-MM").alias("month")).agg(
        _count(), F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("_rating_sum"))
    monthly = monthly.withColumn("avg_rating", rounded_ratio("_rating_sum", "reviews")).drop("_rating_sum")
    w = Window.partitionBy("product_id").orderBy("month")
    prev = F.lag("avg_rating").over(w)
    return monthly.select("product_id", "month", "reviews", "avg_rating",
                          prev.alias("prev_avg_rating"),
                          F.round(F.col("avg_rating") - prev, 2).alias("rating_change"))


def reviewer_cohorts(fact: DataFrame) -> DataFrame:
    """Reviewers grouped by the month of their first review: for every month
    with activity, how many of the cohort reviewed in it, and the cohort's size.

    Built from distinct (user, month) pairs and one join on the user, so a
    prolific reviewer adds one row per active month, not one per review.
    """
    active = (fact.where(F.col("event_datetime").isNotNull())
                  .select("user_id", F.date_format("event_datetime", "yyyy-MM").alias("activity_month"))
                  .distinct())
    first = active.groupBy("user_id").agg(F.min("activity_month").alias("cohort_month"))
    tagged = active.join(first, "user_id")
    counts = tagged.groupBy("cohort_month", "activity_month").agg(F.count(_one()).alias("users"))
    sizes = first.groupBy("cohort_month").agg(F.count(_one()).alias("cohort_users"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "activity_month",
        (_month_index("activity_month") - _month_index("cohort_month")).cast("int").alias("months_since"),
        "users", "cohort_users")


def _month_index(month: str):
    """Months since year 0 of a ``yyyy-MM`` string."""
    m = F.col(month)
    return F.substring(m, 1, 4).cast("int") * 12 + F.substring(m, 6, 2).cast("int")


def verified_rating_gap(fact: DataFrame) -> DataFrame:
    """Per year and category: reviews and average rating of verified and of other
    reviews (null flag counts as not verified), and the difference."""
    verified = F.coalesce(F.col("verified_purchase_flag") == 1, F.lit(False))
    rating = F.col("rating").cast(RATING_DECIMAL)
    g = fact.groupBy("year", "category").agg(
        F.count_if(verified).alias("verified_reviews"),
        F.sum(F.when(verified, rating)).alias("_v_sum"),
        F.count_if(~verified).alias("other_reviews"),
        F.sum(F.when(~verified, rating)).alias("_o_sum"),
    )
    v = rounded_ratio("_v_sum", "verified_reviews")
    o = rounded_ratio("_o_sum", "other_reviews")
    return g.select("year", "category", "verified_reviews", v.alias("verified_avg_rating"),
                    "other_reviews", o.alias("other_avg_rating"),
                    F.round(v - o, 2).alias("rating_gap"))


def helpful_vote_leaders(fact: DataFrame, k: int = 10) -> DataFrame:
    """Per category (null a group): the ``k`` reviewers whose reviews gathered the
    most helpful votes, ties by user id.

    Votes are summed per (category, user) with map-side partial sums; the
    ``row_number() <= k`` filter is applied before and after the shuffle, so
    no task holds more than ``k`` rows of a category from each input split.
    """
    per_user = fact.groupBy("category", "user_id").agg(
        F.sum("helpful_vote").alias("helpful_votes"), _count())
    per_user = per_user.withColumn("helpful_votes", F.coalesce("helpful_votes", F.lit(0)).cast("long"))
    w = Window.partitionBy("category").orderBy(F.col("helpful_votes").desc(), F.col("user_id").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "user_id",
                         "helpful_votes", "reviews")


def category_share_shift(fact: DataFrame) -> DataFrame:
    """Per month and category (null a group): reviews, the category's share of the
    month's reviews, and the change in share from the category's previous month.

    Monthly totals are joined back to the monthly counts, and the ``lag`` runs
    over one row per month and category.
    """
    month = F.date_format("event_datetime", "yyyy-MM").alias("month")
    counts = fact.where(F.col("event_datetime").isNotNull()).groupBy(month, "category").agg(_count())
    totals = counts.groupBy("month").agg(F.sum("reviews").alias("_total"))
    shares = counts.join(totals, "month").withColumn(
        "pct", rounded_ratio(F.col("reviews") * 100, "_total")).drop("_total")
    w = Window.partitionBy("category").orderBy("month")
    return shares.withColumn("pct_change", F.round(F.col("pct") - F.lag("pct").over(w), 2))


# Upper bounds (exclusive) of the catalog price bands, in list-price units.
PRICE_BANDS = (10.0, 25.0, 50.0, 100.0, 250.0)


def price_band(price):
    """Band label of a list price: 'unpriced' for null or zero, else e.g. '10-25' or '250+'."""
    p = F.col(price) if isinstance(price, str) else price
    label = F.lit(f"{PRICE_BANDS[-1]:g}+")
    for lo, hi in reversed(list(zip((0.0,) + PRICE_BANDS[:-1], PRICE_BANDS))):
        label = F.when(p < hi, F.lit(f"{lo:g}-{hi:g}")).otherwise(label)
    return F.when(p.isNull() | (p <= 0), F.lit("unpriced")).otherwise(label)


def price_band_ratings(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, reviewed products and average rating per catalog price band;
    products missing from the catalog form the band 'unlisted'.

    The catalog holds one row per product id, so the join keeps the fact's
    row count; adaptive execution broadcasts it when it is small.
    """
    catalog = products.select("product_id", "price", F.lit(True).alias("_listed"))
    rows = fact.select("product_id", "rating").join(catalog, "product_id", "left")
    band = F.when(F.col("_listed").isNull(), F.lit("unlisted")).otherwise(price_band("price"))
    g = rows.groupBy(band.alias("price_band")).agg(
        _count(), F.count_distinct("product_id").alias("products"),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("_rating_sum"))
    return g.select("price_band", "products", "reviews",
                    rounded_ratio("_rating_sum", "reviews").alias("avg_rating"))


def store_ratings(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per catalog store: reviewed products, reviews and average rating. Products
    missing from the catalog, or listed without a store, share the null store."""
    catalog = products.select("product_id", "store")
    rows = fact.select("product_id", "rating").join(catalog, "product_id", "left")
    g = rows.groupBy("store").agg(
        F.count_distinct("product_id").alias("products"), _count(),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("_rating_sum"))
    return g.select("store", "products", "reviews",
                    rounded_ratio("_rating_sum", "reviews").alias("avg_rating"))


def feature_count_ratings(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Reviews, reviewed products and average rating by how many feature bullet
    points the catalog lists for the product (null when unlisted or no list)."""
    catalog = products.select("product_id", F.size("features").alias("_n"),
                              F.col("features").isNull().alias("_none"))
    rows = fact.select("product_id", "rating").join(catalog, "product_id", "left")
    features = F.when(F.col("_none") == F.lit(False), F.col("_n"))
    g = rows.groupBy(features.cast("int").alias("features")).agg(
        F.count_distinct("product_id").alias("products"), _count(),
        F.sum(F.col("rating").cast(RATING_DECIMAL)).alias("_rating_sum"))
    return g.select("features", "products", "reviews",
                    rounded_ratio("_rating_sum", "reviews").alias("avg_rating"))


def layer_counts_one_pass(bronze: DataFrame, clean: DataFrame) -> DataFrame:
    """Layer counts with Silver and the fact counted in one pass over Silver.

    A clean row is a fact row exactly when it passes the fact's filter.
    """
    b = bronze.agg(F.count(_one()).alias("rows")).select(F.lit("bronze").alias("layer"), "rows")
    s = clean.agg(F.count(_one()).alias("silver"),
                  F.count_if(fact_row_condition()).alias("gold"))
    s = s.unpivot([], ["silver", "gold"], "layer", "rows")
    return b.unionByName(s)


def check_summary(silver_checks: DataFrame, gold_checks: DataFrame) -> DataFrame:
    both = (silver_checks.withColumn("layer", F.lit("silver"))
            .unionByName(gold_checks.withColumn("layer", F.lit("gold"))))
    st = F.col("status")
    return both.groupBy("layer").agg(
        F.count(_one()).alias("total"),
        F.count_if(st == "pass").alias("passed"),
        F.count_if(st == "warn").alias("warned"),
        F.count_if(st == "fail").alias("failed"),
    )


def stage_health(layer_counts_df: DataFrame, silver_checks: DataFrame,
                 gold_checks: DataFrame) -> DataFrame:
    """A layer is healthy when non-empty; a check suite when nothing failed (warn is fine)."""
    layers = layer_counts_df.select(F.col("layer").alias("stage"), (F.col("rows") > 0).alias("ok"))
    suites = [checks.agg(F.coalesce(F.bool_and(F.col("status") != "fail"), F.lit(True)).alias("ok"))
                    .select(F.lit(name).alias("stage"), "ok")
              for name, checks in (("silver_checks", silver_checks), ("gold_checks", gold_checks))]
    return layers.unionByName(suites[0]).unionByName(suites[1])


# Reference SQL (DuckDB) over the tables ``review_events`` and ``products``.
_FACT = f"({FACT_REVIEWS_SQL})"

YEARLY_TREND_SQL = f"""
SELECT year, category, sentiment, count(*) AS reviews FROM {_FACT} GROUP BY year, category, sentiment
"""

REVIEWS_BY_YEAR_CATEGORY_SQL = f"""
SELECT year, category, count(*) AS reviews FROM {_FACT} GROUP BY year, category
"""

CATEGORY_LIST_SQL = f"SELECT DISTINCT category FROM ({DIM_CATEGORY_SQL}) WHERE category IS NOT NULL"

YEAR_LIST_SQL = f"SELECT DISTINCT year FROM ({DIM_DATE_SQL})"

SENTIMENT_SHARE_SQL = f"""
SELECT sentiment, count(*) AS reviews,
       {round_half_up('100 * count(*)', '(SELECT count(*) FROM ' + _FACT + ')')} AS pct
FROM {_FACT} GROUP BY sentiment
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT rating, count(*) AS reviews,
       {round_half_up('100 * count(*)', '(SELECT count(*) FROM ' + _FACT + ')')} AS pct
FROM {_FACT} GROUP BY rating
"""

SENTIMENT_BY_CATEGORY_SQL = f"""
WITH c AS (SELECT category, sentiment, count(*) AS reviews FROM {_FACT} GROUP BY category, sentiment)
SELECT category, sentiment, reviews,
       {round_half_up('100 * reviews', 'sum(reviews) OVER (PARTITION BY category)')} AS pct
FROM c
"""

VERIFIED_SHARE_SQL = f"""
SELECT count(*) AS reviews, count(*) FILTER (WHERE verified_purchase_flag = 1) AS verified,
       {round_half_up('100 * count(*) FILTER (WHERE verified_purchase_flag = 1)', 'count(*)')} AS pct
FROM {_FACT}
"""

CATEGORY_RATINGS_SQL = f"SELECT category, avg_rating, reviews FROM ({DIM_CATEGORY_SQL})"

OPERATIONAL_KPIS_SQL = f"""
SELECT count(DISTINCT user_id) AS users, count(DISTINCT product_id) AS products,
       {round_half_up('sum(helpful_vote)', 'count(helpful_vote)')} AS avg_helpful_votes,
       (SELECT rating FROM {_FACT} WHERE rating IS NOT NULL GROUP BY rating
        ORDER BY count(*) DESC, rating ASC LIMIT 1) AS mode_rating
FROM {_FACT}
"""

TOP_PRODUCTS_SQL = f"""
WITH c AS (SELECT product_id, count(*) AS reviews FROM {_FACT} GROUP BY product_id),
top AS (SELECT product_id, reviews,
               CAST(row_number() OVER (ORDER BY reviews DESC, product_id ASC) AS INTEGER) AS rank
        FROM c ORDER BY reviews DESC, product_id ASC LIMIT 10)
SELECT top.rank, top.product_id, p.title, top.reviews
FROM top LEFT JOIN products p ON p.product_id = top.product_id
"""

EXECUTIVE_KPIS_SQL = f"""
SELECT count(*) AS reviews,
       {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(rating)')} AS avg_rating,
       {round_half_up("100 * count(*) FILTER (WHERE sentiment = 'positive')", 'count(*)')} AS pct_positive,
       {round_half_up('100 * count(*) FILTER (WHERE verified_purchase_flag = 1)', 'count(*)')} AS pct_verified
FROM {_FACT}
"""

SLICED_REPORT_SQL = f"""
SELECT year, category, sentiment, count(*) AS reviews FROM {_FACT}
WHERE sentiment IN ('positive', 'negative') AND year IN (2021, 2022) AND category IN ('Electronics')
GROUP BY year, category, sentiment
"""

COMPLETENESS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, "
    f"{round_half_up(f'100 * count({c})', 'count(*)')} AS pct FROM {_FACT}"
    for c in FACT_COLUMNS)

CATEGORY_VOLUME_SQL = f"""
SELECT category, grouping(category) = 1 AS is_total, count(DISTINCT user_id) AS users,
       count(*) AS reviews
FROM ({SILVER_CLEAN_SQL}) GROUP BY ROLLUP (category)
"""

LAYER_COUNTS_SQL = f"""
SELECT 'bronze' AS layer, count(*) AS rows FROM review_events
UNION ALL SELECT 'silver', count(*) FROM ({SILVER_CLEAN_SQL})
UNION ALL SELECT 'gold', count(*) FROM {_FACT}
"""

DAILY_REVIEW_VOLUME_SQL = f"""
WITH d AS (SELECT CAST(event_datetime AS DATE) AS date, category, count(*) AS reviews
           FROM {_FACT} GROUP BY 1, 2)
SELECT date, category, reviews,
       CAST(sum(reviews) OVER (PARTITION BY category ORDER BY date
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
         AS running_reviews
FROM d
"""

PRODUCT_RATING_TREND_SQL = f"""
WITH m AS (SELECT product_id, strftime(event_datetime, '%Y-%m') AS month, count(*) AS reviews,
                  {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(*)')} AS avg_rating
           FROM {_FACT} GROUP BY 1, 2)
SELECT product_id, month, reviews, avg_rating,
       lag(avg_rating) OVER (PARTITION BY product_id ORDER BY month) AS prev_avg_rating,
       round(avg_rating - lag(avg_rating) OVER (PARTITION BY product_id ORDER BY month), 2)
         AS rating_change
FROM m
"""

REVIEWER_COHORTS_SQL = f"""
WITH active AS (SELECT DISTINCT user_id, strftime(event_datetime, '%Y-%m') AS activity_month
                FROM {_FACT} WHERE event_datetime IS NOT NULL),
first AS (SELECT user_id, min(activity_month) AS cohort_month FROM active GROUP BY user_id),
counts AS (SELECT f.cohort_month, a.activity_month, count(*) AS users
           FROM active a JOIN first f USING (user_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM first GROUP BY 1)
SELECT c.cohort_month, c.activity_month,
       CAST((CAST(substr(c.activity_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.activity_month, 6, 2) AS INTEGER))
          - (CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 + CAST(substr(c.cohort_month, 6, 2) AS INTEGER))
          AS INTEGER) AS months_since,
       c.users, s.cohort_users
FROM counts c JOIN sizes s USING (cohort_month)
"""

VERIFIED_RATING_GAP_SQL = f"""
WITH g AS (
  SELECT year, category,
         count(*) FILTER (WHERE verified_purchase_flag = 1) AS verified_reviews,
         sum(CAST(rating AS DOUBLE)) FILTER (WHERE verified_purchase_flag = 1) AS v_sum,
         count(*) FILTER (WHERE verified_purchase_flag IS DISTINCT FROM 1) AS other_reviews,
         sum(CAST(rating AS DOUBLE)) FILTER (WHERE verified_purchase_flag IS DISTINCT FROM 1) AS o_sum
  FROM {_FACT} GROUP BY year, category)
SELECT year, category, verified_reviews, {round_half_up('v_sum', 'verified_reviews')} AS verified_avg_rating,
       other_reviews, {round_half_up('o_sum', 'other_reviews')} AS other_avg_rating,
       round({round_half_up('v_sum', 'verified_reviews')} - {round_half_up('o_sum', 'other_reviews')}, 2)
         AS rating_gap
FROM g
"""

HELPFUL_VOTE_LEADERS_SQL = f"""
WITH u AS (SELECT category, user_id, CAST(coalesce(sum(helpful_vote), 0) AS BIGINT) AS helpful_votes,
                  count(*) AS reviews
           FROM {_FACT} GROUP BY category, user_id),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY helpful_votes DESC, user_id ASC)
                     AS INTEGER) AS rank FROM u)
SELECT category, rank, user_id, helpful_votes, reviews FROM r WHERE rank <= 10
"""

CATEGORY_SHARE_SHIFT_SQL = f"""
WITH c AS (SELECT strftime(event_datetime, '%Y-%m') AS month, category, count(*) AS reviews
           FROM {_FACT} WHERE event_datetime IS NOT NULL GROUP BY 1, 2),
s AS (SELECT month, category, reviews,
             {round_half_up('100 * reviews', 'sum(reviews) OVER (PARTITION BY month)')} AS pct FROM c)
SELECT month, category, reviews, pct,
       round(pct - lag(pct) OVER (PARTITION BY category ORDER BY month), 2) AS pct_change
FROM s
"""

PRICE_BAND_RATINGS_SQL = f"""
WITH r AS (
  SELECT f.product_id, f.rating,
         CASE WHEN p.product_id IS NULL THEN 'unlisted'
              WHEN p.price IS NULL OR p.price <= 0 THEN 'unpriced'
              WHEN p.price < 10 THEN '0-10' WHEN p.price < 25 THEN '10-25'
              WHEN p.price < 50 THEN '25-50' WHEN p.price < 100 THEN '50-100'
              WHEN p.price < 250 THEN '100-250' ELSE '250+' END AS price_band
  FROM {_FACT} f LEFT JOIN products p ON f.product_id = p.product_id)
SELECT price_band, count(DISTINCT product_id) AS products, count(*) AS reviews,
       {round_half_up('sum(CAST(rating AS DOUBLE))', 'count(*)')} AS avg_rating
FROM r GROUP BY price_band
"""

STORE_RATINGS_SQL = f"""
SELECT p.store, count(DISTINCT f.product_id) AS products, count(*) AS reviews,
       {round_half_up('sum(CAST(f.rating AS DOUBLE))', 'count(*)')} AS avg_rating
FROM {_FACT} f LEFT JOIN products p ON f.product_id = p.product_id
GROUP BY p.store
"""

FEATURE_COUNT_RATINGS_SQL = f"""
SELECT CAST(len(p.features) AS INTEGER) AS features, count(DISTINCT f.product_id) AS products,
       count(*) AS reviews,
       {round_half_up('sum(CAST(f.rating AS DOUBLE))', 'count(*)')} AS avg_rating
FROM {_FACT} f LEFT JOIN products p ON f.product_id = p.product_id
GROUP BY 1
"""
