"""The declared data checks of the Silver and Gold layers.

25 checks on ``reviews_enriched`` (one of them a warn-level relationship to
Bronze) and 30 on the Gold fact and dimensions, plus the applicable Silver
checks run on ``reviews_clean``, the table Gold is built from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from revue.config import CATEGORIES, EVENT_TYPES, RATINGS, SENTIMENTS
from revue.operators.quality import Check, run_checks
from revue.plans.bronze import BRONZE_ROWS_SQL
from revue.plans.gold import (DIM_CATEGORY_SQL, DIM_DATE_SQL, DIM_PRODUCT_SQL, DIM_USER_SQL,
                              FACT_REVIEWS_SQL)
from revue.plans.reports import LAYER_COUNTS_SQL
from revue.plans.silver import SILVER_CLEAN_SQL, silver_enriched_sql
from revue.schemas import SILVER_CLEAN_COLUMNS, SILVER_ENRICHED_COLUMNS

ENRICHED = "reviews_enriched"
BRONZE = "reviews_raw"

SILVER_CHECKS = (
    [Check(ENRICHED, c, "not_null") for c in SILVER_ENRICHED_COLUMNS]
    + [Check(ENRICHED, "event_id", "unique"),
       Check(ENRICHED, "event_id", "relationships", parent=BRONZE, parent_column="event_id",
             severity="warn"),
       Check(ENRICHED, "rating", "accepted_values", RATINGS),
       Check(ENRICHED, "sentiment", "accepted_values", SENTIMENTS),
       Check(ENRICHED, "category", "accepted_values", CATEGORIES),
       Check(ENRICHED, "event_type", "accepted_values", EVENT_TYPES),
       Check(ENRICHED, "day_of_week", "accepted_values", tuple(range(1, 8)))]
)

GOLD_CHECKS = (
    [Check("dim_date", c, "not_null") for c in ("date_key", "date", "year", "month", "quarter")]
    + [Check("dim_date", "date_key", "unique")]
    + [Check("dim_product", c, "not_null") for c in ("product_id", "category", "avg_rating", "reviews")]
    + [Check("dim_product", "category", "accepted_values", CATEGORIES)]
    + [Check("dim_user", c, "not_null") for c in ("user_id", "reviews", "avg_rating")]
    + [Check("dim_user", "user_id", "unique")]
    + [Check("dim_category", c, "not_null") for c in ("category", "reviews")]
    + [Check("dim_category", "category", "unique"),
       Check("dim_category", "category", "accepted_values", CATEGORIES)]
    + [Check("fact_reviews", c, "not_null") for c in
       ("event_id", "user_id", "product_id", "date_key", "rating", "sentiment", "category")]
    + [Check("fact_reviews", "event_id", "unique"),
       Check("fact_reviews", "rating", "accepted_values", RATINGS),
       Check("fact_reviews", "sentiment", "accepted_values", SENTIMENTS),
       Check("fact_reviews", "category", "accepted_values", CATEGORIES)]
)


CLEAN = "reviews_clean"

# The Silver checks that apply to reviews_clean, the table Gold is built from:
# no column may be null, and the enumerated columns hold accepted values.
CLEAN_CHECKS = (
    [Check(CLEAN, c, "not_null") for c in SILVER_CLEAN_COLUMNS]
    + [Check(CLEAN, "rating", "accepted_values", RATINGS),
       Check(CLEAN, "sentiment", "accepted_values", SENTIMENTS),
       Check(CLEAN, "category", "accepted_values", CATEGORIES),
       Check(CLEAN, "event_type", "accepted_values", EVENT_TYPES)]
)


def silver_clean_checks(clean: DataFrame) -> DataFrame:
    return run_checks({CLEAN: clean}, CLEAN_CHECKS)


def silver_checks(enriched: DataFrame, bronze: DataFrame) -> DataFrame:
    return run_checks({ENRICHED: enriched, BRONZE: bronze}, SILVER_CHECKS)


def gold_checks(fact: DataFrame, dim_date: DataFrame,
                dim_product: DataFrame, dim_user: DataFrame, dim_category: DataFrame) -> DataFrame:
    return run_checks({"fact_reviews": fact, "dim_date": dim_date,
                              "dim_product": dim_product, "dim_user": dim_user,
                              "dim_category": dim_category}, GOLD_CHECKS)


def _literal(v) -> str:
    return f"'{v}'" if isinstance(v, str) else repr(v)


def check_sql(check: Check) -> str:
    """Reference SQL (DuckDB) of one check over relations named like its tables."""
    t, c = check.table, check.column
    if check.kind == "not_null":
        failures = f"(SELECT count(*) FROM {t} WHERE {c} IS NULL)"
    elif check.kind == "unique":
        failures = (f"(SELECT count(*) FROM (SELECT {c} FROM {t} WHERE {c} IS NOT NULL "
                    f"GROUP BY {c} HAVING count(*) > 1))")
    elif check.kind == "accepted_values":
        values = ", ".join(_literal(v) for v in check.values)
        failures = (f"(SELECT count(DISTINCT {c}) FROM {t} "
                    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({values}))")
    else:
        failures = (f"(SELECT count(*) FROM {t} WHERE {c} IS NOT NULL AND {c} NOT IN "
                    f"(SELECT {check.parent_column} FROM {check.parent} "
                    f"WHERE {check.parent_column} IS NOT NULL))")
    fail = "'warn'" if check.severity == "warn" else "'fail'"
    return (f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{check.kind}' AS check_name, "
            f"CAST({failures} AS BIGINT) AS failures, "
            f"CASE WHEN {failures} = 0 THEN 'pass' ELSE {fail} END AS status")


def _suite_sql(checks, tables: dict[str, str]) -> str:
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in tables.items())
    return f"WITH {ctes}\n" + "\nUNION ALL\n".join(check_sql(c) for c in checks)


# The run time only fills ingestion_ts, which no check can then find null.
SILVER_CHECKS_SQL = _suite_sql(SILVER_CHECKS, {
    ENRICHED: silver_enriched_sql("1970-01-01 00:00:00"), BRONZE: BRONZE_ROWS_SQL})

SILVER_CLEAN_CHECKS_SQL = _suite_sql(CLEAN_CHECKS, {CLEAN: SILVER_CLEAN_SQL})

GOLD_CHECKS_SQL = _suite_sql(GOLD_CHECKS, {
    "fact_reviews": FACT_REVIEWS_SQL, "dim_date": DIM_DATE_SQL, "dim_product": DIM_PRODUCT_SQL,
    "dim_user": DIM_USER_SQL, "dim_category": DIM_CATEGORY_SQL})

CHECK_SUMMARY_SQL = f"""
WITH s AS ({SILVER_CHECKS_SQL}), g AS ({GOLD_CHECKS_SQL}),
both_layers AS (SELECT 'silver' AS layer, status FROM s UNION ALL SELECT 'gold', status FROM g)
SELECT layer, count(*) AS total, count(*) FILTER (WHERE status = 'pass') AS passed,
       count(*) FILTER (WHERE status = 'warn') AS warned,
       count(*) FILTER (WHERE status = 'fail') AS failed
FROM both_layers GROUP BY layer
"""

STAGE_HEALTH_SQL = f"""
WITH s AS ({SILVER_CHECKS_SQL}), g AS ({GOLD_CHECKS_SQL}), l AS ({LAYER_COUNTS_SQL})
SELECT layer AS stage, rows > 0 AS ok FROM l
UNION ALL SELECT 'silver_checks', count(*) FILTER (WHERE status = 'fail') = 0 FROM s
UNION ALL SELECT 'gold_checks', count(*) FILTER (WHERE status = 'fail') = 0 FROM g
"""
