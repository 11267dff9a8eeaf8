"""The whole flow: landing -> Bronze -> both Silvers -> Gold -> checks -> reports.

:class:`Layers` builds each layer lazily from Bronze rows, so a single report
plans only the layers it needs. :func:`run_all_layers` writes every layer once
as a table and builds each next layer from the written one, which cuts the
lineage and never recomputes Silver.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revue import config
from revue.plans import checks, gold, reports, silver
from revue.plans.bronze import bronze_rows
from revue.schemas import BRONZE_COLUMNS
from revue.sources.tables import define_view, ensure_layers, overwrite_table, scan_table


class Layers:
    """Every layer of the model, built lazily from Bronze rows."""

    def __init__(self, spark: SparkSession, bronze: DataFrame, dataset: str = config.DATASET,
                 now: Column | None = None):
        self.spark = spark
        self.bronze = bronze
        self.dataset = dataset
        self.now = now

    @classmethod
    def from_review_events(cls, spark: SparkSession, review_events: DataFrame, **kw) -> "Layers":
        return cls(spark, bronze_rows(review_events, now=kw.get("now")), **kw)

    @classmethod
    def from_catalog(cls, spark: SparkSession, **kw) -> "Layers":
        """Layers over the tables a pipeline run wrote, so reports read Gold
        instead of recomputing Silver."""
        lay = cls(spark, spark.table(config.BRONZE_TABLE), **kw)
        return lay.use(
            silver_clean=spark.table(config.SILVER_CLEAN_TABLE),
            silver_enriched=spark.table(config.SILVER_ENRICHED_TABLE),
            fact=spark.table(config.FACT_TABLE),
            dim_date=spark.table(config.DIM_DATE_TABLE),
            dim_product=spark.table(config.DIM_PRODUCT_TABLE),
            dim_user=spark.table(config.DIM_USER_TABLE),
            dim_category=spark.table(config.DIM_CATEGORY_TABLE),
        )

    def use(self, **built: DataFrame) -> "Layers":
        """Replace layers by already-built (for example written) ones.

        Layers not yet planned are then built from these."""
        self.__dict__.update(built)
        return self

    @cached_property
    def silver_clean(self) -> DataFrame:
        return silver.silver_clean(self.bronze)

    @cached_property
    def silver_enriched(self) -> DataFrame:
        return silver.silver_enriched(self.bronze, self.dataset, self.now)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact_reviews(self.silver_clean)

    @cached_property
    def dim_date(self) -> DataFrame:
        return gold.dim_date(self.silver_clean)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product(self.silver_clean)

    @cached_property
    def dim_user(self) -> DataFrame:
        return gold.dim_user(self.silver_clean)

    @cached_property
    def dim_category(self) -> DataFrame:
        return gold.dim_category(self.silver_clean)

    @cached_property
    def silver_checks(self) -> DataFrame:
        return checks.silver_checks(self.silver_enriched, self.bronze)

    @cached_property
    def gold_checks(self) -> DataFrame:
        return checks.gold_checks(self.fact, self.dim_date, self.dim_product,
                                  self.dim_user, self.dim_category)

    @cached_property
    def layer_counts(self) -> DataFrame:
        return reports.layer_counts(self.bronze, self.silver_clean, self.fact)

    def report_views(self, products: DataFrame | None = None) -> dict[str, DataFrame]:
        """The dashboard relations, by view name."""
        f, dc = self.fact, self.dim_category
        return {
            "vw_yearly_trend": reports.yearly_trend(f),
            "vw_categories": reports.category_list(dc),
            "vw_years": reports.year_list(self.dim_date),
            "vw_sentiment": reports.sentiment_share(f),
            "vw_verified_purchases": reports.verified_share(f),
            "vw_category_ratings": reports.category_ratings(dc),
            "vw_operational_kpis": reports.operational_kpis(f),
            "vw_top_products": reports.top_products(f, products),
            "vw_sentiment_by_category": reports.sentiment_by_category(f),
            "vw_rating_distribution": reports.rating_distribution(f),
            "vw_layer_counts": self.layer_counts,
            "vw_check_summary": reports.check_summary(self.silver_checks, self.gold_checks),
            "vw_stage_health": reports.stage_health(self.layer_counts, self.silver_checks,
                                                    self.gold_checks),
            "vw_executive_kpis": reports.executive_kpis(f),
            "vw_reviews_by_year_category": reports.reviews_by_year_category(f),
            "vw_completeness": reports.completeness(f),
            "vw_category_volume": reports.category_volume(self.silver_clean),
            "vw_rejection_reasons": silver.rejection_reasons(self.bronze),
        }


# Dashboard relations that are stored under fixed names, with the views they hold.
REPORTS_DATABASE = "reports"
STORED_REPORTS = {
    "yearly_trend": "vw_yearly_trend", "category_list": "vw_categories", "year_list": "vw_years",
    "sentiment_share": "vw_sentiment", "verified_share": "vw_verified_purchases",
    "category_ratings": "vw_category_ratings", "operational_kpis": "vw_operational_kpis",
    "top_products": "vw_top_products", "sentiment_by_category": "vw_sentiment_by_category",
    "rating_distribution": "vw_rating_distribution", "layer_counts": "vw_layer_counts",
    "rejection_reasons": "vw_rejection_reasons", "stage_health": "vw_stage_health",
    "check_summary": "vw_check_summary",
}


def publish_reports(lay: Layers, warehouse: str, products: DataFrame | None = None) -> list[str]:
    """Store the dashboard relations as ``reports.<name>`` and return these names.

    They are tables in the catalog, so every session reads them, also after this one has ended.
    Publishing again replaces each in one step.
    """
    ensure_layers(lay.spark, warehouse, [REPORTS_DATABASE])
    views = lay.report_views(products)
    for name, view in STORED_REPORTS.items():
        overwrite_table(views[view].coalesce(1), f"{REPORTS_DATABASE}.{name}", warehouse)
    return [f"{REPORTS_DATABASE}.{name}" for name in STORED_REPORTS]


WRITTEN_TABLES = (config.BRONZE_TABLE, config.SILVER_CLEAN_TABLE, config.SILVER_ENRICHED_TABLE,
                  config.FACT_TABLE, config.DIM_DATE_TABLE, config.DIM_PRODUCT_TABLE,
                  config.DIM_USER_TABLE, config.DIM_CATEGORY_TABLE)


def build_tables(spark: SparkSession, bronze: DataFrame, warehouse: str,
                 dataset: str = config.DATASET, now: Column | None = None,
                 checks_too: bool = True, write_bronze: bool = True,
                 write_enriched: bool = True) -> Layers:
    """Write Bronze, both Silvers, the fact and the four dimensions (and the check
    results), each built from the written table before it; return the layers
    over the written tables.

    ``write_bronze`` and ``write_enriched`` may be turned off for jobs that read
    those layers at most once. Every table is replaced whole, so a rerun gives
    the same tables.
    """
    ensure_layers(spark, warehouse)
    b = (overwrite_table(bronze.select(*BRONZE_COLUMNS), config.BRONZE_TABLE, warehouse, ["category"])
         if write_bronze else bronze)
    lay = Layers(spark, b, dataset, now)
    lay.use(silver_clean=overwrite_table(lay.silver_clean, config.SILVER_CLEAN_TABLE, warehouse,
                                         ["category"]))
    if write_enriched:
        lay.use(silver_enriched=overwrite_table(lay.silver_enriched, config.SILVER_ENRICHED_TABLE,
                                                warehouse))
    lay.use(fact=overwrite_table(lay.fact, config.FACT_TABLE, warehouse, ["category"]))
    for attr, name in (("dim_date", config.DIM_DATE_TABLE), ("dim_product", config.DIM_PRODUCT_TABLE),
                       ("dim_user", config.DIM_USER_TABLE), ("dim_category", config.DIM_CATEGORY_TABLE)):
        lay.use(**{attr: overwrite_table(getattr(lay, attr), name, warehouse)})
    if checks_too:
        lay.use(silver_checks=overwrite_table(lay.silver_checks, "silver.check_results", warehouse),
                gold_checks=overwrite_table(lay.gold_checks, "gold.check_results", warehouse))
    return lay


def materialize(spark: SparkSession, bronze: DataFrame, warehouse: str,
                products: DataFrame | None = None, dataset: str = config.DATASET,
                now: Column | None = None) -> DataFrame:
    """Build every table, run the 55 checks, publish the report views and return
    ``(table_name, rows)`` for the eight layer tables."""
    lay = build_tables(spark, bronze, warehouse, dataset, now)
    for view, df in lay.report_views(products).items():
        define_view(df, view)
    counts = [scan_table(spark, t).agg(F.count(F.lit(1)).alias("rows"))
                                  .select(F.lit(t).alias("table_name"), "rows")
              for t in WRITTEN_TABLES]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


LANDED_TABLE = "bronze.reviews_landed"


def run_all_layers(spark: SparkSession, review_events: DataFrame, landing: str, run_dir: str,
                   products: DataFrame | None = None, dataset: str = config.DATASET,
                   now: Column | None = None) -> DataFrame:
    """Run the whole flow and return ``(table_name, rows)`` for the eight tables.

    Newly landed files stream into ``bronze.reviews_landed`` (checkpointed, so
    a rerun adds nothing); Bronze is then rebuilt as the bulk rows plus every
    landed row, and each later layer is rebuilt from the written one before.
    """
    from revue.streaming.ingest import StreamTarget, ingest_landing

    config.use_utc(spark)
    warehouse = f"{run_dir}/warehouse"
    ensure_layers(spark, warehouse)
    target = StreamTarget(LANDED_TABLE, warehouse, f"{run_dir}/checkpoints")
    ingest_landing(spark, landing, target, now=now)
    bulk = bronze_rows(review_events, now=now)
    landed = scan_table(spark, LANDED_TABLE, BRONZE_COLUMNS)
    return materialize(spark, bulk.unionByName(landed), warehouse, products, dataset, now)
