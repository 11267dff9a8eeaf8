"""Keep the Gold star schema current batch by batch, rewriting only what a batch touches.

A batch adds the clean reviews that no earlier batch brought. Everything else follows from these
new reviews: fact rows are appended, and sums per (user, category) and (product, category) are
appended to two tables of sums. Sums merge, and distinct users, products and categories are
counted as rows of these tables, so no dimension ever needs the old reviews again.

Reviews, sums and dimensions lie in buckets by a hash of the user or product. A batch reads and
rewrites the buckets of its own users and products; dimension rows elsewhere keep their files.
Appended rows bear the batch's name, and each step first looks whether it is done, so a batch that
is repeated after a crash goes on where it stopped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revue.plans import gold, silver
from revue.schemas import SILVER_CLEAN_COLUMNS
from revue.sources.tables import (current_version, ensure_layers, insert_load, known_loads, new_version,
                                  overwrite_table, replace_buckets, schema_ddl, switch_version)

BUCKETS = 64


def _bucket(key: str, buckets: int):
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int").alias("bucket")


@dataclass
class StarSchema:
    """The clean reviews, fact and dimensions that are kept current; ``suffix`` follows their names."""

    spark: SparkSession
    warehouse: str
    suffix: str = ""
    buckets: int = BUCKETS

    def name(self, table: str) -> str:
        return {"reviews": "silver.reviews_clean", "user_sums": "silver.user_sums",
                "product_sums": "silver.product_sums"}.get(table, f"gold.{table}") + self.suffix

    def table(self, table: str) -> DataFrame:
        return self.spark.table(self.name(table))

    def start(self, bronze: DataFrame) -> None:
        """Begin with empty tables; ``bronze`` only lends its schema."""
        ensure_layers(self.spark, self.warehouse)
        reviews = silver.typed_reviews(silver.unique_reviews(bronze))
        clean, users, products = reviews.drop("timestamp"), gold.user_sums(reviews), gold.product_sums(reviews)
        for table, rows, partitions in (
                ("reviews", reviews, "bucket, load"), ("fact_reviews", gold.fact_reviews(clean), "load"),
                ("user_sums", users, "bucket, load"), ("product_sums", products, "bucket, load"),
                ("dim_user", gold.user_rows(users), "bucket"), ("dim_product", gold.product_rows(products), "bucket"),
                ("category_users", _category_users(users), "bucket"), ("category_sums", _category_sums(products), "bucket")):
            version = new_version(self.name(table))
            extra = ", ".join(f"{p} {'int' if p == 'bucket' else 'string'}" for p in partitions.split(", "))
            self.spark.sql(f"CREATE TABLE {version} ({schema_ddl(rows.schema)}, {extra}) USING parquet PARTITIONED BY ({partitions})")
            switch_version(self.spark, self.name(table), version, SILVER_CLEAN_COLUMNS if table == "reviews" else rows.columns)
        self._small_dimensions(reviews.limit(0))

    def _stored(self, table: str) -> tuple[str, DataFrame]:
        version = current_version(self.spark, self.name(table))
        return version, self.spark.table(version)

    def apply(self, bronze: DataFrame, batch: str) -> None:
        """Bring all tables up to date with a batch of Bronze rows. ``batch`` is its name, letters and digits."""
        store, reviews = self._stored("reviews")
        if not known_loads(self.spark, store, batch):
            brought = silver.unique_reviews(bronze).withColumn("bucket", _bucket("user_id", self.buckets))
            touched = self._buckets(brought)
            known = reviews.where(F.col("bucket").isin(touched)).select(*(F.col(k).alias(f"_{k}") for k in silver.DEDUP_KEYS))
            new = brought.join(known, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in silver.DEDUP_KEYS], "left_anti")
            insert_load(silver.typed_reviews(new).withColumn("bucket", _bucket("user_id", self.buckets)), store, batch)
        mine = known_loads(self.spark, store, batch)
        if not mine:
            return
        new = self._stored("reviews")[1].where(F.col("load").isin(mine))
        self._append("fact_reviews", gold.fact_reviews(new), batch)
        for key, sums, rows, parts in (("user", gold.user_sums, gold.user_rows, ("category_users", _category_users)),
                                       ("product", gold.product_sums, gold.product_rows, ("category_sums", _category_sums))):
            self._append(f"{key}_sums", sums(new).withColumn("bucket", _bucket(f"{key}_id", self.buckets)), batch)
            stored = self._stored(f"{key}_sums")[1]
            touched = self._buckets(stored.where(F.col("load").startswith(f"{batch}-")))
            whole = gold.merged(stored.where(F.col("bucket").isin(touched)).drop("load", "bucket"), f"{key}_id", "category")
            self._replace(f"dim_{key}", rows(whole).withColumn("bucket", _bucket(f"{key}_id", self.buckets)), touched)
            name, counts = parts
            self._replace(name, counts(whole.withColumn("bucket", _bucket(f"{key}_id", self.buckets)), "bucket"), touched)
        self._small_dimensions(new)

    @staticmethod
    def _buckets(rows: DataFrame) -> list[int]:
        return sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())

    def _append(self, table: str, rows: DataFrame, batch: str) -> None:
        version, _ = self._stored(table)
        if not known_loads(self.spark, version, batch):
            insert_load(rows, version, batch)

    def _replace(self, table: str, rows: DataFrame, buckets: list[int]) -> None:
        replace_buckets(rows, self._stored(table)[0], buckets)

    def _small_dimensions(self, new: DataFrame) -> None:
        """Dates and categories: at most a row per day, and sums of a row per bucket and category."""
        times = new.select("event_datetime")
        if self.spark.catalog.tableExists(self.name("dim_date")) and not self.table("fact_reviews").isEmpty():
            times = times.unionByName(self.table("dim_date").select(F.col("date").cast("timestamp").alias("event_datetime")))
        overwrite_table(gold.dim_date(times), self.name("dim_date"), self.warehouse)
        users = gold.merged(self.table("category_users"), "category")
        sums = gold.merged(self.table("category_sums"), "category")
        overwrite_table(gold.category_rows(sums.join(users, "category")), self.name("dim_category"), self.warehouse)


def _category_users(sums: DataFrame, *keys: str) -> DataFrame:
    return sums.where("category IS NOT NULL").groupBy("category", *keys).agg(F.count("*").alias("users"))


def _category_sums(sums: DataFrame, *keys: str) -> DataFrame:
    own = sums.where("category IS NOT NULL").select(
        "category", *keys, "reviews", "rating_sum", "positive", "neutral", "negative", F.lit(1).cast("long").alias("products"))
    return gold.merged(own, "category", *keys)
