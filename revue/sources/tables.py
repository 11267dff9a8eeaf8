"""Layer databases and versioned tables.

A table that readers know as ``silver.reviews_clean`` is a view over its current version, a
Parquet table of its own. A rewrite fills a new version first and then points the view at it in
one catalog change, so readers always find a complete table, and a failed rewrite changes
nothing. Replaced versions keep their data until :func:`drop_replaced_versions` is called.
"""

from __future__ import annotations

import math
import time
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from revue.config import LAYERS

VERSION_PROPERTY = "revue.version"


def ensure_layers(spark: SparkSession, warehouse: str, names: Sequence[str] = LAYERS) -> DataFrame:
    """Create the layer databases if missing and list the databases."""
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{warehouse}/{name}.db'")
    return spark.sql("SHOW DATABASES")


def new_version(name: str) -> str:
    """The name of a fresh version of table ``name``; later versions sort after earlier ones."""
    return f"{name}__v{time.time_ns() // 1000:016d}_{uuid.uuid4().hex[:6]}"


def current_version(spark: SparkSession, name: str) -> str | None:
    """The version that readers of ``name`` see; None if the table doesn't exist."""
    suffix = table_properties(spark, name).get(VERSION_PROPERTY) if spark.catalog.tableExists(name) else None
    return f"{name}__{suffix}" if suffix else None


def versions(spark: SparkSession, name: str) -> list[str]:
    """All versions of ``name`` that still hold data, oldest first."""
    database, _, table = name.partition(".")
    found = spark.sql(f"SHOW TABLES IN {database} LIKE '{table}__v*'").collect()
    return sorted(f"{database}.{r['tableName']}" for r in found)


def switch_version(spark: SparkSession, name: str, version: str, columns: Sequence[str],
                   properties: Mapping[str, str] | None = None) -> None:
    """Let readers of ``name`` see ``columns`` of ``version`` from now on."""
    # Only the suffix: Spark hides property values that hold words such as "url" or "token".
    suffix = version.removeprefix(f"{name}__")
    props = ", ".join(f"'{k}' = '{v}'" for k, v in {**(properties or {}), VERSION_PROPERTY: suffix}.items())
    names = ", ".join(f"`{c}`" for c in columns)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ({props}) AS SELECT {names} FROM {version}")


def drop_replaced_versions(spark: SparkSession, name: str) -> list[str]:
    """Free the storage of every version that a later one has replaced; return their names.

    The current version stays, and so do later ones that are still being filled. A query that
    began before the last rewrite may still read an old version, so call this once such queries
    are done. Calling it again drops nothing more.
    """
    current = current_version(spark, name)
    replaced = [v for v in versions(spark, name) if current and v < current]
    for version in replaced:
        spark.sql(f"DROP TABLE {version}")
    return replaced


def version_is_stored(spark: SparkSession, location: str) -> bool:
    """Whether anything is left at a version's location (see :func:`version_location`)."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def version_location(spark: SparkSession, version: str) -> str:
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {version}").where("col_name = 'Location'").first()
    return detail["data_type"]


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def overwrite_table(df: DataFrame, name: str, warehouse: str,
                    partition_by: Sequence[str] | None = None, fmt: str = "parquet",
                    properties: Mapping[str, str] | None = None) -> DataFrame:
    """Replace table ``name`` whole with ``df`` and return the table read back.

    The rows are written as a new version first; only when that write has committed do readers
    see it. Column order of the result is ``df``'s, even for partition columns. ``warehouse`` is
    where the layer databases are created if they are missing.
    """
    spark = df.sparkSession
    ensure_layers(spark, warehouse)
    version = new_version(name)
    writer = df.write.format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(version)
    switch_version(spark, name, version, df.columns, properties)
    return spark.table(version).select(*df.columns)


LOAD = "load"


def insert_rows(rows: DataFrame, table: str) -> None:
    """Append rows by column name; columns that they lack are null."""
    wanted = rows.sparkSession.table(table).schema
    rows.select(*(F.col(f.name) if f.name in rows.columns else F.lit(None).cast(f.dataType).alias(f.name)
                  for f in wanted)).write.insertInto(table)


def insert_load(rows: DataFrame, table: str, load: str) -> str:
    """Append rows to a table version that is partitioned by ``load``; returns the attempt's full name.

    Each attempt gets partitions of its own, which count once the catalog knows them. One catalog
    change adds up to ``spark.sql.addPartitionInBatch.size`` (100) of them.
    """
    name = f"{load}-{uuid.uuid4().hex[:8]}"
    insert_rows(rows.withColumn(LOAD, F.lit(name)), table)
    return name


def insert_load_beside(rows: DataFrame, table: str, load: str, partition_by: Sequence[str]) -> str:
    """Like :func:`insert_load`, for loads of one table that are written at the same time.

    The session must have ``spark.sql.sources.partitionOverwriteMode`` at ``dynamic``: Spark then
    gives each write a temporary folder of its own. The new partitions replace nothing, as no others have their name.
    """
    name = f"{load}-{uuid.uuid4().hex[:8]}"
    others = [c for c in rows.sparkSession.table(table).columns if c not in (LOAD, *partition_by)]
    columns = ", ".join(f"`{c}`" for c in (*others, *partition_by))
    parts = ", ".join([f"{LOAD} = '{name}'", *(f"`{c}`" for c in partition_by)])
    rows.sparkSession.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({parts}) SELECT {columns} FROM {{rows}}", rows=rows)
    return name


def known_loads(spark: SparkSession, table: str, load: str) -> list[str]:
    """Full names of a load's partitions that the catalog knows; empty if it isn't done."""
    name = F.regexp_extract("partition", f"(^|/){LOAD}=([^/]+)", 2)
    known = spark.sql(f"SHOW PARTITIONS {table}").select(name.alias("name"))
    return sorted({r["name"] for r in known.where(F.col("name").startswith(f"{load}-")).collect()})


def replace_buckets(rows: DataFrame, table: str, buckets: Sequence[int]) -> None:
    """Replace the partitions ``bucket=...`` of a table version by ``rows``; all others keep their files.

    New files are complete before the catalog points a partition at them. ``buckets`` names every
    bucket that ``rows`` has.
    """
    spark = rows.sparkSession
    # Folders with a leading underscore aren't read as part of the table, but go with it.
    folder = f"{version_location(spark, table)}/_rewritten/{uuid.uuid4().hex[:12]}"
    rows.write.partitionBy("bucket").parquet(folder)
    known = {r["partition"] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    added = [f"PARTITION (bucket={b}) LOCATION '{folder}/bucket={b}'" for b in buckets if f"bucket={b}" not in known]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    for b in buckets:
        if f"bucket={b}" in known:
            spark.sql(f"ALTER TABLE {table} PARTITION (bucket={b}) SET LOCATION '{folder}/bucket={b}'")
    spark.catalog.refreshTable(table)


def scan_table(spark: SparkSession, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.table(name)
    return df.select(*columns) if columns else df


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}


def define_view(df: DataFrame, name: str) -> str:
    """Publish a report as a session view that dashboards query by name."""
    df.createOrReplaceTempView(name)
    return name


def widen_table(spark: SparkSession, name: str, columns: Mapping[str, str]) -> None:
    """Add columns missing from a table; rows written earlier read them as null."""
    have = spark.table(name).columns
    new = {c: t for c, t in columns.items() if c not in have}
    if new:
        properties = table_properties(spark, name)
        version = current_version(spark, name)
        spark.sql(f"ALTER TABLE {version} ADD COLUMNS ({', '.join(f'`{c}` {t}' for c, t in new.items())})")
        switch_version(spark, name, version, [*have, *new], properties)


def table_bytes(spark: SparkSession, name: str) -> int:
    """Total file size of a table, from file metadata (no data is read)."""
    version = current_version(spark, name)
    spark.sql(f"ANALYZE TABLE {version} COMPUTE STATISTICS NOSCAN")
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {version}").where("col_name = 'Statistics'").first()
    return int(detail["data_type"].split(" ")[0]) if detail else 0


def compact_table(spark: SparkSession, source: str, name: str, warehouse: str,
                  cluster_by: str = "product_id",
                  partition_by: str = "category", files_per_partition: int | None = None,
                  target_file_bytes: int = 512 * 1024 * 1024) -> DataFrame:
    """Rewrite table ``source`` as table ``name`` in few large files clustered by ``cluster_by`` within each
    ``partition_by`` value; the rows are unchanged. Always writes a new table.

    Rows are range-partitioned on (partition value, cluster key, row hash) and
    sorted in each task. The hash splits a hot cluster key across several
    tasks, so no task holds more than its share, while a key's rows still sit
    in a narrow run of neighbouring files. Each task writes one file per
    partition value it covers, so a partition value gets at most
    ``files_per_partition`` files.
    """
    df = spark.table(source)
    if files_per_partition is None:
        files_per_partition = max(1, math.ceil(table_bytes(spark, source) / target_file_bytes))
    tie = F.xxhash64(*df.columns).alias("_row_hash")
    ordered = (df.withColumn("_row_hash", tie)
                 .repartitionByRange(files_per_partition, partition_by, cluster_by, "_row_hash")
                 .sortWithinPartitions(partition_by, cluster_by, "_row_hash")
                 .drop("_row_hash"))
    return overwrite_table(ordered, name, warehouse, [partition_by])


LEVELS = 5  # bits of each column's rank


def _place(column: str) -> Column:
    """The first seven bytes of a text as a number, which keeps the order of texts."""
    start = F.rpad(F.substring(F.hex(F.encode(column, "UTF-8")), 1, 14), 14, "0")
    return F.conv(start, 16, 10).cast("long")


def _rank(column: str) -> Column:
    """How many of the column's cuts lie below its place."""
    return F.size(F.filter(f"_cuts_{column}", lambda cut: cut < F.col(f"_place_{column}")))


def cluster_table(spark: SparkSession, source: str, name: str, warehouse: str, columns: Sequence[str],
                  partition_by: str = "category", files: int = 24, small: int = 1000) -> DataFrame:
    """Rewrite table ``source`` as table ``name``, clustered by several text columns at once.

    In each partition, a column's values are cut into 32 ranges of about as many rows. The bits of
    the ranges of all columns, interleaved, number the cells of a grid in an order in which near
    numbers lie near each other in every column. Runs of cells with about as many rows make up
    ``files`` files (one in a partition of under ``small`` rows), so a lookup by any of the columns reads few
    of them. The rows are unchanged.
    """
    rows = spark.table(source)
    part = F.nullif(F.col(partition_by), F.lit(""))  # stored alike
    steps = F.array(*(F.lit(i / 2 ** LEVELS) for i in range(1, 2 ** LEVELS)))
    # Approximate cuts can differ from one computation to the next; the stored ones serve all steps.
    cuts = rows.groupBy(part.alias("_part")).agg(
        F.count("*").alias("_rows"), *(F.percentile_approx(_place(c), steps).alias(f"_cuts_{c}") for c in columns)).checkpoint()
    # Both tables that are broadcast have at most 1,024 short rows per partition value and two columns.
    # They are stored first, as a broadcast mustn't wait for a pass over all rows.
    cut = (rows.select("*", *(_place(c).alias(f"_place_{c}") for c in columns))
           .join(F.broadcast(cuts), part.eqNullSafe(F.col("_part"))))
    cell = F.lit(0)
    for i, c in enumerate(columns):
        rank = F.coalesce(_rank(c), F.lit(0))
        for bit in range(LEVELS):
            cell = cell + F.shiftleft(F.shiftright(rank, bit).bitwiseAND(F.lit(1)), bit * len(columns) + i)
    placed = cut.select(*rows.columns, "_part", "_rows", cell.alias("_cell"))
    sizes = placed.groupBy("_part", "_rows", "_cell").agg(F.count("*").alias("_n")).checkpoint()
    # A few hundred cells for each partition value, however many rows there are.
    before = F.sum("_n").over(Window.partitionBy("_part").orderBy("_cell")) - F.col("_n")
    numbered = sizes.select(F.col("_part").alias("_p"), F.col("_cell").alias("_c"), F.when(
        F.col("_rows") < small, 0).otherwise(F.floor(before * files / F.col("_rows"))).alias("_file"))
    order = numbered.select("_p", "_file").distinct().withColumn(
        "_id", F.row_number().over(Window.orderBy("_p", "_file")) - 1).checkpoint()
    numbered = numbered.join(order.select(F.col("_p").alias("_q"), F.col("_file").alias("_f"), "_id"),
                             F.col("_p").eqNullSafe(F.col("_q")) & (F.col("_file") == F.col("_f"))).select("_p", "_c", "_id").checkpoint()
    dealt = placed.join(F.broadcast(numbered), F.col("_part").eqNullSafe(F.col("_p")) & (F.col("_cell") == F.col("_c")))
    return overwrite_table(dealt.repartitionById(max(1, order.count()), F.col("_id").cast("int")).select(*rows.columns),
                           name, warehouse, [partition_by])


def files_per_lookup(table: DataFrame, columns: Sequence[str], partition_by: str = "category") -> DataFrame:
    """Per partition value and column: files, and how many of them a lookup of one value reads on average.

    A lookup reads the files whose lowest and highest value enclose the one looked up.
    """
    part = F.col(partition_by).alias(partition_by)
    long = table.select(part, F.col("_metadata.file_path").alias("file"), F.explode(F.array(*(
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns))).alias("v")).select(partition_by, "file", "v.*")
    ranges = long.groupBy(partition_by, "column_name", "file").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    held = ranges.groupBy(partition_by, "column_name").agg(
        F.count("*").alias("files"), F.collect_list(F.struct("low", "high")).alias("ranges")).checkpoint()
    values = long.where("value IS NOT NULL").select(F.col(partition_by).alias("_p"), F.col("column_name").alias("_c"), "value").distinct()
    # The few ranges go to the values: joined by key, all values of a column would meet in one task.
    met = values.join(F.broadcast(held), F.col(partition_by).eqNullSafe(F.col("_p")) & (F.col("column_name") == F.col("_c")))
    reads = F.size(F.filter("ranges", lambda r: (r["low"] <= F.col("value")) & (F.col("value") <= r["high"])))
    mean = met.groupBy("_p", "_c").agg(F.avg(reads).alias("files_per_lookup"))
    return held.join(mean, F.col(partition_by).eqNullSafe(F.col("_p")) & (F.col("column_name") == F.col("_c")), "left").select(
        partition_by, "column_name", "files", "files_per_lookup")
