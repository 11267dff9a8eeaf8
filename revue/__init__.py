"""revue: review analytics on Spark.

Product-review events move through three layers:

* Bronze (``bronze.reviews_raw``): every landed line, typed under a fixed schema,
  with audit columns; nothing is dropped.
* Silver: ``silver.reviews_clean`` (validated, deduplicated on user, product and
  millisecond) and ``silver.reviews_enriched`` (latest row per event id, with
  date parts and per-product rating statistics).
* Gold: a review fact table with date, product, user and category dimensions,
  plus dashboard reports and declarative data checks.

Every operator is a ``DataFrame -> DataFrame`` or ``Column -> Column`` function
built from Spark's own operators, so Catalyst plans the work and the same code
runs on a laptop and on a large cluster.
"""

__version__ = "0.1.0"
