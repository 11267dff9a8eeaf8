"""Mix sources to target weights by copying documents a whole number of times.

Each source's target is a share of all words, bounded by how often its documents may be
repeated. ``target / source size`` is how many copies every document of the source should
get on average, a fraction to begin with. Each document keeps the whole part of that
number. Pivotal rounding makes the rest 0 or 1, so no document is more than one copy off: two
documents meet, and words pass from one to the other, at random but fair on average, until
one of them has a whole number of copies; the other goes on to meet the next. Documents
meet in groups, the largest first, so that what a group leaves over is small. The documents
left over meet again in the next level of a tree. Every exchange keeps the source's words
on target; only the last document of each source is rounded alone.

Everything runs in Spark's own functions, over ids and sizes; texts are never shuffled
except by ``mix``, which returns them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revue.llm.text import settled, word_count

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP = 64


def targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """Per source: ``source_size``, ``n_docs`` and its ``target``, in words.

    Sources in ascending order, null last, take the weights in turn. A target stops at
    ``most`` times the source's size, and the others share the excess by weight: with
    sources in the order in which they reach that stop, the common level is the highest
    that leaves the sources after it below their stops.
    """
    known = sizes.groupBy("source").agg(
        F.sum(F.col("size") * F.col("rows")).alias("source_size"), F.count("*").alias("n_docs"))
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1,
                  F.lit(len(weights)))
    known = known.withColumn("weight", F.get(F.array(*(F.lit(float(w)) for w in weights)), turn))
    stop = (most * F.col("source_size")).cast("double")
    filling = Window.orderBy(stop / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(stop).over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    known = known.withColumn("level", level).withColumn("stop", stop)
    common = F.max(F.when(F.col("level") * F.col("weight") <= F.col("stop") * (1 + 1e-12), F.col("level")))
    return known.select(
        "source", "source_size", "n_docs",
        F.least("stop", common.over(everything) * F.col("weight")).alias("target"))


def decide(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
           seed: int = 0, group: int = GROUP) -> DataFrame:
    """How many ``copies`` of each document the mix takes.

    ``docs`` has doc_id, source and size. Returns one row per distinct (doc_id, source, size)
    with ``rows`` (how many such rows there are), source_size, target and copies. Equal rows
    get equal copies. The same input and seed give the same mix on any cluster. A document of
    size 0 counts as one word when probabilities are passed on.
    """
    sizes = docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows")).checkpoint()
    by_source = targets(sizes, weights, most).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most)))).otherwise(0.0)
    whole = F.floor(rate + 1e-9)  # copies that every document of the source gets; only the rest is passed on
    level = (sizes.join(by_source.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("whole", whole).withColumn("copies", F.greatest(F.lit(0.0), rate - whole)))
    mass = (F.greatest("size", F.lit(1)) * F.col("rows")).cast("double")
    about = F.struct("doc_id", "size", "rows", "source_size", "target", "whole")
    item = F.struct(mass.alias("mass"), F.xxhash64(F.lit(seed), "doc_id", "size").alias("draw"),
                    about.alias("about"), "copies")
    groups = F.ceil(F.col("n_docs") / group)
    level = level.select("source", F.pmod(F.xxhash64("doc_id", "size", F.lit(seed + 1)), groups).alias("part"),
                         item.alias("item"))
    most_docs = by_source.agg(F.max("n_docs")).first()[0] or 0
    left, settled_rows = -(-most_docs // group), []
    while True:
        met = settled(level.groupBy("source", "part").agg(F.sort_array(F.collect_list("item"), asc=False).alias("items")))
        met = met.select("source", "part", _meet(F.col("items")).alias("met")).checkpoint()
        settled_rows.append(met.select("source", F.explode("met.done").alias("item")))
        level = met.select("source", F.floor(F.col("part") / group).alias("part"), F.col("met.open").alias("item"))
        if left <= 1:
            break
        left = -(-left // group)
    extra = F.col("item.copies") > _uniform(F.col("item.draw"), F.lit(seed + 2))
    settled_rows.append(level.select("source", _with_copies(F.col("item"), extra.cast("double")).alias("item")))
    done = settled_rows[0]
    for more in settled_rows[1:]:
        done = done.unionByName(more)
    return done.select("source", "item.about.*", "item.copies").select(
        "source", "doc_id", "size", "rows", "source_size", "target",
        (F.col("whole") + F.round("copies")).cast("int").alias("copies"))


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def _with_copies(item: Column, copies: Column) -> Column:
    return F.struct(item["mass"].alias("mass"), item["draw"].alias("draw"), item["about"].alias("about"),
                    copies.alias("copies"))


def _meet(items: Column) -> Column:
    """Fold a group, with copies from 0 to 1: ``done`` has the documents that reached 0 or 1, ``open`` the one left over."""
    def needed(x: Column) -> Column:
        # Words that lift the old document to 1, or lower it to 0.
        return F.struct(x["old"].alias("old"), x["new"].alias("new"),
                        ((1 - x["old"]["copies"]) * x["old"]["mass"]).alias("to_one"),
                        (x["old"]["copies"] * x["old"]["mass"]).alias("to_none"))

    def possible(x: Column) -> Column:
        # The new document gives words until it is at 0, or takes them until it is at 1.
        return F.struct(*(x[k].alias(k) for k in ("old", "new", "to_one", "to_none")),
                        F.least(x["to_one"], x["new"]["copies"] * x["new"]["mass"]).alias("up"),
                        F.least(x["to_none"], (1 - x["new"]["copies"]) * x["new"]["mass"]).alias("down"))

    def drawn(x: Column) -> Column:
        rises = _uniform(x["old"]["draw"], x["new"]["draw"]) * (x["up"] + x["down"]) < x["down"]
        return F.struct(*(x[k].alias(k) for k in ("old", "new", "to_one", "to_none", "up", "down")),
                        rises.alias("rises"))

    def passed(x: Column) -> Column:
        old, new, rises = x["old"], x["new"], x["rises"]
        words = F.when(rises, x["up"]).otherwise(-x["down"])

        def within(copies: Column) -> Column:
            return F.greatest(F.lit(0.0), F.least(F.lit(1.0), copies))

        old_done = F.struct(
            _with_copies(old, rises.cast("double")).alias("done"),
            _with_copies(new, within(new["copies"] - words / new["mass"])).alias("open"))
        new_done = F.struct(
            _with_copies(new, (~rises).cast("double")).alias("done"),
            _with_copies(old, within(old["copies"] + words / old["mass"])).alias("open"))
        return F.when(F.when(rises, x["up"] >= x["to_one"]).otherwise(x["down"] >= x["to_none"]),
                      old_done).otherwise(new_done)

    def step(old: Column, new: Column) -> Column:
        x = F.struct(old.alias("old"), new.alias("new"))
        for use in (needed, possible, drawn, passed):
            x = _let(x, use)
        return x

    def fold(state: Column, new: Column) -> Column:
        return _let(F.struct(state.alias("state"), step(state["open"], new).alias("met")), lambda x: F.struct(
            F.concat(x["state"]["done"], F.array(x["met"]["done"])).alias("done"), x["met"]["open"].alias("open")))

    first = F.get(items, F.lit(0))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))),
                       F.struct(F.slice(items, 1, 0).alias("done"), first.alias("open")), fold)


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def mix(docs: DataFrame, source: str = "source", text: str = "text", key: str = "doc_id", **how) -> DataFrame:
    """The mixed documents, with all their columns; a document taken twice is there twice."""
    rows = docs.select(F.struct("*").alias("row"), F.col(key).alias("k"), F.col(source).alias("s"),
                       word_count(F.col(text)).alias("n"))
    taken = decide(rows.select(F.col("k").alias("doc_id"), F.col("s").alias("source"), F.col("n").alias("size")), **how)
    taken = taken.filter("copies > 0").select("doc_id", "source", "size", "copies")
    same = (F.col("k").eqNullSafe(F.col("doc_id")) & F.col("s").eqNullSafe(F.col("source"))
            & (F.col("n") == F.col("size")))
    return (rows.join(taken, same)
            .select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*"))
