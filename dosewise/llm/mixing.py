"""Mixing sources to target weights.

Each source gets a word budget. Documents are put in a random order that depends
only on their id and text (a hash), and each source takes the documents before
the point where its budget is used up, after as many whole passes as the budget
holds. Reruns take the same documents.

The random keys are uniform, so equal slices of their range hold about equal
numbers of documents. Slice totals give the slice in which a source's budget ends;
only that slice is then put in order. No source is ever gathered in one task, and
a source's cut is one row, joined back to the documents by source.

Defined results: null texts have size zero and are never taken; the null source is
a source like any other and comes last; identical rows at the cut share what is
left of the budget; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosewise.session import materialize

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_PASSES = 2.0
WORD = r"[^\x20\x09-\x0D]+"


def _key(id_column: Column, text: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(id_column, text), 1)


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """Adds ``target`` to one row per source (source, source_size).

    Sources weigh in name order, null last. A source's target stops at ``most`` times
    its size and the others share the excess by weight: with sources ordered by size
    over weight, the level at which all others are filled follows from running sums.
    It is the first level that its source can take, and the largest: later ones count
    sources as full that are not.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    by_ratio = Window.orderBy(F.col("most") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy()
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    table = totals.withColumn("weight", weight).withColumn("most", F.lit(float(most)) * F.col("source_size"))
    before = F.coalesce(F.sum("most").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    still = F.sum("weight").over(by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    budget = F.lit(float(share)) * F.sum("source_size").over(everything)
    table = table.withColumn("level", (budget - before) / still)
    fits = F.max(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))).over(everything)
    return table.withColumn("target", F.least(F.coalesce(fits * F.col("weight"), F.col("most")), F.col("most"))) \
        .select("source", "source_size", "target")


def _plan(sized: DataFrame, weights, share: float, most: float) -> DataFrame:
    """One row per source: target, whole passes, and the key, words before and rows at the cut."""
    spark = sized.sparkSession
    slices = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bits = max(1, (slices - 1).bit_length())
    sized = sized.withColumn("slice", F.shiftrightunsigned("key", 63 - bits).cast("int"))
    held = materialize(sized.groupBy("source", "slice").agg(F.sum("size").alias("words")), "slice-sizes")
    totals = held.groupBy("source").agg(F.sum("words").alias("source_size"))
    plan = source_targets(totals, weights, share, most)
    plan = plan.withColumn("passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0))
    plan = plan.withColumn("rest", F.round(F.col("target") - F.col("passes") * F.col("source_size")).cast("long"))
    plan = materialize(plan.withColumnRenamed("source", "name"), "source-targets")

    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = (held.withColumn("before", F.coalesce(F.sum("words").over(running), F.lit(0)))
            .join(plan, F.col("source").eqNullSafe(F.col("name")))
            .where("before < rest AND rest <= before + words")
            .select("name", F.col("slice").alias("last"), "before", "rest"))
    inside = sized.join(ends, F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("last")))
    keys = inside.groupBy("name", "key").agg(F.sum("size").alias("words"), F.count("*").alias("rows"),
                                             F.first("before").alias("before"), F.first("rest").alias("rest"))
    ordered = Window.partitionBy("name").orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    cuts = (keys.withColumn("before", F.col("before") + F.coalesce(F.sum("words").over(ordered), F.lit(0)))
            .where("before < rest AND rest <= before + words")
            .select(F.col("name").alias("cut_name"), F.col("key").alias("cut_key"),
                    F.floor((F.col("rest") - F.col("before")) / F.col("rows")).alias("cut_words")))
    return materialize(plan.join(cuts, F.col("name").eqNullSafe(F.col("cut_name")), "left")
                       .select("name", "source_size", "target", "passes", "cut_key", "cut_words"), "mix-plan")


def _sized(documents: DataFrame, id_column: str, text_column: str, source_column: str) -> DataFrame:
    text = F.col(text_column)
    return materialize(documents.select(
        F.col(id_column).alias("id"), F.col(source_column).alias("source"),
        F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        _key(F.col(id_column), text).alias("key")), "document-sizes")


def _words_at_cut(key: Column) -> Column:
    return F.when(key == F.col("cut_key"), F.col("cut_words")).otherwise(F.lit(0)).cast("long")


def mix_amounts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """One row per document: id, ``size``, ``source_size``, ``target`` and ``taken``, the words the mix takes of it."""
    sized = _sized(documents, id_column, text_column, source_column)
    plan = _plan(sized, weights, share, most)
    once_more = F.coalesce(F.col("key") < F.col("cut_key"), F.lit(False)).cast("long")
    taken = F.col("size") * (F.col("passes") + once_more) + _words_at_cut(F.col("key"))
    return (sized.join(plan, F.col("source").eqNullSafe(F.col("name")))
            .select(F.col("id").alias(id_column), "size", "source_size", "target", taken.cast("long").alias("taken")))


def mix_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                  weights=WEIGHTS, share: float = SHARE, most: float = MOST_PASSES) -> DataFrame:
    """The mixed corpus: each document as many times as its source's budget takes it.

    The document at which a budget ends is cut after the last word that fits. Its
    other columns, like those of every document, stay as they are.
    """
    plan = _plan(_sized(documents, id_column, text_column, source_column), weights, share, most)
    whole = documents.select(F.struct("*").alias("document"))
    text = F.col(f"document.{text_column}")
    key = _key(F.col(f"document.{id_column}"), text)
    joined = whole.join(plan, F.col(f"document.{source_column}").eqNullSafe(F.col("name")))
    copies = (F.col("passes") + F.coalesce(key < F.col("cut_key"), F.lit(False)).cast("long")).cast("int")
    start = F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){"), _words_at_cut(key).cast("string"), F.lit("}+"))
    has_words = F.coalesce(text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    full = joined.where(has_words).select("document", F.explode(F.array_repeat(F.lit(0), copies)).alias("copy")).select("document")
    cut = joined.where(_words_at_cut(key) > 0).select(
        F.col("document").withField(text_column, F.regexp_substr(text, start)).alias("document"))
    return full.unionByName(cut).select("document.*")
