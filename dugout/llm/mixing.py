"""Mix the sources of a corpus to target weights by repeating and sampling documents.

Tokens are summed per source and the repetition rate of a source is its target divided by
that sum.  A document is emitted floor(rate) times, and once more if a number drawn from
the hash of its id and a seed falls below the fraction.  Nothing but the small table of
sources is gathered; documents are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.llm.groups import stored


def word_count(text: Column) -> Column:
    """Number of words separated by ASCII white space; null counts 0."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target size of each row of ``sizes`` (source, source_size), one row per source.

    Sources in code-point order, null last, take the ``weights`` in turn and divide ``share``
    times the total.  No target exceeds ``most`` times its source's size; what is left over is
    shared again by weight.  That is the same as one level per weight: sources below it, in
    order of size per weight, are full, and the others share the rest.
    """
    turn = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    ranked = sizes.withColumn("_weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.row_number().over(turn) - 1) % len(weights) + 1))
    full = F.col("source_size") * most
    order = Window.orderBy(full / F.col("_weight"), F.col("source").isNull(), "source")
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(F.lit(1)).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    open_weight = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # the level at a source if all before it are full; the first that stays open sets it, and levels fall after that
    level = ranked.withColumn("_level", left / open_weight).withColumn("_open", F.col("_level") * F.col("_weight") < full)
    shared = F.max(F.when(F.col("_open"), F.col("_level"))).over(everything)
    return level.select("source", "source_size", F.least(
        full, F.coalesce(shared * F.col("_weight"), full)).alias("target"))


def repetitions(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 0, id_column: str = "doc_id", text_column: str = "text",
                source_column: str = "source", size_column: str | None = None) -> DataFrame:
    """Every document's columns with ``size``, ``source_size``, ``target`` and ``copies``.

    Columns of the input with those names are replaced.  Sizes are the words of the text, or the
    values of ``size_column`` where they are known already.  Null sources are a source of their own.  Rows without words have size 0 and follow their source's rate.
    """
    sized = documents.withColumn("size", F.col(size_column) if size_column else word_count(F.col(text_column)))
    totals = sized.groupBy(F.col(source_column).alias("source")).agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, most).select(
        F.col("source").alias("_source"), F.col("source_size").alias("_total"), F.col("target").alias("_target"))
    rate = F.when(F.col("_total") > 0, F.col("_target") / F.col("_total")).otherwise(1.0)
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 52)) / float(1 << 52)
    return (sized.join(targets, sized[source_column].eqNullSafe(F.col("_source")))
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("int")).cast("int"))
            .withColumns({"source_size": F.col("_total"), "target": F.col("_target")})
            .drop("_source", "_total", "_target"))


def mix_sources(documents: DataFrame, **options) -> DataFrame:
    """The mixed corpus: each document as often as :func:`repetitions` says, with its own columns."""
    names = [c for c in documents.columns]
    held = documents.select(F.struct(*names).alias("_row"), *[F.col(options.get(k, d)).alias(d) for k, d in (
        ("id_column", "doc_id"), ("text_column", "text"), ("source_column", "source"))])
    plain = {k: v for k, v in options.items() if not k.endswith("_column")}
    return (repetitions(held, **plain).where("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).select("_row.*"))


def mixing_report(spark: SparkSession, root: str) -> DataFrame:
    """Words that a 5 : 2 : 1 mix of 150 % of the corpus takes of each document."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    # the sizes serve the totals and the result; stored, every text is read once
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    return repetitions(sizes, size_column="size").select("doc_id", "size", "source_size", "target",
                                         (F.col("copies") * F.col("size")).alias("taken"))
