"""Mixing corpus sources to target weights by weighted sampling without replacement.

A source whose target exceeds its size is repeated in whole epochs; the rest of its target
is filled by Efraimidis-Spirakis sampling: every document draws an exponential key divided
by its quality weight, and the smallest keys are taken until their words reach the budget.
Keys fall into ranges whose word counts are summed first, so only the one range in which a
source's budget ends is sorted, never a whole source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, staged, uniform, unused, with_row_key, word_count
from ledgerlake.sources.tables import checked_broadcast

#: Rows that a key range holds on average.
RANGE_ROWS = 50_000
MAX_EPOCHS = 3


def text_quality(text: Column, words: Column) -> Column:
    """A weight from 0.1 to 1 that falls with the markup characters per word."""
    symbols = F.regexp_count(text, F.lit("[#*$%&|<>!]"))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - F.try_divide(symbols, words)), F.lit(0.1))


def cycle_weights(sources: DataFrame, cycle: tuple[float, ...] = (1, 2, 3)) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the distinct ``source`` values in code point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return (sources.select("source").distinct()
            .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in cycle]), place % len(cycle))))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add each source's ``target`` words: shares of all words in proportion to ``weight``.

    A target stops at ``max_epochs`` times the source's ``source_size``; what is over is shared
    out again by weight until no target is above its limit.  Sources fill up in order of limit
    per weight, so running sums over the sources (one row each) give the final level directly.
    """
    limit = max_epochs * F.col("source_size")
    order = Window.orderBy("limit_per_weight", F.col("source").asc_nulls_first())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    levels = (sources.withColumn("limit_per_weight", limit / F.col("weight"))
              .withColumn("words_left", F.sum("source_size").over(everything)
                          - F.coalesce(F.sum(limit).over(before), F.lit(0)))
              .withColumn("weight_left", F.sum("weight").over(everything)
                          - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
              .withColumn("level", F.try_divide("words_left", "weight_left")))
    open_level = F.when(F.col("level") <= F.col("limit_per_weight"), F.struct("limit_per_weight", "level"))
    return (levels.withColumn("final_level", F.min(open_level).over(everything)["level"])
            .withColumn("target", F.coalesce(F.least(limit.cast("double"), F.col("weight") * F.col("final_level")),
                                             limit.cast("double")))
            .select(*sources.columns, "target"))


def plan_mix(docs: DataFrame, weights: DataFrame | None = None, id_col: str = "doc_id",
             text_col: str = "text", source_col: str = "source", seed: int = 11,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """How often the mix takes each document.

    ``weights`` has one row (``source``, positive ``weight``) per source; by default sources weigh
    1, 2, 3 in turn.  Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (its source's words in the mix), ``copies`` and ``taken`` (``copies * size``).  A null
    text has size 0, null sources form one source, equal keys are ordered by id, and an empty
    table gives an empty plan.  The same rows and seed always give the same mix.
    """
    words = word_count(F.col(text_col))
    docs = staged(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), words.alias("size"),
                              F.col(text_col).alias("text"))
                  .select("doc_id", "source", "size",
                          (-F.log(uniform(seed, F.col("doc_id"))) / text_quality(F.col("text"), F.col("size")))
                          .alias("key")), "mix")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
    weights = (cycle_weights(sizes) if weights is None else weights).withColumnRenamed("source", "weighted")
    targets = staged(source_targets(sizes.join(weights, F.col("source").eqNullSafe(F.col("weighted")))
                                    .drop("weighted"), max_epochs)
                     .withColumn("epochs", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)))
                     .withColumn("budget", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-targets")

    # key / (1 + key) spreads the keys of weights from 0.1 to 1 over [0, 1) without crowding.
    key_range = F.floor(F.col("key") / (1 + F.col("key")) * F.ceil(F.col("rows") / RANGE_ROWS))

    def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
        [sources] = checked_broadcast(sources.withColumnRenamed("source", "of"))
        return (rows.join(sources, F.col("source").eqNullSafe(F.col("of"))).drop("of")
                .withColumn("key_range", key_range))

    earlier = Window.partitionBy("source").orderBy("key_range")
    ends = (with_source(docs, targets).groupBy("source", "key_range")
            .agg(F.sum("size").alias("range_size"), F.first("budget").alias("budget"))
            .withColumn("before", F.sum("range_size").over(earlier) - F.col("range_size"))
            .where("budget > before").groupBy("source")
            .agg(F.max(F.struct("key_range", "before")).alias("end")))
    ends = ends.withColumnRenamed("source", "ended")
    placed = with_source(docs, staged(
        targets.join(ends, F.col("source").eqNullSafe(F.col("ended")), "left")
        .select("source", "source_size", "rows", "target", "epochs", "budget",
                F.coalesce("end.key_range", F.lit(-1)).alias("last_range"),
                F.coalesce("end.before", F.lit(0)).alias("before")), "mix-ends"))
    of_source = Window.partitionBy("source")
    so_far = of_source.orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    # The last gap, too small for the next document in order, goes to the one that fits it best.
    misfit = F.abs(F.col("size") - F.col("gap"))
    ending = (placed.where("key_range = last_range")
              .withColumn("fits", F.col("before") + F.sum("size").over(so_far) <= F.col("budget"))
              .withColumn("gap", F.col("budget") - F.col("before")
                          - F.sum(F.when(F.col("fits"), F.col("size")).otherwise(0)).over(of_source))
              .withColumn("filler", F.min(F.when(~F.col("fits") & (misfit < F.col("gap")),
                                                 F.struct(misfit, "key", "doc_id"))).over(of_source)["doc_id"])
              .withColumn("copies", F.col("epochs") + (
                  F.col("fits") | F.coalesce(F.col("doc_id") == F.col("filler"), F.lit(False))).cast("long"))
              .drop("fits", "gap", "filler"))
    whole = (placed.where("key_range <> last_range")
             .withColumn("copies", F.col("epochs") + (F.col("key_range") < F.col("last_range")).cast("long")))
    return whole.unionAll(ending).select("doc_id", "size", "source_size", "target", "copies",
                                         (F.col("copies") * F.col("size")).alias("taken"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The mixed corpus: each document as many times as the plan takes it, with its own columns."""
    rows, key = with_row_key(docs, id_col, text_col, repeats=True)
    number, times = unused(rows, "_number"), unused(rows, "_copies")
    copies = (plan_mix(rows, id_col=key, text_col=text_col, **options).where("taken > 0")
              .select(F.col("doc_id").alias(number), F.col("copies").cast("int").alias(times)))
    repeated = rows.join(copies, F.col(key) == F.col(number))
    return repeated.select(*docs.columns, F.explode(F.sequence(F.lit(1), times)).alias(number)).select(*docs.columns)


def source_mix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, over the whole ``documents`` table."""
    return plan_mix(read_documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken")
