"""Packing documents into training batches with little padding.

Sequences are padded to the upper bound of their length bucket.  A dynamic program over the
histogram of all lengths picks the bounds with the least padding in total, and each bucket
is cut into batches that hold at most a budget of padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, staged, word_count

MAX_LENGTH = 2048
TOKEN_BUDGET = 65_536
#: Full batches that one task forms; only its last one may stay partly empty.
PART_BATCHES = 64
#: A word with the white space before it, and at the end of the text also after it.
PIECE_WORD = r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+\z)?"


def bucket_bounds(counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bounds of at most ``buckets`` length ranges with the least total padding.

    ``counts[n]`` is the number of sequences of length ``n``.  Padding a range (i, j] to j costs
    ``j * sequences - tokens``; ``best[j]`` is the least cost of all lengths up to j.
    """
    lengths = np.arange(len(counts))
    sequences, tokens = np.cumsum(counts, dtype=float), np.cumsum(counts * lengths, dtype=float)
    longest = int(lengths[counts > 0].max(initial=0))
    best = lengths * sequences - tokens
    choices = []
    for _ in range(buckets - 1):
        choice, better = np.full(len(counts), -1), best.copy()
        for j in range(1, longest + 1):
            cost = best[:j] + j * (sequences[j] - sequences[:j]) - (tokens[j] - tokens[:j])
            i = int(cost.argmin())
            if cost[i] < better[j]:
                better[j], choice[j] = cost[i], i
        best = better
        choices.append(choice)
    bounds = [longest]
    for choice in reversed(choices):
        if choice[bounds[-1]] >= 0:
            bounds.append(int(choice[bounds[-1]]))
    return sorted(bounds)


def text_pieces(text: Column, words: Column, max_length: int) -> Column:
    """The text cut after every ``max_length`` words, as structs of text and length; joined, they give it back."""
    in_words = F.regexp_extract_all(text, F.lit(PIECE_WORD), F.lit(0))
    piece = lambda found, n: F.slice(found, n * max_length + 1, max_length)
    cut = F.get(F.transform(F.array(in_words), lambda found: F.transform(
        F.sequence(F.lit(0), F.ceil(words / max_length).cast("int") - 1),
        lambda n: F.struct(F.array_join(piece(found, n), "").alias("text"), F.size(piece(found, n)).alias("length")))),
        F.lit(0))
    return F.when(words > max_length, cut).otherwise(
        F.array(F.struct(text.alias("text"), words.cast("int").alias("length"))))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", buckets: int = 16,
                   max_length: int = MAX_LENGTH, token_budget: int = TOKEN_BUDGET, seed: int = 5) -> DataFrame:
    """Every document as one or more sequences, each with its place in a batch.

    Length is counted in words.  Longer documents than ``max_length`` become several sequences.
    Returns ``doc_id``, ``piece`` (0 upwards), ``length``, ``padded_length`` (its bucket's bound),
    ``batch``, ``slot`` (0 upwards in the batch) and ``text``.  ``padded_length`` times the sequences
    of a batch is at most ``token_budget``.  Null and empty texts are sequences of length 0 in the
    lowest bucket; repeated rows are packed separately; an empty table gives an empty result.
    """
    if token_budget < max_length:
        raise ValueError("a batch must have room for the longest sequence")
    text = F.coalesce(F.col(text_col), F.lit(""))
    pieces = (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), word_count(text).alias("words"))
              .select("doc_id", F.posexplode(text_pieces(F.col("text"), F.col("words"), max_length))
                      .alias("piece", "sequence"))
              .select("doc_id", "piece", "sequence.length", "sequence.text"))
    sequences = staged(pieces, "packing")
    counts = np.zeros(max_length + 1, dtype=np.int64)
    for row in sequences.groupBy("length").count().collect():  # one row per length, at most max_length + 1
        counts[row["length"]] = row["count"]
    bounds = bucket_bounds(counts, buckets)

    # A large bucket is dealt out over several parts, each of which forms its own batches.
    padded_length = parts = None
    for lower, bound in reversed(list(zip([-1, *bounds], bounds, strict=False))):
        rows = int(counts[lower + 1:bound + 1].sum())
        fits, bound_parts = F.col("length") <= bound, F.lit(1 + rows * max(1, bound) // (PART_BATCHES * token_budget))
        padded_length = F.when(fits, max(1, bound)).otherwise(padded_length)
        parts = F.when(fits, bound_parts).otherwise(parts)
    order = F.xxhash64(F.lit(seed), "doc_id", "piece")
    place = F.row_number().over(Window.partitionBy("padded_length", "part").orderBy("order", "doc_id", "piece")) - 1
    per_batch = F.floor(F.lit(token_budget) / F.col("padded_length"))
    return (sequences.withColumn("padded_length", padded_length).withColumn("order", order)
            .withColumn("part", F.pmod("order", parts))
            .withColumn("place", place)
            .select("doc_id", "piece", "length", "padded_length",
                    F.concat_ws("-", "padded_length", "part", F.floor(F.col("place") / per_batch)).alias("batch"),
                    (F.col("place") % per_batch).cast("int").alias("slot"), "text"))


def packed_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into batches of at most 65,536 padded words."""
    return pack_documents(read_documents(spark, tables_dir))
