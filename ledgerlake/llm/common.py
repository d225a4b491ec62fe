"""Text measures and helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.ids import assign_ids
from ledgerlake.session import new_run_dir
from ledgerlake.sources.tables import checked_broadcast

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
#: Up to this many document ids are broadcast to pick their rows; more are shuffled.
BROADCAST_IDS = 1_000_000
WORD = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` table: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def words_of(text: Column) -> Column:
    """The words of a text in order; null text has none."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def uniform(seed: int, *keys: Column) -> Column:
    """A number strictly between 0 and 1, fixed by the keys and the seed."""
    return (F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(1 << 52)) + 0.5) / float(1 << 52)


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write the rows to a fresh folder in the shared checkpoint folder and read them back.

    Later steps then start from stored rows: nothing before is computed twice, and a lost
    executor costs no recomputation beyond its own tasks.
    """
    path = f"{new_run_dir(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without(docs: DataFrame, doc_ids: DataFrame, id_col: str) -> DataFrame:
    """The documents whose id is not among ``doc_ids`` (one column, stored rows)."""
    [ids] = checked_broadcast(doc_ids.toDF("_id").distinct(), max_rows=BROADCAST_IDS)
    return docs.join(ids, docs[id_col] == ids["_id"], "left_anti")


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name in taken:
        name += "_"
    return name


def with_row_key(docs: DataFrame, id_col: str, text_col: str, repeats: bool = False) -> tuple[DataFrame, str]:
    """The documents and the name of a column that tells all their rows apart.

    That is the id itself unless it is null or repeated somewhere.  Only then are the rows
    shuffled and numbered in the order of id and text, null ids last; rows that agree in both
    become one, unless ``repeats`` keeps them.
    """
    if docs.groupBy(id_col).count().where(F.col(id_col).isNull() | (F.col("count") > 1)).isEmpty():
        return docs, id_col
    digest, number = unused(docs, "_digest"), unused(docs, "_row")
    rows = docs.withColumn(digest, F.sha2(text_col, 256))
    rows = rows if repeats else rows.dropDuplicates([id_col, digest])
    order = [F.col(id_col).asc_nulls_last(), F.col(digest).asc_nulls_first()]
    return staged(assign_ids(rows, order, 0, number).drop(digest), "row-keys"), number
