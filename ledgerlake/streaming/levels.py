"""Sums that a stream adds to for good, kept in a bounded number of folders.

Every micro-batch writes one folder.  Once ``FANOUT`` folders of a level are full, their rows are summed
into one folder of the next level, so the folders in use are the digits of the number of micro-batches
so far.  Folders are used again and none that an unfinished micro-batch reads is written by it: a
micro-batch that comes again after a failure finds what it found before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FANOUT = 8
Slot = tuple[int, int]


def slots_in_use(batches: int, fanout: int = FANOUT) -> list[Slot]:
    """The (level, number) of the folders that hold the sums of the first ``batches`` micro-batches."""
    slots, level = [], 0
    while batches:
        slots += [(level, number) for number in range(batches % fanout)]
        batches, level = batches // fanout, level + 1
    return slots


def merges_after(batch: int, fanout: int = FANOUT) -> list[tuple[list[Slot], Slot]]:
    """The merges due once micro-batch ``batch`` is written, in order: the folders summed and the one written."""
    merges, level = [], 0
    while batch % fanout == fanout - 1:
        batch, level = batch // fanout, level + 1
        merges.append(([(level - 1, number) for number in range(fanout)], (level, batch % fanout)))
    return merges


class MergedSums:
    """Rows summed per ``keys``, stored by the first of them under ``path``.

    Micro-batches are numbered from 0 without gaps.  ``schema`` lists the keys, then the sums.
    With ``sum_in_place`` rows are added unsummed and summed where they are stored, in the same shuffle;
    this suits keys that seldom repeat.
    """

    def __init__(self, path: str, schema: str, keys: list[str], fanout: int = FANOUT, sum_in_place: bool = False):
        self.path, self.schema, self.keys, self.fanout = path.rstrip("/"), schema, keys, fanout
        self.sum_in_place = sum_in_place

    def _folder(self, slot: Slot) -> str:
        return f"{self.path}/level={slot[0]}/number={slot[1]}"

    def _write(self, rows: DataFrame, slot: Slot) -> None:
        rows = rows.repartitionByRange(*self.keys[:2])
        if self.sum_in_place:
            rows = self.summed(rows)
        rows.write.mode("overwrite").partitionBy(self.keys[0]).parquet(self._folder(slot))

    def _read(self, spark: SparkSession, slots: list[Slot]) -> DataFrame:
        rows = spark.read.schema(self.schema)
        if not slots:
            return spark.createDataFrame([], self.schema).limit(0)  # the limit lets the planner drop joins with it
        return rows.option("basePath", self.path).parquet(*map(self._folder, slots)).drop("level", "number")

    def summed(self, rows: DataFrame) -> DataFrame:
        """``rows`` summed per key, in the types of the schema."""
        types = {field.name: field.dataType for field in rows.schema.fields}
        sums = [F.sum(name).cast(types[name]).alias(name) for name in types if name not in self.keys]
        return rows.groupBy(*self.keys).agg(*sums)

    def add(self, rows: DataFrame, batch: int) -> DataFrame:
        """Store the rows of a micro-batch and merge full levels; the rows as stored."""
        spark, slot = rows.sparkSession, (0, batch % self.fanout)
        self._write(rows, slot)
        for sources, target in merges_after(batch, self.fanout):
            rows = self._read(spark, sources)
            self._write(rows if self.sum_in_place else self.summed(rows), target)
        return self._read(spark, [slot])

    def read(self, spark: SparkSession, batches: int) -> DataFrame:
        """The stored sums of the first ``batches`` micro-batches; keys may appear once per folder."""
        return self._read(spark, slots_in_use(batches, self.fanout))

    def read_summed(self, spark: SparkSession, batches: int) -> DataFrame:
        """The stored sums of the first ``batches`` micro-batches, one row per key; needs sums stored per key."""
        rows = self.read(spark, batches)
        return rows if len(slots_in_use(batches, self.fanout)) == 1 else self.summed(rows)
