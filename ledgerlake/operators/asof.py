"""As-of joins: each row with the last event of its key at or before its own time.

Rows and events of a key are put in order of time.  A busy key would be one endless group, so its
time is cut into spans, each a group of its own; a row without an earlier event in its span takes the
last event of the spans before, which are summed up in one row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.periods import epoch_seconds

HOUR = 3600


def with_last_event(rows: DataFrame, events: DataFrame, key: str, at: str, values: list[str],
                    span_seconds: int = HOUR) -> DataFrame:
    """``rows`` with ``last_event``, a struct of the event's time ``at`` and its ``values``.

    Both tables have the columns ``key`` and ``at`` (a date or naive timestamp); ``events`` has at most
    one row for each pair of them.  Every row appears once.  ``last_event`` is NULL where the key has no
    event that early and where the row's key or time is NULL; events with a NULL in either match nothing.
    """
    def in_spans(df: DataFrame, row: Column, event: Column) -> DataFrame:
        span = F.floor(epoch_seconds(F.col(at)) / span_seconds)
        return df.select(F.col(key).alias("key"), span.alias("span"), F.col(at).alias("at"), row.alias("row"),
                         event.alias("event"))

    event = F.struct(F.col(at), *values)
    row_type = rows.select(F.struct("*").alias("row")).schema["row"].dataType
    event_type = events.select(event.alias("event")).schema["event"].dataType
    matchable = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = in_spans(rows.where(matchable), F.struct("*"), F.lit(None).cast(event_type))
    known = in_spans(events.where(matchable), F.lit(None).cast(row_type), event)

    # Events come before rows of the same time, as NULLs sort first.
    so_far = Window.partitionBy("key", "span").orderBy("at", F.col("row").isNotNull()).rowsBetween(
        Window.unboundedPreceding, 0)
    inside = (known.unionAll(asked).withColumn("event", F.last("event", ignorenulls=True).over(so_far))
              .where("row IS NOT NULL").select("key", "span", "row", "event"))
    earlier = Window.partitionBy("key").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    carried = (known.select("key", "span", "event").unionAll(asked.select("key", "span", "event"))
               .groupBy("key", "span").agg(F.max("event").alias("latest"))
               .select("key", "span", F.last("latest", ignorenulls=True).over(earlier).alias("carried"))
               .where("carried IS NOT NULL"))
    matched = inside.join(carried, ["key", "span"], "left").select("row.*", F.coalesce("event", "carried").alias("last_event"))
    return matched.unionAll(rows.where(~matchable).withColumn("last_event", F.lit(None).cast(event_type)))
