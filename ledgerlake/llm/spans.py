"""Character spans of pattern matches, found with built-in text functions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerlake.llm.common import let

SPANS = "array<struct<start:int,end:int>>"


def pattern_spans(text: Column, pattern: str, valid: Callable[[Column], Column] | None = None,
                  group: int = 0) -> Column:
    """Where ``pattern`` matches: leftmost, non-overlapping spans in code points, end exclusive.

    ``valid`` judges the text of ``group`` of each match; a match that fails is dropped and not
    searched again.  Positions follow from the lengths of the matches and of the text between them.
    """
    def located(found: Column) -> Column:
        judged = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
        verdicts = F.transform(judged, valid or (lambda match: F.lit(True)))
        parts = F.struct(F.transform(F.split(text, pattern, -1), F.char_length).alias("gaps"),
                         F.transform(found, F.char_length).alias("lengths"), verdicts.alias("valid"))

        def step(acc: Column, i: Column, part: Column) -> Column:
            start = acc["at"] + F.get(part["gaps"], i)
            end = start + F.get(part["lengths"], i)
            return F.struct(end.alias("at"), F.when(F.get(part["valid"], i), F.array_append(
                acc["spans"], F.struct(start.alias("start"), end.alias("end")))).otherwise(acc["spans"]).alias("spans"))

        return let(parts, lambda part: F.aggregate(
            F.sequence(F.lit(0), F.size(part["gaps"]) - 2),
            F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans")),
            lambda acc, i: step(acc, i, part), lambda acc: acc["spans"]))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.coalesce(let(found, lambda f: F.when(F.size(f) > 0, located(f))), F.array().cast(SPANS))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span of an array of structs with these fields, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
