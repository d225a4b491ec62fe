"""Quality rules as a short-circuit cascade ordered by what they reject for their cost.

Rules are timed and counted on a sample, then chained so that the rule with the most
rejections per second comes first.  A rejected document is never shown to the rules after it.
The order changes the work, never the verdict.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import WHITE_SPACE, let, read_documents, staged, words_of

SAMPLE_ROWS = 4000
WINDOW_WORDS = 8


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a run of eight words found twice or more in the text.

    Runs are compared by 64-bit hash, built by joining hashes of one, two and four words.
    Texts without a repeated run, nearly all, end at the distinct count; only the others sort
    their runs.
    """
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        starts = let(placed, lambda all_runs: F.sort_array(F.transform(F.filter(
            all_runs, lambda run, i: F.coalesce(F.get(all_runs, i - 1)["hash"] == run["hash"], F.lit(False))
            | F.coalesce(F.get(all_runs, i + 1)["hash"] == run["hash"], F.lit(False))), lambda run: run["at"])))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("words"), F.lit(-WINDOW_WORDS).alias("last")),
            lambda acc, at: F.struct((acc["words"] + F.least(F.lit(WINDOW_WORDS), at - acc["last"])).alias("words"),
                                     at.alias("last")), lambda acc: acc["words"])

    def joined(hashes: Column, step: int) -> Column:
        return F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    def of_runs(fours: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(fours) - WINDOW_WORDS),
                           lambda i: F.xxhash64(F.get(fours, i), F.get(fours, i + 4)))
        return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))

    found = let(F.transform(words, lambda w: F.xxhash64(w)), lambda ones: let(
        joined(ones, 1), lambda twos: let(joined(twos, 2), of_runs)))
    return F.when(F.size(words) > WINDOW_WORDS, found).otherwise(0)


def text_measures(text: Column) -> Column:
    """A struct of counts over the whole text; a null text counts as empty.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (markup characters),
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier one) and
    ``n_repeat_words`` (see :func:`repeated_words`).
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    counts = lambda w, found: F.struct(*[value.cast("long").alias(name) for name, value in {
        "n_words": F.size(w),
        "word_chars": F.char_length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_lines": F.size(found),
        "n_dup_lines": F.size(found) - F.size(F.array_distinct(found)),
        "n_repeat_words": repeated_words(w)}.items()])
    return let(words_of(text), lambda w: let(lines, lambda found: counts(w, found)))


@dataclass(frozen=True)
class Rule:
    """A named SQL condition under which a document is rejected; null means it is not."""

    name: str
    rejects: str


BASE_RULES = (
    Rule("too_few_words", "n_words < 20"),
    Rule("repeated_passages", "100 * n_repeat_words > 30 * n_words"),
)
RULES = (
    *BASE_RULES,
    Rule("markup", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("word_length", "word_chars < 2 * n_words OR word_chars > 20 * n_words"),
    Rule("capitals", r"2 * regexp_count(text, '\\p{Lu}{3,}') > n_words"),
    Rule("few_letters", r"2 * regexp_count(text, '[^\\x20\\x09-\\x0D\\p{L}]{4,}') > n_words"),
)


def with_measures(texts: DataFrame) -> DataFrame:
    """Add the fields of :func:`text_measures` for the column ``text``."""
    return texts.withColumn("m", text_measures(F.col("text"))).select(*texts.columns, "m.*")


def order_rules(texts: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS,
                seed: int = 3) -> list[Rule]:
    """The rules by rejections per second, most first, as measured on about ``sample_rows`` rows."""
    share = min(1.0, sample_rows / max(1, texts.count()))
    sample = staged(with_measures(texts.sample(share, seed)), "rules-sample")

    def seconds_and_hits(condition: str) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.where(f"coalesce({condition}, false)").count()
        return time.perf_counter() - began, hits

    idle = min(seconds_and_hits("octet_length(text) < 0")[0] for _ in range(2))
    worth = {}
    for rule in rules:
        tries = [seconds_and_hits(rule.rejects) for _ in range(2)]
        worth[rule.name] = tries[0][1] / max(min(t for t, _ in tries) - idle, 0.001)
    return sorted(rules, key=lambda rule: -worth[rule.name])


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects the row, or null; later rules are not evaluated."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(verdict)
    return verdict


def judge_documents(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
                    text_col: str = "text", sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """One row per input row: ``doc_id``, the text measures, and ``rejected_by``, the rule that rejected it.

    ``rejected_by`` is null for a document that passes.  Where several rules reject a document,
    the one named depends on the measured order.  Null and empty texts have no words; repeated
    rows get equal verdicts; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    thin = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    ordered = order_rules(thin, rules, sample_rows)
    return with_measures(thin).withColumn("rejected_by", first_rejection(ordered)).drop("text")


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and the verdict of the quality rules for the whole ``documents`` table."""
    base = " OR ".join(f"({rule.rejects})" for rule in BASE_RULES)
    return judge_documents(read_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.expr(base).alias("base_failed"), F.col("rejected_by").isNull().alias("kept"))
