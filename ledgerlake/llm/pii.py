"""Personal data found by weak supervision.

Strict patterns find e-mail addresses, network addresses, card and phone numbers, which always
count.  Wider patterns propose more spans; labelers (checksums, word lists, the words before
the span, the look of the digits) vote on all of them.  Expectation-maximisation over the counts
of vote patterns estimates how reliable each labeler is, without a single hand label, and its
posteriors train a logistic span classifier that decides on the proposals.  Strict spans anchor the
estimate, and no labeler's vote can come to mean its opposite, whatever the corpus is like.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, staged
from ledgerlake.llm.spans import pattern_spans, spans_text

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
BASE_KINDS = ("email", "ip", "card", "phone")
#: Wider patterns, tried in this order at each place; they never join a base span.
PROPOSALS = {
    "card_like": r"[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{1,7}",
    "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
    "national_phone": r"\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}",
    "bank_account": r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}",
    "person": r"(?:Mr|Mrs|Ms|Dr|Herr|Frau|Mme|Sra|Sr)\.?\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?",
}
#: Given names and mail domains that speak for personal data.
GIVEN_NAMES = "Anna|Carlos|Claire|David|Emma|Hans|James|Jean|John|Juan|Julia|Karl|Laura|Maria|Marie|Mary|Michael|Paul|Peter|Sarah|Thomas"
MAIL_DOMAINS = "com|de|edu|es|eu|fr|gov|info|io|net|org|uk"
#: Words that announce personal data, and words that announce other numbers.
CUES = "account|call|card|contact|email|e-mail|fax|iban|ip|mail|mobile|passport|phone|ssn|tel|telefon"
OTHER_NUMBERS = "build|figure|invoice|isbn|issn|no|order|page|part|price|serial|table|ticket|version"
#: The labelers, with the least and most log-odds that their votes for and against personal data count.  A
#: failed checksum outweighs any announcement; a passed one, as one number in ten has by chance, needs another vote.
LABELERS = {"checksum": ((1.0, 2.0), (7.0, 9.0)), "gazetteer": ((3.0, 5.0), (3.0, 5.0)),
            "context": ((3.0, 4.5), (3.0, 4.5)), "look": ((0.5, 1.5), (2.5, 4.5))}
ACCEPT = 0.9
#: Imagined spans of either kind that each labeler got half right, so that a few real ones prove little.
DOUBT = 2.0


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    return F.call_function("luhn_check", _digits(value))


def _has_digits(value: Column, least: int, most: int) -> Column:
    return F.char_length(_digits(value)).between(least, most)


def base_spans(text: Column) -> dict[str, Column]:
    """Spans of the strict patterns by kind.  The look-behinds only skip starts that cannot match.

    Repeated groups are possessive: others would need a stack as deep as the match is long.
    """
    return {
        "email": F.when(F.contains(text, F.lit("@")), pattern_spans(
            text, r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")),
        "ip": pattern_spans(text, r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]+){3}",
                            lambda v: v.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")),
        "card": pattern_spans(text, r"[0-9](?:[\x20-]?[0-9]){13,}+",
                              lambda v: _has_digits(v, 14, 19) & _luhn(v)),
        "phone": F.when(F.contains(text, F.lit("+")), pattern_spans(
            text, r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: _has_digits(v, 10, 15))),
    }


def _votes(kind: Column, value: Column, before: Column) -> dict[str, Column]:
    """Each labeler's vote on a span: 1 for personal data, -1 against, 0 for no opinion."""
    number = kind.isin("card", "card_like")
    return {
        "checksum": F.when(number, F.when(_luhn(value), 1).otherwise(-1))
        .when(kind == "national_id", F.when(value.rlike("^(?:000|666|9)|-00-|-0000$"), -1).otherwise(0)).otherwise(0),
        "gazetteer": F.when((kind == "person") & value.rlike(rf"\b(?:{GIVEN_NAMES})\b"), 1)
        .when((kind == "email") & value.rlike(rf"\.(?:{MAIL_DOMAINS})$"), 1).otherwise(0),
        "context": F.when(before.rlike(rf"(?i)\b(?:{CUES})\b[^\p{{L}}]*$"), 1)
        .when(before.rlike(rf"(?i)\b(?:{OTHER_NUMBERS})\b[^\p{{L}}]*$"), -1).otherwise(0),
        "look": F.when(value.rlike(r"([0-9])(?:[^0-9]*\1){5}|1234567"), -1).when(kind == "phone", 1).otherwise(0),
    }


def propose_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans``: base spans and proposals by start, each with its labelers' votes."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    tagged = lambda spans, kind, rank: F.transform(
        F.coalesce(spans, F.array().cast("array<struct<start:int,end:int>>")),
        lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))
    texts = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    base = base_spans(F.col("text"))
    found = texts.select("doc_id", "text", F.concat(*[
        tagged(base[kind], kind, rank) for rank, kind in enumerate(BASE_KINDS)]).alias("base"),
        pattern_spans(F.col("text"), rf"(?<![\p{{L}}\p{{N}}+])(?:{'|'.join(PROPOSALS.values())})(?![\p{{L}}\p{{N}}])")
        .alias("wide"))
    piece = lambda s: F.substring("text", s["start"] + 1, s["end"] - s["start"])
    kind_of = F.lit(None).cast("string")

    def named(s: Column) -> Column:
        kind = kind_of
        for name, pattern in reversed(PROPOSALS.items()):
            kind = F.when(piece(s).rlike(f"^(?:{pattern})$"), name).otherwise(kind)
        return F.struct(s["start"].alias("start"), F.lit(len(BASE_KINDS)).alias("rank"), kind.alias("kind"), s["end"].alias("end"))

    fresh = F.filter("wide", lambda w: ~F.exists("base", lambda b: (b["start"] < w["end"]) & (w["start"] < b["end"])))

    def judged(s: Column) -> Column:
        start = F.greatest(s["start"] - 31, F.lit(1))
        votes = _votes(s["kind"], piece(s), F.substring("text", start, s["start"] + 1 - start))
        return F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["kind"].alias("kind"), s["end"].alias("end"),
                        *[vote.cast("int").alias(name) for name, vote in votes.items()])

    return found.select("doc_id", F.transform(
        F.sort_array(F.concat("base", F.transform(fresh, named))), judged).alias("spans"))


def estimate_reliability(patterns: dict[tuple[int, ...], int], known: dict[tuple[int, ...], int] | None = None,
                         limits=(((0.1, 6.0), (0.1, 6.0)),) * 9, rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that each vote pattern marks personal data, by expectation-maximisation.

    Every labeler has its own chance of each vote on personal and on other spans, independent of the
    rest given the truth; a labeler without an opinion says nothing.  ``known`` counts the vote patterns
    of spans that are surely personal.  What a vote counts stays within the labeler's ``limits``, for
    votes for and against.
    """
    known, labelers = known or {}, range(len(next(iter(patterns), ())))
    weight = {(i, vote): vote * sum(limits[i][vote < 0]) / 2 for i in labelers for vote in (1, -1)}
    chance = lambda odds: 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))
    believed = lambda: {votes: chance(sum(weight.get(vote, 0.0) for vote in enumerate(votes))) for votes in patterns}
    for _ in range(rounds):
        belief = believed()
        personal = sum(n * belief[v] for v, n in patterns.items()) + sum(known.values())
        other = sum(n * (1 - belief[v]) for v, n in patterns.items())
        for i, vote in weight:
            on_personal = sum(n * belief[v] for v, n in patterns.items() if v[i] == vote) + sum(
                n for v, n in known.items() if v[i] == vote)
            on_other = sum(n * (1 - belief[v]) for v, n in patterns.items() if v[i] == vote)
            odds = math.log((on_personal + DOUBT / 2) / (personal + DOUBT)) - math.log((on_other + DOUBT / 2) / (other + DOUBT))
            least, most = limits[i][vote < 0]
            weight[i, vote] = vote * max(least, min(most, vote * odds))
    return believed()


def logistic_weights(rows: np.ndarray, wanted: np.ndarray, counts: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights that predict the probabilities ``wanted`` of 0/1 feature rows, by Newton's method."""
    weights = np.zeros(rows.shape[1])
    for _ in range(30):
        found = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (counts * (found - wanted)) + ridge * weights
        bend = (rows.T * (counts * np.maximum(found * (1 - found), 1e-4))) @ rows + ridge * np.eye(len(weights))
        weights -= np.linalg.solve(bend, slope)
    return weights


def train_span_classifier(spans: DataFrame) -> dict[str, float]:
    """The weight of every feature value of a proposal, from the estimated reliabilities.

    Features are the kind and the votes.  Only counts of their combinations reach the driver: at
    most 9 kinds times 81 vote patterns.
    """
    rows = (spans.select(F.explode("spans").alias("s")).groupBy("s.kind", *[f"s.{name}" for name in LABELERS])
            .count().collect())
    patterns, known = defaultdict(int), defaultdict(int)
    for row in rows:
        (known if row["kind"] in BASE_KINDS else patterns)[tuple(row[name] for name in LABELERS)] += row["count"]
    if not patterns:
        return {"all": 0.0}
    belief = estimate_reliability(patterns, known, tuple(LABELERS.values()))
    rows = sorted(row for row in rows if row["kind"] not in BASE_KINDS)
    features = [{"all", row["kind"], *[f"{name}{row[name]}" for name in LABELERS]} for row in rows]
    names = sorted(set().union(*features))
    weights = logistic_weights(np.array([[name in of for name in names] for of in features], float),
                               np.array([belief[tuple(row[name] for name in LABELERS)] for row in rows]),
                               np.array([row["count"] for row in rows], float))
    return dict(zip(names, weights.tolist(), strict=True))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans`` of personal data by start, then kind.

    Spans have ``start``, ``rank`` (0 to 3 for the base kinds, 4 for the others), ``kind`` and
    ``end`` in code points.  Base spans always stay; a proposal stays when the classifier gives it
    0.9 or more.  Null and empty texts have none; repeated texts agree; an empty table gives an
    empty result.
    """
    proposed = staged(propose_spans(docs, id_col, text_col), "personal-data")
    odds = train_span_classifier(proposed)
    table = F.create_map(*[F.lit(x) for pair in sorted(odds.items()) for x in pair])
    weight = lambda feature: F.coalesce(F.try_element_at(table, feature), F.lit(0.0))

    def stays(s: Column) -> Column:
        score = weight(F.lit("all")) + weight(s["kind"])
        for name in LABELERS:
            score = score + weight(F.concat(F.lit(name), s[name].cast("string")))
        return (s["rank"] < len(BASE_KINDS)) | (score >= math.log(ACCEPT / (1 - ACCEPT)))

    return proposed.select("doc_id", F.filter("spans", stays).alias("spans"))


def personal_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in the whole ``documents`` table, counted by kind and listed as text."""
    found = find_personal_data(read_documents(spark, tables_dir))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_KINDS))
    return found.select("doc_id", *[count(kind) for kind in BASE_KINDS],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
