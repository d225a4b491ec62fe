"""Secret scanning of every version of every file without scanning any content twice.

Each version's text is addressed by its digest.  A ledger table remembers which digests were
scanned under which version of which rule, with what they found.  A run scans only pairs the
ledger lacks, once per distinct text, appends them, and joins the findings back to every path
that holds the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_documents, staged
from ledgerlake.llm.spans import pattern_spans, spans_text
from ledgerlake.session import new_run_database


@dataclass(frozen=True)
class SecretRule:
    """Matches of ``pattern`` whose ``group`` has ``min_length`` characters or more.

    ``hints`` are lower-case pieces one of which occurs in every text with a match (case
    ignored), so that most texts need no pattern search.  Raise ``version`` with every change.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0
    hints: tuple[str, ...] = ()
    version: int = 1

    def find(self, text: Column, lowered: Column) -> Column:
        spans = pattern_spans(text, self.pattern, lambda match: F.char_length(match) >= self.min_length, self.group)
        hinted = F.lit(not self.hints)
        for hint in self.hints:
            hinted = hinted | F.contains(lowered, F.lit(hint))
        return F.when(hinted, spans).otherwise(F.array().cast("array<struct<start:int,end:int>>"))


BASE_RULES = (
    SecretRule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               12, 2, ("password", "passwd", "secret", "token", "apikey", "api_key")),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}", 18, hints=("akia",)),
    SecretRule("hex", r"[0-9a-f]{16,}", 16),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----[A-Za-z0-9+/=\s]*", hints=("private key-----",)),
    SecretRule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}", hints=("ghp_", "gho_", "ghu_", "ghs_", "ghr_")),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", hints=("eyj",)),
    SecretRule("url_password", r"://[^\s/:@]++:[^\s/:@]{6,}+@", hints=("://",), version=2),
)
LEDGER_COLUMNS = "blob BINARY, kind STRING, version INT, spans ARRAY<STRUCT<start: INT, end: INT>>"


def scan_unseen(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan what the ledger table lacks, append it there, and return each version's ``doc_id`` and ``blob``.

    ``ledger`` names a catalogue table, created when missing.  A run that stops before its
    append has scanned nothing as far as the ledger knows, and the next run repeats it.
    """
    spark = versions.sparkSession
    spark.sql(f"CREATE TABLE IF NOT EXISTS {ledger} ({LEDGER_COLUMNS}) USING parquet")
    texts = versions.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("blob", F.unhex(F.sha2("text", 256)))
    keyed = staged(texts.select("doc_id", "blob"), "secret-blobs")

    known = (spark.table(ledger).groupBy("blob")
             .agg(F.collect_set(F.concat_ws(":", "kind", F.col("version").cast("string"))).alias("known")))
    wanted = F.array(*[F.lit(f"{rule.kind}:{rule.version}") for rule in rules])
    pending = (keyed.groupBy("blob").agg(F.min("doc_id").alias("doc_id")).join(known, "blob", "left")
               .select("blob", "doc_id", F.array_except(wanted, F.coalesce("known", F.array().cast("array<string>")))
                       .alias("pending"))
               .where(F.size("pending") > 0))
    lowered = F.lower("text")
    scans = [F.when(F.array_contains("pending", f"{rule.kind}:{rule.version}"), F.struct(
        F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
        rule.find(F.col("text"), lowered).alias("spans"))) for rule in rules]
    # The id, which may be null, leads to one copy of the text; a repeated row can still bring a second one.
    pending = pending.withColumnsRenamed({"blob": "wanted", "doc_id": "holder"})
    scanned = (texts.join(pending, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("wanted")))
               .select("blob", F.array_compact(F.array(*scans)).alias("found")).dropDuplicates(["blob"]))
    scanned.select("blob", F.inline("found")).write.insertInto(ledger)
    return keyed


def scan_history(versions: DataFrame, ledger: str, rules: tuple[SecretRule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id`` and ``spans``, the secrets in its text by start, then rule.

    ``id_col`` identifies a version of a file.  Each span has ``start``, ``rank`` (the rule's
    place in ``rules``), ``kind`` and ``end``, in code points.  Null and empty texts have none;
    repeated rows share their findings; an empty table gives an empty result.
    """
    keyed = scan_unseen(versions, ledger, rules, id_col, text_col)
    rank = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.kind, i)])
    current = F.create_map(*[F.lit(x) for rule in rules for x in (rule.kind, rule.version)])
    found = (versions.sparkSession.table(ledger).where(F.size("spans") > 0)
             .where(F.try_element_at(current, F.col("kind")) == F.col("version"))
             .select("blob", F.try_element_at(rank, F.col("kind")).alias("rank"), "kind", "spans")
             .groupBy("blob").agg(F.sort_array(F.flatten(F.collect_list(F.transform("spans", lambda s: F.struct(
                 s["start"].alias("start"), F.col("rank"), F.col("kind"), s["end"].alias("end")))))).alias("spans")))
    nothing = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    return keyed.join(found, "blob", "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in the whole ``documents`` table, counted by kind and listed as text."""
    ledger = f"{new_run_database(spark, 'secrets')}.scanned"
    found = scan_history(read_documents(spark, tables_dir), ledger)
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count(rule.kind) for rule in BASE_RULES],
                        F.sha2(spans_text(base), 256).alias("base_sha256"), spans_text(F.col("spans")).alias("spans"))
