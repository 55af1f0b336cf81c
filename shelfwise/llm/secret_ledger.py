"""Secret scans with an incremental ledger of text contents.

Every version of a text is addressed by its SHA-256. The ledger remembers which
content was scanned with which version of which rule, and what was found. A run
scans only pairs it has not seen, once per content however many documents share
it, appends them to the ledger, and joins findings back to all documents.

All steps are DataFrame functions. The ledger stores each match by its distance
from the one before, and a running sum over a text's matches gives positions, so
the work grows in proportion to the matches of a text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..catalog import Tables
from ..session import fresh_work_dir


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret.

    Matches are the leftmost ones that do not overlap. Those whose ``group`` is
    shorter than ``least`` characters are dropped after matching.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 0
    version: int = 1


ASSIGNED = Rule("assign", "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                group=2, least=12)
ACCESS_KEY = Rule("access", "AKIA[A-Z0-9]{14,}")
HEX = Rule("hex", "[0-9a-f]{16,}")
#: Kinds of which every document reports a count.
BASE_RULES = (ASSIGNED, ACCESS_KEY, HEX)
#: Further credentials with a recognisable form: private key blocks, signed web tokens, repository tokens.
RULES = BASE_RULES + (
    Rule("key_block", "-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", "eyJ[A-Za-z0-9_-]{10,}\\.eyJ[A-Za-z0-9_-]{10,}\\.[A-Za-z0-9_-]{10,}"),
    Rule("repository_token", "gh[opsru]_[A-Za-z0-9]{36,}"),
)

#: Matches in order: characters since the match before, length, and whether the match is long enough to be reported.
STEPS = "array<struct<skip:int,size:int,kept:boolean>>"
LEDGER = f"blob string, scans array<struct<kind:string,version:int,steps:{STEPS}>>"


def match_steps(text: Column, rule: Rule) -> Column:
    """All matches of a rule, each by its distance from the one before."""
    between = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    matches = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    values = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)
    steps = F.transform(F.arrays_zip(between.alias("skip"), matches.alias("size"), values.alias("value")),
                        lambda s: F.struct(s["skip"].alias("skip"), s["size"].alias("size"),
                                           (s["value"] >= rule.least).alias("kept")))
    found = F.filter(steps, lambda s: s["size"].isNotNull())
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array()).cast(STEPS)


def scan_new_contents(docs: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan contents of the column ``text`` that the ledger lacks for a rule's version, and append them to it.

    The ledger is a Parquet table; a missing one is an empty one. A run that is
    lost before its commit leaves the ledger as it was.
    """
    spark = docs.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger_path)
    seen = spark.read.schema(LEDGER).parquet(ledger_path).select("blob", F.explode("scans").alias("s")) \
        .groupBy("blob").agg(F.collect_set(F.concat_ws("@", "s.kind", "s.version")).alias("seen"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    contents = docs.select(text.alias("text")).groupBy(F.sha2("text", 256).alias("blob")).agg(F.first("text").alias("text"))
    open_rules = F.array(*(F.lit(f"{r.kind}@{r.version}") for r in rules))
    unseen = contents.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))) \
        .where(F.size(F.array_except(open_rules, "seen")) > 0)

    def scan(rule: Rule) -> Column:
        done = F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                        match_steps(F.col("text"), rule).alias("steps"))
        return F.when(~F.array_contains("seen", f"{rule.kind}@{rule.version}"), done)

    unseen.select("blob", F.array_compact(F.array(*map(scan, rules))).alias("scans")) \
        .write.mode("append").parquet(ledger_path)


def find_secrets(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All secrets in whole texts, by way of the ledger at ``ledger_path`` (default: a new one for this run).

    Returns one row per input row: ``doc_id``, ``blob`` (its content's SHA-256) and
    ``found``, an array of (start, order of the rule, kind, stop) sorted by start,
    then by the order of ``rules``. A null text is an empty one. Further columns are
    ignored.
    """
    spark = docs.sparkSession
    path = ledger_path or fresh_work_dir(spark, "secret-ledger") + "/ledger"
    scan_new_contents(docs, path, rules)
    current = F.create_map(*(x for i, r in enumerate(rules) for x in (F.lit(f"{r.kind}@{r.version}"), F.lit(i))))
    scans = spark.read.schema(LEDGER).parquet(path).select("blob", F.explode("scans").alias("s")) \
        .withColumn("rule", current[F.concat_ws("@", "s.kind", "s.version")]) \
        .where(F.col("rule").isNotNull() & (F.size("s.steps") > 0)).dropDuplicates(["blob", "rule"])
    so_far = Window.partitionBy("blob", "rule").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    findings = scans.select("blob", "rule", "s.kind", F.posexplode("s.steps").alias("place", "step")) \
        .withColumn("stop", F.sum(F.col("step.skip") + F.col("step.size")).over(so_far)).where("step.kept") \
        .groupBy("blob").agg(F.array_sort(F.collect_list(
            F.struct((F.col("stop") - F.col("step.size")).alias("start"), "rule", "kind", "stop"))).alias("found"))
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    paths = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.sha2(text, 256).alias("blob"))
    return paths.join(findings, "blob", "left").select(
        "doc_id", "blob",
        F.coalesce("found", F.array().cast("array<struct<start:bigint,rule:int,kind:string,stop:bigint>>")).alias("found"))


def span_list(found: Column) -> Column:
    """Findings as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def secrets_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in ``documents``: a count for each base rule, a digest of their spans, and all spans."""
    found = F.col("found")
    kinds = F.transform(found, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, r.kind))).cast("bigint").alias(f"n_{r.kind}")
              for r in BASE_RULES]
    base = F.filter(found, lambda s: s["rule"] < len(BASE_RULES))
    return find_secrets(Tables(spark, tables_dir).documents).select(
        "doc_id", *counts, F.sha2(span_list(base), 256).alias("base_sha256"), span_list(found).alias("spans"))
