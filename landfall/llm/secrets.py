"""Secret scanning over a ledger of content-addressed texts, in DataFrame expressions only.

Every version of a file or document is addressed by the SHA-256 of its text. A text is
scanned once for each version of a rule, however many paths hold it and however often it
comes back; findings are joined to all paths by the address. Pass the ledger rows of
earlier scans to skip what they cover, and append the new rows to it afterwards.

A null text counts as empty and has no findings. Repeated rows share one scan. Positions
are code points, the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.llm.components import stored
from landfall.llm.expressions import bind
from landfall.sources.tables import read_table


@dataclass(frozen=True)
class SecretRule:
    """Leftmost matches of `pattern` that do not overlap, if `group` has `min_length` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
               group=2, min_length=6),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}", min_length=24),
)
VENDOR_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    SecretRule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat_token", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    SecretRule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
)
ALL_RULES = BASE_RULES + VENDOR_RULES

LEDGER_SCHEMA = "blob string, rules array<string>, spans array<struct<start:bigint,rank:int,kind:string,end:bigint>>"


def address(text: Column) -> Column:
    """The content address of a text; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _matches(rule: SecretRule, rank: int) -> Column:
    """Each match of a rule with the length of the text before it, or null without any."""
    text = F.col("text")
    pieces = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)).alias("value"))
    rows = bind(pieces, lambda found: F.transform(found, lambda x, i: F.struct(
        F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"), i.alias("nth"),
        F.length(x["gap"]).cast("long").alias("gap"), F.length(x["match"]).cast("long").alias("width"),
        (F.length(x["value"]) >= rule.min_length).alias("long_enough"))))
    due = ~F.coalesce(F.array_contains("seen", rule.key), F.lit(False))
    return F.when(due & text.rlike(rule.pattern), rows)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None,
                rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """Ledger rows for texts of `versions` that some rule version has not scanned yet."""
    blobs = versions.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("blob", address(F.col("text")))
    blobs = blobs.groupBy("blob").agg(F.first("text").alias("text"))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(
            F.collect_set("rule").alias("seen"))
        blobs = blobs.join(seen, "blob", "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<string>")))
        blobs = blobs.filter(F.size(F.array_except(keys, "seen")) > 0)
    found = F.flatten(F.filter(F.array(*[_matches(rule, i) for i, rule in enumerate(rules)]), lambda x: x.isNotNull()))
    scanned = blobs.select("blob", F.array_except(keys, "seen").alias("rules"), F.inline_outer(found))
    so_far = Window.partitionBy("blob", "rank").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    placed = scanned.withColumn("end", F.sum(F.col("gap") + F.coalesce("width", F.lit(0))).over(so_far))
    span = F.when(F.col("long_enough"), F.struct((F.col("end") - F.col("width")).alias("start"), "rank", "kind", "end", "rule"))
    return placed.groupBy("blob").agg(F.first("rules").alias("rules"),
                                      F.sort_array(F.collect_list(span)).alias("spans"))


def findings(versions: DataFrame, ledger: DataFrame, rules: tuple[SecretRule, ...] = ALL_RULES) -> DataFrame:
    """Every row of `versions` with `secrets`, the spans that these versions of the rules found in its text.

    A column that is already named `secrets` is replaced.
    """
    current = [rule.key for rule in rules]
    hits = ledger.select("blob", F.explode("spans").alias("span")).filter(F.col("span.rule").isin(current))
    span = F.struct("span.start", "span.rank", "span.kind", "span.end")
    hits = stored(hits.groupBy("blob").agg(F.sort_array(F.collect_set(span)).alias("secrets")), "secret-findings")
    addressed = versions.withColumn("secrets_blob", address(F.col("text")))
    joined = addressed.join(hits, addressed["secrets_blob"] == hits["blob"], "left")
    empty = F.array().cast("array<struct<start:bigint,rank:int,kind:string,end:bigint>>")
    return joined.select(*[versions[name] for name in versions.columns if name.lower() != "secrets"], F.coalesce(hits["secrets"], empty).alias("secrets"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in every document."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = findings(documents, scan_unseen(documents))
    base = [rule.kind for rule in BASE_RULES]

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *[count(kind) for kind in base],
                        F.sha2(_listed(F.filter("secrets", lambda x: x["kind"].isin(base))), 256).alias("base_sha256"),
                        _listed(F.col("secrets")).alias("spans"))
