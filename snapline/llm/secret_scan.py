"""Secrets in texts, scanning each distinct text once per version of the rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SPANS = "array<struct<start: bigint, kind: string, end: bigint>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` (Java syntax) whose ``group`` has at least ``characters`` characters.

    ``hint`` is text that every match contains; texts without it are not searched further.
    """

    kind: str
    pattern: str
    characters: int
    group: int = 0
    hint: str = ""


#: In the order in which spans with the same start are listed. A run of hexadecimal digits or of
#: access-key characters is matched whole, so its least length can stand in the pattern.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2),
    Rule("access", r"AKIA[A-Z0-9]{16,}", 20, hint="AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)


def _pieces(text: Column, rule: Rule, order: int) -> Column:
    """The matches of one rule in a text, each with the length of what lies before it."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.length)
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = lambda match: F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    lengths = F.transform(matches, lambda m: F.struct(F.length(m).alias("length"), (F.length(value(m)) >= rule.characters).alias("long")))
    found = F.filter(F.arrays_zip(gaps.alias("gap"), lengths.alias("match")), lambda piece: piece["match"].isNotNull())
    row = lambda piece, i: F.struct(F.lit(order).alias("order"), i.alias("place"), piece["gap"].alias("gap"), piece["match"]["length"].alias("length"), piece["match"]["long"].alias("long"))
    present = text.contains(rule.hint) if rule.hint else text.rlike(rule.pattern)
    return F.when(present, F.transform(found, row)).otherwise(F.array().cast("array<struct<order: int, place: int, gap: int, length: int, long: boolean>>"))


def find_secrets(texts: DataFrame, rules: tuple[Rule, ...] = RULES, key: str = "blob") -> DataFrame:
    """``(key, secrets)``: all spans ``(start, kind, end)`` of each row's ``text``, in code points, end exclusive.

    They go by start and then by rule order. ``key`` must be unique. A match starts after all the gaps and matches of
    its rule before it, so the work grows with the number of matches. A text without any has an empty list.
    """
    pieces = F.flatten(F.array(*[_pieces(F.col("text"), rule, i) for i, rule in enumerate(rules)]))
    rows = texts.select(key, F.explode_outer(pieces).alias("piece")).select(key, "piece.*")
    before = Window.partitionBy(key, "order").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap").cast("bigint") + F.col("length")).over(before)
    kinds = F.array(*[F.lit(rule.kind) for rule in rules])
    placed = rows.withColumn("end", end).select(key, F.when(F.col("long"), F.struct((F.col("end") - F.col("length")).alias("start"), "order", "end")).alias("span"))
    found = placed.groupBy(key).agg(F.array_sort(F.collect_list("span")).alias("spans"))
    named = F.transform("spans", lambda s: F.struct(s["start"].alias("start"), F.get(kinds, s["order"]).alias("kind"), s["end"].alias("end")))
    return found.select(key, named.cast(SPANS).alias("secrets"))


def scan_new(spark: SparkSession, versions: DataFrame, ledger_path: str, rules: tuple[Rule, ...] = RULES, rules_version: str = "1") -> DataFrame:
    """``versions`` with columns ``blob`` and ``secrets``: the spans of every row's text. Existing ones are replaced.

    ``versions`` has one row per path and historical version, its text in column ``text``. Texts are
    content-addressed by their SHA-256 (column ``blob``). The ledger at ``ledger_path`` holds the
    findings, also empty ones, of every blob and rules version scanned so far. Only pairs that it
    lacks are scanned and then added, each text once however many rows carry it. A failed run adds
    nothing; one run at a time may write to a ledger. NULL texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = versions.select(F.struct(*(c for c in versions.columns if c not in ("blob", "secrets"))).alias("row"), F.sha2(text, 256).alias("blob"))
    blobs = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    known = _ledger(spark, ledger_path, rules_version)
    if known is not None:
        blobs = blobs.join(known.select("blob"), "blob", "left_anti")
    findings = find_secrets(blobs.dropDuplicates(["blob"]), rules).select("blob", F.lit(rules_version).alias("rules_version"), "secrets")
    findings.write.mode("append").parquet(ledger_path)
    return addressed.join(_ledger(spark, ledger_path, rules_version), "blob").select("row.*", "blob", "secrets")


def _ledger(spark: SparkSession, path: str, rules_version: str) -> DataFrame | None:
    try:
        ledger = spark.read.schema(f"blob string, rules_version string, secrets {SPANS}").parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return ledger.where(F.col("rules_version") == rules_version).select("blob", "secrets")
