"""Find secrets in every version of every file, scanning each content once for each rule.

Contents are addressed by their SHA-256. A ledger keeps, for each content, the rules it was
scanned with (a rule's version is a hash of all it consists of) and what they found. A run scans
only contents and rules that the ledger does not have together yet, appends those, and joins
what is known back to all paths and versions that hold the content.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textmill.session import new_run_dir
from textmill.sources.files import exists

FINDINGS = "array<struct<kind:string,start:bigint,end:bigint>>"
CHUNK = 256
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"


class Rule(NamedTuple):
    """Matches of ``pattern`` whose ``group`` has ``least`` characters or more are secrets."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}-{hashlib.sha256(repr(tuple(self)).encode()).hexdigest()[:16]}"


#: Credentials by the way they are assigned, by their issuer's prefix or by their alphabet.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
    Rule("prefixed", r"\b(gh[opsu]_|github_pat_|glpat-|xox[abprs]-|sk_live_)[A-Za-z0-9_-]{16,}"),
)


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _in_chunks(items: Column, advance: Callable[[Column, Column], Column], make: Callable[[Column, Column], Column]) -> Column:
    """All that ``make(items of a chunk, position)`` gives, in one array.

    The position of a chunk is what ``advance(position, item)`` makes of 0 over all items before it.
    Arrays and texts that grow item by item are copied each time. They stay within a chunk here, so a
    text with many items takes time in proportion to their number.
    """
    zero = F.lit(0).cast("long")
    begins = F.sequence(F.lit(0), F.floor(F.greatest(F.size(items) - 1, F.lit(0)) / CHUNK).cast("int"))
    chunks = F.transform(begins, lambda i: F.slice(items, i * CHUNK + 1, CHUNK))
    after = lambda at, chunk: F.aggregate(chunk, at, advance)
    positions = lambda own: F.aggregate(own, F.array(zero), lambda done, chunk: F.concat(done, F.array(after(F.element_at(done, -1), chunk))))
    return _let(chunks, lambda own: _let(positions(own), lambda at: F.flatten(F.transform(own, lambda chunk, i: make(chunk, F.get(at, i))))))


def _matches(text: Column, rule: Rule) -> Column:
    """Spans of a rule's matches in code points; the gaps between matches tell where they stand."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("secret"))
    # The last gap has no match.
    sizes = lambda found: F.transform(found, lambda x: F.struct(
        F.length(x["gap"]).cast("long").alias("gap"), F.coalesce(F.length(x["match"]), F.lit(0)).cast("long").alias("match"),
        F.coalesce(F.length(x["secret"]) >= rule.least, F.lit(False)).alias("is_secret")))

    def spans(chunk: Column, at: Column) -> Column:
        start = F.struct(at.alias("at"), F.array().cast(FINDINGS).alias("spans"))

        def step(done: Column, x: Column) -> Column:
            begin = done["at"] + x["gap"]
            end = begin + x["match"]
            span = F.struct(F.lit(rule.kind).alias("kind"), begin.alias("start"), end.alias("end"))
            return F.struct(end.alias("at"), F.when(x["is_secret"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

        return F.aggregate(chunk, start, step, lambda done: done["spans"])

    all_spans = _let(sizes(found), lambda items: _in_chunks(items, lambda at, x: at + x["gap"] + x["match"], spans))
    return F.when(text.rlike(rule.pattern), all_spans).otherwise(F.array().cast(FINDINGS))


def _order(kinds: list[str]) -> Column:
    """Findings by where they start, then in the order of the rules."""
    rank = lambda x: F.array_position(F.array(*map(F.lit, kinds)), x["kind"])
    return F.array_sort("findings", lambda a, b: F.when(a["start"] != b["start"], F.when(a["start"] < b["start"], -1).otherwise(1)).otherwise(
        F.signum(rank(a) - rank(b)).cast("int")))


def scan_versions(versions: DataFrame, keep: list[str], ledger: str | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets in the ``text`` of every row of ``versions``.

    ``ledger`` is a folder that all executors reach; it is made if missing and grows by what
    this run scans. Without one the run has a ledger of its own. Returns a row for each row of
    ``versions`` with its columns ``keep`` and ``findings``: kind, start and end (code points, end
    exclusive), ordered by start and then by rule. A null text is empty; a column named
    ``findings`` gives way. Spans of different rules may overlap.
    """
    spark, ledger = versions.sparkSession, ledger or f"{new_run_dir(versions.sparkSession, 'secret-ledger')}/ledger"
    text = F.coalesce("text", F.lit(""))
    contents = versions.select(F.sha2(text, 256).alias("blob"), text.alias("text")).dropDuplicates(["blob"])
    if exists(spark, ledger):
        seen = spark.read.schema(LEDGER).parquet(ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        contents = contents.join(seen, "blob", "left")
    else:
        contents = contents.withColumn("seen", F.lit(None).cast("array<string>"))
    unseen = {rule: ~F.coalesce(F.array_contains("seen", rule.version), F.lit(False)) for rule in rules}
    found = [F.when(new, _matches(F.col("text"), rule)).otherwise(F.array().cast(FINDINGS)) for rule, new in unseen.items()]
    scanned = F.array_compact(F.array(*(F.when(new, F.lit(rule.version)) for rule, new in unseen.items())))
    any_unseen = F.lit(False)
    for new in unseen.values():
        any_unseen = any_unseen | new
    contents.filter(any_unseen).select("blob", scanned.alias("rules"), F.concat(*found).alias("findings")).write.mode("append").parquet(ledger)

    # Only contents with secrets are joined back. Rules of other runs may have found more.
    current = F.array(*(F.lit(rule.version) for rule in rules))
    kinds = [rule.kind for rule in rules]
    known = spark.read.schema(LEDGER).parquet(ledger).filter((F.size("findings") > 0) & F.arrays_overlap("rules", current))
    known = known.select("blob", F.explode("findings").alias("x"), "rules").filter(
        F.exists("rules", lambda r: F.array_contains(current, r) & r.startswith(F.concat(F.col("x.kind"), F.lit("-")))))
    known = known.groupBy("blob").agg(F.collect_set("x").alias("findings")).withColumn("findings", _order(kinds))
    rows = versions.select(*(k for k in dict.fromkeys(keep) if k != "findings"), F.sha2(text, 256).alias("_blob"))
    return rows.join(known.withColumnRenamed("blob", "_blob"), "_blob", "left").drop("_blob").withColumn(
        "findings", F.coalesce("findings", F.array().cast(FINDINGS)))


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span, or overlapping spans together, replaced by ``mark``."""
    furthest = lambda at, x: F.greatest(at, x["end"])

    def pieces(chunk: Column, at: Column) -> Column:
        # The part of the text that the chunk is about, so that no position is sought from the text's beginning.
        part = F.substring(text, (at + 1).cast("int"), (F.aggregate(chunk, at, furthest) - at).cast("int"))
        start = lambda own: F.struct(at.alias("at"), F.array().cast("array<string>").alias("pieces"), own.alias("own"))

        def step(done: Column, x: Column) -> Column:
            between = F.substring(done["own"], (done["at"] - at + 1).cast("int"), F.greatest(x["start"] - done["at"], F.lit(0)).cast("int"))
            more = F.when(x["start"] >= done["at"], F.array(between, F.lit(mark))).otherwise(F.array().cast("array<string>"))
            return F.struct(furthest(done["at"], x).alias("at"), F.concat(done["pieces"], more).alias("pieces"), done["own"].alias("own"))

        return F.aggregate(chunk, start(part), step, lambda done: done["pieces"])

    end = F.aggregate(findings, F.lit(0).cast("long"), furthest)
    rest = F.substring(text, (end + 1).cast("int"), F.length(text))
    return F.when(F.size(findings) == 0, text).otherwise(F.concat(F.array_join(_in_chunks(findings, furthest, pieces), ""), rest))
