"""Secret scanning with a ledger of content-addressed blobs.

Every text version is named by its SHA-256.  The ledger remembers which rules
have read which blob, so a run reads only the (blob, rule version) pairs it has
not seen, however many paths or versions share a text.  Findings are then
joined back to every path.

Defined results: a null text counts as empty; repeated rows get the same
findings; a path may be null; an empty table gives an empty result; other
columns are ignored.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.store import default_root
from ledgerloom.session import materialize


@dataclass(frozen=True)
class Rule:
    """One kind of secret. Raise ``version`` with the pattern: seen blobs are then read again.

    ``value_chars`` is the least length of the secret itself, group ``value`` of a match.
    """
    kind: str
    version: int
    pattern: str
    value: int = 0
    value_chars: int = 0
    any_case: bool = False

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", 1, r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         value=2, value_chars=6, any_case=True),
    Rule("access", 1, r"AKIA[A-Z0-9]+", value_chars=20),
    Rule("hex", 1, r"[0-9a-f]{24,}"),
)
#: What stands between the lines of a key: line ends, also escaped ones, quotes, indents and comment marks.
_BREAK = r"""(?:\\+[nrt]|[\s"'>#*|,;])"""
#: A private key from its BEGIN line to its END line. Without an END line it ends with its last line of base64.
PRIVATE_KEY = (
    r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"
    rf"(?:{_BREAK}+(?:Proc-Type: ?4,ENCRYPTED|DEK-Info: ?[A-Z0-9-]{{1,32}},[0-9A-Fa-f]{{1,64}}))*"
    r"""(?:[A-Za-z0-9+/=\s\\"'>#*|,;&<]*-----END (?:[A-Z]+ )*PRIVATE KEY-----"""
    rf"|(?:{_BREAK}+[A-Za-z0-9+/]{{16,}}={{0,2}})*(?:{_BREAK}+[A-Za-z0-9+/]+={{0,2}}(?=[\"',;]*(?:[\r\n\\]|\Z)))?)")
#: Published token formats of common services, and private keys.
SERVICE_RULES = (
    Rule("github", 1, r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", 1, r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", 2, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("private_key", 2, PRIVATE_KEY),
)
RULES = BASE_RULES + SERVICE_RULES

FINDINGS = "array<struct<start:int,rank:int,end:int,kind:string,rule:string>>"
LEDGER = f"blob_id string, scanned array<string>, findings {FINDINGS}"


def find_secrets(text: str, rules=RULES, only=None) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each rule's leftmost non-overlapping matches, in code points."""
    found = []
    for rule in rules:
        if only is None or rule.key in only:
            flags = re.ASCII | re.IGNORECASE if rule.any_case else re.ASCII
            for m in re.finditer(rule.pattern, text, flags):
                if m.end(rule.value) - m.start(rule.value) >= rule.value_chars:
                    found.append((rule.kind, m.start(), m.end()))
    return found


def _scan(rules):
    rank = {r.kind: i for i, r in enumerate(rules)}
    key = {r.kind: r.key for r in rules}
    kind = pa.list_(pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("end", pa.int32()),
                               ("kind", pa.string()), ("rule", pa.string())]))

    def run(batches):
        for batch in batches:
            todo = batch["scanned"].to_pylist()
            rows = [[{"start": a, "rank": rank[k], "end": b, "kind": k, "rule": key[k]}
                     for k, a, b in find_secrets(text.as_py(), rules, only)]
                    for text, only in zip(batch["text"], todo)]
            yield pa.RecordBatch.from_arrays([batch["blob_id"], batch["scanned"], pa.array(rows, kind)],
                                             ["blob_id", "scanned", "findings"])
    return run


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """One row per blob: the rules that have read it and all they found."""
    return (spark.read.schema(LEDGER).parquet(path).groupBy("blob_id")
            .agg(F.flatten(F.collect_list("scanned")).alias("scanned"),
                 F.flatten(F.collect_list("findings")).alias("findings")))


def scan_versions(versions: DataFrame, ledger: str, rules=RULES, path: str = "doc_id",
                  text: str = "text") -> DataFrame:
    """Findings of every row of ``versions`` under the current rules: (path, blob_id, findings).

    ``ledger`` is a folder kept between runs; it is made if missing, and rows are only added.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)
    body = F.coalesce(F.col(text), F.lit(""))
    rows = versions.select(F.col(path).alias("path"), F.sha2(body, 256).alias("blob_id"), body.alias("text"))
    paths = rows.select("path", "blob_id")
    current = F.array(*[F.lit(r.key) for r in rules])
    none = F.array().cast("array<string>")
    # One row stands for each unread blob, named by its least path. Written first: a run with little to read moves few texts.
    copies = paths.groupBy("blob_id", "path").count().groupBy("blob_id").agg(
        F.min("path").alias("at"), F.coalesce(F.min_by("count", "path"), F.max("count")).alias("copies"))
    pending = materialize(
        copies.join(_ledger(spark, ledger).select("blob_id", "scanned"), "blob_id", "left")
        .select(F.col("blob_id").alias("id"), "at", "copies",
                F.array_except(current, F.coalesce("scanned", none)).alias("scanned"))
        .filter(F.size("scanned") > 0))

    def texts(of: DataFrame) -> DataFrame:
        # The key holds the path, so that copies don't meet in one task.
        return rows.join(of, (rows.blob_id == of.id) & rows.path.eqNullSafe(of["at"])).select("blob_id", "scanned", "text")
    unread, repeated = texts(pending.filter("copies = 1")), pending.filter("copies > 1")
    if not repeated.isEmpty():
        unread = unread.union(texts(repeated).dropDuplicates(["blob_id"]))
    unread.mapInArrow(_scan(rules), LEDGER).write.mode("append").parquet(ledger)

    def valid(findings: Column) -> Column:
        return F.array_sort(F.array_distinct(F.filter(findings, lambda f: F.array_contains(current, f["rule"]))))
    # Written first, so that the join may split a text that very many paths share.
    known = materialize(_ledger(spark, ledger).select("blob_id", valid(F.col("findings")).alias("found"))
                        .filter(F.size("found") > 0))
    none = F.array().cast(FINDINGS)
    return paths.join(known, "blob_id", "left").select(
        F.col("path").alias(path), "blob_id", F.coalesce("found", none).alias("findings"))


def spans_text(findings: Column) -> Column:
    """``kind:start:end`` of each finding, joined by commas."""
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def mask_secrets(docs: DataFrame, findings: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mask``; overlapping spans give one mask.

    ``findings`` is the result of `scan_versions` on the same rows.
    """
    # Written first: few documents hold secrets, and Spark then sends these to the texts instead of moving all texts.
    hits = materialize(findings.filter(F.size("findings") > 0)
                       .groupBy(F.col("doc_id").alias("hit_id"), F.col("blob_id").alias("hit_blob"))
                       .agg(F.first("findings").alias("found")))
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done, f):
        fresh = f["start"] >= done["at"]
        return F.struct(
            F.when(fresh, F.concat(done["out"], F.substring(docs.text, done["at"] + 1, f["start"] - done["at"]),
                                   F.lit(mask))).otherwise(done["out"]).alias("out"),
            F.greatest(done["at"], f["end"]).alias("at"))
    masked = F.aggregate(hits.found, start, step, lambda done: F.concat(
        done["out"], F.substring(docs.text, done["at"] + 1, F.length(docs.text))))
    text = F.when(hits.found.isNull(), docs.text).otherwise(masked)
    # An id may be missing, or stand for several texts.
    same = docs.doc_id.eqNullSafe(hits.hit_id) & (F.sha2(F.coalesce(docs.text, F.lit("")), 256) == hits.hit_blob)
    return (docs.join(hits, same, "left").select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])
            .withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts and spans by kind.

    The ledger lies with the dataset's stored tables, so later runs read new texts only.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = scan_versions(docs, f"{default_root(spark, root)}/secret_ledger")

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))
    base = [r.kind for r in BASE_RULES]
    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in base]
    return found.select("doc_id", *counts, F.sha2(spans_text(of(*base)), 256).alias("base_sha256"),
                        spans_text(F.col("findings")).alias("spans"))
