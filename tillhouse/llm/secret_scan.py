"""Incremental secret scanning of versioned texts, backed by a ledger of scanned blobs.

Every version of every path is content-addressed by the SHA-256 of its text. The ledger records
which rule versions have scanned each blob, and their findings. A scan runs only the (blob, rule
version) pairs missing from the ledger, then joins each blob's findings to all paths with that
content. Duplicates are scanned once, unchanged texts are skipped, and editing a rule reruns only
that rule.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_set,
    concat,
    desc,
    flatten,
    inline,
    isnull,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.columns import row_to_struct
from tillhouse.llm.sieve import split_by_bloom_filter
from tillhouse.llm.spans import find_matches, redact, sort_spans
from tillhouse.session import materialize, new_work_path
from tillhouse.sources import files

_FINDINGS_TYPE = "array<struct<rule_version:string,kind:string,start:int,end:int>>"
_LEDGER_COLUMNS = {
    "blob": "binary",
    "rule_versions": "array<string>",
    "findings": _FINDINGS_TYPE,
}


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects matches of `pattern` whose `secret_group` is at least `min_length` long.

    The span covers the whole match. Matches that are too short are dropped and not searched again.
    """

    kind: str
    pattern: str
    secret_group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """A hash of the rule's fields, so that any edit triggers a rescan with this rule."""
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def findings(self, text: Column) -> Column:
        def meets_min_length(match: Column) -> Column:
            secret = match["value"]
            if self.secret_group:
                secret = regexp_extract(secret, self.pattern, self.secret_group)
            return F.length(secret) >= self.min_length

        return transform(
            F.filter(find_matches(text, self.pattern), meets_min_length),
            lambda match: struct(
                lit(self.version).alias("rule_version"),
                lit(self.kind).alias("kind"),
                match["start"].alias("start"),
                match["end"].alias("end"),
            ),
        )


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        secret_group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{14,}"),
    SecretRule("hex", r"[0-9a-f]{16,}"),
)

# Credentials identified by a documented prefix or delimiters.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:(?:[^-]++|-(?!-))*+-----END [A-Z ]{0,20}PRIVATE KEY-----"
        r"|(?:\s++[A-Za-z0-9+/=]{16,}+)*+)",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule(
        "service_token", r"(?:gh[pousr]_|glpat-|xox[abprs]-|sk_live_)[\w-]{20,}"
    ),
    SecretRule("bearer", r"Bearer [\w.~+/-]{24,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,128}+:[^\s/@]{3,256}+@"),
)

RULES = BASE_RULES + FORMAT_RULES


def _content_hash(text_col: str = "text") -> Column:
    return unhex(sha2(coalesce(text_col, lit("")), 256)).alias("blob")


def _path_hash() -> Column:
    return xxhash64("path").alias("holder")


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per `blob` scan, with its `rule_versions` and their `findings`."""
    if files.exists(spark, ledger_path):
        schema = ", ".join(f"{name} {dtype}" for name, dtype in _LEDGER_COLUMNS.items())
        return spark.read.schema(schema).parquet(ledger_path)
    null_columns = [
        lit(None).cast(dtype).alias(name) for name, dtype in _LEDGER_COLUMNS.items()
    ]
    return spark.range(0).select(*null_columns)


def _assign_pending_scans(
    path_blobs: DataFrame, scans: DataFrame, rules: Sequence[SecretRule]
) -> DataFrame:
    """Assign each blob's pending rule versions (`due`) to just one of its paths (`holder`)."""
    blob_refs = path_blobs.select("blob", _path_hash())
    blobs = blob_refs.groupBy("blob").agg(F.min("holder").alias("holder"))
    scanned = scans.groupBy("blob").agg(
        flatten(collect_set("rule_versions")).alias("seen")
    )
    missing = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    pending = blobs.join(scanned, "blob", "left").select(
        "blob", "holder", missing.alias("due")
    )
    assignments = blob_refs.distinct().join(pending, ["blob", "holder"], "left")
    return assignments.withColumn("due", coalesce("due", array()))


def _select_pending_texts(texts: DataFrame, assignments: DataFrame) -> DataFrame:
    """Return each `blob` that has pending rule versions (`due`), with its `text`.

    Most paths have the same pending rules: all of them in an initial scan, one after a rule edit,
    and none in a routine scan. Only texts whose pending rules may differ are shuffled for a lookup.
    """
    default_versions = (
        assignments.groupBy("due").count().orderBy(desc("count"), "due").first().due
    )
    default_versions = lit(default_versions).cast("array<string>")
    overrides = assignments.filter(col("due") != default_versions)
    candidates, unmatched = split_by_bloom_filter(
        texts.select(_path_hash(), "text"), overrides, "holder"
    )
    # Include `holder` in the join key so that copies of a blob do not skew a single task.
    joined = candidates.select("*", _content_hash()).join(
        assignments, ["blob", "holder"]
    )
    combined = joined.select("blob", "due", "text").union(
        unmatched.select(_content_hash(), default_versions, "text")
    )
    return combined.filter(size("due") > 0)


def _scan_texts(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Scan texts into new ledger rows. Each row is self-contained, so a partial write is safe."""
    rule_findings = [
        when(array_contains("due", rule.version), rule.findings(col("text"))).otherwise(
            array()
        )
        for rule in rules
    ]
    scans = texts.select(
        "blob",
        col("due").alias("rule_versions"),
        concat(*rule_findings).alias("findings"),
    )
    return scans.distinct()


def _spans_by_blob(scans: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Collect each blob's spans for the given rule versions, omitting blobs with no findings."""
    findings = scans.select("blob", inline("findings"))
    current = findings.filter(
        col("rule_version").isin([rule.version for rule in rules])
    )
    spans = collect_set(struct("kind", "start", "end"))
    kinds = [rule.kind for rule in rules]
    return current.groupBy("blob").agg(sort_spans(spans, kinds).alias("spans"))


def find_secrets(
    versions: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each row's `keys`, content hash (`blob`) and the `spans` of its secrets.

    `keys` identify a version, for example by path and revision. `ledger_path` points to an
    append-only Parquet table; if omitted, a new ledger is created in the shared work directory.
    Spans are sorted by start offset, then by rule order.

    Null text is treated as empty and has no spans. Texts are never truncated. Rows with null or
    duplicate keys each get their own result, and empty input returns no rows.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    spark = versions.sparkSession
    ledger_path = ledger_path or new_work_path(spark, "secret-ledger")
    texts = versions.select(struct(*keys).alias("path"), "text")
    path_blobs = materialize(texts.select("path", _content_hash()), "blob-addresses")

    assignments = materialize(
        _assign_pending_scans(path_blobs, read_ledger(spark, ledger_path), rules),
        "scan-duties",
    )
    if not assignments.filter(size("due") > 0).isEmpty():
        _scan_texts(_select_pending_texts(texts, assignments), rules).write.mode(
            "append"
        ).parquet(ledger_path)

    blob_spans = materialize(
        _spans_by_blob(read_ledger(spark, ledger_path), rules), "secret-spans"
    )
    spans = coalesce("spans", array()).alias("spans")
    return path_blobs.join(blob_spans, "blob", "left").select("path.*", "blob", spans)


def redact_secrets(
    docs: DataFrame,
    ledger_path: str | None = None,
    rules: Sequence[SecretRule] = RULES,
    placeholder: str = "[REDACTED]",
) -> DataFrame:
    """Replace every secret in `text` with the placeholder, preserving all rows and columns.

    If an `n_chars` column exists, it is recomputed for redacted texts. Rows without secrets,
    including those with null text, are unchanged.
    """
    findings = find_secrets(docs, ledger_path, rules).filter(size("spans") > 0)
    findings = findings.select(
        struct("doc_id", "blob").alias("version"), "spans"
    ).distinct()
    findings = materialize(findings, "secrets")
    rows = docs.select("doc_id", row_to_struct(docs).alias("row"))
    candidates, unmatched = split_by_bloom_filter(
        rows, findings.select("version.doc_id"), "doc_id"
    )
    candidates = candidates.select(
        struct("doc_id", _content_hash("row.text")).alias("version"), "row"
    )
    annotated = candidates.join(findings, "version", "left").select("row", "spans")
    annotated = annotated.union(unmatched.select("row", lit(None)))
    annotated = annotated.withColumn(
        "clean", redact(col("row.text"), col("spans"), placeholder)
    )
    row = col("row").withField("text", col("clean"))
    if "n_chars" in docs.columns:
        length = when(isnull("spans"), col("row.n_chars")).otherwise(F.length("clean"))
        row = row.withField("n_chars", length)
    return annotated.select(row.alias("row")).select("row.*")
