"""Secret scanning with a ledger of scanned contents.

Each version of each document is addressed by the SHA-256 of its text. The
ledger records what every content held under every version of the rules, so
a scan reads only contents it has not seen under the current rules, each
once, and findings are joined back to every document that has the content.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from jobflow.config import run_dir
from jobflow.operators.joins import broadcast_if_small
from jobflow.sinks.shared import write_shared

# kind, pattern, flags, the group whose length counts and its least length,
# and lower-case strings of which a text must hold one (none: always tried).
# Matches are found from left to right without overlap; short ones are dropped.
# A private key reaches to its end marker, whatever stands between (header lines,
# escaped line ends, quotes), but not past another marker. A signed token starts
# where no character of one stands before it, so long runs are tried only once.
RULES = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I, 2, 6, ["passw", "secret", "token", "apikey", "api_key"]),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 20, ["akia"]),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 0, 24, []),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----)?", 0, 0, 0, ["private key-----"]),
    ("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 0, 0, ["ghp_", "gho_", "ghu_", "ghs_", "ghr_"]),
    ("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 0, 0, ["xox"]),
    ("web_key", r"AIza[A-Za-z0-9_-]{35}", 0, 0, 0, ["aiza"]),
    ("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{8,}", 0, 0, 0, ["eyj"]),
]
BASE_KINDS = ["assign", "access", "hex"]
RULES_VERSION = hashlib.sha256(repr(RULES).encode()).hexdigest()[:16]
FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def find_secrets(text: str, rules: list) -> list[dict]:
    """Spans in characters, end exclusive, by start and then rule order."""
    lowered, found = text.lower(), []
    for order, (kind, pattern, group, least, hints) in enumerate(rules):
        if not hints or any(h in lowered for h in hints):
            found += [(m.start(), order, m.end(), kind) for m in pattern.finditer(text) if len(m[group]) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(found)]


def secrets_in(text: Column | str) -> Column:
    """The secrets of a text column; null texts have none."""

    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array) -> pa.Array:
        rules = [(kind, re.compile(pattern, flags | re.ASCII), *rest) for kind, pattern, flags, *rest in RULES]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([find_secrets(t.as_py() or "", rules) for t in texts], kind)

    return scan(text)


def content_address(text: Column | str) -> Column:
    """SHA-256 of a text; a null text counts as empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def _read_ledger(docs: DataFrame, ledger: str) -> DataFrame | None:
    try:
        return docs.sparkSession.read.parquet(ledger).where(F.col("rules") == RULES_VERSION)
    except AnalysisException as error:
        if "PATH_NOT_FOUND" in str(error):
            return None
        raise


def scan_new(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it, and return the ledger's rows
    (blob, rules, findings) under the current rules.

    ``ledger`` is a folder that all executors reach; it is created when
    missing and only ever added to.
    """
    texts = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    texts = texts.select(content_address("text").alias("blob"), "text")
    seen = _read_ledger(docs, ledger)
    if seen is not None:
        texts = texts.join(broadcast_if_small(seen.select("blob")), "blob", "left_anti")
    unseen = texts.dropDuplicates(["blob"])
    unseen.select("blob", F.lit(RULES_VERSION).alias("rules"), secrets_in("text").alias("findings")).write.mode("append").parquet(ledger)
    return _read_ledger(docs, ledger).dropDuplicates(["blob"])


def ledger_dir(spark: SparkSession) -> str:
    """The folder named by the session's setting ``jobflow.secrets.ledger``, which
    later runs go on with, or a fresh one for this run."""
    return spark.conf.get("jobflow.secrets.ledger", None) or run_dir(spark, "secret-ledger")


def contents_with_secrets(docs: DataFrame, ledger: str, text_col: str = "text") -> DataFrame:
    """(blob, findings) of the contents that hold secrets, stored. ``ledger`` may
    also know other contents than those of ``docs``."""
    return write_shared(scan_new(docs, ledger, text_col).where(F.size("findings") > 0).select("blob", "findings"), "secrets")


def scan_documents(docs: DataFrame, ledger: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, findings) for every row of ``docs``: each version of each
    document, repeated ids and rows included. Other columns are not read."""
    versions = docs.select(F.col(f"`{id_col}`").alias("doc_id"), content_address(F.col(f"`{text_col}`")).alias("blob"))
    versions = write_shared(versions, "document-versions")
    # Most contents have no findings and need no partner, however often they are copied.
    found = versions.join(broadcast_if_small(contents_with_secrets(docs, ledger, text_col)), "blob", "left")
    return found.select("doc_id", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))


def mask_spans(text: Column | str, findings: Column | str, mask: str = "[SECRET]") -> Column:
    """The text with every found span replaced; overlapping spans as one."""

    @F.arrow_udf("string")
    def replace(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, found in zip(texts.to_pylist(), spans.to_pylist()):
            if value is not None and found:
                parts, at = [], 0
                for span in sorted(found, key=lambda s: s["start"]):
                    if span["start"] >= at:
                        parts += [value[at : span["start"]], mask]
                    at = max(at, span["end"])
                value = "".join(parts) + value[at:]
            out.append(value)
        return pa.array(out, pa.string())

    return replace(text, findings)
