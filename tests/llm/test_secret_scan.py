"""Secret spans against a plain scan, and the ledger of scanned contents.

All credentials here are made up.
"""

import random
import re
import string
import time

from pyspark.sql import functions as F

from jobflow.llm.secret_scan import RULES_VERSION, ledger_dir, mask_spans, scan_documents, secrets_in

KEY = "AKIA" + "Q7" * 8
HEX = "0123456789abcdef" * 2
ASSIGN = re.compile(r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")


def plain(text):
    found = [(m.start(), 0, m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end(), "access") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end(), "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def test_basic_kinds(spark):
    random.seed(6)
    pieces = ["password", "PassWd", "secret=", "token", "api_key", "APIKEY", "ſecret", "toKen", "=", ":", " ", '"', "'", "\n", KEY, KEY[:12], HEX, HEX[:23], "hunter22", "abc", "é😀", "AKIA", "-", *string.ascii_letters]
    texts = ["".join(random.choices(pieces, k=random.randint(1, 40))) for _ in range(4000)]
    texts += ["", None, HEX * 20_000, "password=" * 20_000, "x " * 200_000 + "token: abcdef1"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, found in table.select("text", secrets_in("text")).collect():
        assert [tuple(s) for s in found if s["kind"] in ("assign", "access", "hex")] == plain(text or "")


def test_ledger_scans_each_content_once(spark, tmp_path):
    ledger = str(tmp_path / "ledger")
    rows = [(1, f"key {KEY}", 1), (1, "clean", 2), (2, f"key {KEY}", 3), (None, None, 4), (3, "", 5), (3, "", 5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, blob int")
    found = sorted(((r[0], len(r[1])) for r in scan_documents(docs, ledger).collect()), key=str)
    assert found == sorted([(1, 1), (1, 0), (2, 1), (None, 0), (3, 0), (3, 0)], key=str)
    assert spark.read.parquet(ledger).count() == 3
    more = docs.union(spark.createDataFrame([(9, f"secret = {HEX}", 1)], docs.schema))
    assert scan_documents(more, ledger).count() == 7
    stored = spark.read.parquet(ledger)
    assert stored.count() == 4 and stored.where(F.col("rules") != RULES_VERSION).count() == 0
    assert scan_documents(docs.limit(0), ledger).collect() == []


def test_masking(spark):
    texts = [f"é password={HEX} end", f"{KEY} {KEY}", "clean", None]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in table.select(mask_spans("text", secrets_in("text"))).collect()]
    assert found == ["é [SECRET] end", "[SECRET] [SECRET]", "clean", None]


def test_whole_private_keys_are_masked(spark):
    """Keys with header lines, escaped line ends or quoted lines; their bodies are made up."""
    body = ["MadeUpKeyBody+/" * 4, "NotARealKey/" * 3 + "=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF00FF00FF00FF", ""]
    keys = [joint.join([begin, *more, *body, end]) for joint in ("\n", "\r\n", "\\n", "\\\\n", '\\n" +\n  "') for more in ([], headers)]
    texts = [f'{{"key": "{key}"}} after' for key in keys] + [f"{begin} alone {keys[0]} and {begin}", f"{begin} " * 20_000 + "x-" * 200_000]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = [r[0] for r in table.select(mask_spans("text", secrets_in("text"))).collect()]
    assert found[:-1] == ['{"key": "[SECRET]"} after'] * len(keys) + ["[SECRET] alone [SECRET] and [SECRET]"]
    assert found[-1] == "[SECRET] " * 20_000 + "x-" * 200_000


def test_long_runs_of_token_starts_take_linear_time(spark):
    """10 MB of starts of a signed token, then a whole one; both are made up."""
    token = "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"
    table = spark.createDataFrame([("eyJabcdefgh" * 950_000 + " " + token,), (f"Bearer {token}",)], "text string")
    began = time.monotonic()
    found = [[(s["kind"], s["end"] - s["start"]) for s in r[0]] for r in table.select(secrets_in("text")).collect()]
    assert found == [[("signed_token", len(token))]] * 2
    assert time.monotonic() - began < 60


def test_a_lasting_ledger_is_named_by_the_session(spark, tmp_path):
    assert ledger_dir(spark) != ledger_dir(spark)
    spark.conf.set("jobflow.secrets.ledger", str(tmp_path))
    try:
        assert ledger_dir(spark) == str(tmp_path)
    finally:
        spark.conf.unset("jobflow.secrets.ledger")
