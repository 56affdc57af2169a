"""Secret spans and redaction against plain regular expressions."""

import re

import numpy as np
from pyspark.sql import functions as F

from panelcast.llm.secret_scan import RULES, create_ledger, redacted, scan_with_ledger
from panelcast.session import new_workspace

# Made-up pieces, among them parts of credentials that are too short or cut off.
PIECES = [
    "password: ", "Token=", 'api_key" = "', "AKIA", "ABCDEFGHIJKLMNOP", "0123456789abcdef", "abcdefabcdef", "é", "𝄞", " ", "\n", "x.y-z_", "secret=",
    "passwd:=", "-----BEGIN PRIVATE KEY-----", "deadbeef00112233deadbeef",
]


def plain_spans(text: str) -> list[tuple]:
    found = []
    for order, (kind, pattern, least) in enumerate(RULES):
        # Python wants the flag in front; the letters outside the group match in one case only, as they have none.
        for m in re.finditer(pattern.replace("((?i)password|passwd|secret|token|api_?key)", "((?i:password|passwd|secret|token|api_?key))"), text, re.A):
            if not least or len(m.group(least[0])) >= least[1]:
                found.append((m.start(), order, kind, m.end()))
    return sorted(found)


def plain_redaction(text: str, spans: list[tuple]) -> str:
    out, done = "", 0
    for start, _, _, stop in spans:
        if start >= done:
            out += text[done:start] + "[secret]"
        done = max(done, stop)
    return out + text[done:]


def scanned(spark, texts: list):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = new_workspace(spark, "test-ledger")
    create_ledger(spark, ledger)
    return scan_with_ledger(docs, ledger).withColumn("clean", redacted(F.col("text"), F.col("spans")))


def test_spans_and_redaction_equal_plain_expressions(spark):
    rng = np.random.default_rng(7)
    texts = ["".join(rng.choice(PIECES, rng.integers(0, 60))) for _ in range(400)] + ["", None, "deadbeef" * 2]
    for row in scanned(spark, texts).collect():
        text = texts[row.doc_id]
        assert [tuple(s) for s in row.spans] == plain_spans(text or ""), text
        assert row.clean == (None if text is None else plain_redaction(text, plain_spans(text))), text


def test_an_empty_table_has_no_findings(spark):
    assert scanned(spark, []).count() == 0
