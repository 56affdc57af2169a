"""Personal data in texts: an Aho-Corasick pass finds anchors, small parsers expand them to exact spans.

Anchors are at-signs, digits, plus signs, URL schemes and words that announce an account. From each anchor a
deterministic parser reads the boundaries of a mail address, IP address, card, phone number, URL with login
data or bank account, and checks the value.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelcast.llm.tables import read_table

KINDS = ("email", "ip", "card", "phone", "url_login", "account")
BASE_KINDS = KINDS[:4]
LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"://[^\s/:@]+:[^\s/@]+@[A-Za-z0-9.-]+")
ACCOUNT = re.compile(r"(?: (?:no\.?|number))?[ :#]+([A-Za-z]{2}[0-9]{2}(?: ?[A-Za-z0-9]){11,30}|[0-9](?:[ -]?[0-9]){7,})")
CUES = ("iban", "account")


def luhn(digits: str) -> bool:
    """Whether a digit string passes the Luhn check."""
    double = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(double)) % 10 == 0


def valid_iban(value: str) -> bool:
    """Whether an account number passes the ISO 13616 check."""
    value = value.replace(" ", "").upper()
    return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1


def build_anchors() -> ahocorasick.Automaton:
    anchors = ahocorasick.Automaton()
    for anchor in ["@", "+", "://", *string.digits]:
        anchors.add_word(anchor, "digit" if anchor in string.digits else anchor)
    for cue in CUES:
        for spelling in {cue, cue.upper(), cue.capitalize()}:
            anchors.add_word(spelling, "cue")
    anchors.make_automaton()
    return anchors


def find_spans(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """Sorted (kind, start, end) of all personal data in a text; spans of one kind never overlap.

    Each parser starts where its kind's previous match ended and reads as far as its pattern goes; a match that
    fails its check is passed over as a whole.
    """
    found: list[tuple[str, int, int]] = []
    done = dict.fromkeys(KINDS, 0)
    digits_end = 0
    for end, anchor in anchors.iter(text or ""):
        if anchor == "digit":
            if end >= done["card"]:
                done["card"] = end + 1
                if match := CARD.match(text, end):
                    done["card"] = match.end()
                    digits = match[0].replace(" ", "").replace("-", "")
                    if 16 <= len(digits) <= 19 and luhn(digits):
                        found.append(("card", *match.span()))
            if end >= done["ip"] and end >= digits_end:
                if match := IP.match(text, end):
                    done["ip"] = match.end()
                    parts = [part.lstrip("0") or "0" for part in match[0].split(".")]
                    if all(len(part) < 4 and int(part) < 256 for part in parts):
                        found.append(("ip", *match.span()))
            digits_end = max(digits_end, end + 1)
            while digits_end < len(text) and text[digits_end] in string.digits:
                digits_end += 1
        elif anchor == "+":
            if end >= done["phone"] and (match := PHONE.match(text, end)):
                done["phone"] = match.end()
                if 8 <= sum(c in string.digits for c in match[0]) <= 15:
                    found.append(("phone", *match.span()))
        elif anchor == "@":
            start = end
            while start > done["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < end and (match := DOMAIN.match(text, end)):
                done["email"] = match.end()
                found.append(("email", start, match.end()))
        elif anchor == "://":
            start = end - 2
            while start > done["url_login"] and text[start - 1] in string.ascii_letters:
                start -= 1
            if start < end - 2 and (match := LOGIN.match(text, end - 2)):
                done["url_login"] = match.end()
                found.append(("url_login", start, match.end()))
        elif end >= done["account"] and (match := ACCOUNT.match(text, end + 1)):
            done["account"] = match.end()
            if match[1][0] in string.digits or valid_iban(match[1]):
                found.append(("account", *match.span(1)))
    return sorted(found, key=lambda span: (KINDS.index(span[0]), span[1]))


@F.pandas_udf(T.ArrayType(T.StringType()))
def personal_data(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Personal data of each text as ``kind:start:end``, by kind, then start; offsets in characters, end exclusive."""
    anchors = build_anchors()
    for batch in texts:
        yield batch.map(lambda text: [f"{kind}:{start}:{end}" for kind, start, end in find_spans(text, anchors)])


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``spans``, the personal data of ``text``; null and empty texts have none."""
    return docs.withColumn("spans", personal_data(F.coalesce("text", F.lit(""))))


def run_document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents: counts and spans per document."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))

    def of(kinds: tuple[str, ...]) -> Column:
        return F.filter("spans", lambda s: F.split_part(s, F.lit(":"), F.lit(1)).isin(*kinds))

    return found.select(
        "doc_id",
        *[F.size(of((kind,))).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS],
        F.sha2(F.array_join(of(BASE_KINDS), ","), 256).alias("base_sha256"),
        F.array_join("spans", ",").alias("spans"),
    )
