"""Text keys: signal slugs, registry-name normalization and file-name-safe labels.

Unicode decomposition and case folding have no JVM built-in, so the two helpers below run as Arrow-batched
pandas UDFs; they only ever see short name strings. Everything else stays in Catalyst expressions.
"""

from __future__ import annotations

import re
import sys
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark import cloudpickle
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Ship these helpers to Python workers by value, so executors need no installed copy of the library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_NON_ALNUM = re.compile(r"[^a-z0-9]+")


def slug_text(value: str | None) -> str | None:
    """ASCII key of a country or keyword: 'Türvalia', ' TÜRVALIA ' and 'türvalia' all give 'turvalia'.

    NFKD-decompose, drop combining marks, map the letter ø (either case) to o, lower-case, turn every run
    of characters outside a-z and 0-9 into one underscore and strip underscores at both ends.
    """
    if value is None:
        return None
    decomposed = unicodedata.normalize("NFKD", value)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    bare = bare.replace("ø", "o").replace("Ø", "o").lower()
    return _NON_ALNUM.sub("_", bare).strip("_")


def normalize_name(value: str | None) -> str | None:
    """Comparable form of a property name: trimmed, inner white space collapsed, Unicode case-folded."""
    if value is None:
        return None
    return " ".join(value.split()).casefold()


@pandas_udf(StringType())
def _slug_udf(values: pd.Series) -> pd.Series:
    return values.map(slug_text, na_action="ignore")


@pandas_udf(StringType())
def _normalize_name_udf(values: pd.Series) -> pd.Series:
    return values.map(normalize_name, na_action="ignore")


def slug(col: Column | str) -> Column:
    return _slug_udf(F.col(col) if isinstance(col, str) else col)


def name_key(col: Column | str) -> Column:
    return _normalize_name_udf(F.col(col) if isinstance(col, str) else col)


def signal_feature(country: Column | str, keyword: Column | str) -> Column:
    """Signal name 'trends_<country slug>_<keyword slug>'."""
    return F.concat(F.lit("trends_"), slug(country), F.lit("_"), slug(keyword))


def file_slug(col: Column | str) -> Column:
    """Lower-cased name with each space and '/' turned into '_'; accents and other punctuation stay."""
    c = F.col(col) if isinstance(col, str) else col
    return F.translate(F.lower(c), " /", "__")
