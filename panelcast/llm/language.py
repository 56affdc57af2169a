"""Language identification with hyperdimensional vectors.

Every letter has a random vector of plus and minus ones. A letter triple is the product of its letters' vectors,
each rotated by its place; a text is the sum of its triples, a language the sum of its texts. A document gets the
language whose vector has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table

DIMENSIONS = 512
SYMBOLS = 1024
UNKNOWN = "und"
# Characters of training text that are turned into triples at a time.
TEXT_BLOCK = 1 << 19


@cache
def letter_vectors(dimensions: int = DIMENSIONS) -> np.ndarray:
    """Vectors of the symbols at each place of a triple; symbol 0 stands for anything between letters."""
    base = np.random.default_rng(42).choice(np.array([-1, 1], np.int8), (SYMBOLS, dimensions))
    return np.stack([np.roll(base, place, axis=1) for place in (2, 1, 0)])


@cache
def symbol_table() -> np.ndarray:
    """Symbol of every code point: letters get one of their own as far as ``SYMBOLS`` reaches, all others get 0."""
    letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return np.where(letters, 1 + np.arange(0x110000) % (SYMBOLS - 1), 0).astype(np.int32)


def text_vector(text: str) -> np.ndarray | None:
    """Sum of the triple vectors of a text in lower case, or None if it has no letter."""
    symbols = symbol_table()[np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), np.uint32)]
    symbols = symbols[np.concatenate([[True], (symbols[1:] > 0) | (symbols[:-1] > 0)])]
    if not symbols.any():
        return None
    triples, counts = np.unique((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:], return_counts=True)
    first, second, third = letter_vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for at in range(0, len(triples), 4096):
        part = triples[at : at + 4096]
        bound = first[part // SYMBOLS**2] * second[part // SYMBOLS % SYMBOLS] * third[part % SYMBOLS]
        total += counts[at : at + 4096].astype(np.float32) @ bound.astype(np.float32)
    return total


def fit_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """Unit vector of every language in ``docs`` (text, lang), summed over all texts whose language is known."""

    def bundle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            # Some texts at a time: working memory is a large multiple of theirs.
            for (lang, _), texts in batch.groupby(["lang", batch["text"].str.len().cumsum() // TEXT_BLOCK])["text"]:
                vector = text_vector("\n".join(texts))
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector.astype(np.float64)
        for lang, vector in sums.items():
            yield pd.DataFrame({"lang": lang, "dimension": np.arange(len(vector)), "value": vector})

    known = docs.select("lang", "text").where("lang is not null and text is not null")
    sums = known.mapInPandas(bundle, "lang string, dimension int, value double")
    rows = sums.groupBy("lang", "dimension").agg(F.sum("value").alias("value")).toPandas()
    profiles = {lang: rows.sort_values("dimension")["value"].to_numpy() for lang, rows in rows.groupby("lang")}
    return {lang: vector / np.linalg.norm(vector) for lang, vector in profiles.items() if vector.any()}


def identify(text: Column, profiles: dict[str, np.ndarray]) -> Column:
    """Struct of ``lang`` and ``score``, the cosine with that language's profile, 0 if negative.

    Null texts and texts without a letter are ``und`` with score 0, and so is everything if there is no profile.
    Equal scores go to the language that sorts first.
    """
    langs = sorted(profiles)
    matrix = np.stack([profiles[lang] for lang in langs]) if langs else None

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                vector = text_vector(text) if text and langs else None
                if vector is None or not vector.any():
                    rows.append((UNKNOWN, 0.0))
                    continue
                scores = matrix @ vector / np.linalg.norm(vector)
                rows.append((langs[scores.argmax()], float(np.clip(scores.max(), 0, 1))))
            yield pd.DataFrame(rows, columns=["lang", "score"])

    return F.pandas_udf(nearest, "lang string, score double")(text)


def keep_identified(docs: DataFrame, min_score: float = 0.05) -> DataFrame:
    """``docs`` without those in no known language: no letters, or a cosine below ``min_score`` with every profile."""
    found = docs.withColumn("_language", identify(F.col("text"), fit_profiles(docs)))
    return found.where((F.col("_language.lang") != UNKNOWN) & (F.col("_language.score") >= min_score)).select(docs.columns)


def run_document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents, learned from the four fifths that a checksum of their id does not hold out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(F.col("text"), fit_profiles(docs.where(~held_out)))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )
