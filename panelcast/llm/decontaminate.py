"""Benchmark decontamination: find passages of test items in documents with one Aho-Corasick automaton.

Both sides are normalised the same way: ASCII letters in lower case, words of ASCII letters, digits and all
non-ASCII characters, one space between words. The automaton finds every window of consecutive item words; one
scan of a document does for all of them, and word positions lead back to offsets in the original text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.tables import read_table

WINDOW = 10
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
# Every byte that is not part of a word becomes a space.
SEPARATE = bytes(b if WORD.fullmatch(bytes([b])) else 32 for b in range(256))
RESULT = "n_words long, n_hit long, items array<string>, spans array<int>"


def words_of(text: str | None) -> list[bytes]:
    """Normalised words of a text, as UTF-8."""
    return (text or "").encode().lower().translate(SEPARATE).split()


class Passages:
    """Automaton that finds the windows of ``(item_id, text)`` pairs in texts.

    It holds blocks of half a window laid end to end, since every window contains one of them whole; so it takes a tenth
    of the room of all windows. From a block found, the match is followed word by word to both sides. An item with
    fewer words than ``window`` is one window; an item without words has none.
    """

    def __init__(self, items: tuple[tuple[str, str], ...], window: int):
        self.window = window
        self.items = [(item, words) for item, text in items if (words := words_of(text))]
        blocks: dict[bytes, tuple[int, list[tuple[int, int]]]] = {}
        for number, (_, words) in enumerate(self.items):
            size = (window + 1) // 2 if len(words) >= window else len(words)
            for at in range(0, len(words) - size + 1, size):
                part = words[at : at + size]
                blocks.setdefault(b" " + b" ".join(part) + b" ", (size, []))[1].append((number, at))
        self.automaton = ahocorasick.Automaton()
        for key, value in blocks.items():
            self.automaton.add_word(key.decode("latin-1"), value)
        if blocks:
            self.automaton.make_automaton()

    def find(self, words: list[bytes]) -> list[tuple[int, int, str]]:
        """Runs of ``words`` (start, stop) that an item shares and that hold a window, with the item."""
        line = b" " + b" ".join(words) + b" "
        found = list(self.automaton.iter(line.decode("latin-1"))) if self.items and words else []
        if not found:
            return []
        spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
        runs, known = [], {}
        for stop, (size, places) in zip(np.searchsorted(spaces, [end for end, _ in found]).tolist(), (v for _, v in found), strict=True):
            for number, at in places:
                item, text = self.items[number]
                shift = stop - size - at
                if known.get((number, shift), 0) >= stop:
                    continue  # part of a run that was followed before
                first, last = stop - size, stop
                while first > max(shift, 0) and words[first - 1] == text[first - 1 - shift]:
                    first -= 1
                while last < min(len(words), shift + len(text)) and words[last] == text[last - shift]:
                    last += 1
                known[number, shift] = last
                if last - first >= min(self.window, len(text)):
                    runs.append((first, last, item))
        return runs


@lru_cache(maxsize=1)
def passages(items: tuple[tuple[str, str], ...], window: int) -> Passages:
    """The automaton of this Python worker, which serves many tasks."""
    return Passages(items, window)


def scan(text: str | None, known: Passages) -> tuple[int, int, list[str], list[int]]:
    """Word count, hit words, ids of the items found, and hit passages as a flat list of start and end offsets."""
    words = words_of(text)
    found = known.find(words)
    if not found:
        return len(words), 0, [], []
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, [first for first, _, _ in found], 1)
    np.add.at(cover, [last for _, last, _ in found], -1)
    hit = np.cumsum(cover[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data.lower())]
    at = [places[i][0] if k % 2 == 0 else places[i - 1][1] for k, i in enumerate(edges)]
    starts = np.cumsum(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)  # characters up to each byte
    spans = [int(starts[b] - 1) if k % 2 == 0 else int(starts[b - 1]) for k, b in enumerate(at)]
    return len(words), int(hit.sum()), sorted({item for _, _, item in found}), spans


def _scanner(items: tuple[tuple[str, str], ...], window: int) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    def scan_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = passages(items, window)
        for texts in batches:
            yield pd.DataFrame([scan(t, known) for t in texts], columns=["n_words", "n_hit", "items", "spans"])

    return scan_batches


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_items_mb: int = 8) -> DataFrame:
    """``docs`` with a struct ``contamination``: n_words, n_hit, items (sorted ids) and spans.

    ``benchmark`` (item_id, text) is sent to every task, so it must stay below ``max_items_mb`` of text: beyond
    that, an error asks to split it and scan part by part. Null texts have no words. A null item_id is written
    as an empty string; rows that repeat an item_id are one item. ``spans`` lists start and end of each hit
    passage in characters of the original text.
    """
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > max_items_mb << 20:
        raise ValueError(f"the benchmark holds {size >> 20} MB of text, more than {max_items_mb}; scan it in parts")
    rows = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), "text").distinct().collect()
    items = tuple(sorted((row[0], row[1] or "") for row in rows))
    scanned = F.pandas_udf(_scanner(items, window), RESULT)
    return docs.withColumn("contamination", scanned("text"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, min_words: int = 8) -> DataFrame:
    """``docs`` without those that hold a passage of a benchmark item.

    Items of fewer than ``min_words`` words are too common to tell a leak from chance and are left aside.
    """
    words = F.size(F.expr(r"regexp_extract_all(lower(text), '[0-9a-z\\x80-\\x{10ffff}]+', 0)"))
    return find_contamination(docs, benchmark.where(words >= min_words)).where("contamination.n_hit = 0").select(docs.columns)


def run_document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in all documents: words, hit words and items found per document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_contamination(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("contamination.items", ","), 256).alias("items_sha256"),
        (F.col("contamination.n_hit") > 0).alias("contaminated"),
        F.array_join("contamination.spans", ",").alias("spans"),
    )
