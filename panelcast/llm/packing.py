"""Packing tokenised documents into training windows by non-negative least squares over length combinations.

Documents are cut into full windows and one rest each. The histogram of piece lengths, a table of fixed size,
is all the planning needs: combinations of up to three lengths that fill a window are enumerated, least squares
finds how often to repeat each, and what rounding leaves over is packed greedily. The plan is a short list of
patterns; pieces find their window by their number among the pieces of their length.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from panelcast.llm.tables import numbered, read_table

WINDOW = 4096
# Lengths are planned in steps of so many tokens, rounded up.
STEP = 16
END_ID = 2
# Memory for known words in each Python worker, and what one of them takes besides its characters and ids.
CACHE_BYTES = 64 << 20
WORD_BYTES = 170


class WordIds(dict):
    """Token ids of words, as little-endian bytes, worked out when first asked for.

    For tokenizers that normalise to lower case and canonical composition, split letters from other characters and
    never join words across blanks. Plain words go straight to the tokenizer's merge model; everything else
    takes its whole way. Words are kept in two halves of ``CACHE_BYTES``: when one is full, the words that were not
    asked for since the last time are forgotten.
    """

    # Byte-level models write each byte as one character: itself if printable, else the next one from U+0100 on.
    HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
    AS_BYTES = {b: 256 + i for i, b in enumerate(HIDDEN)}
    # Characters that are never part of a word with letters before them.
    MARKS = ".,;:!?#*%&$"

    def __init__(self, tokenizer: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.older: dict[str, bytes] = {}
        self.size = 0

    def __missing__(self, word: str) -> bytes:
        stem = word.rstrip(self.MARKS)
        # Some letters become two characters in lower case, the second of which the tokenizer joins with what follows.
        if stem != word and stem.lower()[-1:].isalpha():
            return self[stem] + self[word[len(stem) :]]
        small = word.lower()
        if small != word and small.isascii():
            return self[small]
        ids = self.older.get(word)
        if ids is None:
            ids = self.look_up(word, small)
        size = WORD_BYTES + 2 * len(word) + len(ids)
        if self.size + size > CACHE_BYTES // 2:
            self.older, self.size = dict(self), 0
            self.clear()
        if size <= CACHE_BYTES // 100:
            self[word] = ids
            self.size += size
        return ids

    def look_up(self, word: str, small: str) -> bytes:
        if small.isalpha() and "\u03a3" not in word and is_normalized("NFC", word):  # capital sigma has two small forms
            if not small.isascii():
                small = small.encode().decode("latin-1").translate(self.AS_BYTES)
            return array("I", [token.id for token in self.tokenizer.model.tokenize(small)]).tobytes()
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text."""
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer: str) -> WordIds:
    """The words known to this Python worker, which serves many tasks."""
    return WordIds(tokenizer)


def cut_documents(docs: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``window`` tokens of every document's ids, which end with ``end_id``.

    ``tokenizer`` is the content of a tokenizer file. Null text counts as empty: one piece with the end id.
    """
    schema = T.StructType([docs.schema["doc_id"]]).simpleString()[7:-1]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of, end = word_ids(tokenizer), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = ids_of.encode(text) + end
                for at in range(0, len(ids), 4 * window):
                    piece = ids[at : at + 4 * window]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"]).astype(
                {"doc_id": batch["doc_id"].dtype}
            )

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, f"{schema}, start long, length long, ids_crc32 long, doc_tokens long")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 that minimises |a x - b| (active sets after Lawson and Hanson)."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    least = 1e-9 * max(np.abs(b).max(initial=0), 1)
    for _ in range(3 * len(b)):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        if free.all() or gain.max() <= least:
            break
        free[gain.argmax()] = True
        while free.any():
            best = np.zeros_like(x)
            best[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            bad = free & (best <= least)
            if not bad.any():
                x = best
                break
            share = np.min(x[bad] / np.maximum(x[bad] - best[bad], 1e-300))
            x = x + min(share, 1) * (best - x)
            free &= x > least
            x[~free] = 0
    return x


def plan_windows(counts: dict[int, int], units: int) -> list[tuple[dict[int, int], int]]:
    """Patterns, as how many pieces of each length fill one window, with their repeats; all pieces are used.

    ``counts`` holds the number of pieces of each length from 1 to ``units``, the length of a window.
    """
    left = Counter({length: n for length, n in counts.items() if n})
    present = sorted(left)
    triples = {
        tuple(sorted((a, b, units - a - b))) for a in present for b in present if a <= b and units - a - b in left
    }
    shallow = sorted(triples | {(a, units - a) for a in present if 2 * a <= units and units - a in left} | {(units,)})
    uses = np.zeros((units + 1, len(shallow)))
    for k, lengths in enumerate(shallow):
        for length in lengths:
            uses[length, k] += 1
    repeats = non_negative_least_squares(uses, np.array([left[i] for i in range(units + 1)], float))
    plan: list[tuple[dict[int, int], int]] = []

    def use(pattern: Counter, most: int) -> None:
        n = min([most, *(left[length] // k for length, k in pattern.items())])
        if n > 0:
            plan.append((dict(pattern), n))
            left.subtract({length: k * n for length, k in pattern.items()})

    for k in np.argsort(-repeats, kind="stable"):
        use(Counter(shallow[k]), round(repeats[k]))
    while any(left.values()):
        pattern, room = Counter(), units
        for length in sorted((i for i, n in left.items() if n), reverse=True):
            if take := min(left[length], room // length):
                pattern[length] = take
                room -= take * length
        use(pattern, max(left.values()))
    return plan


def pack(pieces: DataFrame, window: int = WINDOW, step: int = STEP) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, their place in a window.

    Pieces may have any columns besides ``length``; those named ``sequence_id`` and ``offset`` are replaced. Without
    pieces, the result is empty.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    columns = pieces.columns
    pieces = numbered(pieces.withColumn("_units", F.ceil(F.col("length") / step).cast("int")), "_units", "_number")
    counts = {row["_units"]: row["count"] for row in pieces.groupBy("_units").count().collect()}
    places, used, sequences = [], Counter(), 0
    for pattern, repeats in plan_windows(counts, -(-window // step)):
        slot = 0
        for length, each in pattern.items():
            places.append((length, used[length], used[length] + each * repeats, each, sequences, slot))
            used[length] += each * repeats
            slot += each
        sequences += repeats
    plan = spark.createDataFrame(
        places, "_length int, _first long, _stop long, _each long, _sequence long, _slot long"
    )  # a few rows per length, whatever the number of pieces
    at = F.col("_number") - F.col("_first")
    inside = (F.col("_number") >= F.col("_first")) & (F.col("_number") < F.col("_stop"))
    placed = pieces.join(F.broadcast(plan), (F.col("_units") == F.col("_length")) & inside)
    before = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.select(
        *columns, (F.col("_sequence") + F.floor(at / F.col("_each"))).alias("sequence_id"), (F.col("_slot") + at % F.col("_each")).alias("_place")
    )
    return placed.withColumn("offset", F.coalesce(F.sum("length").over(before), F.lit(0))).drop("_place")


def pack_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """All tokens of ``docs`` in windows of 4096: one row per piece with its document, checksum and place."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return pack(cut_documents(docs, file.read()))


def run_packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed with the lower-case word tokenizer in ``tokenizer_dir`` (default: ``TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, folder, "documents"), os.path.join(tokenizer_dir, "word_bpe_49k.json"))
