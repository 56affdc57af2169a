"""Token ids of cut documents against the tokenizer on whole texts; places of pieces with any columns."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelcast.llm import packing

LETTERS = [*"abcéİßΣσ ..,,;:!?#*%&$'-_\n\t10ǅ", "́", "̇", "中", "ﬁ", "&&&", " ", "🙂"]


@pytest.fixture(scope="module")
def tokenizer_file():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_pieces_hold_the_ids_of_whole_texts(spark, tokenizer_file):
    draw = random.Random(3)
    texts = ["İLİ. İ, ΣΑΣ.", None, "", "The cat, the CAT; " * 900, "x" * 20_000]
    texts += ["".join(draw.choices(LETTERS, k=draw.randrange(1, 40))) for _ in range(300)]
    docs = spark.createDataFrame([(i, text, "clash") for i, text in enumerate(texts)], "doc_id long, text string, start string")
    tokenizer, expected = Tokenizer.from_str(tokenizer_file), []
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected += [(i, at, len(ids[at : at + 512]), zlib.crc32(ids[at : at + 512].tobytes()), len(ids)) for at in range(0, len(ids), 512)]
    got = packing.cut_documents(docs, tokenizer_file, window=512).collect()
    assert sorted(map(tuple, got)) == expected
    assert packing.cut_documents(docs.limit(0), tokenizer_file).count() == 0


def test_known_words_take_bounded_memory(tokenizer_file, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_BYTES", 100_000)
    words = packing.WordIds(tokenizer_file)
    first = words.encode("often seldom")
    for i in range(3000):
        words.encode(f"often q{i}")
    assert len(words) + len(words.older) < 600
    assert "often" in words and "seldom" not in words and words.encode("often seldom") == first


def test_pieces_keep_their_columns(spark):
    names = ["slot", "first", "number", "place", "units", "sequence", "stop", "each"]
    pieces = spark.createDataFrame([(5, *range(8)), (4096, *range(8))], ["length", *names])
    packed = packing.pack(pieces)
    assert packed.columns == ["length", *names, "sequence_id", "offset"]
    assert [tuple(row)[1:9] for row in packed.collect()] == [tuple(range(8))] * 2
    assert packing.pack(pieces.limit(0)).count() == 0
