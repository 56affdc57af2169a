"""Near-duplicate classes of made-up texts, compared with those from all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm import near_duplicates
from panelcast.llm.shingles import shingle_hashes


def words(rng: np.random.Generator, n: int) -> list[str]:
    return [f"w{i}" for i in rng.integers(1 << 40, size=n)]


def classes_of_all_pairs(texts: list[str], weights: np.ndarray) -> list[int]:
    items = [near_duplicates.elements(x).tobytes() for x in shingle_hashes(texts)]
    classes = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if classes[i] != classes[j] and near_duplicates.weighted_jaccard(items[i], items[j], weights) >= 0.8:
                low, high = sorted((classes[i], classes[j]))
                classes = [low if c == high else c for c in classes]
    return classes


def assert_whole(spark, texts: list[str]) -> None:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    expected = classes_of_all_pairs(texts, near_duplicates.cell_weights(docs))
    assert 1 < len(set(expected)) < len(texts)
    got = near_duplicates.near_duplicates(docs).orderBy(F.col("doc_id")).collect()
    assert [r.class_id for r in got] == expected


@pytest.mark.parametrize(("block", "crowded"), [(256, 1 << 14), (64, 100)])
def test_texts_of_shared_passages(spark, monkeypatch, block, crowded):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    monkeypatch.setattr(near_duplicates, "CROWDED", crowded)
    rng = np.random.default_rng(5)
    common, passages = words(rng, 300), [words(rng, 30) for _ in range(30)]
    texts = []
    for _ in range(600):
        chosen = sorted(rng.choice(30, 7, replace=False))
        texts.append(" ".join(common + [w for i in chosen for w in passages[i]]))
    assert_whole(spark, texts)


def test_groups_joined_by_one_pair(spark):
    rng = np.random.default_rng(6)
    texts = []
    for _ in range(12):
        early = words(rng, 204)
        late = early[:-20] + words(rng, 20)
        for version in (early, late):
            for place in range(5, 180, 12):
                # Only the first edit is the same in both versions.
                edit = "same" if place == 5 else words(rng, 1)[0]
                texts.append(" ".join([*version[:place], edit, *version[place + 1 :]]))
    assert_whole(spark, texts)


def test_texts_around_one_common_passage(spark):
    rng = np.random.default_rng(8)
    common, passages = words(rng, 224), [words(rng, 14) for _ in range(40)]
    chosen: list[set[int]] = []
    while len(chosen) < 700:
        new = set(rng.choice(40, 4, replace=False).tolist())
        if all(len(new & old) < 3 for old in chosen):
            chosen.append(new)
    # A few texts get a similar one: three of their four passages are the same.
    for old in chosen[:10]:
        chosen.append({*sorted(old)[:3], int(rng.choice(sorted(set(range(40)) - old)))})
    assert_whole(spark, [" ".join(common + [w for i in sorted(c) for w in passages[i]]) for c in chosen])
