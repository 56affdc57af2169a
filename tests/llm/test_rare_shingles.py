"""Similar texts always share one of their rarest shingles."""

import numpy as np

from panelcast.llm.near_duplicates import CELLS, rarest, weighted_jaccard


def test_similar_texts_share_a_rare_element():
    random = np.random.default_rng(7)
    weights = random.uniform(1, 2, CELLS).astype(np.float32)
    similar = 0
    for _ in range(2000):
        passage = random.integers(1 << 32, size=random.integers(1, 60)).astype(np.uint32)
        one, other = (
            np.unique(np.concatenate([passage, random.integers(1 << 32, size=random.integers(0, 9)).astype(np.uint32)])) for _ in range(2)
        )
        if weighted_jaccard(one.tobytes(), other.tobytes(), weights) >= 0.8:
            similar += 1
            assert np.intersect1d(rarest(one, weights, 0.8), rarest(other, weights, 0.8)).size
    assert similar > 100


def test_equal_weights_and_single_elements():
    weights = np.ones(CELLS, np.float32)
    assert rarest(np.array([5], np.uint32), weights, 0.8).tolist() == [5]
    assert rarest(np.arange(10, dtype=np.uint32), weights, 0.8).tolist() == [0, 1, 2]
    assert rarest(np.zeros(0, np.uint32), weights, 0.8).tolist() == []
