"""Vector search: exhaustive comparisons hold a bounded part of the cosines."""

import tracemalloc

import numpy as np

from panelcast.llm.vectordedup import SmallWorld


def test_exhaustive_comparison_finds_all_in_bounded_memory():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(40_000, 8)).astype(np.float32)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    graph = SmallWorld(x, links=[])
    own = np.arange(2048)
    tracemalloc.start()
    found = graph.near_audited(x[:2048], 0.995, own)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 150_000_000
    sample = range(0, 2048, 97)
    for i in sample:
        assert found[found[:, 0] == i, 1].tolist() == np.flatnonzero(x @ x[i] >= 0.995).tolist()
