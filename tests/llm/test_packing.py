import os
import zlib

import numpy as np
import pytest

from matchguard.llm import packing

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), packing.VOCABULARY)
with_vocabulary = pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary")


def least(lengths, capacity):
    """The fewest sequences for few pieces, by trying all ways."""
    best = len(lengths)

    def put(i, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(lengths):
            best = len(gaps)
            return
        for gap in {g for g in gaps if g >= lengths[i]}:
            at = gaps.index(gap)
            put(i + 1, [*gaps[:at], gap - lengths[i], *gaps[at + 1:]])
        put(i + 1, [*gaps, capacity - lengths[i]])

    put(0, [])
    return best


def test_plans_use_every_piece_and_few_sequences():
    rng = np.random.default_rng(3)
    more = 0
    for _ in range(200):
        lengths = sorted(rng.integers(1, 31, 9).tolist(), reverse=True)
        found = packing.plan(np.bincount(lengths, minlength=31))
        assert sorted((x for held, times in found for x in held * times), reverse=True) == lengths
        assert all(sum(held) <= 30 for held, _ in found)
        more += sum(times for _, times in found) - least(lengths, 30)
    assert more <= 6
    counts = np.bincount(np.minimum(rng.geometric(0.002, 300_000), 2048), minlength=2049)
    tokens = (counts * np.arange(2049)).sum()
    assert sum(times for _, times in packing.plan(counts)) == -(-tokens // 2048)
