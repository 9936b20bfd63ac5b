import os

import numpy as np
import pytest

from matchguard.llm import token_counts

RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), token_counts.RANKS)


def test_rules_for_tokens_across_edges():
    ends, sections = np.array([3, 8, 10]), np.array([0, 4, 9])
    assert [list(token_counts.attribute(ends, sections, rule)[0]) for rule in ("most", "first", "last")] == [[1, 2, 0], [2, 1, 0], [1, 1, 1]]
    assert token_counts.attribute(ends, sections)[1] == 2
    assert token_counts.attribute(np.array([4]), np.array([0, 2, 2]))[0].tolist() == [1, 0, 0]
    assert token_counts.attribute(np.zeros(0, np.int64), np.array([0]))[0].tolist() == [0]
