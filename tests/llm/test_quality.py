import re

import numpy as np
from made_up import prose

from matchguard.llm import quality_classifier, quality_rules


def good_and_bad(count):
    """Prose, and the same shouted (made up as an example of poor text)."""
    return ([(i, prose("north", 80 + i, i), "north") for i in range(count)],
            [(1000 + i, prose("north", 80 + i, i).upper().replace(" ", "!! "), "north") for i in range(count // 10)])


def plain_counts(text):
    words = re.findall(r"[^ \t-\r]+", text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = set()
    again = {w for w in windows if w in seen or seen.add(w)}
    covered = {j for i, w in enumerate(windows) if w in again for j in range(i, i + 5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_distance_bounds():
    p = np.array([[1.0, 0, 0], [0, 0.5, 0.5]])
    assert np.allclose(quality_rules.divergence(p, np.array([1.0, 0, 0])), [0, 1])


def test_isotonic_fit_pools_violations():
    assert list(quality_classifier.isotonic(np.array([1.0, 0, 2, 2, 1]), np.ones(5))) == [0.5, 0.5, *[5 / 3] * 3]
