import itertools

import pytest

from matchguard.llm import source_mix


def by_source(known):
    return {r.source: (r["size"], r.target) for r in known.collect()}


def test_flow_has_least_repetition():
    """Against every way to give whole units of three patterns to two sources."""
    patterns = [(("a",), 2), (("a", "b"), 2), (("b",), 1)]
    cost = lambda taken: sum(max(0, t - s) + max(0, t - 2 * s) for t, (_, s) in zip(taken, patterns))
    for a, b in itertools.product(range(7), range(6)):
        used = source_mix.route(patterns, {"a": a, "b": b})
        best = min(((-x - y - z - w, cost((x, y + z, w))) for x, y, z, w in itertools.product(range(7), range(7), range(7), range(4))
                    if x + y <= a and z + w <= b and y + z <= 6))
        assert (-sum(used), cost(used)) == pytest.approx(best)
