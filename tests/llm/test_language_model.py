import math
import re
import zlib

import numpy as np

from matchguard.llm import language_model


def tokens(text):
    return [w.encode().lower().decode() for w in re.findall(r"[^ \t-\r]+", text or "")] + [None]


def held_out(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 7 == 2


def test_probabilities_of_a_context_sum_to_one():
    share = np.full(language_model.CLASSES, 1 / language_model.CLASSES)
    model = language_model.LogBilinear(share)
    every = np.arange(language_model.CLASSES)
    scores = np.array([model.scores(np.array([3, 5, c]))[0] for c in every])
    assert abs(np.exp(scores - model.normalisers()[5, 3]).sum() - 1) < 1e-4
