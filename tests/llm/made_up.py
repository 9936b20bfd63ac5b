"""Invented prose in two made-up languages, for tests of text operators."""

import random

SYLLABLES = {"north": "tha ing er on st nd re ly ou ble".split(), "south": "ción ará el os ñe que mi do llo aí".split()}


def vocabulary(lang, size=60):
    rng = random.Random(lang)
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(size)]


def prose(lang, count, seed):
    rng = random.Random(seed)
    known = vocabulary(lang)
    chosen = rng.choices(known, weights=[1 / (i + 1) for i in range(len(known))], k=count)
    return ". ".join(" ".join(chosen[i:i + 9]).capitalize() for i in range(0, count, 9))


ODD = [(9001, None, "north"), (9002, "", None), (9003, " \n\t", "north"), (9004, "12 34 !!", None), (None, "tha ing", None),
       (9005, "x" * 300_000, None), (9005, "x" * 300_000, None), (9006, "tha\n" * 50_000, None)]
