"""Invented sentences for the tests of text models."""

import random

SYLLABLES = ["ka", "lo", "mi", "ren", "tos", "u", "ve", "sil", "por", "da"]
INSULTS = ["blockhead", "numbskull", "dimwit"]


def word(rng):
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randrange(1, 5)))


def sentence(rng, n=12):
    return " ".join(word(rng) for _ in range(n)).capitalize() + "."


def labelled(n, seed=1):
    """(doc_id, text, toxic, quality): a third insults, a quarter is shouted in capitals."""
    rng, rows = random.Random(seed), []
    for i in range(n):
        text = [sentence(rng) for _ in range(rng.randrange(2, 8))]
        toxic, good = int(i % 3 == 0), int(i % 4 != 0)
        if toxic:
            text.insert(1, f"{word(rng)} you {rng.choice(INSULTS)} {word(rng)}.")
        rows.append((i, "\n".join(text) if good else "!! ".join(text).upper(), toxic, good))
    return rows


# Texts that every operator must take: null, empty, blank, one character, very long.
ODD = [None, "", " \n\t", "é", "word " * 40_000, "x" * 100_000]
