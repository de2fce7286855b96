"""Edit limits of many pairs at once against the plain matrix."""

from __future__ import annotations

import random

import numpy as np
import pytest

from basinframe.llm import edits


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a):
        above, row = row, [i + 1]
        for j, y in enumerate(b):
            row.append(min(above[j] + (x != y), above[j + 1] + 1, row[j] + 1))
    return row[-1]


@pytest.mark.parametrize("few", [1, 10**6])
def test_limits_hold_to_the_edit(monkeypatch, few):
    monkeypatch.setattr(edits, "FEW", few)
    rng, a, b = random.Random(5), [], []
    # Made-up texts around multiples of 64 letters, with up to half of their letters changed, added or removed.
    for _ in range(400):
        text = rng.choices("abcdü中😀", k=rng.choice([0, 1, 20, 63, 64, 65, 128, 150]))
        a.append("".join(text))
        for _ in range(int(len(text) * rng.random() / 2)):
            at = rng.randrange(len(text))
            text[at:at + rng.randrange(2)] = rng.choices("abcd", k=rng.randrange(2))
            text = text or ["a"]
        b.append("".join(text))
    exact = np.array([distance(x, y) for x, y in zip(a, b)])
    for spare in (-1, 0, 7):
        assert (edits.within(a, b, exact + spare) == (spare >= 0)).all()
