"""Hard negatives against a comparison of every anchor with every vector."""

import math

import numpy as np
import pytest

from basinframe.llm import hard_negatives as mining

FIELDS = "vec_id long, embedding array<float>, label int, id string, score string, part int"


def search(rows, positives=5, k=10):
    kept = {}
    for key, vector, label, *_ in rows:
        if None not in (key, vector, label) and vector and all(x is not None and math.isfinite(x) for x in vector):
            one = label, [math.floor(256 * float(np.float32(x))) for x in vector]
            kept[key] = min(kept.get(key, one), one)
    out = []
    for a, (label, v) in kept.items():
        if a % 100:
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), key, other) for key, (other, w) in kept.items() if key != a)
        for p, pid, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [(-s, key) for s, key, other in ranked if other != label and 30 * -p <= 100 * -s <= 90 * -p][:k]
            out += [(a, pid, i, key, -p, s) for i, (s, key) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("part_rows", [20_000, 300])
def test_negatives_match_a_full_comparison(spark, monkeypatch, part_rows):
    """With ties, copies, zero and unusable vectors; in one part and in several."""
    monkeypatch.setattr(mining, "PART_ROWS", part_rows)
    monkeypatch.setattr(mining, "FIRST_DEPTH", 2)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((12, 8))
    rows = [(i, [float(x) for x in centres[i % 12] + 0.4 * rng.standard_normal(8)], int(i * 7 % 5), "x", "y", 1) for i in range(1200)]
    rows += [(i, rows[5][1], i % 3, "x", "y", 1) for i in range(2000, 2150)]
    nan = float("nan")
    rows += [(3000, [0.0] * 8, 1, "", "", 0), (3001, None, 1, "", "", 0), (3100, [nan] * 8, 1, "", "", 0), (None, [1.0] * 8, 1, "", "", 0),
             (3200, [1.0, None] * 4, 1, "", "", 0), (3300, [1.0] * 8, None, "", "", 0), (3400, [math.inf] * 8, 1, "", "", 0), rows[100], rows[7]]
    found = mining.hard_negatives(spark.createDataFrame(rows, FIELDS))
    assert sorted(map(tuple, found.collect())) == search(rows)


def test_search_stops_before_it_has_read_everything():
    """Clear winners are found without scoring all vectors."""
    rng = np.random.default_rng(1)
    vectors = rng.integers(-20, 20, (5000, 4))
    vectors[:10] = 100
    part = mining.Part(np.arange(5000), np.zeros(5000, int), vectors)
    order, read = part.order, []
    part.order = type("Watched", (), {"__getitem__": lambda _, at: read.append(at[1].size) or order[at]})()
    (ids, _), = part.search(-1, 0, np.ones(4, int), True, mining.ANY_SCORE, 5)
    assert ids.tolist() == [0, 1, 2, 3, 4] and sum(read) < 1000


def test_no_rows_give_no_negatives(spark):
    assert mining.hard_negatives(spark.createDataFrame([], FIELDS)).count() == 0
    assert mining.hard_negatives(spark.createDataFrame([(100, [1.0], 1, "", "", 0)], FIELDS)).count() == 0
