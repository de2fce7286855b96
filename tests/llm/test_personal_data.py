"""Personal data scans against plain regular expressions.  All addresses and numbers are made up for the test."""

import random
import re

from pyspark.sql import functions as F

from basinframe.llm import personal_data
from basinframe.llm.spans import sums_before

FIELDS = "doc_id long, text string, id string, known string, place int"


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def search(text):
    digits = lambda t: re.sub("[^0-9]", "", t)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda t: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda t: all(int(p) <= 255 for p in t.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda t: 14 <= len(digits(t)) <= 19 and luhn(digits(t))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda t: 10 <= len(digits(t)) <= 15),
    }
    found = [(m.start(), i, kind, m.end()) for i, (kind, (pattern, holds)) in enumerate(rules.items())
             for m in re.finditer(pattern, text or "") if holds(m[0])]
    return sorted(found)


def test_patterns_match_plain_regular_expressions(spark):
    rng = random.Random(8)
    parts = ["a.b@c.de", "a@b.cd_e@f.g", "x@y", "@", ".", "1.2.3.4.5.6.7.8", "010.0.000255.1", "256.1.1.1", "4111 1111-1111 1111", "4111111111111112",
             "+49 (0)30 1234-567", "+1 ((", "12", "-", " ", "é", "\U0001f389", "\n", "79927398713", "+", "7", "00000000000000", "+123456789012345678"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 14))) for _ in range(1500)]
    texts += [None, "", "1 2" * 30_000, "a" * 20_000, "a.b" * 5_000 + "@c" + ".d" * 50_000, "ü 1.1.1.1 " * 3000]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], FIELDS)
    found = {r[0]: [tuple(s) for s in r[1]] for r in personal_data.personal_spans(docs).select("doc_id", "base").collect()}
    for i, text in enumerate(texts):
        assert found[i] == search(text), (i, (text or "")[:200])


def test_contexts_reveal_further_numbers(spark):
    """Known phones stand after "reach us at"; so does a number of another form, which in turn reveals "hotline:"."""
    rng = random.Random(2)
    number = lambda: f"555-{rng.randrange(1000, 9999)}-{rng.randrange(10, 99)}"
    texts = [f"You can reach us at +49 30 {rng.randrange(10**7, 10**8)} today." for _ in range(40)]
    shared = [number() for _ in range(6)]
    texts += [f"You can reach us at {n}." for n in shared] + [f"New hotline: {n}" for n in shared] + ["New hotline: 777-888-99"]
    texts += [f"The order number {rng.randrange(10**8)} was sent." for _ in range(50)] + ["code 12345678", None, ""]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts + texts[40:41])], FIELDS)
    rows = [r for r in personal_data.personal_spans(docs, confidence=0.7).collect()]
    found = {r.doc_id: [(texts[r.doc_id % len(texts)][s.start:s.end], s.kind) for s in r.linked] for r in rows if r.linked and r.doc_id < len(texts)}
    assert found == {i: [(n, "phone")] for i, n in zip(range(40, 53), [*shared, *shared, "777-888-99"])}
    assert len(rows) == len(texts) + 1


def test_no_documents_give_no_rows(spark):
    assert personal_data.personal_spans(spark.createDataFrame([], FIELDS)).count() == 0


def test_running_sums(spark):
    lists = [[], [4], list(range(127)), [1] * 128, [2] * 129, list(range(1000))]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(lists)], "i int, v array<int>").select("i", sums_before(F.col("v"))).collect()
    assert {i: s for i, s in rows} == {i: [sum(v[:n]) for n in range(len(v))] for i, v in enumerate(lists)}
