"""Personal data in made-up texts; all addresses and numbers are invented for the tests."""

import random
import re
import time

from pyspark.sql import functions as F

from meterlens.llm import personal_data as pd

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def plain(text):
    """Each format searched on its own, checks afterwards."""
    def count(m):
        return len(re.findall("[0-9]", m[0]))

    def luhn(m):
        digits = [int(d) for d in re.findall("[0-9]", m[0])][::-1]
        return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0

    found = [(m.start(), 0, m.end()) for m in EMAIL.finditer(text)]
    found += [(m.start(), 1, m.end()) for m in IP.finditer(text) if all(int(x) <= 255 for x in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in CARD.finditer(text) if 14 <= count(m) <= 19 and luhn(m)]
    found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= count(m) <= 15]
    return sorted(found)


def test_sure_spans_equal_a_plain_search():
    draw = random.Random(5)
    for _ in range(20_000):
        text = "".join(draw.choices("a@.-1 +(\U0001f600", (3, 2, 3, 1, 3, 1, 1, 0.5, 0.2), k=draw.randint(0, 24)) if draw.random() < 0.5
                       else draw.choices("0123456789 -.+", k=draw.randint(10, 40)))
        assert pd.sure_spans(text) == plain(text), text


def test_unseen_examples_are_told_apart():
    trees, limits = pd.trained()
    right = wrong = missed = 0
    for text, start, kind, end in pd.made_up_examples(1500, seed=99):
        found = [s[:3] for s in pd.find_spans(text, trees, limits)]
        right += (start, kind, end) in found
        missed += kind >= 0 and (start, kind, end) not in found
        wrong += sum(s != (start, kind, end) for s in found)
    assert right / (right + missed) > 0.9
    assert right / (right + wrong) > 0.9


def test_long_odd_texts_take_linear_time():
    trees, limits = pd.trained()
    begin = time.monotonic()
    for piece in ("a", "1", "1 ", "a@", "1.", ":", "+1", " at a", "a.", "1-", "(", "@a."):
        pd.find_spans(piece * (300_000 // len(piece)), trees, limits)
    assert time.monotonic() - begin < 60


def test_texts_are_redacted(spark):
    rows = [(1, "Mail jo@example.org or call +49 30 1234567 99."), (2, None), (3, ""), (4, "Nothing here, 4.0 at all."), (4, "Nothing here, 4.0 at all."),
            (None, "card 4111 1111 1111 1111")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "id int, text string, spans string")
    found = pd.find_personal_data(docs, "id", "text")
    assert found.count() == len(rows)
    assert pd.find_personal_data(docs.where("false"), "id", "text").count() == 0
    # The text itself serves as key here.
    texts = pd.find_personal_data(docs, "text", "text").select(pd.redact(F.col("text"), F.col("spans")).alias("text")).collect()
    assert sorted(r.text or "" for r in texts) == [
        "", "", "Mail [email] or call [phone].", "Nothing here, 4.0 at all.", "Nothing here, 4.0 at all.", "card [card]"]
