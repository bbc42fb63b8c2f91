"""Personal data in texts: sure finds by format, and further ones by boosted trees over candidates.

Generators propose many spans, also overlapping ones: numbers in groups, written-out addresses and the
like.  Boosted trees judge each by its format and the words around it.  They learn from made-up personal
data and look-alikes (dates, versions, book numbers), whose kinds are known, and each kind's threshold is
set on examples that the trees haven't seen.
"""

from __future__ import annotations

import random
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.common import map_batches, read

KINDS = ("email", "ip", "card", "phone")
#: Made-up examples that the trees learn from; a third more sets the thresholds.
EXAMPLES = 6000
#: Share of right finds that the thresholds keep to on unseen examples.
PRECISION = 0.98

_ANY = re.compile(r"[0-9@]|\bat\b|[(\[]at[)\]]", re.IGNORECASE)
# A name is taken as a whole, with or without a host, so no place is looked at twice.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_NUMBERS = re.compile(r"(?<![\w.])[+(]?[0-9](?:[\x20()./-]{0,2}[0-9]){6,}+(?!\w)")
_SIX = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])")
_WRITTEN = re.compile(r"(?:@|\s?[(\[]at[)\]]\s?|\sat\s)[A-Za-z0-9-]{1,63}(?:(?:\.|\s?[(\[]dot[)\]]\s?|\sdot\s)[A-Za-z0-9-]{1,63}){1,5}", re.IGNORECASE)
_DATE = re.compile(r"(?:19|20)[0-9]{2}[-/.][01]?[0-9][-/.][0-3]?[0-9]|[0-3]?[0-9][-/.][01]?[0-9][-/.](?:19|20)[0-9]{2}")
# Words near personal data of each kind, and near other numbers, in English, German, French and Spanish.
_HINTS = {
    "email": "mail|e-mail|contact|write|kontakt|correo|courriel",
    "ip": "ip|host|server|address|login|adresse",
    "card": "card|visa|account|karte|konto|carte|compte|tarjeta|cuenta",
    "phone": "phone|tel|call|fax|mobile|telefon|appel|llame|handy",
}
_OTHER = re.compile(r"\b(?:isbn|version|price|page|order|date|serial|time|section|preis|seite|prix|precio)\b|[$€£#]\s?\Z")
_NEAR = {k: re.compile(rf"\b(?:{words})\b") for k, words in _HINTS.items()}


def passes_luhn(digits: str) -> bool:
    """Whether the check digit at the end fits."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def sure_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, place of its kind in KINDS, end) of all spans whose format alone is enough.

    Matches of one kind are leftmost and don't overlap; those of different kinds may.
    """
    found = [(m.start(), 0, m.end()) for m in _EMAIL.finditer(text) if m[1]] if "@" in text else []
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    found += [(m.start(), 2, m.end()) for m in _CARD.finditer(text) if m.end() - m.start() >= 14 and 14 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def candidates(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that may be personal data; spans overlap."""
    found = []
    for m in _NUMBERS.finditer(text):
        spans = {(m.start(), m.end())} | {(m.start() + t.start(), m.start() + t.end()) for t in re.finditer(r"\S+", m[0])}
        found += [(a, kind, b) for a, b in spans if 7 <= len(_digits(text[a:b])) <= 19 for kind in (2, 3)]
    found += [(m.start(), 1, m.end()) for m in _SIX.finditer(text)]
    for m in _WRITTEN.finditer(text):
        name = re.search(r"[\w.%+-]{1,64}\Z", text[max(0, m.start() - 64) : m.start()])
        if name:
            found.append((m.start() - len(name[0]), 0, m.end()))
    return found


def features(text: str, start: int, kind: int, end: int) -> list[float]:
    """What the trees see of a candidate: its format and its surroundings."""
    span, digits = text[start:end], _digits(text[start:end])
    groups = re.findall(r"[0-9]+", span)
    near = text[max(0, start - 40) : start].lower()
    around = near + " " + text[end : end + 15].lower()
    return [*(kind == k for k in range(4)), len(digits), len(groups), max(map(len, groups), default=0), len(groups[0]) if groups else 0,
            sum(c.isalpha() for c in span), "+" in span, span.startswith("0"), span.startswith("00"), "(" in span, "-" in span, " " in span,
            "/" in span, span.count("."), span.count(":"), "::" in span, "@" in span, bool(re.search(r"[(\[]", span)), " dot " in span.lower(),
            len(digits) > 1 and passes_luhn(digits), len(set(digits)), span.startswith(("978", "979")), bool(_DATE.search(span)),
            bool(_NEAR[KINDS[kind]].search(around)), any(p.search(around) for k, p in _NEAR.items() if k != KINDS[kind]), bool(_OTHER.search(near))]


class BoostedTrees:
    """Gradient boosting for yes or no; each tree asks the same question of all rows at each of its levels."""

    def __init__(self, trees: int = 80, depth: int = 3, rate: float = 0.2):
        self.trees, self.depth, self.rate, self.grown = trees, depth, rate, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        cuts = [(f, c) for f in range(x.shape[1]) for c in np.unique(np.quantile(x[:, f], np.linspace(0, 0.95, 12)))]
        above = np.stack([x[:, f] > c for f, c in cuts], axis=1)
        answers = above.astype(np.float32)
        score = np.zeros(len(y))
        for _ in range(self.trees):
            p = 1 / (1 + np.exp(-score))
            sums = np.stack([y - p, p * (1 - p)]).astype(np.float32)
            leaf, asked = np.zeros(len(y), dtype=int), []
            for level in range(self.depth):
                gain = np.zeros(len(cuts))
                for v in range(1 << level):
                    rows = leaf == v
                    g, h = sums[:, rows] @ answers[rows]
                    all_g, all_h = sums[:, rows].sum(axis=1)
                    gain += g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1)
                asked.append(cuts[best := int(gain.argmax())])
                leaf = 2 * leaf + above[:, best]
            g, h = (np.bincount(leaf, s, 1 << self.depth) for s in sums)
            self.grown.append((asked, self.rate * g / (h + 1)))
            score += self.grown[-1][1][leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        score = np.zeros(len(x))
        for asked, values in self.grown:
            leaf = np.zeros(len(x), dtype=int)
            for f, c in asked:
                leaf = 2 * leaf + (x[:, f] > c)
            score += values[leaf]
        return 1 / (1 + np.exp(-score))


def made_up_examples(n: int, seed: int = 11) -> list[tuple[str, int, int, int]]:
    """(text, start, kind, end): invented personal data, and look-alikes with kind -1, among invented words."""
    draw = random.Random(seed)

    def fill(pattern: str) -> str:
        # 9: a digit, 8: one that isn't 0, h: a hexadecimal digit, w: a word.
        parts = {"9": lambda: draw.choice("0123456789"), "8": lambda: draw.choice("123456789"), "h": lambda: draw.choice("0123456789abcdef"),
                 "w": lambda: "".join(draw.choices("abdegiklmnorstu", k=draw.randint(2, 9)))}
        return re.sub(r"[98hw]", lambda m: parts[m[0]](), pattern)

    # Formats of personal data by kind, and of other texts that look like it.
    formats = {
        0: ["w.w [at] w [dot] com", "w(at)w.org", "w at w dot net", "w_w@w.w.de", "w99 (at) w.fr"],
        1: ["hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh:hhhh", "2001:hhhh::hhhh:hhhh", "fe80::hhhh:hhhh:hhhh:hhhh"],
        2: ["8999999999999999", "8999 9999 9999 9999", "8999-9999-9999-9999", "8999 999999 99999", "899999999999999"],
        3: ["(999) 899-9999", "899-899-9999", "0049 89 9999999", "0899 9999999", "089/9999999", "08 99 99 99 99", "(089) 99999999", "0033 8 99 99 99 99"],
        -1: ["2018-01-29 10:30:59", "1999-12-31 23:59", "978-8-99-999999-9", "9788999999999", "10000000", "8.9.99.9999999", "17:59:99", "08:99:59",
             "8999.99999999", "89.999999", "1799999999", "1699999999999", "w at w.w", "21/10/2019 2020", "899999999", "00000000000000", "8999999", "1990-1999 2000"],
    }
    others = ["isbn", "version", "price", "page", "order", "date", "serial", "time", "$", "#"]
    out = []
    for _ in range(n):
        kind = draw.choice([0, 1, 2, 2, 3, 3, -1, -1, -1, -1])
        span = fill(draw.choice(formats[kind]))
        hints = others if kind < 0 else _HINTS[KINDS[kind]].split("|")
        words = [fill("w") for _ in range(8)]
        if draw.random() < 0.4:
            words[7 - draw.randint(0, 1)] = draw.choice(hints)
        before = " ".join(words) + draw.choice([" ", " ", ": ", "\n"])
        out.append((before + span + draw.choice([" ", ". ", ", ", "\n", "!! "]) + fill("w w"), len(before), kind, len(before) + len(span)))
    return out


@cache
def trained(examples: int = EXAMPLES, precision: float = PRECISION) -> tuple[BoostedTrees, np.ndarray]:
    """The trees, and for each kind the least score at which ``precision`` of unseen finds are right."""
    x, y, kinds, unseen = [], [], [], []
    for i, (text, start, kind, end) in enumerate(made_up_examples(examples * 4 // 3)):
        for c in candidates(text):
            x.append(features(text, *c))
            y.append(c == (start, kind, end))
            kinds.append(c[1])
            unseen.append(i >= examples)
    x, y, kinds, unseen = np.array(x, dtype=float), np.array(y), np.array(kinds), np.array(unseen)
    trees = BoostedTrees().fit(x[~unseen], y[~unseen])
    score, limits = trees.predict(x[unseen]), np.ones(len(KINDS))
    for k in range(len(KINDS)):
        own = kinds[unseen] == k
        order = np.argsort(-score[own], kind="stable")
        right = np.cumsum(y[unseen][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good):
            limits[k] = max(0.5, score[own][order][good[-1]])
    return trees, limits


def find_spans(text: str, trees: BoostedTrees, limits: np.ndarray) -> list[tuple[int, int, int, bool]]:
    """(start, kind, end, sure) of all personal data in a text, in order."""
    if not _ANY.search(text):
        return []
    sure = sure_spans(text)
    proposed = candidates(text)
    if not proposed:
        return [(*s, True) for s in sure]
    # Sure spans lie in order for each kind, so what covers a place is found in the characters they take.
    taken = np.zeros(len(text) + 1, dtype=np.int64)
    for a, _, b in sure:
        taken[a:b] = 1
    free = np.concatenate([[0], np.cumsum(taken)])
    proposed = [c for c in proposed if free[c[2]] == free[c[0]]]
    added = []
    if proposed:
        score = trees.predict(np.array([features(text, *c) for c in proposed], dtype=float))
        for i in np.lexsort(([c[1] for c in proposed], [c[0] for c in proposed], -score)):
            a, kind, b = proposed[i]
            if score[i] >= limits[kind] and not taken[a:b].any():
                taken[a:b] = 1
                added.append((a, kind, b, False))
    return sorted([*((*s, True) for s in sure), *added])


def find_personal_data(df: DataFrame, key: str, text: str) -> DataFrame:
    """``key`` and ``spans``: personal data in each whole text, by start and then kind.

    A span has its ``kind`` (email, ip, card, phone), ``start`` and ``end`` in code points, the end
    excluded, and whether its format alone was enough (``sure``).  Other spans overlap none.  A null or
    empty text has no spans; repeated rows give repeated results; other columns don't matter.
    """
    trees, limits = trained()

    def work(batch: pa.RecordBatch) -> dict:
        return {key: batch.column(0), "spans": [[{"kind": KINDS[k], "start": a, "end": b, "sure": s} for a, k, b, s in find_spans(t or "", trees, limits)]
                                                for t in batch.column(1).to_pylist()]}

    return map_batches(df.select(key, text), work,
                       f"{key} {dict(df.dtypes)[key]}, spans array<struct<kind: string, start: int, end: int, sure: boolean>>")


def redact(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; overlapping spans become one."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("end"))

    def add(done: Column, s: Column) -> Column:
        between = F.substring(text, done["end"] + 1, s["start"] - done["end"])
        out = F.when(s["start"] >= done["end"], F.concat(done["out"], between, F.lit("["), s["kind"], F.lit("]"))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["end"], s["end"]).alias("end"))

    return F.aggregate(spans, start, add, lambda done: F.concat(done["out"], F.substring(text, done["end"] + 1, F.length(text))))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count and digest the personal data of all documents."""
    found = find_personal_data(read(spark, folder, "documents"), "doc_id", "text")
    sure = F.filter("spans", lambda s: s["sure"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(sure, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS),
                        F.sha2(listed(sure), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
