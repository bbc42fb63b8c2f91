"""Divergence of sources on small tables, against a plain count of all terms."""

import re
from collections import Counter, defaultdict

from meterlens.llm.divergence import source_divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(docs, least, top):
    held, counts, groups = Counter(), defaultdict(Counter), set()
    for text, lang, source in docs:
        lang, source, terms = lang or "", source or "", TERM.findall((text or "").translate(LOWER))
        groups.add((lang, source))
        counts[lang, source].update(terms)
        held.update((lang, t) for t in set(terms))
    out = set()
    for lang in {g[0] for g in groups}:
        kept = [t for (name, t), n in held.items() if name == lang and n >= least]
        sources = sorted(s for name, s in groups if name == lang)
        counts[lang] = sum((counts[lang, s] for s in sources), Counter())

        def shares(count, kept=kept):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 2) // (total + 2 * len(kept)) for t in kept}

        q = shares(counts[lang])
        for s in sources:
            p = shares(counts[lang, s])
            others = {o: shares(counts[lang, o]) for o in sources if o != s}
            pairs = [(-sum((p[t] - r[t]) ** 2 // (p[t] + r[t]) for t in kept), o) for o, r in others.items()]
            terms = [(-((p[t] - q[t]) ** 2 // (p[t] + q[t])), t) for t in kept if counts[lang, s][t] and p[t] > q[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item, -value, i + 1) for i, (value, item) in enumerate(ranked)}
    return out


def test_divergence_equals_a_plain_count(spark):
    words = ["Sun", "sun,", "moon-sun", "Éte", "éte", "ab1cd", "x y", "\U0001f600", "...", "12", "SEA\tsea"]
    rows = [(" ".join(words[(i * j) % 11] for j in range(i % 9)), ["en", "fr", None][i % 3], f"s{i % 4}" if i % 7 else None, i) for i in range(150)]
    rows += [(None, "en", "s9", 1), ("", "xx", "only", 2), ("sun " * 5000, "en", "s1", 3), (" \n ", None, None, None)] + rows[20:30] * 2
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term int").repartition(3)
    for least, top in ((10, 10), (1, 2)):
        got = [tuple(r) for r in source_divergence(docs, least_docs=least, top=top).collect()]
        assert len(got) == len(set(got))
        assert set(got) == plain([r[:3] for r in rows], least, top)
    assert source_divergence(docs.where("false")).count() == 0
