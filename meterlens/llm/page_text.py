"""Main text of web pages by a recurrent block labeller.

A page is cut into blocks of text, each with its path of tags and their class and id words.  A
bidirectional LSTM reads the blocks' paths and hashed words in page order and calls each main text or not,
from the whole page.  It is trained on a sample of the pages themselves: blocks under elements that name
their own purpose (navigation, adverts, comments and the like) teach it what isn't main text, also in
copies of the pages into which more such elements are set at random.
"""

from __future__ import annotations

import html
import re
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlens.llm.common import map_batches, read

#: Pages that the labeller is trained on, in order of a hash of their key.
SAMPLE_PAGES = 120
PATH_SIZE, WORD_SIZE, HIDDEN = 96, 16, 16

# Elements whose content is no text of the page.  A head's other elements have none, so it may stay open.
_HIDDEN = "script|style|title|template|noscript|svg|textarea|select|iframe|object|math"
# A tag ends at the first > outside quoted values; quotes count only after an equals sign.  What nothing closes
# reaches to the end of the page, as in browsers, so no place is looked at twice.
_TOKENS = re.compile(rf"<!--.*?(?:-->|$)|<(?:svg|math)(?=[\s/>])[^>]*+(?<=/)>|<({_HIDDEN})(?=[\s/>]).*?(?:</\1\s*>|$)|<[!?][^>]*+(?:>|$)"
                     r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+)(?:>|$)", re.DOTALL | re.IGNORECASE)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strong "
                    "sub sup time tt u var wbr br".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_CLOSED_BY_BLOCK = frozenset(("p",))

# Tags and class or id words that say that what they hold isn't main text.
_ASIDE_TAGS = ("nav", "footer", "aside", "form", "button", "menu", "dialog")
_ASIDE_WORDS = ("ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "cookie", "consent",
                "disclaimer", "footer", "login", "menu", "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo",
                "related", "replies", "search", "share", "sidebar", "social", "sponsored", "subscribe", "toolbar", "widget")


def blocks(page: str) -> list[tuple[tuple[str, ...], str, float]]:
    """Path, text and share of linked characters of each block with text, in page order.

    White space within a block becomes one space; character references are decoded.
    """
    out: list[tuple[tuple[str, ...], str, float]] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    parts: list[str] = []
    linked, in_link, last = 0, 0, 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text) if in_link else 0

    def end() -> None:
        nonlocal linked
        raw = "".join(parts)
        if text := " ".join(html.unescape(raw).split()):
            out.append((tuple(x for _, names in stack for x in names), text, linked / len(raw)))
        parts.clear()
        linked = 0

    for m in _TOKENS.finditer(page):
        if m.start() > last:
            add(page[last : m.start()])
        last = m.end()
        if not (tag := m[3]):
            continue
        tag = tag.lower()
        if tag in _INLINE:
            if tag == "a":
                in_link = not m[2]
            elif tag == "br":
                add(" ")
            continue
        end()
        if tag == "head":
            continue
        if m[2]:
            if any(tag == name for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            in_link = 0
        elif tag not in _VOID and not m[4].endswith("/"):
            if stack and stack[-1][0] in _CLOSED_BY_BLOCK:
                stack.pop()
            words = re.findall(r"[a-z]+", " ".join(map("".join, _NAMES.findall(m[4]))).lower()) if m[4] else []
            stack.append((tag, (f"<{tag}>", *words)))
    if last < len(page):
        add(page[last:])
    end()
    return out


def set_aside(path: tuple[str, ...]) -> bool:
    """Whether an element on the path names a purpose other than main text; a header may open an article."""
    return (any(f"<{t}>" in path for t in _ASIDE_TAGS) or any(w in path for w in _ASIDE_WORDS)
            or "<header>" in path and "<article>" not in path and "<main>" not in path)


@lru_cache(maxsize=200_000)
def _vector(token: str, size: int) -> np.ndarray:
    """A fixed random direction for each token."""
    return np.random.default_rng(zlib.crc32(token.encode())).choice((-1.0, 1.0), size).astype(np.float32)


_WORDS = np.random.default_rng(5).normal(size=(1024, WORD_SIZE)).astype(np.float32)


def features(page: list[tuple[tuple[str, ...], str, float]]) -> np.ndarray:
    """One row for each block: its path, its words, its length, its links and its place."""
    out = np.zeros((len(page), PATH_SIZE + WORD_SIZE + 3), dtype=np.float32)
    for i, (path, text, linked) in enumerate(page):
        for token in set(path):
            out[i, :PATH_SIZE] += _vector(token, PATH_SIZE)
        words = text.encode().split()
        out[i, PATH_SIZE:-3] = _WORDS[[zlib.crc32(w) & 1023 for w in words]].mean(axis=0)
        out[i, -3:] = np.log1p(len(words)) / 4, linked, i / len(page)
    out[:, :PATH_SIZE] *= 0.3
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class BlockLabeller:
    """A bidirectional LSTM with one logistic output for each block."""

    def __init__(self, inputs: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.weights = {}
        for d in ("ahead", "back"):
            self.weights[d] = (rng.normal(size=(inputs + HIDDEN + 1, 4 * HIDDEN)) / np.sqrt(inputs + HIDDEN)).astype(np.float32)
        self.weights["out"] = (rng.normal(size=2 * HIDDEN + 1) * 0.1).astype(np.float32)

    @staticmethod
    def pad(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Blocks by place and page, which of them are real, and each page's blocks from its end."""
        longest = max(len(p) for p in pages)
        x = np.zeros((longest, len(pages), pages[0].shape[1]), dtype=np.float32)
        size = np.array([len(p) for p in pages])
        for i, p in enumerate(pages):
            x[: len(p), i] = p
        place = np.arange(longest)[:, None]
        real = place < size
        return x, real, np.where(real, size - 1 - place, place)

    def _run(self, w: np.ndarray, x: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, list]:
        h = c = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        given = x @ w[: x.shape[2]] + w[-1]
        states, seen = np.zeros((*x.shape[:2], HIDDEN), dtype=np.float32), []
        for t in range(len(x)):
            z = given[t] + h @ w[x.shape[2] : -1]
            gates = _sigmoid(z[:, : 3 * HIDDEN])
            i, f, o = np.split(gates, 3, axis=1)
            g = np.tanh(z[:, 3 * HIDDEN :])
            before, old = c, h
            c = np.where(real[t][:, None], f * c + i * g, c)
            h = np.where(real[t][:, None], o * np.tanh(c), h)
            states[t] = h
            seen.append((old, before, c, i, f, o, g))
        return states, seen

    def _learn(self, w: np.ndarray, x: np.ndarray, real: np.ndarray, seen: list, above: np.ndarray) -> np.ndarray:
        slope = np.zeros_like(w)
        dh = dc = np.zeros((x.shape[1], HIDDEN), dtype=np.float32)
        for t in range(len(x) - 1, -1, -1):
            old, before, c, i, f, o, g = seen[t]
            on = real[t][:, None]
            dh = dh + above[t]
            bent = np.tanh(c)
            inner = dc + dh * o * (1 - bent**2)
            z = np.concatenate([inner * g * i * (1 - i), inner * before * f * (1 - f), dh * bent * o * (1 - o), inner * i * (1 - g**2)], axis=1) * on
            slope += np.concatenate([x[t].T @ z, old.T @ z, z.sum(axis=0)[None]])
            dc = np.where(on, inner * f, dc)
            dh = np.where(on, z @ w[x.shape[2] : -1].T, dh)
        return slope

    def chances(self, pages: list[np.ndarray], keep: bool = False):
        """Probability of main text for each block, by place and page."""
        x, real, turned = self.pad(pages)
        column = np.arange(x.shape[1])
        y = x[turned, column]
        ahead, seen = self._run(self.weights["ahead"], x, real)
        back, also = self._run(self.weights["back"], y, real)
        both = np.concatenate([ahead, back[turned, column]], axis=2)
        p = _sigmoid(both @ self.weights["out"][:-1] + self.weights["out"][-1])
        return (p, x, y, real, turned, both, seen, also) if keep else p

    def fit(self, pages: list[np.ndarray], labels: list[np.ndarray], rounds: int = 30, batch: int = 32, rate: float = 0.01) -> None:
        """Adam on the log loss of all blocks."""
        moment = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        rng, step = np.random.default_rng(1), 0
        for _ in range(rounds):
            order = np.argsort([len(p) + rng.random() for p in pages])  # pages of like length together
            for at in rng.permutation(range(0, len(order), batch)):
                some = order[at : at + batch]
                p, x, y, real, turned, both, seen, also = self.chances([pages[i] for i in some], keep=True)
                wanted = self.pad([labels[i][:, None] for i in some])[0][:, :, 0]
                error = ((p - wanted) * real / real.sum()).astype(np.float32)
                above = error[:, :, None] * self.weights["out"][:-1]
                slopes = {"ahead": self._learn(self.weights["ahead"], x, real, seen, above[:, :, :HIDDEN]),
                          "back": self._learn(self.weights["back"], y, real, also, above[:, :, HIDDEN:][turned, np.arange(len(some))]),
                          "out": np.append(np.einsum("tbh,tb->h", both, error), error.sum())}
                step += 1
                for k, g in slopes.items():
                    m, v = moment[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] = (self.weights[k] - rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)).astype(np.float32)

    def main_text(self, pages: list[list]) -> list[str]:
        """The blocks of each page that are main text, joined by line feeds."""
        out = [""] * len(pages)
        order = sorted((i for i in range(len(pages)) if pages[i]), key=lambda i: len(pages[i]))
        while order:
            longest = len(pages[order[-1]])
            some = [order.pop() for _ in range(min(len(order), max(1, 20_000 // longest)))]
            p = self.chances([features(pages[i]) for i in some])
            for k, i in enumerate(some):
                out[i] = "\n".join(b[1] for b, chance in zip(pages[i], p[:, k], strict=False) if chance > 0.5)
        return out


def train_labeller(pages: list[str], copies: int = 6, seed: int = 2) -> BlockLabeller:
    """Train on ``pages`` and on copies of them with more elements that aren't main text."""
    rng = np.random.default_rng(seed)
    cut = [b for b in map(blocks, pages) if b]
    spare = [b[1] for page in cut for b in page]
    named = [(f"<{t}>",) for t in (*_ASIDE_TAGS, "header")] + [(t, w) for w in _ASIDE_WORDS for t in ("<div>", "<section>", "<ul>", "<p>")]
    inner = ((), ("<p>",), ("<div>",), ("<ul>", "<li>"), ("<h2>",), ("<div>", "<p>"))
    main = ((), ("<article>",), ("<main>",), ("<main>", "<article>"), ("<div>", "content"), ("<div>", "post", "body"), ("<section>",))
    seen = list(cut)
    for _ in range(copies):
        for page in cut:
            root = main[rng.integers(len(main))]
            new = [(tuple(x for x in path if x != "<article>") if set_aside(path) else ("<html>", "<body>", *root, *inner[rng.integers(len(inner))]), text, n)
                   for path, text, n in page]
            # Short articles of short blocks, too, and pages that open without <html> or <body>.
            if rng.random() < 0.4:
                body = [b for b in new if not set_aside(b[0])]
                new = body[: int(rng.integers(1, len(body) + 1))] if body else new
            new = [(path, " ".join(text.split()[: int(rng.integers(1, 4))]) if rng.random() < 0.2 else text, n) for path, text, n in new]
            for _ in range(rng.integers(1, 5)):
                top = ("<html>", "<body>", *(root if rng.random() < 0.3 and root else ()))
                name = named[rng.integers(len(named))]
                at = int(rng.integers(len(new) + 1)) if rng.random() < 0.5 else (0 if rng.random() < 0.5 else len(new))
                if name == ("<header>",):
                    top, at = top[:2], 0
                new[at:at] = [((*top, *name, *inner[rng.integers(len(inner))]), spare[rng.integers(len(spare))], float(rng.random() < 0.3))
                              for _ in range(rng.integers(1, 6))]
            bare = [x for x in ("<html>", "<body>") if rng.random() < 0.4]
            seen.append([(tuple(x for x in path if x not in bare), text, n) for path, text, n in new])
    seen = [p[:100] for p in seen]
    labeller = BlockLabeller(PATH_SIZE + WORD_SIZE + 3)
    if seen:
        labeller.fit([features(p) for p in seen], [np.array([not set_aside(b[0]) for b in p], dtype=np.float32) for p in seen])
    return labeller


def extract_text(df: DataFrame, key: str, page: str, labeller: BlockLabeller, keep: list[str] | None = None) -> DataFrame:
    """``key``, the columns ``keep`` and ``text``: the main text of each whole page (null: empty)."""
    shared = df.sparkSession.sparkContext.broadcast(labeller)
    columns, kinds = [key, *(keep or [])], dict(df.dtypes)

    def work(batch: pa.RecordBatch) -> dict:
        pages = [blocks(p or "") for p in batch.column(len(columns)).to_pylist()]
        return {c: batch.column(i) for i, c in enumerate(columns)} | {"text": shared.value.main_text(pages)}

    return map_batches(df.select(*columns, F.col(page).alias("_page")), work, ", ".join(f"`{c}` {kinds[c]}" for c in columns) + ", text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page, by a labeller trained on a sample of them."""
    pages = read(spark, folder, "pages").select("page_id", "url", "html")
    sample = pages.where("html is not null").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    labeller = train_labeller([r.html for r in sample.select("html").collect()])
    return extract_text(pages, "page_id", "html", labeller, ["url"]).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
