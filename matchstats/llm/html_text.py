"""The main text of web pages, by a recurrent labeller of text blocks.

A page is read as the sequence of its text blocks. Each block is described by the
elements it stands in, its words, both hashed into short vectors, and its length.
A bidirectional LSTM reads the whole sequence, forwards and backwards, and decides
for every block whether it belongs to the article.

The network is trained on a bounded sample of the pages. Its labels come from
markup that names its purpose, such as ``article``, ``nav`` or a class ``ad``. To
learn more than the sample's own layout, it also sees each page with some blocks
moved into other kinds of boilerplate and with other names for the article.

Defined cases: NULL, empty and unreadable pages have an empty text; scripts,
styles and comments are never text; unclosed and stray tags are accepted; repeated
rows give the same text; an empty table gives an empty result.
"""

from __future__ import annotations

import functools
import re
import zlib
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SAMPLE = 250
PATH, WORDS, HIDDEN = 96, 24, 24
INLINE = set("a abbr b bdi bdo big cite code del dfn em font i ins kbd mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = set("area base br col embed hr img input link meta source track".split())
SILENT = set("script style template noscript svg iframe object".split())
# What closes an open element of the same kind.
SELF_CLOSING = set("p li dt dd tr td th option".split())
ARTICLE = ("article", "main", "content", "post", "story", "entry")
BOILERPLATE = (
    "nav", "menu", "header", "footer", "aside", "sidebar", "notice", "cookie", "consent", "banner", "ad", "ads", "advert",
    "promo", "sponsored", "form", "comment", "comments", "reply", "related", "share", "social", "newsletter", "breadcrumb", "head",
)


# Comments and declarations, and tags with their name and attributes. A quoted
# attribute may hold a ">"; where a quote is never closed, the tag ends at the next one.
_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*+"|'[^']*+')*+>|[^>]*+>?)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)


@functools.lru_cache(10_000)
def _names(tag: str, attributes: str) -> str:
    """The words that name an element: its tag, classes, id and role."""
    return " ".join(re.findall("[a-z]+", " ".join([tag.rstrip("123456"), *_NAMED.findall(attributes)]).lower()))


def blocks(html: str | None) -> list[tuple[str, str]]:
    """The text blocks of a page in order, each with the names of the elements
    around it. Inline elements do not part a block."""
    html, at, parts, found = html or "", 0, [], []
    around: list[tuple[str, str]] = []

    def end_block() -> None:
        text = " ".join("".join(parts).split())
        parts.clear()
        if text:
            found.append((" ".join([name for _, name in around]), text))

    while match := _TAG.search(html, at):
        if match.start() > at:
            parts.append(unescape(html[at : match.start()]))
        at, tag = match.end(), (match[2] or "").lower()
        if not tag or tag in INLINE:
            continue
        end_block()
        if match[1]:
            for i in range(len(around) - 1, -1, -1):
                if around[i][0] == tag:
                    del around[i:]
                    break
        elif tag == "svg" and match[3].endswith("/>"):  # closed at once, unlike HTML's own elements
            continue
        elif tag in SILENT:  # everything up to the end tag is no text
            end = re.compile(f"</{tag}\\b[^>]*>?", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID:
            if tag in SELF_CLOSING and around and around[-1][0] == tag:
                around.pop()
            around.append((tag, _names(tag, match[3])))
    parts.append(unescape(html[at:]))
    end_block()
    return found


def purpose(page: list[tuple[str, str]]) -> list[bool]:
    """Which blocks are article text, as far as the names in the markup tell."""
    names = [set(path.split()) for path, _ in page]
    marked = any(n & set(ARTICLE) for n in names)
    return [not n & set(BOILERPLATE) and bool(n & set(ARTICLE) or not marked) for n in names]


@functools.lru_cache(100_000)
def _path_vector(path: str) -> np.ndarray:
    names = sorted(set(path.split()))
    made = [np.random.Generator(np.random.PCG64(zlib.crc32(n.encode()))).standard_normal(PATH) for n in names]
    return np.sum(made, 0).astype(np.float32) if made else np.zeros(PATH, np.float32)


def features(page: list[tuple[str, str]]) -> np.ndarray:
    """One row for each block: its path, its words and its length."""
    out = np.zeros((len(page), PATH + WORDS + 1), np.float32)
    for row, (path, text) in zip(out, page):
        words = text.encode("utf-8", "replace").split()
        row[:PATH] = _path_vector(path)
        row[PATH:-1] = np.bincount([zlib.crc32(w) % WORDS for w in words], minlength=WORDS) / len(words) if words else 0
        row[-1] = np.log1p(len(words)) / 5
    return out


def _varied(page: list[tuple[str, str]], random: np.random.Generator) -> list[tuple[str, str]]:
    """A page with some blocks in other boilerplate and the article renamed."""
    name, out = str(random.choice(ARTICLE)), []
    for path, text in page:
        path = " ".join(name if x in ARTICLE else x for x in path.split())
        if random.random() < 0.3:
            # Mostly within the article, straight or in a division, most often with paragraphs.
            around = path.rpartition(" ")[0] if random.random() < 0.7 else "html body"
            before, place, after = (str(random.choice(x)) for x in (["", " div"], BOILERPLATE, ["", " p", " p", " div", " ul li"]))
            path = f"{around}{before} {place}{after}"
        out.append((path, text))
    return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pages as one array (step, page, feature) and where it holds blocks."""
    steps = max(map(len, pages))
    x = np.zeros((steps, len(pages), pages[0].shape[1]), np.float32)
    there = np.zeros((steps, len(pages)), bool)
    for i, page in enumerate(pages):
        x[: len(page), i], there[: len(page), i] = page, True
    return x, there


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * x))


def _read(x, there, w, u, b, trace=None) -> np.ndarray:
    """The hidden states of one LSTM over all steps; padding leaves them as they are."""
    h, c = (np.zeros((x.shape[1], HIDDEN), np.float32) for _ in range(2))
    out = np.zeros((*x.shape[:2], HIDDEN), np.float32)
    given = x @ w + b
    for t in range(len(x)):
        z = given[t] + h @ u
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = np.split(gates, 3, 1)
        mask, old = there[t][:, None], (h, c)
        c = np.where(mask, f * c + i * new, c)
        h = np.where(mask, o * np.tanh(c), h)
        if trace is not None:
            trace.append((i, f, o, new, *old, c))
        out[t] = h
    return out


def _learn(x, there, u, trace, d_out):
    """Gradients of one LSTM, by going back through its steps."""
    dz = np.zeros((*x.shape[:2], 4 * HIDDEN), np.float32)
    du, dh, dc = np.zeros_like(u), 0.0, 0.0
    for t in range(len(x) - 1, -1, -1):
        i, f, o, new, h_old, c_old, c = trace[t]
        mask, top = there[t][:, None], d_out[t] + dh
        bent = np.tanh(c)
        cell = dc + top * o * (1 - bent**2)
        dz[t] = np.where(mask, np.concatenate([cell * new * i * (1 - i), cell * c_old * f * (1 - f),
                                               top * bent * o * (1 - o), cell * i * (1 - new**2)], 1), 0)
        du += h_old.T @ dz[t]
        dh, dc = np.where(mask, dz[t] @ u.T, top), np.where(mask, cell * f, dc)
    return np.tensordot(x, dz, ((0, 1), (0, 1))), du, dz.sum((0, 1))


def logits(model: list[np.ndarray], x: np.ndarray, there: np.ndarray, traces=(None, None)):
    """How much each block looks like article text, and the hidden states."""
    ahead = _read(x, there, *model[:3], traces[0])
    back = _read(x[::-1], there[::-1], *model[3:6], traces[1])[::-1]
    both = np.concatenate([ahead, back, x], 2)
    return both @ model[6] + model[7], both


def train(pages: list[str | None], rounds: int = 5, seed: int = 1) -> list[np.ndarray]:
    """The network's weights, learned from a few hundred pages."""
    random = np.random.default_rng(seed)
    read = [b for b in map(blocks, pages) if b]
    shown = read + [_varied(b, random) for b in read for _ in range(9)]
    data = [(features(b), np.array(purpose(b), np.float32)) for b in shown]
    width = PATH + WORDS + 1
    shapes = [(width, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] * 2 + [(2 * HIDDEN + width,), (1,)]
    model = [(random.standard_normal(s) * (0.5 / np.sqrt(s[0]) if len(s) > 1 else 0)).astype(np.float32) for s in shapes]
    mean, square, step = [np.zeros_like(p) for p in model], [np.zeros_like(p) for p in model], 0
    for turn in range(rounds if data else 0):
        order = random.permutation(len(data))
        for a in range(0, len(order), 32):
            x, there = _padded([data[i][0] for i in order[a : a + 32]])
            wanted = np.zeros(there.shape, np.float32)
            for n, i in enumerate(order[a : a + 32]):
                wanted[: len(data[i][1]), n] = data[i][1]
            traces = ([], [])
            found, both = logits(model, x, there, traces)
            error = np.where(there, _sigmoid(found) - wanted, 0) / there.sum()
            inner = error[..., None] * model[6][: 2 * HIDDEN]
            slopes = [
                *_learn(x, there, model[1], traces[0], inner[..., :HIDDEN]),
                *_learn(x[::-1], there[::-1], model[4], traces[1], inner[::-1, :, HIDDEN:]),
                np.tensordot(error, both, ((0, 1), (0, 1))), error.sum(keepdims=True).reshape(1),
            ]
            step += 1
            for p, m, s, g in zip(model, mean, square, slopes):  # Adam
                m += 0.1 * (g - m)
                s += 0.01 * (g**2 - s)
                rate = 0.01 * (1 - turn / rounds)
                p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-7)
    return model


def main_texts(model: list[np.ndarray], pages: list[str | None]) -> list[str]:
    """The main text of each page; pages of similar length are read together."""
    read = [blocks(p) for p in pages]
    order = [i for i in np.argsort([len(b) for b in read], kind="stable") if read[i]]
    out = [""] * len(pages)
    for a in range(0, len(order), 128):
        some = order[a : a + 128]
        found, _ = logits(model, *_padded([features(read[i]) for i in some]))
        for n, i in enumerate(some):
            out[i] = " ".join(text for (_, text), x in zip(read[i], found[:, n]) if x > 0)
    return out


def extract(pages: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``(page_id, url, text)``, one row per page. ``sample`` bounds the pages the
    network is trained on; they are drawn by the hash of ``page_id``."""
    ids = pages.where("page_id IS NOT NULL").select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(sample)
    chosen = [r["page_id"] for r in ids.collect()]
    drawn = pages.where(F.col("page_id").isin(chosen)).groupBy("page_id").agg(F.min("html").alias("html"))
    html = {r["page_id"]: r["html"] for r in drawn.collect()}  # one page for each of the chosen ids
    model = train([html[i] for i in chosen])

    def read(batches):
        for batch in batches:
            for a in range(0, len(batch), 512):
                part = batch.iloc[a : a + 512]
                yield pd.DataFrame({"page_id": part["page_id"], "url": part["url"], "text": main_texts(model, part["html"].tolist())})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string")
