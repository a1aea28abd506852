"""Extract the main text of web pages with boosted trees over the page's elements.

A page is parsed into its block elements. Gradient-boosted trees estimate for
each element whether it leads to or belongs to the article, from its tag, the
words in its class, id and role, its depth, its siblings, and how much text,
links and punctuation lie below it. The estimates are then decoded from the
leaves up: an element is kept only if its parent is, and a subtree is kept or
dropped as a whole wherever that explains the estimates best. So no kept
paragraph lies in a dropped section.

No labelled pages are needed. The trees learn from layouts that are put together
from the pages' own words, in which the place of the article is known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import escape
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feastline.llm.common import table

# Pages whose words fill the training layouts, and layouts made of them.
SAMPLE_PAGES = 200
LAYOUTS = 900
TREES, DEPTH, RATE, BINS = 60, 4, 0.25, 24

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements whose text runs on in the line around them.
INLINE = frozenset(
    "a abbr b bdi bdo big br cite code del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never show article text.
HIDDEN = frozenset("head script style template noscript svg iframe object select textarea button title".split())
# A start tag of the value closes an open element of the key.
CLOSED_BY = {
    "p": frozenset("address article aside blockquote details div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main nav ol p pre section table ul".split()),
    "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "td": frozenset(["td", "th", "tr"]), "th": frozenset(["td", "th", "tr"]), "tr": frozenset(["tr"]),
}
KINDS = ["article", "main", "section", "div", "p", "h", "ul", "li", "nav", "aside", "header", "footer", "form", "table", "body", "other"]
ALIASES = {"ol": "ul", "dl": "ul", "dt": "li", "dd": "li", "tr": "table", "td": "table", "th": "table", "tbody": "table", "html": "body"}
ALIASES |= {f"h{i}": "h" for i in range(1, 7)}
TOKENS = re.compile(r"[a-z]+").findall


class Page(HTMLParser):
    """A page's block elements in order, with the text blocks that lie directly in each."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.tokens, self.known = ["html"], [-1], [[]], [None]
        self.linked, self.inputs = [0], [0]
        self.blocks: list[tuple[int, str]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.hidden = self.links = 0
        self.text: list[str] = []
        self.feed(html)
        self.close()
        self.flush()

    def flush(self) -> None:
        if self.text:
            if block := " ".join("".join(self.text).split()):
                self.blocks.append((self.open[-1][1], block))
            self.text = []

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in INLINE:
            if tag == "br":
                self.text.append(" ")
            self.links += tag == "a"
            return
        self.flush()
        if tag in VOID:
            self.inputs[self.open[-1][1]] += tag == "input"
            return
        if tag in ("html", "body") and any(t == tag for t, _ in self.open):
            return
        while len(self.open) > 1 and tag in CLOSED_BY.get(self.open[-1][0], ()):
            self.pop()
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.tags.append(tag)
        self.parents.append(self.open[-1][1])
        self.tokens.append(TOKENS(re.sub("([a-z])([A-Z])", r"\1 \2", named).lower()))
        self.known.append(dict(attrs).get("data-article"))
        self.linked.append(0)
        self.inputs.append(0)
        self.open.append((tag, len(self.tags) - 1))
        self.hidden += tag in HIDDEN
        self.links = 0

    def pop(self) -> None:
        self.flush()
        self.hidden -= self.open.pop()[0] in HIDDEN
        self.links = 0

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE:
            self.links = max(0, self.links - (tag == "a"))
        elif tag not in ("html", "body") and any(t == tag for t, _ in self.open[1:]):
            while self.open[-1][0] != tag:
                self.pop()
            self.pop()

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.text.append(data)
            if self.links:
                self.linked[self.open[-1][1]] += len(data.strip())

    def features(self, token_odds: dict[str, float]) -> np.ndarray:
        """One row of numbers for each element."""
        n = len(self.tags)
        parents = np.array(self.parents)
        own = np.zeros((n, 6))  # characters, blocks, linked characters, stops, elements, inputs
        for node, block in self.blocks:
            own[node, :2] += len(block), 1
            own[node, 3] += sum(map(block.count, ".,;:!?"))
        own[:, 2], own[:, 4], own[:, 5] = self.linked, 1, self.inputs
        below, depth = own.copy(), np.zeros(n)
        for i in range(n - 1, 0, -1):
            below[parents[i]] += below[i]
        siblings, place = np.bincount(parents[1:], minlength=n), np.zeros(n)
        met = np.zeros(n)
        for i in range(1, n):
            depth[i], place[i] = depth[parents[i]] + 1, met[parents[i]]
            met[parents[i]] += 1
        chars, above = below[:, 0], np.maximum(parents, 0)
        others = np.maximum(siblings[above] - 1, 1)
        odds = [[token_odds.get(t, 0.0) for t in ts] or [0.0] for ts in self.tokens]
        kinds = np.array([KINDS.index(k) if (k := ALIASES.get(t, t)) in KINDS else len(KINDS) - 1 for t in self.tags])
        columns = [
            np.log1p(chars), np.log1p(own[:, 0]), below[:, 2] / (chars + 1), below[:, 3] / (chars + 1), chars / below[:, 4],
            chars / (below[:, 1] + 1), chars / (chars[0] + 1), np.log1p(below[:, 4]), below[:, 5], depth, siblings[above], place,
            place / others, np.log1p((chars[above] - chars) / others), [min(o) for o in odds], [max(o) for o in odds], [sum(o) for o in odds],
        ]
        one_hot = np.eye(len(KINDS))
        return np.column_stack([*columns, one_hot[kinds], one_hot[kinds[above]]]).astype(np.float32)


class BoostedTrees:
    """Gradient-boosted trees of a fixed depth for yes-or-no targets."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        cuts = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
        binned = np.column_stack([np.searchsorted(q, c, side="left") for q, c in zip(cuts, x.T, strict=True)])
        self.base = float(np.log((y.mean() + 1e-6) / (1 - y.mean() + 1e-6)))
        margin = np.full(len(y), self.base)
        inner = 2**DEPTH - 1
        self.columns = np.zeros((TREES, inner), np.int32)
        self.cuts = np.full((TREES, inner), np.inf, np.float32)
        self.leaves = np.zeros((TREES, 2**DEPTH), np.float32)
        for t in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            gradient, weight, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
            for level in range(DEPTH):
                first, width = 2**level - 1, 2**level
                best = np.full(width, 1e-3)
                chosen = np.full(width, -1)
                at = np.zeros(width, np.int64)
                for c, q in enumerate(cuts):
                    if not len(q):
                        continue
                    key, shape = (node - first) * (len(q) + 1) + binned[:, c], (width, len(q) + 1)
                    g = np.bincount(key, gradient, width * shape[1]).reshape(shape).cumsum(axis=1)
                    h = np.bincount(key, weight, width * shape[1]).reshape(shape).cumsum(axis=1)
                    all_g, all_h = g[:, -1:], h[:, -1:]
                    gain = g**2 / (h + 1) + (all_g - g) ** 2 / (all_h - h + 1) - all_g**2 / (all_h + 1)
                    top = gain[:, :-1].argmax(axis=1)
                    more = gain[np.arange(width), top] > best
                    best[more], chosen[more], at[more] = gain[np.arange(width), top][more], c, top[more]
                for k in np.flatnonzero(chosen >= 0):
                    self.columns[t, first + k], self.cuts[t, first + k] = chosen[k], cuts[chosen[k]][at[k]]
                node = self.step(x, t, node)
            leaf = node - inner
            g, h = np.bincount(leaf, gradient, 2**DEPTH), np.bincount(leaf, weight, 2**DEPTH)
            self.leaves[t] = RATE * g / (h + 1)
            margin += self.leaves[t][leaf]

    def step(self, x: np.ndarray, tree: int, node: np.ndarray) -> np.ndarray:
        right = x[np.arange(len(x)), self.columns[tree, node]] > self.cuts[tree, node]
        return 2 * node + 1 + right

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        out = np.full(len(x), self.base)
        for t in range(TREES):
            node = np.zeros(len(x), np.int64)
            for _ in range(DEPTH):
                node = self.step(x, t, node)
            out += self.leaves[t][node - (2**DEPTH - 1)]
        return out


def decode(parents: list[int], log_odds: np.ndarray) -> np.ndarray:
    """The most likely set of kept elements in which every kept element's parent is kept.

    Keeping an element gains its log-odds and lets its children choose; dropping
    it drops all below. Gains are summed from the leaves, then read from the root.
    """
    gain = log_odds.astype(np.float64).copy()
    for i in range(len(parents) - 1, 0, -1):
        if gain[i] > 0:
            gain[parents[i]] += gain[i]
    kept = gain > 0
    for i in range(1, len(parents)):
        kept[i] &= kept[parents[i]]
    return kept


# Words that sites use in class and id attributes, by what the element holds.
NAMES = {
    "article": "article content post entry story body text main page single prose copy".split(),
    "menu": "nav menu navbar navigation breadcrumb breadcrumbs tabs topnav links pagination toc".split(),
    "header": "header masthead topbar banner logo brand site-header branding".split(),
    "footer": "footer copyright colophon legal bottom site-footer imprint".split(),
    "sidebar": "sidebar side aside widget related recommended popular trending archive tags more".split(),
    "advert": "ad ads advert advertisement promo sponsor sponsored commercial ad-slot partner".split(),
    "notice": "cookie consent notice alert popup modal gdpr newsletter subscribe paywall warning".split(),
    "comments": "comments comment reply discussion respond feedback disqus thread reader-comments".split(),
    "form": "form search login signup contact".split(),
    "share": "share social follow buttons tools".split(),
}
TAGS = {
    "menu": ["nav", "nav", "div", "ul"], "header": ["header", "div"], "footer": ["footer", "footer", "div"],
    "sidebar": ["aside", "aside", "div", "section"], "advert": ["div", "div", "aside", "section"], "notice": ["div", "section", "aside", "p"],
    "comments": ["section", "div", "div", "ol"], "form": ["form"], "share": ["div", "ul"],
}


def layout(rng: np.random.Generator, words: list[str]) -> str:
    """A page with a known article, marked by ``data-article`` (which no feature reads)."""

    def some(least: int, most: int) -> str:
        n = int(np.exp(rng.uniform(np.log(least), np.log(most + 1))))
        return escape(" ".join(words[i] for i in rng.integers(0, len(words), n)))

    def named(part: str, chance: float = 0.75) -> str:
        if rng.random() > chance:
            return ""
        names = " ".join(rng.choice(NAMES[part], rng.integers(1, 3)))
        return f' {rng.choice(["class", "class", "id"])}="{names}"'

    def extra(part: str) -> str:
        tag = str(rng.choice(TAGS[part]))
        # Without a telling tag, only its name tells such an element from a paragraph.
        attributes = named(part, 0.6 if tag in ("nav", "aside", "header", "footer", "form") else 1.0)
        if part in ("menu", "share") or (part in ("sidebar", "footer", "header") and rng.random() < 0.4):
            inside = "".join(f'<li><a href="/x">{some(1, 5)}</a></li>' for _ in range(rng.integers(2, 9)))
            inside = inside if tag == "ul" else f"<ul>{inside}</ul>"
        elif part == "comments":
            inside = "".join(f"<div{named(part)}><p>{some(3, 90)}</p></div>" for _ in range(rng.integers(1, 7)))
            inside = f"<h3>{some(1, 4)}</h3>{inside}"
        elif part == "form":
            inside = f'<label>{some(1, 5)}</label><input name="q"><p>{some(2, 20)}</p>'
        else:
            inside = some(2, 60) if tag == "p" or rng.random() < 0.6 else f"<p>{some(2, 60)}</p><p>{some(1, 30)}</p>"
        return f"<{tag}{attributes}>{inside}</{tag}>"

    def maybe(chance: float, *parts: str) -> str:
        return "".join(extra(p) for p in parts if rng.random() < chance)

    keep = ' data-article="1"'
    paragraphs = []
    for _ in range(int(rng.integers(0, 14))):
        text, kind = some(2, 150), rng.random()
        if kind < 0.75:
            paragraphs.append(f"<p{keep}>{text}</p>")
        elif kind < 0.83:
            paragraphs.append(f"<p{keep}><b>{text}<br>")
        elif kind < 0.89:
            paragraphs.append(f"<h2{keep}>{some(1, 9)}</h2>")
        elif kind < 0.94:
            paragraphs.append(f"<ul{keep}>" + f"<li{keep}>{some(2, 25)}</li>" * 3 + "</ul>")
        else:
            paragraphs.append(f"<blockquote{keep}><p{keep}>{text}</p></blockquote>")
        if rng.random() < 0.06:
            paragraphs.append(extra(str(rng.choice(["advert", "share", "sidebar", "notice"]))))
    title = f"<h1{keep}>{some(1, 14)}</h1>"
    tag = str(rng.choice(["article", "article", "main", "div", "div", "section"]))
    attributes = named("article", 0.4 if tag in ("article", "main") else 0.9)
    article = f"<{tag}{keep}{attributes}>{title}{''.join(paragraphs)}{maybe(0.12, 'share', 'comments')}</{tag}>"
    if rng.random() < 0.4:
        outer = str(rng.choice(["div", "main", "section"]))
        article = f"<{outer}{named('article', 0.5)}>{maybe(0.2, 'menu')}{article}{maybe(0.35, 'comments', 'sidebar', 'advert')}</{outer}>"
    before = maybe(0.45, "header", "menu", "notice", "advert", "form")
    after = maybe(0.4, "comments", "sidebar", "advert", "notice") + maybe(0.8, "footer")
    return f"<!DOCTYPE html><html><head><title>{some(1, 9)}</title></head><body>{before}{article}{after}</body></html>"


def learn(pages: DataFrame, html_column: str = "html") -> tuple[dict[str, float], BoostedTrees]:
    """Train on layouts filled with the words of up to ``SAMPLE_PAGES`` pages, the first by hash of their html."""
    html = F.col(html_column)
    found = pages.where(html.isNotNull()).select(html.alias("html"), F.xxhash64(html).alias("at"))
    # Hashes are spread evenly, so a share of their range holds about as many pages; few are left to be sorted.
    share = min(1.0, 4 * SAMPLE_PAGES / max(1, found.count()))
    rows = found.where(F.col("at") <= int((share - 0.5) * (1 << 64) * (1 - 1e-9))).orderBy("at").limit(SAMPLE_PAGES).collect()
    words = [w for r in rows for _, block in Page(r.html).blocks for w in block.split()] or ["word"]
    rng = np.random.default_rng(7)
    made = [Page(layout(rng, words)) for _ in range(LAYOUTS)]
    targets = []
    for page in made:
        y = np.array([k is not None for k in page.known])
        for i in range(len(y) - 1, 0, -1):
            y[page.parents[i]] |= y[i]
        targets.append(y)
    seen: dict[str, list[int]] = {}
    for page, y in zip(made, targets, strict=True):
        for names, own in zip(page.tokens, y, strict=True):
            for name in names:
                seen.setdefault(name, [0, 0])[int(own)] += 1
    odds = {name: float(np.log((yes + 0.5) / (no + 0.5))) for name, (no, yes) in seen.items()}
    x = np.concatenate([page.features(odds) for page in made])
    return odds, BoostedTrees(x, np.concatenate(targets).astype(np.float64))


def extract(pages: DataFrame, model: tuple[dict[str, float], BoostedTrees], html_column: str = "html", text_column: str = "text") -> DataFrame:
    """Add the main text of each page as ``text_column`` (replacing a column of that name).

    Character references are decoded, white space within a block becomes one
    space, and the kept blocks are joined by one space in page order. A null or
    empty page, or one without an article, has an empty text. Unclosed elements end
    where their parent does. Every row given comes back once.
    """
    shipped = pages.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("string")
    def main_text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        odds, trees = shipped.value
        for html in batches:
            out = []
            for start in range(0, len(html), 64):
                parsed = [Page(h or "") for h in html.iloc[start : start + 64]]
                scores = trees.log_odds(np.concatenate([p.features(odds) for p in parsed]))
                for page, own in zip(parsed, np.split(scores, np.cumsum([len(p.tags) for p in parsed])[:-1]), strict=True):
                    kept = decode(page.parents, own)
                    out.append(" ".join(block for node, block in page.blocks if kept[node]))
            yield pd.Series(out, dtype=object)

    return pages.withColumn(text_column, main_text(F.col(html_column)))


def page_texts(spark, folder: str) -> DataFrame:
    """Per page: its url and main text."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return extract(pages, learn(pages)).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
