"""Main text of web pages by tag-path ratios.

Menus, forms and other parts that say what they are go first, unless they hold the page's
article or most of its text: then the name is that of a layout. The remaining blocks are
grouped by their path of tags from the root. Each path gets the text length and the
punctuation of its blocks, averaged; both are smoothed over the page, multiplied, and paths
above a share of the page's best one are content. If the best path lies in an article or main
element, everything else in it belongs to the content too, such as headings and short lines.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<rest>(?:=\s*+(?:\"[^\"]*+\"|'[^']*+')|[^>])*+)>"
    r"|<[!?][^>]*(?:>|\Z)|<(?=[a-zA-Z/]).*\Z", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark meta link q s samp small span "
                   "strike strong sub sup time tt u var wbr br".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
NOT_CONTENT = frozenset("nav footer aside form button select menu dialog head".split())
NOT_CONTENT_NAMES = frozenset("ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
                              "cookies disqus footer menu modal nav navbar navigation newsletter notice popup promo promotion related reply respond "
                              "search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
# Names that parts of an article may have too; what their text is like decides.
DOUBTFUL_NAMES = frozenset("banner popup related reply respond search share sharing social toolbar widget".split())
READERS_NAMES = frozenset(("comment", "comments", "disqus"))
ARTICLE = frozenset(("article", "main"))
CLOSED_BY = {"li": "li", "dt": "dt dd", "dd": "dt dd", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
PUNCTUATION = re.compile(r"[.,;:!?…。，、！？]")


class Named:
    """An open or closed element with a name that parts without content have."""

    def __init__(self, depth: int, names: str):
        self.depth, self.chars, self.has_article, self.texts = depth, 0, False, []
        self.words = NOT_CONTENT_NAMES.intersection(re.split(r"[^a-z0-9]+", names))
        self.plain = bool(NOT_CONTENT_NAMES.intersection(re.split(r"[\s\"']+", names)))  # "sidebar", not "with-sidebar"


def _hidden(tag: str, open_tags: list[str]) -> bool:
    return tag in NOT_CONTENT or tag == "header" and not ARTICLE.intersection(open_tags)


def _named(tag: str, attributes: str, depth: int) -> Named | None:
    if not attributes or tag in ("html", "body", *ARTICLE):
        return None
    found = Named(depth, " ".join(NAMES.findall(attributes)).lower())
    return found if found.words else None


def _without_named(blocks: list[tuple[str, str, tuple[Named, ...]]], has_article: bool) -> list[tuple[str, str]]:
    """The blocks outside named elements, and those in named elements that are only layout.

    Layout is what holds the article or over half of the page's text, alone or together with
    the others of its name. On a page with an article, a plain name such as "sidebar" is believed;
    readers' comments are left out of any page that says something itself. A doubtful name counts
    only if the part's text is unlike the rest: short, with few sentences.
    """
    own = [text for _, text, parts in blocks if not parts]
    says_something = any(len(text) >= 40 and PUNCTUATION.search(text) for text in own)
    prose = lambda texts: sum(len(text) for text in texts) * sum(1 + len(PUNCTUATION.findall(text)) for text in texts) / max(1, len(texts)) ** 2
    doubtful = lambda part: part.words <= DOUBTFUL_NAMES and own and prose(part.texts) >= 0.1 * prose(own)
    half = sum(len(text) for _, text, _ in blocks) / 2
    believed = lambda part: part.plain and (has_article or bool(part.words & READERS_NAMES) and says_something)
    layout = lambda part: part.has_article or part.chars > half and not believed(part)
    together = defaultdict(int)
    for _, text, parts in blocks:
        for name in {(word, part.plain) for part in parts if not layout(part) for word in part.words}:
            together[name] += len(text)
    shown = lambda part: layout(part) or doubtful(part) or not believed(part) and all(together[word, part.plain] > half for word in part.words)
    return [(path, text) for path, text, parts in blocks if all(map(shown, parts))]


def text_blocks(html: str) -> list[tuple[str, str]]:
    """(tag path, text) of every block of visible text in page order, without the parts that aren't content.

    Articles are numbered in the path, such as html/body/article#1/p.
    """
    blocks, tags, parts, hidden_from, last = [], [], [], None, 0
    named, has_article, labels, articles = [], False, [], 0

    def flush():
        if parts:
            text = " ".join(unescape("".join(parts)).split())
            if text:
                blocks.append(("/".join(labels), text, tuple(named)))
                for part in named:
                    part.chars += len(text)
                    part.texts.append(text)
            parts.clear()

    def close(at: int):
        nonlocal hidden_from
        flush()
        del tags[at:], labels[at:]
        while named and named[-1].depth >= at:
            named.pop()
        if hidden_from is not None and len(tags) <= hidden_from:
            hidden_from = None

    for found in TOKEN.finditer(html):
        if hidden_from is None:
            parts.append(html[last:found.start()])
        last = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        name = None if found["end"] or tag in VOID or hidden_from is not None else _named(tag, found["rest"], len(tags))
        if tag in INLINE and not name:
            if tag == "br" and hidden_from is None:
                parts.append(" ")
            if not (found["end"] and tag in tags):
                continue
        if found["end"]:
            if tag in tags:
                close(len(tags) - 1 - tags[::-1].index(tag))
            else:
                flush()
            continue
        flush()
        if tags and "p" in tags and tag not in INLINE:  # a block ends an open paragraph
            close(len(tags) - 1 - tags[::-1].index("p"))
        if tags and tags[-1] in CLOSED_BY.get(tag, "").split():
            close(len(tags) - 1)
        if tag in VOID or found["rest"].endswith("/"):
            continue
        if hidden_from is None and _hidden(tag, tags):
            hidden_from = len(tags)
        elif hidden_from is None and name:
            name.depth = len(tags)  # the tag may have closed others
            named.append(name)
        elif hidden_from is None and (tag == "main" or tag == "article" and not has_article):
            has_article = True
            for part in named:
                part.has_article = True
        tags.append(tag)
        labels.append(f"article#{articles}" if tag == "article" else tag)
        articles += tag == "article"
    if hidden_from is None:
        parts.append(html[last:])
        flush()
    return _without_named(blocks, has_article)


def _smooth(values: list[float]) -> list[float]:
    """Each value with half the weight of its neighbours."""
    padded = [values[0], *values, values[-1]]
    return [(a + 2 * b + c) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])]


def main_text(html: str | None, least: float = 0.1) -> str:
    """The content blocks of a page in order, one per line; empty if there are none."""
    blocks = text_blocks(html or "")
    if not blocks:
        return ""
    lengths, marks = defaultdict(list), defaultdict(list)
    for path, text in blocks:
        lengths[path].append(len(text))
        marks[path].append(len(PUNCTUATION.findall(text)))
    mean = lambda values: sum(values) / len(values)
    long = _smooth([mean(lengths[path]) for path, _ in blocks])
    marked = _smooth([mean(marks[path]) for path, _ in blocks])
    scores = defaultdict(list)
    for (path, _), a, b in zip(blocks, long, marked):
        scores[path].append(a * (1 + b))
    best = max(scores, key=lambda path: mean(scores[path]) * sum(lengths[path]))
    content = {path for path in scores if mean(scores[path]) >= least * mean(scores[best])}
    tags = best.split("/")
    inner = [i for i, tag in enumerate(tags) if tag.partition("#")[0] in ARTICLE]
    if inner:
        container = "/".join(tags[:inner[0] + 1])
        content |= {path for path in scores if path == container or path.startswith(container + "/")}
        # Another article is the teaser of another story, unless it is nearly as long.
        sizes = defaultdict(int)
        for path, text in blocks:
            for tag in path.split("/"):
                if tag.startswith("article#"):
                    sizes[tag] += len(text)
        others = {tag for tag, size in sizes.items() if tag not in tags and 2 * size < max(sizes.values())}
        content = {path for path in content if path.startswith(best) or not others.intersection(path.split("/"))}
    return "\n".join(text for path, text in blocks if path in content)


def page_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """`id_col`, `url_col`, text and n_chars (code points) of every page. A null page has an empty text."""

    def make(batches):
        for batch in batches:
            texts = [main_text(html.as_py()) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                                             names=[id_col, url_col, "text", "n_chars"])

    narrow = pages.select(F.col(id_col).cast("long").alias(id_col), F.col(url_col).cast("string").alias(url_col), F.col(html_col).cast("string").alias("html"))
    return narrow.mapInArrow(make, f"`{id_col}` long, `{url_col}` string, text string, n_chars long")
