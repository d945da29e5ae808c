"""The main text of web pages, by composite text density.

Every block element has a density: its characters for each tag, lowered the more
of them are links. The subtree whose children's densities add up to the most holds
the article. It is widened to the outermost element below ``body`` that is at least
as dense as ``body`` itself, so that the title and short paragraphs come along.
Elements that announce themselves as menus, adverts, comments and the like never count.
Other lists of links do not help to find the article, but stay where they lie inside it;
where it is the whole body, nothing tells them from menus, and they are left out.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>?""", re.S
)
_ATTRIBUTE = re.compile(r"""([a-zA-Z-]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

#: Elements that start a new block of text.
_BLOCKS = frozenset(
    "html body article section main div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th"
    " blockquote pre figure figcaption address hr details summary center fieldset hgroup nav header footer aside form menu"
    " dialog search".split()
)
#: Elements without main text.
_NO_TEXT = frozenset(
    "head nav header footer aside form menu dialog search template noscript iframe object svg canvas audio video button"
    " select datalist map".split()
)
#: Elements whose content is no markup.
_RAW = frozenset("script style textarea title xmp".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends these open elements.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_NEVER_ASIDE = frozenset("html body main article".split())
#: Classes, ids and roles of what surrounds an article, alone or before or after a hyphen.
_ASIDE_NAME = (
    r"(?:(?:site|page|main|top|bottom|left|right|global|user|reader)[-_])?"
    r"(?:ads?|adverts?|advertisement|advertising|sponsor(?:ed)?|promo|banner|sidebar|menu|nav|navbar|navigation|breadcrumbs?"
    r"|header|masthead|footer|comments?|replies|respond|disqus|cookies?|consent|gdpr|notice|notices|alert|popup|modal|overlay"
    r"|newsletter|subscribe|signup|login|share|sharing|social|related|recommended|pagination|pager|toolbar|search|widget"
    r"|contentinfo|complementary|dialog)"
)
_ASIDE = re.compile(rf"{_ASIDE_NAME}(?:[-_].*|\d*)", re.I)
#: Ids are often made from headings, so only endings that name a part of a page count.
_ASIDE_ID = re.compile(
    rf"{_ASIDE_NAME}(?:[-_](?:posts?|articles?|links?|list|section|area|box|bar|block|wrapper|container|content|form|panel|inner|\d+))*\d*", re.I
)


def _is_aside(tag: str, attributes: str) -> bool:
    if tag in _NO_TEXT:
        return True
    if tag in _NEVER_ASIDE or not attributes.strip():
        return False
    for name, value in _ATTRIBUTE.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name == "hidden" or (name == "style" and re.search(r"display\s*:\s*none", value, re.I)):
            return True
        pattern = _ASIDE_ID if name == "id" else _ASIDE
        if name in ("class", "id", "role") and any(pattern.fullmatch(word) for word in value.split()):
            return True
    return False


class _Page:
    """Block elements in page order, parents first, and the text blocks between their tags."""

    def __init__(self, source: str) -> None:
        self.parent, self.tag, self.attributes, self.aside = [-1], ["html"], [""], [False]
        self.chars, self.tags, self.link_chars, self.link_tags = [0], [1], [0], [0]
        self.texts: list[tuple[int, str]] = []
        self._read(source)

    def _read(self, source: str) -> None:
        open_, pieces, at, in_link, skipped = [0], [], 0, False, []
        n_open = Counter()  # open elements by name, without the first

        def text(piece: str) -> None:
            if piece and not skipped:
                pieces.append(piece := html.unescape(piece))
                n = len("".join(piece.split()))
                self.chars[open_[-1]] += n
                self.link_chars[open_[-1]] += n * in_link

        def end_block() -> None:
            if block := " ".join("".join(pieces).split()):
                self.texts.append((open_[-1], block))
            pieces.clear()

        while match := _TOKEN.search(source, at):
            text(source[at : match.start()])
            at = match.end()
            if match[2] is None:
                continue
            closing, tag = bool(match[1]), match[2].lower()
            if tag in _RAW and not closing:
                end = re.compile(rf"</{tag}\b[^>]*>?", re.I).search(source, at)
                at = end.end() if end else len(source)
            elif tag in _NO_TEXT and tag not in _BLOCKS:  # inside, only its own end tag matters
                if closing and tag in skipped:
                    del skipped[skipped.index(tag) :]
                elif not closing:
                    skipped.append(tag)
            elif skipped and tag not in ("body",):
                continue
            elif tag in _BLOCKS:
                skipped.clear()
                end_block()
                if closing:
                    while n_open[tag]:
                        n_open[ended := self.tag[open_.pop()]] -= 1
                        if ended == tag:
                            break
                    continue
                if self.tag[open_[-1]] == "p" or self.tag[open_[-1]] in _ENDS.get(tag, ()):
                    n_open[self.tag[open_.pop()]] -= 1
                if tag in ("td", "th", "tr") and self.tag[open_[-1]] in _ENDS[tag]:
                    n_open[self.tag[open_.pop()]] -= 1
                self.parent.append(open_[-1])
                self.tag.append(tag)
                self.attributes.append(match[3])
                self.aside.append(_is_aside(tag, match[3]))
                for counts, first in ((self.chars, 0), (self.tags, 1), (self.link_chars, 0), (self.link_tags, 0)):
                    counts.append(first)
                if tag not in _VOID:
                    open_.append(len(self.tag) - 1)
                    n_open[tag] += 1
            elif tag == "br":
                pieces.append(" ")
            elif not closing:
                self.tags[open_[-1]] += 1
                if tag == "a":
                    self.link_tags[open_[-1]] += 1
                    in_link = True
            elif tag == "a":
                in_link = False
        text(source[at:])
        end_block()

    def main_text(self) -> str:
        n = len(self.tag)
        # what an aside holds counts nowhere
        for k in range(1, n):
            self.aside[k] = self.aside[k] or self.aside[self.parent[k]]
        for k in range(n - 1, 0, -1):
            if not self.aside[k]:
                for counts in (self.chars, self.tags, self.link_chars, self.link_tags):
                    counts[self.parent[k]] += counts[k]
        listed = [False] * n  # lists and boxes of links
        for k in range(1, n):
            links = self.link_tags[k] >= 3 and self.link_chars[k] > 0.8 * self.chars[k]
            listed[k] = listed[self.parent[k]] or (links and self.tag[k] not in _NEVER_ASIDE and self.tag[k] != "p")
        body = next((k for k in range(n) if self.tag[k] == "body"), 0)
        density = [0.0 if self.aside[k] or listed[k] else self._density(k, body) for k in range(n)]
        sums = [0.0] * n
        for k in range(1, n):
            sums[self.parent[k]] += density[k]
        best = max(range(n), key=lambda k: (sums[k], density[k]))
        top, path = best, best
        while path > body:
            if density[path] >= density[body]:
                top = path
            path = self.parent[path]
        inside = [False] * n
        for k in range(n):
            # parts of one article may stand side by side as elements of the same kind
            twin = self.parent[k] == self.parent[top] and self.attributes[k] == self.attributes[top] and self.tag[k] == self.tag[top]
            inside[k] = k == top or (k > 0 and inside[self.parent[k]]) or (twin and density[k] >= density[body])
        return "\n".join(text for k, text in self.texts if inside[k] and not self.aside[k] and not (listed[k] and top <= body))

    def _density(self, k: int, body: int) -> float:
        """Characters per tag, scaled by how little of them is linked."""
        chars, tags, linked, links = self.chars[k], self.tags[k], self.link_chars[k], self.link_tags[k]
        if not chars:
            return 0.0
        base = math.log(chars * linked / max(1, chars - linked) + self.link_chars[body] / max(1, self.chars[body]) * chars + math.e)
        return chars / tags * math.log(max(1.0, chars / max(1, linked) * tags / max(1, links)) + 1e-9) / max(1e-9, math.log(base + 1))


def main_text(source: str | None) -> str:
    """The article of a page: one line per block, white space and character references resolved.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and
    styles are left out. A null or empty page, or one without text, gives an empty string.
    """
    return _Page(source).main_text() if source else ""


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, 256):
            part = batch.slice(row, 256)
            texts = [main_text(page.as_py()) for page in part.columns[-1]]
            yield pa.record_batch([*part.columns[:-1], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())], ["id", "url", "text", "n_chars"])


def extract_pages(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page: the id and url columns, ``text`` and ``n_chars`` (code points).

    Repeated rows each get a row; null ids and urls are passed on. Other columns are ignored.
    """
    id_type, url_type = (pages.schema[c].dataType.simpleString() for c in (id_col, url_col))
    found = pages.select(id_col, url_col, F.col(html_col).cast("string")).mapInArrow(_extract, f"id {id_type}, url {url_type}, text string, n_chars bigint")
    return found.toDF(id_col, url_col, "text", "n_chars")
