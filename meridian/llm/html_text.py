"""Main text of web pages by the distribution of text over lines.

Markup is stripped so that every block of text becomes a line; the page's own
empty lines stay, and so do lines that held only markup. Text lengths are then
summed over a sliding window of lines. Where the sum rises past a threshold a
part begins (surge), where it falls to nothing it ends (dive). The large parts
are kept with what lies between them; article and main elements are a hint.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 3                # lines summed
SURGE = 80                # characters in a window where an article may begin
LARGE = 0.1               # of the largest part, for the first and last parts kept
LARGE_OUTSIDE = 0.5       # the same outside article and main elements, if the largest part is in one
TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:"[^"]*"|'[^']*'|[^'">])*)>|<[/a-zA-Z!?][^>]*>""", re.S)
#: Elements whose content is never text of the page; their end is searched as raw text.
RAW = {"script", "style", "noscript", "template", "textarea", "select", "svg", "iframe", "head", "title", "object",
       "button", "canvas", "audio", "video", "math"}
APART = {"nav", "footer", "aside"}
#: Elements that are left out like those with marking words, unless they hold most of the text.
MARKED = {"form", "dialog", "menu"}
CENTRE = {"article", "main"}
BLOCK = {"address", "article", "blockquote", "body", "caption", "center", "dd", "details", "div", "dl", "dt", "fieldset",
         "figcaption", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "html", "li",
         "main", "nav", "ol", "p", "pre", "section", "summary", "table", "tbody", "tfoot", "thead", "tr", "ul", "aside"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Elements whose tags stand on lines of their own, which are empty without markup.
FRAME = {"article", "body", "center", "div", "dl", "fieldset", "footer", "form", "header", "hr", "main", "nav", "ol",
         "section", "table", "ul", "aside"}
SPACED = {"br", "td", "th", "img"}
NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Whole names in class, id or role that mark parts which don't belong to the article.
ASIDE_NAMES = re.compile(
    r"""(?:[a-z]+[-_])?(?:ads?|adverts?|advertisements?|adsbygoogle|sponsor(?:ed)?|promos?|banners?|cookies?|consent|gdpr|
    notices?|alerts?|popups?|modals?|overlay|newsletter|subscribe|paywall|widgets?|menus?|nav|navbar|navigation|
    breadcrumbs?|toolbar|pagination|pager|footer|masthead|topbar|comments?|commentlist|disqus|replies|respond|share|
    sharing|related|recommended|complementary|contentinfo|search)(?:[-_](?:\d+|bar|box|area|list|section|wrapper|
    container|banner|links?|buttons?|posts?|articles?|form|notice|menu|slot|unit|inner|text|info|signup|copyright|widgets?))?
    |sidebars?|side-bar|(?:left|right|site|page|main)-sidebar|social|social-(?:share|links|icons|media|bar)|
    site-header|skip-link""", re.I | re.X)
#: First parts of names that tell what a container has or is next to, not what it is.
STATES = ("has-", "with-", "no-", "category-", "tag-", "is-", "have-", "hide-", "show-", "without-")


def set_apart(attributes: str) -> bool:
    """Whether a whole name in the attributes marks a part outside the article."""
    return any(ASIDE_NAMES.fullmatch(name) and not name.lower().startswith(STATES)
               for values in NAMES.findall(attributes) for name in "".join(values).split())


def text_lines(page: str) -> list[tuple[str, bool]]:
    """Lines of a page, empty where only markup or parts left out stood, and whether in an article or main element."""
    lines: list[tuple[str, bool, tuple[int, ...]]] = []
    parts: list[str] = []
    open_marks: list[list] = []         # name, depth and number of the marked elements around
    linked = centre = in_link = marks = 0
    frames = ends = 0                   # tags of frames and line ends since the last text
    skipped, depth = "", 0
    at = 0

    def end_line() -> None:
        nonlocal linked, frames, ends
        raw = "".join(parts)
        text = " ".join(html.unescape(raw).split())
        before = raw[:len(raw) - len(raw.lstrip())].count("\n") if text else raw.count("\n")
        ends += before
        if text:
            around = tuple(m[2] for m in open_marks)
            lines.extend([("", False, around)] * min(WINDOW, max(frames, ends - 1)))
            all_links = linked >= 0.9 * sum(len(p.strip()) for p in parts)
            lines.append(("" if all_links and not centre else text, centre > 0, around))
            frames, ends = 0, raw[len(raw.rstrip()):].count("\n")
        parts.clear()
        linked = 0

    def add(text: str) -> None:
        nonlocal linked
        parts.append(text)
        linked += len(text.strip()) if in_link else 0

    while True:
        tag = TAG.search(page, at)
        if not skipped:
            add(page[at:tag.start() if tag else len(page)])
        if tag is None:
            break
        at = tag.end()
        closing, name, attributes = tag[1], (tag[2] or "").lower(), tag[3] or ""
        if not name:
            continue
        alone = name in VOID or attributes.endswith("/")
        if name in RAW and not closing and not alone:
            end = re.compile(rf"</{name}\s*>", re.I).search(page, at)
            at = end.end() if end else at
            continue
        if skipped:
            if name == skipped and not alone:
                depth += -1 if closing else 1
            if depth == 0:
                skipped = ""
            continue
        if name in SPACED:
            add(" ")
        if name == "a":
            in_link = int(not closing)
        if name in BLOCK:
            end_line()
            frames += name in FRAME
        if open_marks and not alone:
            if open_marks[-1][0] == "p" and name in BLOCK:
                open_marks.pop()
            for i, mark in enumerate(open_marks):
                if mark[0] == name:
                    mark[1] += -1 if closing else 1
                    if mark[1] == 0:
                        end_line()
                        frames -= name in FRAME
                        del open_marks[i:]
                        break
        if not closing and not alone and name not in ("html", "body") and name not in CENTRE:
            apart = name in APART or name == "header" and not centre
            if (apart or name in MARKED or set_apart(attributes)) and (
                    name == "p" or re.compile(rf"</{name}\s*>", re.I).search(page, at)):
                if apart:
                    skipped, depth = name, 1
                    continue
                if name not in BLOCK:
                    end_line()
                marks += 1
                open_marks.append([name, 1, marks])
        if name in CENTRE:
            centre = max(0, centre + (-1 if closing else 1))
            if centre == int(not closing):
                frames += WINDOW
    end_line()

    # A marked element stays if it holds most of the text and no article stands outside it.
    held, articles = Counter(), Counter()
    for text, inside, around in lines:
        for mark in (0, *around):
            held[mark] += len(text)
            articles[mark] += len(text) if inside else 0
    left_out = {m for m in held if m and (2 * held[m] <= held[0] or articles[m] < articles[0])}
    kept, was_out = [], False
    for text, inside, around in lines:
        out = bool(left_out.intersection(around))
        if not out:
            kept.append((text, inside))
        elif not was_out:               # one empty line for the whole part
            kept.append(("", False))
        was_out = out
    return kept


def main_text(page: str | None) -> str:
    """The article of a page, one line for each block; empty if there is no text."""
    lines = text_lines(page or "")
    lengths = [len(text) for text, _ in lines] + [0] * WINDOW
    sums = [sum(lengths[i:i + WINDOW]) for i in range(len(lines))]
    threshold = min(SURGE, max(sums, default=0))
    found = []                          # size, inside an article element, surge and lines of each part
    start = 0
    while start < len(lines):
        end = start
        while end < len(lines) and sums[end]:
            end += 1
        if end > start:
            part = [line for line in lines[start:end] if line[0]]
            found.append((sum(lengths[start:end]), any(inside for _, inside in part),
                          max(sums[start:end]) >= threshold, [text for text, _ in part]))
        start = end + 1
    if not found:
        return ""
    largest, hinted, *_ = max(found, key=lambda p: p[:2])
    large = [i for i, (size, inside, surge, _) in enumerate(found)
             if hinted and inside or surge and size >= largest * (LARGE_OUTSIDE if hinted else LARGE)]
    return "\n".join(text for i, (_, inside, surge, texts) in enumerate(found)
                     if i in large or not hinted and surge and large[0] < i < large[-1] for text in texts)


def extract_main_text(pages: DataFrame, column: str = "html") -> DataFrame:
    """Add ``text`` (main text of ``column``, never null) and ``n_chars`` (its code points) to every page.

    Null and empty pages give an empty text; columns of these names are replaced.
    """
    @F.pandas_udf("string")
    def extracted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for pages in batches:
            yield pages.map(main_text, na_action=None)

    return pages.withColumn("text", extracted(F.coalesce(F.col(column), F.lit("")))).withColumn(
        "n_chars", F.length("text").cast("long"))
