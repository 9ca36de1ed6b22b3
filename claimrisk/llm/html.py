"""Main text of web pages by the distribution of text over lines."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimrisk.llm.storage import schema_of
from claimrisk.llm.words import slices

_TAG = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<svg\b[^<>]*/>"
    r"|<(?P<raw>script|style|title|textarea|noscript|template|svg|iframe|select|button)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"""|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"|<(?P<end2>/?)(?P<name2>[a-z][^\s/>]*)[^>]*>"
    r"|<[!?/][^>]*>", re.S | re.I)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|aria-hidden\s*=\s*["']?true|display\s*:\s*none""", re.I)

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr img".split())
#: Elements whose text isn't part of an article.
ASIDE = frozenset("nav footer aside form menu dialog".split())
#: Words that say the same of any element if a class, id or role consists of them.
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus footer login menu modal nav navbar navigation newsletter notice pagination popup promo promoted related "
    "replies search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside those without changing what they say. Others may: "has-sidebar" is no sidebar.
_PLACES = frozenset("left right top bottom site global primary secondary block box bar list links item section area".split())
#: Remarks can be longer than the article, so their length doesn't make them part of it.
_REMARKS = frozenset("comment comments disqus replies".split())
_NO_WRAPPERS = frozenset("nav footer header menu dialog".split())
#: Elements that end an open one of the same kind, unless one of the containers lies between.
_SELF_CLOSING = {"li": ("ul", "ol", "menu"), "dt": ("dl",), "dd": ("dl",), "tr": ("table",), "td": ("tr", "table"),
                 "th": ("tr", "table"), "option": ("select",)}


def _listed_words(attributes: str) -> set[str]:
    """The words for asides in classes, ids and roles that consist of nothing else."""
    found: set[str] = set()
    for name in " ".join(a or b or c for a, b, c in _NAMES.findall(attributes)).lower().split():
        words = set(re.findall("[a-z]+", name))
        if words <= ASIDE_NAMES | _PLACES:
            found |= words & ASIDE_NAMES
    return found


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body", "main", "article"):
        return False
    return bool(_listed_words(attributes) or _HIDDEN.search(attributes))


def _tags(page: str) -> tuple[list[re.Match], int]:
    """The tags of a page, and where its last text ends.

    Nothing is looked for behind the last ``>``, so that unfinished tags don't cost a search each. Text there belongs to
    a comment or script that is still open.
    """
    stop = page.rfind(">") + 1
    tags = list(_TAG.finditer(page, 0, stop))
    if tags and tags[-1].end() == stop:
        last = tags[-1][0]
        if last.startswith("<!--") and not (last.endswith("-->") and len(last) > 6) or tags[-1]["raw"] and not re.search(
                rf"</{tags[-1]['raw']}\s*>\Z", last[-100:], re.I):
            return tags, stop
    return tags, len(page)


def page_lines(page: str) -> list[tuple[str, int, bool]]:
    """The lines that block elements make of a page: text, characters outside links, whether in an article.

    Text in menus, forms, notices and the like leaves empty lines. If no article stands outside of them, an
    element that holds one or most of the page's text is kept as a wrapper.
    """
    lines: list[tuple[str, int, bool, int]] = []
    text: list[str] = []
    open_: list[tuple[str, int, bool]] = []  # element, innermost aside around its text or -1, in an article
    named: Counter[str] = Counter()  # open elements by name
    outer: list[int] = []  # per aside, the one around it or -1
    apart: list[bool] = []  # per aside, whether it or one around it can't be a wrapper around the article
    alone: list[bool] = []  # per aside, whether it can't be one by itself
    whole: set[int] = set()  # asides that hold an article
    plain = links = 0

    def close_line() -> None:
        nonlocal plain
        lines.append((" ".join("".join(text).split()), plain, *((open_[-1][2], open_[-1][1]) if open_ else (False, -1))))
        text.clear()
        plain = 0

    at = 0
    tags, stop = _tags(page)
    for tag in [*tags, None]:
        part = page[at:tag.start() if tag else stop]
        if part:
            part = html.unescape(part)
            text.append(part)
            plain += 0 if links else len(part.strip())
        if not tag:
            break
        at = tag.end()
        name = (tag["name"] or tag["name2"] or "").lower()
        if not name:
            continue
        end = bool(tag["end"] or tag["end2"])
        if name == "a":
            links = 0 if end else 1
        article = bool(open_) and open_[-1][2]
        if name in INLINE and (end or not tag["attributes"] or not _is_aside(name, tag["attributes"], article)):
            if not (end and named[name]):
                continue
        close_line()
        if end:
            while named[name]:
                closed = open_.pop()[0]
                named[closed] -= 1
                if closed == name:
                    break
            continue
        if name in VOID:
            continue
        if open_ and open_[-1][0] == "p":
            open_.pop()
            named["p"] -= 1
        for i in range(len(open_) - 1, -1, -1):
            if name not in _SELF_CLOSING or open_[i][0] in _SELF_CLOSING[name]:
                break
            if open_[i][0] == name:
                named.subtract(o[0] for o in open_[i:])
                del open_[i:]
                break
        aside, article = open_[-1][1:] if open_ else (-1, False)
        attributes = tag["attributes"] or ""
        if name in ("article", "main"):
            article = True
            around = aside if aside < 0 or not apart[aside] else -1
            while around >= 0 and around not in whole:
                whole.add(around)
                around = outer[around]
        elif _is_aside(name, attributes, article):
            alone.append(name in _NO_WRAPPERS or not _REMARKS.isdisjoint(_listed_words(attributes)))
            apart.append(alone[-1] or aside >= 0 and apart[aside])
            outer.append(aside)
            aside = len(outer) - 1
        open_.append((name, aside, article))
        named[name] += 1
    close_line()
    sizes = [0] * len(outer)
    for _, n, _, aside in lines:
        if aside >= 0:
            sizes[aside] += n
    for i in range(len(outer) - 1, -1, -1):  # an aside comes after those around it
        if outer[i] >= 0:
            sizes[outer[i]] += sizes[i]
    total = sum(n for _, n, _, _ in lines)
    if any(own and article and aside < 0 for own, _, article, aside in lines):
        whole.clear()  # the article stands outside all asides, and those in asides are teasers
    else:
        whole.update(i for i, n in enumerate(sizes) if 2 * n > total and not alone[i])
    shown = [False] * len(outer) + [True]  # the last one is for text outside of asides
    for i, around in enumerate(outer):
        shown[i] = i in whole and shown[around]
    return [(own, n, article) if shown[aside] else ("", 0, article) for own, n, article, aside in lines]


def main_text(page: str, window: int = 3, surge: int = 80) -> str:
    """The text between surge and dive points, joined by single spaces.

    The characters outside links are summed over ``window`` lines with text, from each one on. Text starts to
    count where the sum rises above ``surge``, and stops where it falls to 0. If no sum is that high, the highest
    one is the surge. Each line of an article weighs ``surge`` more, so that short ones count there. Sums end where
    an article begins or ends, and text beside it counts if it has a surge of its own.
    """
    lines = [line for line in page_lines(page) if line[0]]
    weight = np.array([n + surge * article for _, n, article in lines], dtype=np.int64)
    if not weight.any():
        return ""
    bounds = [0, *(np.flatnonzero(np.diff([article for _, _, article in lines])) + 1).tolist(), len(lines)]
    sums = [np.convolve(weight[a:b], np.ones(window, dtype=np.int64))[window - 1:] for a, b in zip(bounds, bounds[1:])]
    level, kept = min(surge, max(s.max() for s in sums) - 1), []
    for start, totals in zip(bounds, sums):
        inside, begun, part = False, False, []
        for (text, _, _), own, total in zip(lines[start:], weight[start:], totals):
            inside = total > 0 if inside else total > level
            if not inside:
                part = []
            elif own or begun:
                part.append(text)  # lines of links alone count only between lines of text
                if own:
                    begun = True
                    kept += part
                    part = []
    return " ".join(kept)


def extract_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """The id and main ``text`` of every whole page, one row per input row.

    Character references are decoded and white space becomes single spaces. Null, empty and textless pages
    give an empty text. Ids may be null or repeat; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = pa.array([main_text(page or "") for page in batch.column(1).to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), texts], names=["id", "text"])

    return pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html")).mapInArrow(
        run, schema_of(pages, id_col, "text string")).withColumnRenamed("id", id_col)
