"""Extracting a web page's main text as its highest-scoring stretch.

A page is read as a row of words and tags.  Words score above zero, tags
below, so the contiguous stretch with the largest sum is where words stand
close together: the article.  One linear scan finds it.  The scores are
learned from labelled pages, for which pages that mark their article with
an ``article`` element serve; the mark itself is not used as a feature.

Elements that name themselves as something else (menus, adverts, reader
comments and so on) are left out before the scan, also inside the article.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.llm.texts import with_results

#: Elements whose content is not markup; it ends at their own end tag only.
RAW = frozenset("script style textarea title noscript template iframe noembed noframes xmp".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Tags inside a block of text; every other tag begins a new block.
INLINE = frozenset("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt
    ruby s samp small span strike strong sub sup time tt u var wbr""".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre figcaption hr".split())
LISTS = frozenset("ul ol li dl dt dd table thead tbody tfoot tr td th caption figure details summary".split())

#: Elements that never belong to the article.
OTHER_PARTS = frozenset("nav footer aside form button select dialog menu head svg math object audio video canvas".split())
#: Words in a class, id or role by which other parts of a page are called.
OTHER_NAMES = frozenset("""ad ads advert adverts advertisement advertising adsense adslot sponsor sponsored promo promotion
    sidebar widget widgets comment comments disqus respond replies cookie cookies consent gdpr notice notification
    newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs pagination pager footer masthead
    topbar toolbar share sharing social related recommended popup modal overlay banner contentinfo complementary search
    copyright""".split())
#: Parts that hold the title when they stand in the article, and the site's name elsewhere.
HEADERS = frozenset(["header"])

#: Scores before learning: a word, a word in a link, and tags by kind.
KINDS = {"word": 1.0, "linked word": 0.2, "inline": -0.02, "text block": -0.2, "list": -0.8, "container": -6.0}
_ID = {kind: i for i, kind in enumerate(KINDS)}
SMALLEST = 0.01
#: Labelled pages that scores are learned from, at most, and the length of one.
TRAINING_PAGES = 500
TRAINING_CHARACTERS = 1_000_000
PASSES = 5

_TAG = re.compile(r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>|!--|[!?/])""")
_NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_RAW_END = {name: re.compile(f"</{name}(?=[\\s/>])", re.IGNORECASE) for name in RAW}


@dataclass
class Tag:
    name: str
    attributes: str
    closes: bool
    end: int = -1


def read_page(page: str) -> list[str | Tag]:
    """The texts and tags of a page in order, without comments and the content of raw elements.

    Every start tag that is closed later has the position of its end tag.
    """
    parts: list[str | Tag] = []
    opened: dict[str, list[Tag]] = defaultdict(list)
    at = begin = 0
    while found := _TAG.search(page, at):
        if found.start() > begin:
            parts.append(page[begin:found.start()])
        at = found.end()
        if not found[2]:
            comment = found.group() == "<!--"
            stop = page.find("-->" if comment else ">", at - 2 * comment)
            begin = at = len(page) if stop < 0 else stop + (3 if comment else 1)
            continue
        tag = Tag(found[2].lower(), found[3], bool(found[1]))
        if tag.closes:
            if opened[tag.name]:
                opened[tag.name].pop().end = len(parts)
        elif tag.name in RAW:
            stop = _RAW_END[tag.name].search(page, at)
            at = stop.start() if stop else len(page)
            tag.end = len(parts)
        elif tag.name not in VOID:
            opened[tag.name].append(tag)
        parts.append(tag)
        begin = at
    if begin < len(page):
        parts.append(page[begin:])
    return parts


def _called(attributes: str, names: frozenset[str]) -> bool:
    """Whether a class, id or role has one of ``names`` as a word, other than as in ``with-sidebar``."""
    for groups in _NAMES.findall(attributes):
        for name in "".join(groups).split():
            words = re.findall("[A-Z]?[a-z]+|[A-Z]+", name)
            if words and words[0].lower() not in ("with", "has", "no") and any(w.lower() in names for w in words):
                return True
    return False


def _is_other_part(tag: Tag, in_article: bool) -> bool:
    if tag.name in OTHER_PARTS:
        return True
    if tag.name in ("html", "body", "main") or not tag.attributes and tag.name not in HEADERS:
        return False
    if not in_article and (tag.name in HEADERS or _called(tag.attributes, HEADERS)):
        return True
    return _called(tag.attributes, OTHER_NAMES) or bool(_HIDDEN.search(tag.attributes))


@dataclass
class Page:
    """What remains of a page: kind and size of every part, its text and block, and the marked article's range."""

    kinds: np.ndarray
    sizes: np.ndarray
    texts: list[str]
    blocks: np.ndarray
    article: tuple[int, int] | None


def _size(text: str) -> int:
    """Words of a text; a long run without spaces counts as several."""
    return max(len(text.split()), len(text) // 12)


def parse(page: str) -> Page:
    """Read a page and leave out the parts that are not the article's by name."""
    parts = read_page(page)
    kinds, sizes, texts, blocks = [], [], [], []
    articles: list[tuple[int, int]] = []
    marks: list[tuple[int, int]] = []
    block = links = 0
    i = 0
    while i < len(parts):
        part = parts[i]
        i += 1
        if isinstance(part, str):
            text = html.unescape(part)
            kinds.append(_ID["linked word" if links else "word"])
            sizes.append(_size(text))
            texts.append(text)
            blocks.append(block)
            continue
        while marks and marks[-1][0] < i:
            articles.append((marks.pop()[1], len(kinds)))
        if part.name in RAW:
            continue
        if not part.closes and _is_other_part(part, bool(marks)):
            # An element that is never closed reaches to the next block only.
            stop = part.end
            if stop < 0 and part.name not in VOID:
                stop = next((k for k in range(i, len(parts)) if isinstance(parts[k], Tag)
                             and parts[k].name not in INLINE), len(parts)) - 1
            i = max(i, stop + 1)
            block += part.name not in INLINE
            continue
        if part.name == "a":
            links = 0 if part.closes else part.end >= 0
        if part.name in INLINE:
            kind = "inline"
        else:
            block += 1
            kind = "text block" if part.name in TEXT_BLOCKS else "list" if part.name in LISTS else "container"
        kinds.append(_ID[kind])
        sizes.append(1)
        texts.append(" " if part.name == "br" else "")
        blocks.append(block)
        if part.name in ("article", "main") and part.end >= 0:
            marks.append((part.end, len(kinds)))
    articles += [(start, len(kinds)) for _, start in marks]
    inner = [a for a in articles if not any(b != a and a[0] <= b[0] and b[1] <= a[1] for b in articles)]
    return Page(np.array(kinds, dtype="int64"), np.array(sizes, dtype="float64"), texts, np.array(blocks, dtype="int64"),
                inner[0] if len(inner) == 1 else None)


def best_stretch(scores: np.ndarray) -> tuple[int, int]:
    """Start and end of the contiguous stretch with the largest sum; empty if no score is above zero."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    gains = sums - np.minimum.accumulate(sums)
    end = int(gains.argmax())
    if gains[end] <= 0:
        return 0, 0
    return int(sums[:end].argmin()), end


def main_text(page: str, weights: np.ndarray) -> str:
    """The blocks of the best stretch, one per line, with white space inside a block turned into one space."""
    read = parse(page)
    start, end = best_stretch(weights[read.kinds] * read.sizes)
    lines: dict[int, list[str]] = defaultdict(list)
    for text, block in zip(read.texts[start:end], read.blocks[start:end].tolist()):
        lines[block].append(text)
    return "\n".join(filter(None, (" ".join("".join(pieces).split()) for pieces in lines.values())))


def fit(pages: Iterator[tuple[list[int], list[float], int, int]]) -> np.ndarray:
    """Learn a score per kind from pages given as kinds, sizes, and the article's start and end.

    Whenever the best stretch is not the article, the scores move towards
    what only the article holds and away from what only the stretch holds.
    The mean over all steps is returned.
    """
    pages = [(np.array(k), np.array(s), a, b) for k, s, a, b in pages]
    weights = np.array(list(KINDS.values()))
    words = np.array(["word" in kind for kind in KINDS])
    total, steps = weights.copy(), 1
    for _ in range(PASSES):
        for kinds, sizes, start, end in pages:
            found = best_stretch(weights[kinds] * sizes)
            inside = np.zeros(len(kinds))
            inside[start:end] += 1
            inside[found[0]:found[1]] -= 1
            move = np.bincount(kinds, inside * sizes, len(KINDS))
            if np.abs(move[words]).sum():
                weights = weights + 0.1 * move / np.abs(move).max()
                weights = np.where(words, np.maximum(weights, SMALLEST), np.minimum(weights, -SMALLEST))
            total += weights
            steps += 1
    return total / steps


def learn_weights(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> np.ndarray:
    """Learn the scores from up to ``training_pages`` different pages that mark their article.

    The pages are picked by a hash of ``html``.  Only their kinds of parts
    reach the driver; pages over ``TRAINING_CHARACTERS`` are not learned
    from.  Without such pages the scores are those of ``KINDS``.
    """
    marked = pages.select(F.col("html").alias("text"), F.xxhash64("html").alias("digest")).where(
        F.contains(F.lower("text"), F.lit("<article")) & (F.char_length("text") <= TRAINING_CHARACTERS))
    picked = [r.digest for r in marked.select("digest").distinct().orderBy("digest").limit(training_pages).collect()]
    if not picked:
        return np.array(list(KINDS.values()))

    def run(texts: list[bytes]) -> dict[str, object]:
        read = [parse(t.decode()) for t in texts]
        return {"kinds": [p.kinds for p in read], "sizes": [p.sizes for p in read],
                "start": [p.article and p.article[0] for p in read], "end": [p.article and p.article[1] for p in read]}
    chosen = marked.where(F.col("digest") <= picked[-1]).dropDuplicates(["digest"])
    made = with_results(chosen, run, "kinds array<long>, sizes array<double>, start long, end long", keep=["digest"])
    return fit((r.kinds, r.sizes, r.start, r.end) for r in made.where("start is not null").orderBy("row").collect())


def extract_main_text(pages: DataFrame, weights: np.ndarray) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` (its code points) of every page.

    The main text is the article without menus, headers, footers,
    sidebars, notices, adverts, forms, scripts and reader comments.
    Character references are decoded.  NULL and empty pages, and pages
    without words, have an empty text.  Rows are treated one by one, so
    missing and repeated ids are kept as they are.
    """
    def run(texts: list[bytes]) -> dict[str, object]:
        made = [main_text(t.decode(), weights) for t in texts]
        return {"text": made, "n_chars": list(map(len, made))}
    source = pages.select("page_id", "url", F.col("html").alias("text"))
    return with_results(source, run, "text string, n_chars long", keep=["page_id", "url"]).select(
        "row.page_id", "row.url", "text", "n_chars")
