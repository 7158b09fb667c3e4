"""Extract the main text of web pages by the distribution of text over their lines."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import table

#: Lines in the sliding window whose text lengths are summed.
WINDOW = 3
#: A stretch of text belongs to the article if it has this share of the longest stretch's text.
LEAST_SHARE = 0.2

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(?P<raw>script|style|textarea|template|noscript|iframe|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
                   r"""|<(?P<close>/?)(?P<tag>[a-z][a-z0-9:-]*)(?P<attrs>(?:[^<>"']|"[^"]*"|'[^']*')*)>|<[!?/][^>]*(?:>|\Z)|<[a-z][^>]*(?:>|\Z)|<|[^<]+""", re.S | re.I)
#: So many lines of links in a row are a menu. Fewer can be a heading with its permalink or a source.
MENU_LINES = 3
#: Elements that never hold the article's text.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "menu", "dialog"}
#: Words in a class or id that mark such elements. Those of "has-sidebar" or "comments-open" only tell of the page's layout or state.
ASIDE_NAME = re.compile(r"""\b(?:class|id|role)\s*=\s*["']?[^"'>]*?(?<![a-z])(?<!has[-_])(?<!no[-_])(?<!with[-_])(?<!without[-_])(?:ads?|adverts?|advertisements?|banner|breadcrumbs?|comments?|complementary"""
                        r"""|consent|cookies?|disqus|footer|masthead|menu|nav|navbar|navigation|newsletter|notices?|pagination|popup|promos?"""
                        r"""|related(?![-_]works?\b)|replies|share|sharing|sidebar|social|sponsored|subscribe|toolbar)(?![a-z]|[-_](?:open|closed|enabled|disabled)\b)""", re.I)
#: Those for what readers wrote, which may be longer than the article.
READERS = re.compile(r"(?<![a-z])(?:comments?|disqus|replies)(?![a-z])", re.I)
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
          "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Elements that the next block element ends, if their end tag is missing.
OPEN_ENDED = {"p", "li", "dt", "dd"} | HEADINGS
#: What a head may hold; any other element begins the page's body.
HEAD = {"head", "base", "basefont", "link", "meta"}
#: Elements whose class or id tells of the words in them, as in ``<h2 id="menu">`` or ``<code class="menu">``.
WORDING = HEADINGS | {"abbr", "b", "cite", "code", "dfn", "em", "i", "kbd", "mark", "q", "samp", "strong", "sub", "sup", "time", "var"}
#: A form with a text of so many characters in one piece, a title or an article may be the wrapper of a whole page.
PROSE = 80
#: Elements that are part of the text around them, not a part of the page.
TEXTUAL = OPEN_ENDED | INLINE | {"ul", "ol", "dl", "blockquote", "pre", "figure", "figcaption"}


def named_aside(m: re.Match) -> bool:
    """Whether a start tag's class, id or role names a part of the page that holds no article."""
    return m["tag"].lower() not in WORDING and ASIDE_NAME.search(m["attrs"]) is not None


def outline(tokens: list[re.Match]) -> tuple[set[int], dict[int, int]]:
    """Places of the elements that hold the article although their class or id names something else, and the parent of each text.

    The former have most of the text around them, or a fair share of it and all elements marked as articles. Around them is
    the nearest article or the page; text of links and menus doesn't count. Readers' comments must also hold the page's title.
    So do forms, as some pages lie in one as a whole.
    A text's parent is the place of the nearest element that is more than a paragraph, list or quotation.
    """
    opened: list[tuple[str, int, int, int, int, int, int, int]] = []  # tag, place, places of what is around and of the parent, and the counts before it
    parents: dict[int, int] = {}
    text = articles = titles = prose = 0
    count: Counter[str] = Counter()
    sizes: dict[int, int] = {}
    named: list[tuple[int, int, int]] = []
    kept: set[int] = set()

    def end(left: int) -> None:
        nonlocal text
        while len(opened) > left:
            tag, i, around, _, text_before, articles_before, titles_before, prose_before = opened.pop()
            count[tag] -= 1
            sizes[i] = text - text_before
            whole = tag == "form" and (articles, titles, prose) != (articles_before, titles_before, prose_before)
            apart = tag in ASIDE and not whole or tag == "a"
            if whole or named_aside(tokens[i]):
                if tag == "main":
                    kept.add(i)
                elif titles > titles_before or not READERS.search(tokens[i]["attrs"]):
                    named.append((i, around, articles - articles_before))
                else:
                    apart = True
            if apart:
                text = text_before

    for i, m in enumerate(tokens):
        if m["tag"] is None:
            size = len(m[0].strip()) if m[0][0] != "<" else 0
            text += size
            prose += size >= PROSE
            parents[i] = opened[-1][3] if opened else -1
            continue
        tag = m["tag"].lower()
        if opened and (tag not in INLINE and opened[-1][0] in OPEN_ENDED or opened[-1][0] == "head" and not m["close"] and tag not in HEAD):
            end(len(opened) - 1)
        if m["close"]:
            if not count[tag]:
                continue
            # an inline element ends only inside its block
            at = next((k for k in range(len(opened) - 1, -1, -1) if opened[k][0] == tag or tag in INLINE and opened[k][0] not in INLINE), -1)
            if at >= 0 and opened[at][0] == tag:
                end(at)
        elif tag not in VOID:
            around = -1 if not opened else opened[-1][1 if opened[-1][0] in ("article", "main") else 2]
            count[tag] += 1
            parent = i if tag not in TEXTUAL else opened[-1][3] if opened else -1
            opened.append((tag, i, around, parent, text, articles, titles, prose))
            articles += tag in ("article", "main") and not named_aside(m)
            titles += tag in ("h1", "main")
    end(0)
    sizes[-1] = text
    return kept | {i for i, around, inside in named if sizes[i] > sizes[around] * (LEAST_SHARE if inside == articles > 0 else 0.5)}, parents


def lines(html: str) -> tuple[list[tuple[str, int, int]], bool]:
    """The page as lines of (text, length that counts, parent), and whether it marks its article.

    Each block element begins a line. Menus, adverts and the like add no lines. What counts as length 0 is
    text outside the article where the page marks one. Elsewhere, ``MENU_LINES`` or more lines of nothing but links count as 0 too;
    a heading is no such line.
    """
    found: list[tuple[str, int, int, bool, bool]] = []
    words: list[str] = []
    linked = 0
    skip, depth = "", 0  # the element being left out, and how many of its name are open
    link, heading, article, marked = False, False, 0, False
    tokens = list(TOKEN.finditer(html))
    kept, parents = outline(tokens)
    parent = -1

    def end_line(aside: bool) -> None:
        nonlocal linked, link
        text = " ".join(unescape("".join(words)).split())
        if text and not aside:
            found.append((text, len(text), parent, article > 0, not heading and linked >= len("".join("".join(words).split())) > 0))
        if text:
            link = False  # its end tag may be missing
        words.clear()
        linked = 0

    for i, m in enumerate(tokens):
        tag = m["tag"]
        if tag is None:
            text = m[0]
            if text[0] != "<" or text == "<":
                words.append(text)
                parent = parents[i] if text.strip() else parent
                linked += len("".join(text.split())) if link else 0
            continue
        tag, closing = tag.lower(), bool(m["close"])
        if skip:
            if tag == skip:
                depth += -1 if closing else 1
            if depth == 0 or skip == "head" and not closing and tag not in HEAD or skip in OPEN_ENDED and tag not in INLINE:
                end_line(True)
                skip = ""
                if closing:
                    continue
            elif tag not in INLINE:
                end_line(True)
                continue
            else:
                continue
        named = i not in kept and named_aside(m)
        if tag in INLINE:
            if tag == "a":
                link = not closing and "href" in m["attrs"].lower()
            elif tag == "br":
                words.append(" ")
            if closing or tag in VOID or not named:
                continue
        end_line(False)
        heading = not closing and tag in HEADINGS
        if tag in ("article", "main"):
            marked |= not closing and not named
        if not closing and tag not in VOID and tag not in ("html", "body") and (
                tag in ASIDE and not (tag == "form" and i in kept) or tag == "header" and not article or named):
            skip, depth = tag, 1
        elif tag in ("article", "main"):
            article = max(0, article + (-1 if closing else 1))
    end_line(bool(skip))
    if marked:
        return [(text, n if inside else 0, box) for text, n, box, inside, _ in found], marked
    rows: list[tuple[str, int, int]] = []
    for links, run in groupby(found, key=lambda line: line[4]):
        run = list(run)
        menu = links and len(run) >= MENU_LINES
        rows += [(text, 0 if menu else n, box) for text, n, box, *_ in run]
    return rows, marked


def main_text(html: str | None, window: int = WINDOW, share: float = LEAST_SHARE) -> str:
    """The article's blocks, in page order, one per line.

    Text lengths are summed over a sliding window of lines. A stretch begins where the sum surges from zero
    and ends where it dives back to zero. The stretch with most text is the article, with those that
    have at least ``share`` of its length or a parent element in common with it; where the page marks its article, all stretches in it are kept.
    """
    rows, marked = lines(html or "")
    sums = [0]
    for _, n, _ in rows:
        sums.append(sums[-1] + n)
    half = window // 2
    stretches: list[list[int]] = []
    before = 0
    for i in range(len(rows)):
        around = sums[min(len(rows), i + half + 1)] - sums[max(0, i - half)]
        if around and not before:
            stretches.append([])
        if around and rows[i][1]:
            stretches[-1].append(i)
        before = around
    weight = [sum(rows[i][1] for i in s) for s in stretches]
    least = 0 if marked else share * max(weight, default=0)
    boxes = {rows[i][2] for i in stretches[weight.index(max(weight))]} if weight else set()
    return "\n".join(rows[i][0] for s, n in zip(stretches, weight) if n >= least or any(rows[i][2] in boxes for i in s) for i in s)


def extract(pages: DataFrame) -> DataFrame:
    """(``page_id``, ``url``, ``text``) for each row of ``pages`` (``page_id``, ``url``, ``html``).

    A null or empty page has an empty text. Repeated rows each come out; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(h) for h in batch.column(2).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string())], names=["page_id", "url", "text"])

    return pages.select(F.col("page_id").cast("bigint"), F.col("url").cast("string"), "html").mapInArrow(
        run, "page_id bigint, url string, text string")


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The readable article of every web page, without menus, adverts and other page furniture."""
    return extract(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))
