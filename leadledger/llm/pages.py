"""Main text of web pages by consensus of each host.

Pages of one host share a template, so the element that holds the article has the
same path on all of them.  Every page scores its containers by the text outside
links in them; the scores are votes for paths of tags and classes (digits generalised),
summed for each host.  Each page is then read again and gives the text below the host's winning path,
or below its own best container where it has no such path, with what stands beside that and is article text too.

Names such as `sidebar` or `widget` mark what surrounds an article, but also stand in the names of articles' own
containers.  They take an element out only if all that is so named is short or mostly links, and else lower its votes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .text import pieces

TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""", re.S)
NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
#: Tags that have no end.
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
#: Tags that stand inside a line of text; all others begin and end a block.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Tags whose content is not markup.
RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
#: Tags, and words in class, id or role, of what surrounds an article.
AROUND = RAW | {"aside", "button", "dialog", "footer", "form", "head", "header", "menu", "nav", "select", "svg"}
AROUND_NAME = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|alert|aside|banner|breadcrumbs?|comments?|complementary|contentinfo|cookies?|consent|disqus|"
    r"footer|form|gdpr|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|notification|outbrain|pager|"
    r"pagination|popup|promo\w*|related|replies|responses|search|share|sharing|sidebar|signup|social|sponsor\w*|subscribe|"
    r"taboola|toolbar|widget)(?:$|[\s_-]|\d)", re.I)
#: Names of what readers wrote, which can be long.
READERS = re.compile(r"(?:comments|replies|responses|comments?[_-](?:area|list|section)|disqus[\w-]*)", re.I)
#: Text under a name is short below so many characters, or below this part of the page's text.
SHORT, SHORT_PART = 200, 0.25
#: Votes for text under a name; characters of a paragraph that is article text beside the winning container.
NAMED_WORTH, PARAGRAPH = 0.5, 80
#: A tag of the first kind ends an open one of the second kind at once.
CLOSES = {"p": {"p"}, "li": {"li"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
          "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}}
ENDS_P = {"address", "article", "aside", "blockquote", "div", "dl", "fieldset", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
          "header", "hr", "main", "nav", "ol", "pre", "section", "table", "ul"}


class Element:
    def __init__(self, tag: str, parent: Element | None, names: str = ""):
        self.tag, self.parent = tag, parent
        classes = ".".join(sorted(re.sub(r"\d+", "#", names).lower().split())[:3])
        self.path = (f"{parent.path}>" if parent else "") + tag + (f".{classes}" if classes else "")
        signs = [] if tag in ("html", "body", "main", "article") else [n for n in names.lower().split() if AROUND_NAME.search(n)]
        # What stands inside a line is short.
        self.around = bool(parent and parent.around) or tag in AROUND or bool(signs) and tag in INLINE or any(map(READERS.fullmatch, signs))
        #: The names, of this element and those around it, that may mark what surrounds an article.
        self.signs: list[list[str]] = (parent.signs if parent else []) + ([signs] if signs else [])


def without_surroundings(blocks: list[tuple[Element, str, int]]) -> list[tuple[Element, str, int]]:
    """The blocks without those in an element whose names all stand for little text or mostly links on this page.  Main
    headings stay, and so does everything where nothing else is left."""
    sizes: dict[str, list[int]] = defaultdict(lambda: [0, 0])
    for element, text, linked in blocks:
        for name in {name for signs in element.signs for name in signs}:
            sizes[name][0] += len(text)
            sizes[name][1] += linked
    least = max(SHORT, SHORT_PART * sum(len(text) for _, text, _ in blocks))
    minor = {name for name, (size, linked) in sizes.items() if size < least or 2 * linked > size}
    kept = [(element, text, linked) for element, text, linked in blocks
            if element.tag == "h1" and 2 * linked <= len(text) or not any(minor.issuperset(signs) for signs in element.signs)]
    return kept or [block for block in blocks if 2 * block[2] <= len(block[1])]


def blocks_of(html: str) -> list[tuple[Element, str, int]]:
    """The page's blocks of text outside menus, adverts and the like, in order: the element around each, its text
    and how many of its characters are in links.  Missing end tags end with the element around them."""
    top = Element("", None)
    stack, blocks, parts, linked, at = [top], [], [], 0, 0

    def flush() -> None:
        nonlocal linked
        text = " ".join(unescape("".join(parts)).split())
        if text:
            holder = next(e for e in reversed(stack) if e.tag not in INLINE)
            blocks.append((holder, text, linked))
        parts.clear()
        linked = 0

    while at < len(html):
        found = TAG.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not stack[-1].around:
            parts.append(text)
            if any(e.tag == "a" for e in stack):
                linked += len(text)
        if not found:
            break
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            continue
        if tag == "br":
            parts.append(" ")
        elif found[1]:
            if any(e.tag == tag for e in stack):
                if tag not in INLINE:
                    flush()
                while stack.pop().tag != tag:
                    pass
        else:
            if tag not in INLINE:
                flush()
                ends = CLOSES.get(tag, set()) | ({"p"} if tag in ENDS_P else set())
                open_blocks = [k for k, e in enumerate(stack) if e.tag not in INLINE]
                if stack[open_blocks[-1]].tag in ends:
                    del stack[open_blocks[-1]:]
            if tag in VOID:
                continue
            names = " ".join(a or b or c for _, a, b, c in NAMES.findall(found[3])) if "=" in found[3] else ""
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(html, at)
                at = end.end() if end else len(html)
            elif not found[3].endswith("/") or tag not in ("svg", "path"):
                stack.append(Element(tag, stack[-1], names))
    flush()
    return without_surroundings(blocks)


def container_scores(blocks: list[tuple[Element, str, int]]) -> dict[str, float]:
    """Score of each path by its text outside links: all of what stands directly in it or its paragraphs, a part of
    what is deeper.  `article` and `main` count the whole text below them and a little more."""
    scores: dict[str, float] = defaultdict(float)
    for element, text, linked in blocks:
        worth, share = max(0, len(text) - 2 * linked) * (NAMED_WORTH if element.signs else 1), 1.0
        if element.tag in ("p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "blockquote", "pre", "td", "dd", "dt"):
            element = element.parent
        while element is not None and element.tag:
            scores[element.path] += worth * (1.2 if element.tag in ("article", "main") else share)
            element, share = element.parent, share * 0.7
    return scores


def best(scores: dict[str, float]) -> str | None:
    return min(scores, key=lambda path: (-scores[path], path), default=None)


def is_below(element: Element, path: str) -> bool:
    return element.path == path or element.path.startswith(f"{path}>")


def widened(blocks: list[tuple[Element, str, int]], path: str) -> str:
    """`path`, or the one around it as long as most of the text that this adds is headings and paragraphs of an article."""
    named = min(len(element.signs) for element, _, _ in blocks if is_below(element, path))
    while ">" in path and path.rsplit(">", 1)[1].split(".")[0] not in ("article", "main", "body"):
        wider = path.rsplit(">", 1)[0]
        added = [block for block in blocks if is_below(block[0], wider) and not is_below(block[0], path)]
        article = sum(len(text) for element, text, linked in added if 4 * linked <= len(text) and (
            element.tag in HEADINGS or len(text) >= PARAGRAPH and len(element.signs) <= named))
        if 4 * article < 3 * sum(len(text) for _, text, _ in added):
            break
        path = wider
    return path


def text_below(blocks: list[tuple[Element, str, int]], path: str | None) -> str:
    """Text of the blocks below `path` and of the article text around it, one a line; empty where nothing is below `path`."""
    if path is None or not any(is_below(element, path) for element, _, _ in blocks):
        return ""
    path = widened(blocks, path)
    return "\n".join(text for element, text, _ in blocks if is_below(element, path))


def host_of(url: Column) -> Column:
    """The host of a URL in lower case; empty where there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1), F.lit(""))


def host_paths(pages: DataFrame) -> DataFrame:
    """(host, path): the path that gets the most votes on each host of `pages` (url, html)."""

    def vote(batches):
        for batch in pieces(batches, "html"):
            votes: dict = defaultdict(float)
            for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist()):
                for path, score in container_scores(blocks_of(html or "")).items():
                    votes[host, path] += score
            hosts, paths = zip(*votes) if votes else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(hosts, pa.string()), pa.array(paths, pa.string()), pa.array(votes.values(), pa.float64())],
                                             names=["host", "path", "votes"])

    votes = pages.select(host_of(F.col("url")).alias("host"), "html").mapInArrow(vote, "host string, path string, votes double")
    total = votes.groupBy("host", "path").agg(F.round(F.sum("votes"), 3).alias("votes"))
    return total.groupBy("host").agg(F.min_by("path", F.struct(-F.col("votes"), "path")).alias("path"))


def extract_text(pages: DataFrame, paths: DataFrame) -> DataFrame:
    """`pages` (url, html, ...) without html and with text, the main text: blocks in page order, one a line, white space within
    each as one space.  Null, empty and text-free pages give an empty text.  A column named text is replaced."""
    kept = [f.name for f in pages.schema if f.name not in ("html", "text")]

    def extract(batches):
        for batch in pieces(batches, "html"):
            texts = []
            for html, path in zip(batch.column("html").to_pylist(), batch.column("_path").to_pylist()):
                blocks = blocks_of(html or "")
                texts.append(text_below(blocks, path) or text_below(blocks, best(container_scores(blocks))))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(texts, pa.string())], names=[*kept, "text"])

    named = paths.select(F.col("host").alias("_host"), F.col("path").alias("_path"))
    placed = pages.join(named, host_of(pages["url"]) == F.col("_host"), "left").select(*kept, "html", "_path")
    return placed.mapInArrow(extract, pages.select(*kept).schema.add("text", "string"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page, with its number of characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages, host_paths(pages)).withColumn("n_chars", F.length("text").cast("long"))
