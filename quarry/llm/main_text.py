"""The main text of web pages, by tag-path ratios.

The blocks of an article share few tag paths (the tags and classes from the
root to a block) and are long and full of punctuation; menus, adverts and the like are
short, or all links. So text, punctuation and links are summed up per path,
smoothed over neighbouring paths with the same parent, and fused into one score. Paths
with a high score hold the article. Tags and class names that say what a part
of a page is for are heeded first."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import slices
from quarry.sources.tables import read_table

#: Share of the best score that a path needs.
LEAST_SHARE = 0.3
#: A path of several blocks that are links for the most part is a menu.
MENU_BLOCKS, MENU_LINKS = 3, 0.8

# Elements that HTML lays out as blocks of their own.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table "
    "tbody td tfoot th thead tr ul xmp".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose content is text up to their end tag, whatever it looks like.
RAW = {t: re.compile(rf"</{t}(?:[\s/][^>]*)?>", re.I) for t in ("script", "style", "title", "textarea", "xmp", "iframe", "noembed", "noframes")}
TEXT_BLOCKS = frozenset("h1 h2 h3 h4 h5 h6 p li dt dd td th pre blockquote caption figcaption summary".split())
ARTICLE = frozenset(("article", "main"))
NOT_ARTICLE = frozenset(
    "head script style title textarea iframe noembed noframes noscript template nav footer aside form button select option dialog menu "
    "object svg canvas audio video search".split())
# Words in class names, ids and roles of parts that are not the article.
NOT_ARTICLE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices "
    "notification alert popup modal overlay newsletter subscribe signup login menu nav navbar navigation breadcrumb breadcrumbs pagination "
    "pager sidebar aside widget complementary footer contentinfo masthead toolbar share sharing social related recommended comment comments "
    "disqus replies search form dialog".split())
# After these, such a word says what a page has, not what the part is.
MODIFIERS = frozenset("has no with without".split())

MARKUP = re.compile(r"<(?:!--|[!?]|/?[a-zA-Z])")
TAG = re.compile(r"""</?([a-zA-Z][^\s/>]*+)((?:[^>"'=]+|=\s*"[^"]*"|=\s*'[^']*'|["'=])*+)>""")
ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")
PURPOSE = frozenset(("class", "id", "role", "hidden", "style"))
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
PUNCTUATION = re.compile(r"[.,;:!?…。、，！？；：]")

# A new element of the key ends an open one of its kind, unless one of the values stands between.
ENDS = {"p": "p", "li": "item", "dt": "item", "dd": "item", "option": "item", "tr": "row", "td": "cell", "th": "cell"}
KINDS = ("p", "item", "row", "cell")
FENCES = {"ul": ("p", "item"), "ol": ("p", "item"), "dl": ("p", "item"), "menu": ("p", "item"), "select": ("item",), "table": KINDS,
          "td": ("p", "item"), "th": ("p", "item"), "caption": ("p",), "button": ("p",), "object": KINDS, "template": KINDS}


@dataclass
class Element:
    """An open element. ``open`` has the depth of the innermost open element
    of each kind that a new one would end."""

    tag: str
    path: int
    dropped: bool
    article: bool
    link: bool
    open: dict[str, int]


@dataclass
class Page:
    """Blocks of a page in order: path, text, characters in links, and whether
    an article element holds it. ``paths`` has the parent path and tag of each path."""

    paths: list[tuple[int, str]] = field(default_factory=lambda: [(-1, "")])
    blocks: list[tuple[int, str, int, bool]] = field(default_factory=list)


def attributes_of(tag: str) -> dict[str, str]:
    """The attributes that tell what a part of a page is for."""
    return {name.lower(): "".join(values) for name, *values in ATTRIBUTE.findall(tag) if name.lower() in PURPOSE}


def names_other_part(attributes: dict[str, str]) -> bool:
    """Whether the attributes of a tag say that it is no part of the article."""
    for name, value in attributes.items():
        if name == "hidden" or name == "style" and re.search(r"display\s*:\s*none", value, re.I):
            return True
        if name != "style":
            for item in value.split():
                words = [w.lower() for w in WORD.findall(item)]
                if words and words[0] not in MODIFIERS and not NOT_ARTICLE_WORDS.isdisjoint(words):
                    return True
    return False


def read_page(html: str) -> Page:
    """Take a page apart into blocks, in time linear in its length. Broken
    markup is read as browsers do for the most part: end tags may lack."""
    page, known, opened = Page(), {}, Counter()
    stack = [Element("", 0, False, False, False, {})]
    pieces: list[str] = []
    linked = at = 0

    def end_block() -> None:
        nonlocal linked
        if pieces:
            if text := " ".join("".join(pieces).split()):
                page.blocks.append((stack[-1].path, text, min(linked, len(text)), stack[-1].article))
            pieces.clear()
            linked = 0

    def close(depth: int) -> None:
        """End the open elements from ``depth`` on."""
        while len(stack) > depth:
            if stack[-1].tag in BLOCKS:
                end_block()
            opened[stack.pop().tag] -= 1

    while at < len(html):
        found = MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        top = stack[-1]
        if text and not top.dropped:
            pieces.append(unescape(text))
            linked += len(text) if top.link else 0
        if not found:
            break
        if not found[0][-1].isalpha():
            closing = "-->" if found[0] == "<!--" else ">"
            end = html.find(closing, found.start() + 2)
            if end < 0:
                break
            at = end + len(closing)
            continue
        tag = TAG.match(html, found.start())
        if not tag:
            break
        at, name = tag.end(), tag[1].lower()
        if found[0][1] == "/":
            if opened[name]:
                depth = len(stack) - 1
                while stack[depth].tag != name:
                    depth -= 1
                close(depth)
            continue
        if name in EMPTY:
            if name == "hr":
                end_block()
            elif name == "br" and not top.dropped:
                pieces.append("\n")
            continue
        if name in RAW:
            end = RAW[name].search(html, at)
            if not end:
                break
            at = end.end()
            continue
        if name in BLOCKS:
            kinds = {"p", ENDS.get(name, "p")} | ({"cell"} if name == "tr" else set())
            if depths := [top.open[kind] for kind in kinds if top.open.get(kind)]:
                close(min(depths))
            end_block()
            top = stack[-1]
        article, path = top.article or name in ARTICLE, top.path
        attributes = attributes_of(tag[2]) if tag[2] and name not in ("html", "body", "a") else {}
        other = name in NOT_ARTICLE or name == "header" and not article or names_other_part(attributes)
        if name in BLOCKS:
            step = top.path, name, attributes.get("class", "")
            if (path := known.get(step, -1)) < 0:
                path = known[step] = len(page.paths)
                page.paths.append(step[:2])
        still_open = top.open
        if name in FENCES or name in ENDS:
            still_open = {k: d for k, d in top.open.items() if k not in FENCES.get(name, ())}
            if name in ENDS:
                still_open[ENDS[name]] = len(stack)
        stack.append(Element(name, path, top.dropped or other, article and not other, top.link or name == "a", still_open))
        opened[name] += 1
    close(1)
    end_block()
    return page


def smoothed(page: Page, values: dict[int, float]) -> dict[int, float]:
    """The value of each path with half its weight, and with a quarter each those
    of the paths before and after it that have the same parent."""
    families, found = defaultdict(list), {}
    for path in values:
        families[page.paths[path][0]].append(path)
    for family in families.values():
        padded = [family[0], *family, family[-1]]
        found |= {b: (values[a] + 2 * values[b] + values[c]) / 4 for a, b, c in zip(padded, padded[1:], padded[2:])}
    return found


def article_paths(page: Page) -> set[int]:
    """The paths that hold the article, by their scores."""
    blocks, chars, marks, links, marked = Counter(), Counter(), Counter(), Counter(), set()
    for path, text, linked, in_article in page.blocks:
        blocks[path] += 1
        chars[path] += len(text)
        marks[path] += len(PUNCTUATION.findall(text))
        links[path] += linked
        if in_article:
            marked.add(path)
    order = list(blocks)
    length, punctuation = (smoothed(page, {p: of[p] / blocks[p] for p in order}) for of in (chars, marks))
    score = {p: length[p] * (1 + punctuation[p]) * (1 - links[p] / chars[p]) for p in order}
    menus = {p for p in order if blocks[p] >= MENU_BLOCKS and links[p] >= MENU_LINKS * chars[p]}
    if marked:
        return marked - menus
    high = {p for p in order if score[p] >= LEAST_SHARE * max(score.values())} - menus
    # headings, lists and tables between the paragraphs are short, but stand in the same part of the page
    holder, inside = _common_path(page, high), {}
    for p in range(len(page.paths)):
        inside[p] = p == holder or inside.get(page.paths[p][0], False)
    whole = page.paths[holder][1] not in ("", "html", "body")
    near = lambda p: inside[p] if whole else page.paths[p][0] == holder
    return high | {p for p in order if p not in menus and near(p) and page.paths[p][1] in TEXT_BLOCKS and links[p] < chars[p] / 2}


def _common_path(page: Page, paths: set[int]) -> int:
    """The longest path that all parents of ``paths`` begin with. A parent
    always has a smaller number than its children."""
    left = {page.paths[p][0] for p in paths} or {0}
    while len(left) > 1:
        last = max(left)
        left.remove(last)
        left.add(page.paths[last][0])
    return max(left.pop(), 0)


def main_text(html: str) -> str:
    """The article of a page: its blocks in order, one a line, with character
    references decoded and white space made single spaces. Empty if none."""
    page = read_page(html)
    if not page.blocks:
        return ""
    chosen, marked = article_paths(page), any(block[3] for block in page.blocks)
    return "\n".join(text for path, text, _, in_article in page.blocks if path in chosen and (in_article or not marked))


def _extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "html"):
        texts = [main_text(html or "") for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url and ``text``, the main text, of every row of ``pages``.
    Null and empty pages and those without an article have an empty text;
    repeated rows stay, and other columns are left out."""
    source = pages.select("page_id", "url", "html")
    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in source.schema.fields[:2])
    return source.mapInArrow(_extracted, f"{kept}, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length."""
    found = extract_main_text(read_table(spark, root, "pages"))
    return found.withColumn("n_chars", F.length("text").cast("bigint"))
