"""Extract the main text of web pages by wrappers inferred from the pages of each host.

A page is read as a stream of text tokens, each with the path of elements
around it.  The pages of a host are aligned one after the other into a
union-free regular expression: repeats next to each other become a repeated
group, tokens that some pages lack become optional, and tokens whose strings
differ become text slots.  Partial wrappers are inferred where the pages lie
and then aligned with each other, so no task reads all pages of a host.

The wrapper tells which slots hold content.  Menus, headers, footers, sidebars,
notices, adverts, forms and comments never do.  On pages with an article, the
slots inside of it do.  On others all the rest does, except for strings that the
host repeats on its pages while other slots change.  Pages with the same strings
count as one page, and so do repeats within a page.

Null and empty pages have an empty text.  Pages without a host share one wrapper.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from functools import reduce
from typing import NamedTuple
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import read_table, texts_of
from starweave.session import run_dir

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|textarea|svg|iframe|select|button|title)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<close>/?)(?P<name>[a-z][\w:-]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>?"
    r"|<[!?/][^>]*>?"
    r"|(?P<text>[^<]+|<)", re.S | re.I)
ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track".split())
#: Elements whose end tag may be missing: the next of a kind ends them.
ENDED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                 "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
ARTICLE = frozenset(("article", "main"))
ASIDE = frozenset("nav header footer aside form menu dialog fieldset".split())
ASIDE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer menu modal nav navbar navigation newsletter notice popup promo related search "
    "share sharing sidebar social sponsor sponsored subscribe".split())
#: Words of names that say what a page has, lacks or is about, not what the element is, as in "has-sidebar".
ABOUT_PAGE = frozenset("category format has no tag topic with without".split())
#: Words that may follow the one that names an element, as in "share-buttons" or "sidebar-left".
SHAPES = frozenset(
    "area articles bar block box button buttons container content inner items left link links list outer panel posts "
    "right section slot top unit widget wrap wrapper".split())
LONGEST_REPEAT = 6


class Item(NamedTuple):
    """A text token, or a repeated group with a ``body``.  ``text`` is the string's hash, None for a slot.

    ``pages`` has the hashes of up to two different pages without an article that hold the item.
    """

    key: str
    text: int | None
    pages: tuple[int, ...] = ()
    optional: bool = False
    body: tuple = ()


def names_aside(word: str) -> bool:
    """Whether a class, id or role is that of a menu, advert, comment section or the like.

    As in any English compound, the last word tells what the element is: "post-comments" are comments, but
    "social-media-story" is a story.
    """
    parts = [part for part in re.split(r"[-_]", word) if part]
    if not ABOUT_PAGE.isdisjoint(parts):
        return False
    while len(parts) > 1 and (parts[-1] in SHAPES or parts[-1].isdigit()):
        parts.pop()
    return bool(parts) and parts[-1] in ASIDE_NAMES


def names_of(tag: re.Match) -> list[str]:
    """The classes, id and role of an element."""
    return [word for found in ATTRIBUTE.findall(tag["attributes"]) for word in "".join(found).lower().split()]


def blocks_of(page: str) -> list[tuple[str, str]]:
    """(path, text) of the page's blocks in order; the path starts with "!" for blocks that are never content."""
    open_elements: list[tuple[str, str, bool]] = []
    blocks: list[tuple[str, str]] = []
    parts: list[str] = []
    has_article = False
    # an advert or the like within a line: its element, how many of these are open, and the blocks around it
    skipped: tuple[str, int, int] | None = None

    def end_block() -> None:
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            hidden = "!" if open_elements and open_elements[-1][2] else ""
            blocks.append((hidden + "/".join([label for _, label, _ in open_elements]), text))
        parts.clear()

    def close(name: str) -> None:
        for depth in range(len(open_elements) - 1, -1, -1):
            if open_elements[depth][0] == name:
                del open_elements[depth:]
                return

    for match in TOKEN.finditer(page):
        if match["text"]:
            if not skipped:
                parts.append(match["text"])
            continue
        name = (match["name"] or "").lower()
        if name == "br":
            parts.append(" ")
        if name in INLINE:
            if skipped and name == skipped[0]:
                depth = skipped[1] + (-1 if match["close"] else 1)
                skipped = (name, depth, skipped[2]) if depth else None
            elif not skipped and not match["close"] and match["attributes"] and any(map(names_aside, names_of(match))):
                skipped = (name, 1, len(open_elements))
        if not name or name in INLINE or name == "br":
            continue
        end_block()
        if match["close"]:
            close(name)
            if skipped and len(open_elements) < skipped[2]:
                skipped = None
        elif name not in VOID:
            if name in ENDED_BY_NEXT:
                if open_elements and open_elements[-1][0] in ENDED_BY_NEXT[name]:
                    open_elements.pop()
            elif open_elements and open_elements[-1][0] == "p":
                open_elements.pop()
            names = names_of(match)
            inside = any(opened in ARTICLE for opened, *_ in open_elements)
            has_article |= name in ARTICLE
            aside = name in ASIDE and not (name == "header" and inside) or name not in ("html", "body", "main") and any(
                map(names_aside, names))
            hidden = aside or bool(open_elements) and open_elements[-1][2]
            open_elements.append((name, ".".join([name, *names[:1]]), hidden))
    end_block()
    return [(("+" if has_article else "-") + path, text) for path, text in blocks]


def fold(items: list[Item]) -> list[Item]:
    """Join repeats that lie next to each other into repeated groups."""
    for width in range(1, LONGEST_REPEAT + 1):
        folded, at = [], 0
        while at < len(items):
            body, end = tuple(items[at:at + width]), at + width
            while end + width <= len(items) and all(a.key == b.key for a, b in zip(body, items[end:end + width], strict=True)):
                body = tuple(map(join, body, items[end:end + width]))
                end += width
            if end == at + width:
                folded.append(items[at])
                at += 1
            elif width == 1 and body[0].body:
                folded.append(body[0])
                at = end
            else:
                folded.append(group(body))
                at = end
        items = folded
    return items


def group(body: tuple[Item, ...]) -> Item:
    return Item(f"({' '.join(item.key for item in body)})+", None, (), False, body)


def join(a: Item, b: Item) -> Item:
    """One item for two with the same key: different strings make a slot."""
    pages = a.pages if a.pages == b.pages else tuple(sorted({*a.pages, *b.pages})[:2])
    return Item(a.key, a.text if a.text == b.text else None, pages, a.optional or b.optional,
                tuple(map(join, a.body, b.body)))


def take_groups(items: list[Item], bodies: dict[tuple[str, ...], str]) -> list[Item]:
    """Read single occurrences of known repeated groups as such groups."""
    taken, at = [], 0
    while at < len(items):
        for keys in bodies:
            if tuple(item.key for item in items[at:at + len(keys)]) == keys:
                taken.append(group(tuple(items[at:at + len(keys)])))
                at += len(keys)
                break
        else:
            taken.append(items[at])
            at += 1
    return taken


def align(a: list[Item], b: list[Item]) -> list[Item]:
    """The wrapper of all pages that ``a`` or ``b`` describes."""
    if [item.key for item in a] != [item.key for item in b]:
        bodies = {tuple(part.key for part in item.body): item.key for item in (*a, *b) if item.body}
        a, b = take_groups(a, bodies), take_groups(b, bodies)
    keys = [item.key for item in a], [item.key for item in b]
    if keys[0] == keys[1]:
        return [*map(join, a, b)]
    aligned: list[Item] = []
    for kind, i, i_end, j, j_end in SequenceMatcher(None, *keys, autojunk=False).get_opcodes():
        if kind == "equal":
            aligned += map(join, a[i:i_end], b[j:j_end])
        else:
            aligned += [item._replace(optional=True) for item in (*a[i:i_end], *b[j:j_end])]
    return fold(aligned)


def stream_of(page: str) -> list[Item]:
    blocks = blocks_of(page)
    strings = sorted({f"{path} {text}" for path, text in blocks if path[0] == "-" and path[1:2] != "!"})
    pages = (crc32("\n".join(strings).encode()),) if strings else ()
    return fold([Item(path, crc32(text.encode()), pages) for path, text in blocks])


def dump(wrapper: list[Item]) -> str:
    return json.dumps(wrapper, separators=(",", ":"))


def load(text: str) -> list[Item]:
    def item(key: str, text: int | None, pages: list, optional: bool, body: list) -> Item:
        return Item(key, text, tuple(pages), optional, tuple(item(*part) for part in body))

    return [item(*part) for part in json.loads(text)]


def tokens_of(wrapper: Iterable[Item]) -> Iterator[Item]:
    for item in wrapper:
        yield from tokens_of(item.body) if item.body else (item,)


def content_slots(wrapper: list[Item]) -> tuple[list[str], list[str]]:
    """Paths that hold content, and "path hash" of strings in them that belong to the template."""
    paths, fixed, varies = set(), set(), False
    for item in tokens_of(wrapper):
        has_article, path = item.key[0] == "+", item.key[1:]
        if path.startswith("!"):
            continue
        if not has_article:
            if len(item.pages) > 1 and item.text is None:
                varies = True
            elif len(item.pages) > 1:
                fixed.add(f"{item.key} {item.text}")
        elif not any(label.split(".")[0] in ARTICLE for label in path.split("/")):
            continue
        paths.add(item.key)
    return sorted(paths), sorted(fixed) if varies else []


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host`` and ``wrapper`` (JSON) for ``pages`` with ``host`` and ``html``."""
    def per_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrappers: dict[str, list[Item]] = {}
            for host, page in zip(batch[0].to_pylist(), texts_of(batch[1]), strict=True):
                stream = stream_of(page.decode(errors="replace"))
                wrappers[host] = align(wrappers[host], stream) if host in wrappers else stream
            yield pa.RecordBatch.from_pydict({"host": pa.array([*wrappers], pa.string()),
                                              "wrapper": pa.array([*map(dump, wrappers.values())], pa.string())})

    def together(parts: pd.DataFrame) -> pd.DataFrame:
        wrapper = reduce(align, map(load, sorted(parts["wrapper"])))
        return pd.DataFrame({"host": parts["host"].iloc[:1], "wrapper": [dump(wrapper)]})

    parts = pages.select("host", "html").mapInArrow(per_partition, "host string, wrapper string").distinct()
    # first in parts, as one host may hold a large share of the pages
    parts = parts.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(64))).applyInPandas(
        lambda key, rows: together(rows), "host string, wrapper string")
    return parts.groupBy("host").applyInPandas(together, "host string, wrapper string")


def main_text(page: str, slots: frozenset[str], template: frozenset[str]) -> str:
    """The page's content blocks, an empty line between them."""
    return "\n\n".join(text for path, text in blocks_of(page)
                       if path in slots and not (template and f"{path} {crc32(text.encode())}" in template))


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page."""
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))
    hosted = pages.select("page_id", "url", "html", host.alias("host"))
    folder = run_dir(pages.sparkSession, "wrappers")
    # stored, so that Spark knows their size when it plans the join
    infer_wrappers(hosted).write.parquet(folder)
    wrappers = pages.sparkSession.read.parquet(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[frozenset[str], frozenset[str]]] = {}
        for batch in batches:
            texts = []
            for wrapper, page in zip(batch["wrapper"].to_pylist(), texts_of(batch["html"]), strict=True):
                if wrapper not in known:
                    known = known if len(known) < 1000 else {}
                    known[wrapper] = tuple(map(frozenset, content_slots(load(wrapper))))
                texts.append(main_text(page.decode(errors="replace"), *known[wrapper]))
            yield pa.RecordBatch.from_arrays(
                [batch["page_id"], batch["url"], pa.array(texts, pa.string()), pa.array([*map(len, texts)], pa.int64())],
                ["page_id", "url", "text", "n_chars"])

    return hosted.join(wrappers, "host").select("page_id", "url", "html", "wrapper").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, root, "pages"))
