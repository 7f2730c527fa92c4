"""The main text of web pages, found by wrapper induction.

Pages of one host share a template. Their DOM trees are aligned by simple tree matching, which
pairs equal nodes level by level in the order that matches most, into one wrapper per host. A node
of the wrapper that says the same on every page is template; one whose text varies is a slot. The
slot subtree that holds most running text is the content. Everything in it is returned, apart from
parts whose own markup names them as something else (menus, forms, adverts, comments ...) and, outside
``article`` elements, blocks that say the same in the same place on most pages of the host. A class or
id name doesn't count where the wrapper shows that nearly all varying text of the host is in that part.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from html import unescape
from zlib import crc32

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlekit.llm.storage import stored

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg".split())
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
#: Elements, ARIA roles and words of class or id names that mark something other than the article.
ASIDE = frozenset("head nav header footer aside form button select dialog menu".split()) | RAW
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert".split())
NAMES = frozenset("ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
                  "cookies disqus footer header masthead menu modal nav navbar navigation newsletter notice popup promo "
                  "related replies share sharing sidebar social sponsor sponsored subscribe widget".split())
CLOSES_P = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr main menu "
                     "nav ol p pre section table ul".split())
#: Class names such as "no-sidebar" describe a page's layout, and "related-work" is a section of an article.
_LAYOUT = re.compile(r"(?<![a-z])(?:(?:no|without|hide|has|with)[-_]+[a-z]+|related[-_]+work\b)")
#: Deeper elements become siblings, as in browsers, so that no page is too deep to walk through.
DEEPEST = 150
_SAME_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
              "th": {"td", "th"}, "option": {"option"}}
#: A quote that never closes is an ordinary character. Groups are possessive, so no character is tried twice.
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+'|[\"'])*+)(?:>|\Z)"
                    r"|<[!?][^>]*+(?:>|\Z)", re.S)
_ATTRIBUTE = re.compile(r"\b(class|id|role|hidden)\b(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?", re.I)
#: Below a node with more children than this, siblings with equal labels are one slot wherever they stand.
MANY_CHILDREN = 40
#: Children that at most one in so many pages of their parent has share slots labelled ``REST``.
RARE = 64
REST = "*"
#: Values of ``Node.aside``: set apart by the element itself, or only by a word in its class or id.
APART, NAMED = 1, 2
#: A part set apart by name is content if it has so many times the varying text outside such parts.
OUTWEIGHS = 9
#: Distinct blocks that a worker gathers before it passes them on.
HELD_BLOCKS = 300_000


class Node:
    """An element: its label, whether and how its markup sets it apart, and its children and texts in order."""

    __slots__ = ("tag", "label", "aside", "parts")

    def __init__(self, tag: str, label: str, aside: int):
        self.tag, self.label, self.aside, self.parts = tag, label, aside, []


def _element(tag: str, attributes: str, in_article: bool) -> Node:
    names, named, aside = "", False, tag in ASIDE and not (in_article and tag == "header")
    if attributes:
        for key, value in _ATTRIBUTE.findall(attributes):
            value = value.strip("\"'").lower()
            if key.lower() == "hidden":
                aside = True
            elif key.lower() == "role":
                aside |= value in ROLES
            else:
                names = names or re.sub(r"\d+", "0", value)
                words = set(re.split(r"[^a-z]+", _LAYOUT.sub(" ", value)))
                if in_article:  # an article's own header holds its title
                    words.discard("header")
                named |= tag not in ("html", "body", "article", "main") and not NAMES.isdisjoint(words)
    return Node(tag, f"{tag}.{names}" if names else tag, APART if aside else NAMED if named else 0)


def parse(html: str) -> Node:
    """A tolerant DOM tree; comments are left out, raw elements keep no content."""
    root = Node("html", "html", 0)
    stack, at, end = [root], 0, len(html)
    deep: list[str] = []  # open elements below the deepest level
    while at < end:
        m = _TOKEN.search(html, at)
        if m is None:
            stack[-1].parts.append(html[at:])
            break
        if m.start() > at:
            stack[-1].parts.append(html[at:m.start()])
        at = m.end()
        tag = (m.group(2) or "").lower()
        if not tag or tag == "html":
            continue
        if m.group(1):
            if tag in deep[-DEEPEST:]:
                while deep.pop() != tag:
                    pass
                continue
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    deep.clear()
                    break
                if stack[i].tag in ("article", "main", "body", "td", "table") and tag in INLINE | {"p", "li"}:
                    break
            continue
        if tag in CLOSES_P or tag in _SAME_ENDS:
            ends = _SAME_ENDS.get(tag, {"p"})
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag in ends:
                    del stack[i:]
                    break
                if stack[i].tag not in INLINE and stack[i].tag not in ("td", "th"):
                    break
        node = _element(tag, m.group(3), any(n.tag in ("article", "main") for n in stack))
        stack[-1].parts.append(node)
        if tag in RAW:
            close = re.compile(f"</{re.escape(tag)}\\s*>", re.I).search(html, at)
            at = close.end() if close else end
        elif tag not in VOID and not m.group(3).rstrip().endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(node)
            else:
                deep.append(tag)
    return root


def block_text(node: Node) -> str:
    """All text below ``node`` outside set-apart parts: blocks joined by one space, white space too."""
    out: list[str] = []

    def walk(n: Node) -> None:
        for part in n.parts:
            if isinstance(part, str):
                out.append(unescape(part))
            elif not part.aside:
                inline = part.tag in INLINE
                if not inline:
                    out.append(" ")
                walk(part)
                if not inline:
                    out.append(" ")

    walk(node)
    return " ".join("".join(out).split())


def _place(label: str, parent: int) -> int:
    return crc32(label.encode("utf-8", "replace"), parent)


def _blocks(node: Node, place: int = 0) -> Iterator[tuple[Node, int, str]]:
    """Every block that can be returned and has text outside its inner blocks, its key, and that text.

    The key is a hash of the labels that lead to the block and of the text, links included. An ``article``
    element is one block with all its text.
    """
    whole = node.tag == "article"
    own = [node] if whole else [p for p in node.parts if isinstance(p, str) or p.tag in INLINE and not p.aside]
    text = " ".join(" ".join(unescape(p) if isinstance(p, str) else block_text(p) for p in own).split())
    if text:
        yield node, (place << 32 | crc32(text.encode("utf-8", "replace"))) - (1 << 63), text
    for part in () if whole else node.parts:
        if isinstance(part, Node) and part.tag not in INLINE and part.aside != APART:
            yield from _blocks(part, _place(part.label, place))


def block_keys(root: Node) -> Iterator[tuple[int, int]]:
    """The key of each block of a page outside articles, and a hash of the longest other text on the page.

    Pages that share a block but not their longest other text share a template; copies share both.
    """
    found = list(_blocks(root))
    longest = sorted({text for _, _, text in found}, key=lambda t: (-len(t), t))[:2] + ["", ""]
    marks = [crc32(t.encode("utf-8", "replace")) for t in longest[:2]]
    for key, text in {key: text for node, key, text in found if node.tag != "article"}.items():
        yield key, marks[text == longest[0]]


def _own(node: Node) -> str:
    """The running text of a node: its own and that of inline elements, links left out."""
    return " ".join(" ".join(p if isinstance(p, str) else _own(p) if p.tag in INLINE and p.tag != "a" else ""
                             for p in node.parts).split())


def outline(node: Node) -> list:
    """A wrapper of one page: [label, set apart, pages, text hash, varies, characters, children, pages missed].

    The last is the number of further pages that may have had the node while it was held as a rare one.
    """
    text = _own(node)
    children = [outline(part) for part in node.parts
                if isinstance(part, Node) and part.tag not in INLINE and part.tag not in VOID]
    return [node.label, node.aside, 1, crc32(text.encode("utf-8", "replace")), 0, len(text), _slots(children, 1), 0]


def _slots(children: list, pages: int) -> list:
    """The children of a node that ``pages`` pages have, with repeated siblings and rare ones merged.

    Merged nodes keep their characters and their place. What more than one in ``RARE`` pages have stays a
    slot of its own, so a wrapper's size depends on the template and hardly on the number of pages.
    """
    slots: list = []
    last: dict[str, int] = {}
    for child in children:
        if child[0] != REST and child[2] + child[7] <= pages // RARE:
            child = [REST, 0, child[2], 0, 1, weight(child, True), [], 0]
        at = last.get(child[0])
        if at is None or at < len(slots) - 1 and len(children) <= MANY_CHILDREN:
            last[child[0]] = len(slots)
            slots.append(child)
        else:
            seen = min(slots[at][2] + child[2], pages)
            slots[at] = align(slots[at], child, same_page=True)
            slots[at][2] = seen
    return slots


def _pairs(x: list, y: list) -> list[tuple[int, int]]:
    """Simple tree matching of two lists of children: the pairs, in order, that match most nodes."""
    shared = {c[0] for c in x} & {c[0] for c in y}
    p, q = ([i for i, c in enumerate(nodes) if c[0] in shared] for nodes in (x, y))
    best = [[0] * (len(q) + 1) for _ in range(len(p) + 1)]
    for i in range(len(p) - 1, -1, -1):
        own, row, below = x[p[i]], best[i], best[i + 1]
        for j in range(len(q) - 1, -1, -1):
            other = y[q[j]]
            equal = below[j + 1] + 1 + min(len(own[6]), len(other[6])) if own[0] == other[0] else 0
            row[j] = max(below[j], row[j + 1], equal)
    i = j = 0
    found = []
    while i < len(p) and j < len(q):
        if x[p[i]][0] == y[q[j]][0] and best[i][j] > max(best[i + 1][j], best[i][j + 1]):
            found.append((p[i], q[j]))
            i, j = i + 1, j + 1
        elif best[i + 1][j] >= best[i][j + 1]:
            i += 1
        else:
            j += 1
    return found


def align(a: list, b: list, same_page: bool = False) -> list:
    """Merge two wrappers with equal roots; children are paired by simple tree matching."""
    x, y = a[6], b[6]
    missed_x, missed_y = (0, 0) if same_page else (b[2] // RARE, a[2] // RARE)
    i = j = 0
    children = []
    for k, m in [*_pairs(x, y), (len(x), len(y))]:
        children += [[*c[:7], c[7] + missed_x] for c in x[i:k]] if missed_x else x[i:k]
        children += [[*c[:7], c[7] + missed_y] for c in y[j:m]] if missed_y else y[j:m]
        if k < len(x):
            children.append(align(x[k], y[m], same_page))
        i, j = k + 1, m + 1
    pages = a[2] + (0 if same_page else b[2])
    return [a[0], a[1] | b[1], pages, a[3], int(a[4] or b[4] or a[3] != b[3]), a[5] + b[5], _slots(children, pages),
            a[7] + b[7]]


def weight(node: list, constant: bool) -> int:
    """Characters of running text below a wrapper's node: all of it, or what varies or only one page has."""
    if node[1]:
        return 0
    return (node[5] if node[4] or constant or node[2] == 1 else 0) + sum(weight(c, constant) for c in node[6])


def content_path(wrapper: list) -> list[str]:
    """Labels from the root to the deepest node that holds most of the varying running text.

    Constant text counts only while a host shows nothing that varies, as with a single page.
    """
    constant = not weight(wrapper, False)
    path, node = [], wrapper
    while True:
        named = [c for c in node[6] if c[0].split(".")[0] in ("article", "main") and weight(c, constant)]
        total = weight(node, constant)
        heavy = [c for c in node[6] if total and weight(c, constant) == total and c[6] and c[0].split(".")[0] in (
            "body", "div", "section", "article", "main", "table", "tbody", "tr", "td")]
        chosen = max(named, key=lambda c: weight(c, constant)) if named else heavy[0] if heavy else None
        if chosen is None:
            return path
        path.append(chosen[0])
        node = chosen
        if node[0].split(".")[0] == "article":
            return path


def free_content(wrapper: list) -> list[int]:
    """Frees parts that are set apart by name only but hold nearly all varying text; returns their places."""
    def named(node: list, place: int, above: list) -> Iterator[tuple[int, list]]:
        for child in node[6]:
            if child[1] not in (0, NAMED):
                continue
            at = _place(child[0], place)
            chain = [*above, (child, at)] if child[1] else above
            if child[1]:
                yield weight([child[0], 0, *child[2:]], False), chain
            yield from named(child, at, chain)

    freed: list[int] = []
    while wrapper[2] > 1:
        size, chain = max(named(wrapper, 0, []), key=lambda c: c[0], default=(0, []))
        if not size or size < OUTWEIGHS * weight(wrapper, False):
            break
        for node, place in chain:
            node[1] = 0
            freed.append(place)
    return freed


def _free(node: Node, places: frozenset[int], place: int = 0) -> None:
    for part in node.parts:
        if isinstance(part, Node) and part.tag not in INLINE and part.aside != APART:
            at = _place(part.label, place)
            if at in places:
                part.aside = 0
            _free(part, places, at)


def main_text(html: str, path: list[str], freed: Iterable[int] = (), template: Iterable[int] = ()) -> str:
    """The text below the nodes at ``path``; a page without that path is judged on its own.

    ``freed`` are the places of ``free_content``, ``template`` the keys of blocks to leave out.
    """
    root = parse(html)
    if freed:
        _free(root, frozenset(freed))
    if template:
        for node in [node for node, key, _ in _blocks(root) if key in template and node.tag != "article"]:
            node.parts = [p for p in node.parts if isinstance(p, Node) and p.tag not in INLINE]
    level = [root]
    for label in path:
        level = [c for n in level for c in n.parts if isinstance(c, Node) and c.label == label and not c.aside]
    if not level:
        level, own = [root], content_path(outline(root))
        for label in own:
            level = [c for n in level for c in n.parts if isinstance(c, Node) and c.label == label and not c.aside]
    return " ".join(filter(None, map(block_text, level)))


def _host(url: F.Column) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id``, ``url``, ``text`` and ``n_chars`` (code points).

    Reads ``page_id``, ``url`` and the whole ``html`` and ignores other columns. Character
    references are decoded. A NULL or empty page, or one without an article, gives an empty text;
    pages with no usable URL share a wrapper; repeated rows are returned as often; no rows give none.

    Each task first merges its own pages of a host, so what meets for a host is one small wrapper
    for each task, however many pages it has. Blocks are counted by host and key over all tasks.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(hosts: list, wrappers: list, keys: list, counts: list) -> pa.RecordBatch:
            n, low, high = zip(*counts) if counts else ((), (), ())
            return pa.record_batch([pa.array(hosts, pa.string()), pa.array(wrappers, pa.string()), pa.array(keys, pa.int64()),
                                    pa.array(n, pa.int64()), pa.array(low, pa.int64()), pa.array(high, pa.int64())],
                                   names=["host", "wrapper", "key", "n", "low", "high"])

        def counted(blocks: dict) -> pa.RecordBatch:
            return rows([h for h, _ in blocks], [None] * len(blocks), [k for _, k in blocks], list(blocks.values()))

        held: dict[str, list] = {}
        blocks: dict[tuple[str, int], tuple[int, int, int]] = {}
        for batch in batches:
            for host, html in zip(batch.column(0).to_pylist(), batch.column(1)):
                root = parse(html.as_py() or "")
                own = outline(root)
                held[host] = align(held[host], own) if host in held else own
                for key, other in block_keys(root):
                    n, low, high = blocks.get((host, key), (0, other, other))
                    blocks[host, key] = n + 1, min(low, other), max(high, other)
            if len(blocks) > HELD_BLOCKS:
                yield counted(blocks)
                blocks = {}
        yield counted(blocks)
        yield rows(list(held), [json.dumps(w) for w in held.values()], [w[2] for w in held.values()], [(1, 0, 1)] * len(held))

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        whole = None
        for text, times in sorted(zip(rows.wrapper, rows.n)):
            for _ in range(times):
                whole = align(whole, json.loads(text)) if whole else json.loads(text)
        freed = free_content(whole)
        return pd.DataFrame({"host": [rows.host[0]], "path": ["\n".join(content_path(whole))], "freed": [freed]})

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "", path.split("\n") if path else [], freed, frozenset(template or ()))
                     for html, path, freed, template in zip(batch.column(2), *(batch.column(i).to_pylist() for i in (3, 4, 5)))]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                   pa.array(list(map(len, texts)), pa.int64())], names=["page_id", "url", "text", "n_chars"])

    hosted = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", _host(F.col("url")).alias("host"))
    # a wrapper's row has its number of pages as key; equal wrappers of several tasks become one row with their number
    seen = stored(hosted.select("host", "html").mapInArrow(
        partial, "host string, wrapper string, key long, n long, low long, high long").groupBy("host", "wrapper", "key").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).where("low < high"), "blocks")
    wrappers = seen.where("wrapper IS NOT NULL")
    sizes = wrappers.groupBy("host").agg(F.sum(F.col("key") * F.col("n")).alias("pages"))
    template = seen.where("wrapper IS NULL").select("host", "key", "n").join(sizes, "host").where("2 * n > pages").groupBy(
        "host").agg(F.collect_list("key").alias("template"))
    rules = wrappers.select("host", "wrapper", "n").groupBy("host").applyInPandas(
        merge, "host string, path string, freed array<long>").join(template, "host", "left")
    return hosted.join(rules, "host", "left").select("page_id", "url", "html", "path", "freed", "template").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
