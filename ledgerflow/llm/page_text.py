"""Main text of web pages by wrapper induction.

Each page becomes a tree of its block elements, in which neighbouring siblings
of one kind are folded into one node.  The trees of a host's pages are aligned
by simple tree matching into one template.  A node whose text is the same on
every page belongs to the template; nodes whose text varies are slots for
content.  A paragraph that every page has in such a slot is template too.  A
heading belongs to what it stands above, so the same heading on every page stays
if content follows.  Slots that hold menus, notices, forms, comments and the like
vary too: they are told by their element, their class names, or because their
text is mostly links over all pages of the host.
"""

from __future__ import annotations

import html
import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.staging import stage
from ledgerflow.llm.url_filter import host_and_path

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>|<[a-z/!?][^>]*(?:>|\Z)""", re.I | re.S
)
NAMES = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
# Elements that start a block of text of their own.
BLOCKS = frozenset(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th thead tbody tfoot caption blockquote pre section "
    "article main nav header footer aside form fieldset figure figcaption address details summary hr dialog menu center".split()
)
# Elements whose content is no text of the page.
UNSEEN = frozenset("script style noscript template svg iframe textarea select button title object canvas video audio".split())
# Elements whose content has no tags: it ends at their own closing tag.
CLOSING = {tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>", re.I) for tag in ("script", "style", "textarea", "title")}
FURNITURE = frozenset("nav header footer aside form menu dialog fieldset".split())
# Words of class names, ids and roles that mark a block as no part of an article.
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner sponsor sponsored promo promotion cookie cookies consent notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login search sidebar side rail widget widgets menu nav navbar "
    "navigation breadcrumb breadcrumbs pagination pager toolbar header masthead footer copyright legal comment comments reply "
    "replies discussion respond disqus share sharing social related recommended trending popular complementary contentinfo".split()
)
ARTICLE = frozenset(("article", "main"))
# With one of these words, "header" names the heading of an article and not of the site.
ENTRY_NAMES = frozenset("entry post article story".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
DEEPEST = 60


class Node:
    __slots__ = ("label", "kids", "slot", "seen", "chars", "links", "low", "high", "common")

    def __init__(self, label: str, slot: int = 0):
        self.label, self.kids, self.slot = label, [], slot
        self.seen = self.chars = self.links = 0
        self.low = self.high = self.common = None

    def shape(self) -> list:
        return [self.label, self.slot, [kid.shape() for kid in self.kids]]


def read_page(source: str) -> tuple[Node, list[tuple[int, str, int]]]:
    """The folded tree of a page, and its blocks as (slot, text, characters in links)."""
    root = Node("")
    stack, count, blocks = [root], 1, []
    text: list[str] = []
    linked, in_link, at, skip = 0, False, 0, ""
    beyond: Counter[str] = Counter()  # open elements that are nested too deep for the tree

    def close() -> None:
        nonlocal text, linked
        joined = " ".join(html.unescape("".join(text)).split())
        if joined:
            blocks.append((stack[-1].slot, joined, linked))
        text, linked = [], 0

    unclosed: set[str] = set()
    while found := MARKUP.search(source, at):
        begin, before = at, found.start()
        at = found.end()
        tag = (found[2] or "").lower()
        raw = tag in CLOSING and tag not in unclosed and not found[1] and not found[3].endswith("/")
        if raw:
            if end := CLOSING[tag].search(source, at):
                at = end.end()
            else:
                unclosed.add(tag)
                raw = False
        if skip:
            if skip != "title" or tag != "body":
                if found[1] and tag == skip:
                    skip = ""
                continue
            skip, begin = "", before
        if begin < before:
            text.append(source[begin:before])
            linked += (before - begin) * in_link
        if tag in UNSEEN:
            if not raw and not found[1] and not found[3].endswith("/"):
                skip = tag
        elif tag == "a":
            in_link = not found[1]
        elif tag == "br":
            text.append(" ")
        elif tag in BLOCKS:
            close()
            in_link = False
            if found[1]:
                if beyond[tag]:
                    beyond[tag] -= 1
                    continue
                for depth in range(len(stack) - 1, 0, -1):
                    if stack[depth].label.partition(".")[0] == tag:
                        del stack[depth:]
                        beyond.clear()
                        break
                continue
            if stack[-1].label.partition(".")[0] == "p" or tag in ("li", "tr", "td", "dt", "dd") and stack[-1].label.partition(".")[0] == tag:
                stack.pop()
            if tag == "hr":
                continue
            if len(stack) > DEEPEST:
                beyond[tag] = 1 if tag == "p" else beyond[tag] + 1
                continue
            names = sorted({n for value in NAMES.findall(found[3]) for n in re.findall("[a-z]+", re.sub("([a-z])([A-Z])", r"\1 \2", value).lower())})
            label = ".".join([tag, *names])
            last = stack[-1].kids[-1] if stack[-1].kids else None
            if last is None or last.label != label or label == "div":
                last = Node(label, count)
                stack[-1].kids.append(last)
                count += 1
            stack.append(last)
    if not skip:
        text.append(source[at:])
    close()
    return root, blocks


def match(template: Node, page: Node, places: dict[int, Node]) -> None:
    """Aligns ``page`` with ``template`` by simple tree matching and adds what is new to it.

    ``places`` gets the template's node for every slot of the page.
    """
    places[page.slot] = template
    known, new = template.kids, page.kids
    size: dict[tuple[int, int], int] = {}

    def matched(a: Node, b: Node) -> int:
        """Most nodes that can be paired with labels and order kept."""
        if a.label != b.label:
            return 0
        if (key := (id(a), id(b))) not in size:
            row = [0] * (len(b.kids) + 1)
            for kid in a.kids:
                above, row = row, [0]
                for j, other in enumerate(b.kids):
                    row.append(max(above[j + 1], row[j], above[j] + matched(kid, other)))
            size[key] = 1 + row[-1]
        return size[key]

    table = [[0] * (len(new) + 1) for _ in range(len(known) + 1)]
    for i, a in enumerate(known):
        for j, b in enumerate(new):
            table[i + 1][j + 1] = max(table[i][j + 1], table[i + 1][j], table[i][j] + matched(a, b))
    i, j, merged = len(known), len(new), []
    while i or j:
        if i and j and table[i][j] == table[i - 1][j - 1] + (pair := matched(known[i - 1], new[j - 1])) and pair:
            i, j = i - 1, j - 1
            match(known[i], new[j], places)
            merged.append(known[i])
        elif j and table[i][j] == table[i][j - 1]:
            j -= 1
            fresh = Node(new[j].label)
            match(fresh, new[j], places)
            merged.append(fresh)
        else:
            i -= 1
            merged.append(known[i])
    template.kids = merged[::-1]


def _rebuilt(shape: list) -> Node:
    node = Node(shape[0], shape[1])
    node.kids = [_rebuilt(kid) for kid in shape[2]]
    return node


def content_nodes(template: Node) -> tuple[set[int], set[int], set[int], set[int]]:
    """Ids of the template's nodes that can hold text of a page's article.

    First all inside an article element, then those of them that are content,
    then the content of pages that have no text in such an element.  Last the
    marks of the paragraphs that all pages share within a slot for content.
    """
    slots: list[tuple[Node, bool, bool]] = []

    def walk(node: Node, article: bool, furniture: bool) -> None:
        tag, *names = node.label.split(".")
        if article and tag == "header" or not ENTRY_NAMES.isdisjoint(names):
            names = [name for name in names if name != "header"]
        furniture |= (tag in FURNITURE and not (article and tag == "header")) or not FURNITURE_NAMES.isdisjoint(names) and tag not in ("html", "body")
        article |= tag in ARTICLE or not {"article", "main"}.isdisjoint(names)
        if node.seen:
            slots.append((node, article, furniture or node.links > 0.5 * node.chars))
        for kid in node.kids:
            walk(kid, article, furniture)

    walk(template, False, False)
    free = [(node, article) for node, article, furniture in slots if not furniture]

    def content(inside: list[Node]) -> set[int]:
        varying = [node for node in inside if node.low != node.high]
        constant = [] if varying and template.seen > 2 else inside
        rare = [node for node in inside if node.low == node.high and 2 * node.seen <= template.seen]
        chosen = {id(node) for node in (*varying, *constant, *rare)}
        headings(template, chosen, {id(node) for node in inside})
        return chosen

    def headings(node: Node, chosen: set[int], inside: set[int]) -> bool | None:
        """Adds headings that stand above content.  Whether the node holds content; None if it has no text."""
        follows, held = False, [id(node) in chosen] if node.seen else []
        for kid in reversed(node.kids):
            holds = headings(kid, chosen, inside)
            if kid.label.partition(".")[0] in HEADINGS:
                if follows and id(kid) in inside:
                    chosen.add(id(kid))
            elif holds is not None:
                follows = holds
            if holds is not None:
                held.append(holds)
        return any(held) if held else None

    articles = [node for node, article in free if article]
    repeated = [
        node.common for node, _ in free
        if node.low != node.high and template.seen > 2 and 2 * node.seen > template.seen and node.label.partition(".")[0] not in HEADINGS
    ]
    return {id(node) for node in articles}, content(articles), content([node for node, _ in free]), set().union(*repeated)


STATS = "host string, shape string, pages long, slot array<int>, seen array<long>, chars array<long>, links array<long>, low array<long>, high array<long>, common array<array<long>>"

PARTIAL = (
    "host string, part int, shape long, slot array<int>, node array<int>, filled array<int>, tree string, pages long, "
    "seen array<long>, chars array<long>, links array<long>, low array<long>, high array<long>, common array<array<long>>"
)
# A host's shapes are aligned in so many parts, and the parts' templates with each other.
PARTS = 64


def _mark(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode("utf-8", "replace")) - (1 << 63)


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Statistics of every slot, by host and shape of the page."""
    for batch in batches:
        found: dict[tuple[str, str], list] = {}
        for host, source in zip(batch["host"], batch["html"], strict=True):
            tree, blocks = read_page(source)
            stats = found.setdefault((host, json.dumps(tree.shape())), [0, {}])
            stats[0] += 1
            page: dict[int, list] = {}
            for slot, text, links in blocks:
                own = page.setdefault(slot, [0, 0, 0, set()])
                own[:3] = own[0] + len(text), own[1] + links, zlib.crc32(text.encode("utf-8", "replace"), own[2])
                own[3].add(_mark(text))
            for slot, (chars, links, mark, marks) in page.items():
                total = stats[1].setdefault(slot, [0, 0, 0, mark, mark, marks])
                total[:] = total[0] + 1, total[1] + chars, total[2] + links, min(total[3], mark), max(total[4], mark), total[5] & marks
        for _, slots in found.values():
            for total in slots.values():
                total[5] = list(total[5])
        rows = [(*key, pages, list(slots), *map(list, zip(*slots.values(), strict=True))) if slots else (*key, pages, *[[]] * 7) for key, (pages, slots) in found.items()]
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in STATS.split(", ")])


def _add(node: Node, seen: int, chars: int, links: int, low: int, high: int, common: list[int]) -> None:
    node.seen, node.chars, node.links = node.seen + seen, node.chars + chars, node.links + links
    node.low = low if node.low is None else min(low, node.low)
    node.high = high if node.high is None else max(high, node.high)
    node.common = set(common) if node.common is None else node.common.intersection(common)


def _stats(row) -> Iterator[tuple]:
    return zip(row.slot, row.seen, row.chars, row.links, row.low, row.high, row.common, strict=True)


def _partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Aligns each part of a host's shapes, from rows sorted by host, part and shape.

    Gives a row for every shape, with its slots' nodes in the part's template,
    and then one for the template, with its nodes as slots.
    """
    columns = [c.split()[0] for c in PARTIAL.split(", ")]
    key, shape, template, places, filled, count = None, None, Node(""), {}, set(), 0

    def shape_done() -> pd.DataFrame:
        nonlocal count
        for node in places.values():
            if node is not template and not node.slot:
                count += 1
                node.slot = count
        used = [places[slot].slot for slot in filled]
        row = (*key, xxhash.xxh64_intdigest(shape) - (1 << 63), list(places), [n.slot for n in places.values()], used, None, 0, *[[]] * 6)
        return pd.DataFrame([row], columns=columns)

    def part_done() -> pd.DataFrame:
        nodes, rest = [], [template]
        while rest:
            node = rest.pop()
            rest += node.kids
            if node.low is not None:
                nodes.append(node)
        stats = [[getattr(n, c) for n in nodes] for c in ("slot", "seen", "chars", "links", "low", "high")]
        stats.append([list(n.common) for n in nodes])
        return pd.DataFrame([(*key, None, stats[0], [], [], json.dumps(template.shape()), pages, *stats[1:])], columns=columns)

    pages = 0
    for batch in batches:
        for row in batch.itertuples(index=False):
            if (row.host, row.part, row.shape) != (*(key or (None, None)), shape):
                if key:
                    yield shape_done().astype({"shape": "Int64"})
                if key != (row.host, row.part):
                    if key:
                        yield part_done().astype({"shape": "Int64"})
                    key, template, count, pages = (row.host, row.part), Node(""), 0, 0
                shape, places, filled = row.shape, {}, set()
                match(template, _rebuilt(json.loads(shape)), places)
            pages += row.pages
            filled.update(row.slot)
            for slot, seen, *rest in _stats(row):
                _add(places[slot], seen if slot else 0, *rest)
    if key:
        yield shape_done().astype({"shape": "Int64"})
        yield part_done().astype({"shape": "Int64"})


def _wrappers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The content nodes of every part's template, from rows sorted by host."""
    host, template, parts = None, Node(""), {}

    def done() -> pd.DataFrame:
        *kinds, repeated = content_nodes(template)
        rows = [(host, part, *[[slot for slot, node in places.items() if id(node) in kind] for kind in kinds], list(repeated)) for part, places in parts.items()]
        return pd.DataFrame(rows, columns=["host", "part", "articles", "in_articles", "anywhere", "repeated"])

    for batch in batches:
        for row in batch.itertuples(index=False):
            if row.host != host:
                if parts:
                    yield done()
                host, template, parts = row.host, Node(""), {}
            places = parts.setdefault(row.part, {})
            match(template, _rebuilt(json.loads(row.tree)), places)
            template.seen += row.pages
            for slot, *rest in _stats(row):
                _add(places[slot], *rest)
    if parts:
        yield done()


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for page_id, url, host, source in batch.itertuples(index=False):
            tree, blocks = read_page(source)
            rows.append((page_id, url, host, xxhash.xxh64_intdigest(json.dumps(tree.shape())) - (1 << 63), [{"slot": b[0], "text": b[1], "mark": _mark(b[1])} for b in blocks]))
        yield pd.DataFrame(rows, columns=["page_id", "url", "host", "shape", "blocks"]).astype({"page_id": "Int64"})


def extract_main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row.

    ``text`` has the blocks of the page's article in order, two line breaks
    between them; it is empty for null pages and pages without an article.
    ``pages`` needs page_id, url and html.  Pages without a host are aligned
    with each other.  Elements nested deeper than 60 blocks count as text of
    the block above.  Rows may repeat.
    """
    rows = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), host_and_path(F.col("url"))[0].alias("host"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    )
    shapes = rows.select("host", "html").mapInPandas(_shapes, STATS).withColumn("part", F.pmod(F.xxhash64("shape"), F.lit(PARTS)).cast("int"))
    dealt = shapes.repartition("host", "part").sortWithinPartitions("host", "part", "shape")
    partial = stage(dealt.mapInPandas(_partial, PARTIAL), "page-templates")
    templates = partial.filter("tree IS NOT NULL").repartition("host").sortWithinPartitions("host", "part")
    learned = templates.mapInPandas(_wrappers, "host string, part int, articles array<int>, in_articles array<int>, anywhere array<int>, repeated array<long>")
    content = F.when(F.arrays_overlap("filled", "articles"), F.col("in_articles")).otherwise(F.col("anywhere"))
    pairs = F.filter(F.arrays_zip("slot", "node"), lambda p: F.array_contains("content", p["node"]))
    wrappers = partial.filter("tree IS NULL").select("host", "part", "shape", "slot", "node", "filled").join(learned, ["host", "part"]).withColumn(
        "content", content
    ).select("host", "shape", F.transform(pairs, lambda p: p["slot"]).alias("slots"), "repeated")
    # Written first: Spark then knows the size and broadcasts only a small table.
    read = rows.select("page_id", "url", "host", "html").mapInPandas(
        _blocks, "page_id long, url string, host string, shape long, blocks array<struct<slot:int,text:string,mark:long>>"
    )
    own = F.filter("blocks", lambda b: F.array_contains("slots", b["slot"]) & ~F.array_contains("repeated", b["mark"]))
    text = F.coalesce(F.array_join(F.transform(own, lambda b: b["text"]), "\n\n"), F.lit(""))
    return read.join(stage(wrappers, "page-wrappers"), ["host", "shape"], "left").select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )
