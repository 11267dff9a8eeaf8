"""Main text of web pages by wrapper induction.

Pages of one host come from one template, or from a few. Each page is aligned as a tree with
its neighbours among the host's pages, by simple tree matching; aligned nodes with equal text
are candidates for the template. A candidate that most of the pages with such a slot share is
template text and is dropped everywhere; varying slots are content. Elements that announce by their tag, class or role
that they aren't article text (menus, notices, adverts, comments, forms, ...) are dropped as
well, which also serves hosts with a single page; an element that holds
an article stays. Where a page marks its article, only that part counts.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARE = 0.8  # a template text is on this share of the pages that have its slot
VERSIONS = 0.8  # two pages that share so much of their text are versions of one page and tell nothing
GROUP = 64  # pages of a host that are aligned in one go
_DEEP = 100  # deeper elements count as siblings when pages are aligned, as browsers do with very deep pages
_SMALL = 4_000_000  # template texts of all hosts, 8 bytes each, that every executor may hold

_TOKEN = re.compile(
    # A quote opens a value only after an equals sign. What the page's end cuts off is no text.
    r"""<!--.*?(?:-->|\Z)|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"""
    r"""(?P<attrs>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_RAW = {"script", "style", "textarea", "title", "noscript", "template", "iframe", "xmp"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time",
           "tt", "u", "var", "wbr"}
_ASIDE = {"nav", "footer", "aside", "form", "button", "select", "option", "head", "svg", "canvas", "object", "audio",
          "video", "dialog", "menu", *_RAW}
# A name tells what an element is by its last word, apart from words for boxes: site-footer, comment-list and
# ad-slot-2, but not ad-free, share-price or comments-on-war.
_NAMED = re.compile(
    r"(?<!\S)(?:[^\s_-]*+[_-]+)*?(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notices?|gdpr|alert|popup|modal|"
    r"menu|nav|navigation|navbar|breadcrumbs?|sidebar|footer|comments?|disqus|replies|share|sharing|social|"
    r"related|recommended|newsletter|subscribe|signup|login|paywall)"
    r"(?:[_-]+(?:area|articles|bar|block|body|bottom|box|button|buttons|container|content|form|holder|icons|inner|item|items|label|layout|left|links|"
    r"list|message|outer|overlay|panel|posts|right|section|slot|stories|thread|top|unit|widget|widgets|wrap|wrapper|[0-9]+))*(?!\S)", re.I)
# Names that tell how an element is laid out, not what it is: has-sidebar, no-sidebar, menu-open.
_STATE = re.compile(
    r"(?<!\S)(?:(?:has|have|no|not|with|without|is|hide|show)[_-]\S*|\S*[_-](?:open|opened|closed|enabled|disabled|active|collapsed))(?!\S)",
    re.I)
_ATTRIBUTE = re.compile(r"""(?:^|\s)(class|id|role|hidden)\s*(?:=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""", re.I)
# A new element of the key closes an open one of these.
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}


@dataclass
class Node:
    label: str
    aside: bool = False
    article: bool = False
    inside: bool = False  # an article
    holds: bool = False  # an article
    children: list[Node] = field(default_factory=list)
    text: str = ""  # of a block: a leaf with the label "#text"


def parse(page: str) -> Node:
    """The page's tree of block elements, with the text of each block as a leaf."""
    root = Node("")
    stack, words, forms = [root], [], []
    open_: Counter[str] = Counter()
    inline = 0  # open inline elements that are left out

    def close_block() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            stack[-1].children.append(Node("#text", text=text))

    at = 0
    while True:
        m = _TOKEN.search(page, at)
        if not inline:
            words.append(page[at:m.start() if m else len(page)])
        if not m:
            break
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "br":
                words.append(" ")
            elif tag not in _VOID and (inline or not m["end"] and _left_out(tag, m["attrs"])):
                inline = max(0, inline + (-1 if m["end"] else 1))
            continue
        inline = 0
        close_block()
        if m["end"]:
            while open_[tag]:
                open_[stack[-1].label] -= 1
                if stack.pop().label == tag:
                    break
            continue
        if tag in _RAW:
            end = re.compile(rf"</{re.escape(tag)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
            continue
        if tag in _VOID or tag == "form" and open_[tag]:
            continue
        if stack[-1].label == "p":
            open_[stack.pop().label] -= 1
        if stack[-1].label in _CLOSES.get(tag, ()):
            open_[stack.pop().label] -= 1
        article = tag in ("article", "main") or "main" in _attributes(m["attrs"]).get("role", "")
        node = Node(tag, aside=_left_out(tag, m["attrs"]) or tag == "header" and not stack[-1].inside,
                    article=article, inside=article or stack[-1].inside)
        if article and not _named(m["attrs"]):
            # What holds an article is no aside, whatever its name. Comments can be articles too, but say so.
            for holder in reversed(stack):
                if holder.holds:
                    break
                holder.aside, holder.holds = False, True
        if tag == "form" and not _named(m["attrs"]):
            forms.append(node)
        stack[-1].children.append(node)
        stack.append(node)
        open_[tag] += 1
    close_block()
    whole = _size(root)[0] if forms else 0
    for form in forms:
        # Some sites wrap each whole page in a form.
        size, prose = _size(form)
        if prose and 2 * size > whole:
            form.aside = False
    return root


def _size(node: Node) -> tuple[int, bool]:
    """Characters below the node, and whether it has a paragraph or a main heading."""
    size, prose, stack = 0, False, [node]
    while stack:
        one = stack.pop()
        size += len(one.text)
        prose = prose or one.label in ("p", "h1")
        stack += one.children
    return size, prose


def _attributes(text: str) -> dict[str, str]:
    return {k.lower(): (v or "").strip("\"'") for k, v in _ATTRIBUTE.findall(text)} if text else {}


def _named(attrs: str) -> bool:
    """Whether class or id announce something other than article text."""
    own = _attributes(attrs)
    return any(_NAMED.search(_STATE.sub(" ", own.get(k, ""))) for k in ("class", "id"))


def _left_out(tag: str, attrs: str) -> bool:
    if tag in _ASIDE:
        return True
    own = _attributes(attrs)
    named = tag not in ("html", "body", "article", "main") and _named(attrs)
    return named or "hidden" in own or own.get("role", "") in (
        "navigation", "banner", "contentinfo", "complementary", "search", "alert", "dialog")


def placed(root: Node) -> list[tuple[str, str, str, bool]]:
    """(path, place, text, inside) of the page's content blocks in page order. The place is the path with each
    element's number among its siblings; ``inside`` tells whether the block is in a marked article."""
    found, marked = [], False
    stack = [(root, "", "", False, 0)]
    while stack:
        node, path, place, inside, depth = stack.pop()
        if node.label == "#text":
            found.append((path, place, node.text, inside))
            marked = marked or inside
        elif not node.aside:
            inside = inside or node.article
            if depth <= _DEEP:
                path = f"{path}/{node.label}"
            stack += [(c, path, f"{place}/{c.label}.{k}" if depth < _DEEP else place, inside, depth + 1)
                      for k, c in reversed(list(enumerate(node.children)))]
    return [x for x in found if x[3] or not marked]


def blocks(root: Node) -> list[tuple[str, str]]:
    """(path, text) of the page's content blocks in page order."""
    return [(path, text) for path, _, text, _ in placed(root)]


_HEADING = re.compile(r"/h[1-6]$")


def _keyed(root: Node) -> list[dict]:
    """The content blocks with their keys. A heading in a marked article also has the key of the text ``below`` it."""
    found, below = [], None
    for path, _, text, inside in reversed(placed(root)):
        key = _hash(path, text)
        heading = inside and _HEADING.search(path)
        found.append({"key": key, "text": text, "below": below if heading else None})
        below = below if heading else key
    return found[::-1]


def _hash(*parts: str) -> int:
    said = "\0".join(parts).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(said, digest_size=8).digest(), "big", signed=True)


def constant(a: Node, b: Node) -> tuple[int, list[str]]:
    """Simple tree matching: the number of aligned nodes, and the texts of those with equal text.

    Two nodes match if their labels do; their children are aligned in order so that the number of
    matching nodes is greatest.
    """
    if a.label != b.label:
        return 0, []
    if a.label == "#text":
        return (1, [a.text]) if a.text == b.text else (0, [])
    left, right = a.children, b.children
    ends = 0  # equal children at the start match each other
    while ends < min(len(left), len(right)) and left[ends] == right[ends]:
        ends += 1
    equal = [constant(x, x) for x in left[:ends]]
    left, right = left[ends:], right[ends:]
    above: list[tuple[int, tuple | None]] = [(0, None)] * (len(right) + 1)
    for x in left:
        row: list[tuple[int, tuple | None]] = [(0, None)]
        for j, y in enumerate(right):
            size, same = constant(x, y)
            met = above[j][0] + size, (same, above[j][1])
            row.append(max(above[j + 1], row[j], met, key=lambda w: w[0]))
        above = row
    found, way = [t for _, same in equal for t in same], above[-1][1]
    while way:
        found += way[0]
        way = way[1]
    return 1 + sum(n for n, _ in equal) + above[-1][0], found


def _tree(page: dict, shared: set[int]) -> Node:
    """The page's tree with no other texts than the shared ones, each given by its key."""
    root, open_ = Node(""), []
    for place, key in zip(page["places"], page["keys"], strict=True):
        if key not in shared:
            continue
        way = place.split("/")[1:-1]
        same = 0
        while same < min(len(way), len(open_)) and way[same] == open_[same][0]:
            same += 1
        del open_[same:]
        for step in way[same:]:
            node = Node(step.rpartition(".")[0])
            (open_[-1][1] if open_ else root).children.append(node)
            open_.append((step, node))
        (open_[-1][1] if open_ else root).children.append(Node("#text", text=str(key)))
    return root


def repeated(one: dict, two: dict) -> set[int]:
    """Keys of the texts that stay the same from one page to the other."""
    shared = set(one["keys"]) & set(two["keys"])
    if not shared:
        return shared
    same = {int(key) for key in constant(_tree(one, shared), _tree(two, shared))[1]}
    common = sum(n for key, n in zip(one["keys"], one["sizes"], strict=True) if key in same)
    return set() if common >= VERSIONS * max(sum(one["sizes"]), sum(two["sizes"])) else same


_BLOCKS = "page_id long, url string, host string, blocks array<struct<key:long,text:string,below:long>>"
_OUTLINE = "host string, mark long, places array<string>, slots array<long>, keys array<long>, sizes array<int>"


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({
            "page_id": batch["page_id"], "url": batch["url"], "host": batch["host"],
            "blocks": [_keyed(parse(h or "")) for h in batch["html"]]})


def _outlined(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for host, page in zip(batch["host"], batch["html"], strict=True):
            found = placed(parse(page))
            keys = [_hash(path, text) for path, _, text, _ in found]
            rows.append((host, _hash(*map(str, keys)), [place for _, place, *_ in found],
                         [_hash(path) for path, *_ in found], keys, [len(text) for _, _, text, _ in found]))
        yield pd.DataFrame(rows, columns=["host", "mark", "places", "slots", "keys", "sizes"])


def _aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per group of pages: on how many each slot is (without key), and each text that a neighbour repeats."""
    pages = (page for batch in batches for page in batch.to_dict("records"))
    for (host, _), group in groupby(pages, key=lambda page: (page["host"], page["part"])):
        group = list(group)
        same: list[set[int]] = [set() for _ in group]
        for k in range(len(group) if len(group) > 2 else len(group) - 1):
            after = (k + 1) % len(group)
            met = repeated(group[k], group[after])
            same[k] |= met
            same[after] |= met
        slot_of = {key: slot for page in group for slot, key in zip(page["slots"], page["keys"], strict=True)}
        slots = Counter(slot for page in group for slot in set(page["slots"]))
        texts = Counter(key for page in same for key in page)
        yield pd.DataFrame({"host": host, "slot": [*slots, *(slot_of[key] for key in texts)],
                            "key": pd.array([None] * len(slots) + [int(key) for key in texts], dtype="Int64"),
                            "n": [*slots.values(), *texts.values()]})


def template(pages: DataFrame) -> DataFrame:
    """(host, template): keys of the texts that belong to the host's template.

    Pages with equal blocks count once, so that a page with many copies isn't taken for a template.
    """
    outlines = pages.filter("host is not null and html is not null").select("host", "html").mapInPandas(_outlined, _OUTLINE)
    outlines = outlines.filter(F.size("keys") > 0).dropDuplicates(["host", "mark"]).checkpoint()
    pages_of = outlines.groupBy("host").agg(F.count("*").alias("pages")).filter("pages > 1")
    dealt = outlines.join(pages_of, "host").withColumn("part", F.pmod("mark", F.ceil(F.col("pages") / GROUP))).drop("pages")
    counted = (dealt.repartition("host", "part").sortWithinPartitions("host", "part", "mark")
               .mapInPandas(_aligned, "host string, slot long, key long, n long")
               .groupBy("host", "slot", "key").agg(F.sum("n").alias("n")).checkpoint())
    slots = counted.filter("key is null").select("host", "slot", F.col("n").alias("with_slot"))
    found = counted.filter("key is not null").join(slots, ["host", "slot"]).join(pages_of, "host")
    # The more pages a host has, the more slots agree on a few of them by chance.
    return (found.filter((F.col("n") >= SHARE * F.col("with_slot")) & (F.col("n") > F.log2("pages")))
            .groupBy("host").agg(F.collect_set("key").alias("template")).checkpoint())


def main_text(pages: DataFrame) -> DataFrame:
    """For ``pages`` (page_id, url, html): page_id, url and ``text``, its content blocks joined by
    empty lines. Null or empty html, and pages without content, have an empty text; pages without a
    host are judged by themselves. Repeated rows each give a row; other columns are ignored.

    A heading in a marked article goes only if the text below it is the template's too: recipes share
    the heading "Ingredients", but not what follows.
    """
    host = F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    parsed = rows.mapInPandas(_parsed, _BLOCKS)
    known = template(rows).withColumnRenamed("host", "of")
    texts = known.agg(F.sum(F.size("template"))).first()[0] or 0
    known = F.broadcast(known) if texts <= _SMALL else known
    varies = lambda key: F.col("template").isNull() | ~F.array_contains("template", key)
    content = F.filter("blocks", lambda b: varies(b["key"]) | F.coalesce(varies(b["below"]), F.lit(False)))
    return parsed.join(known, F.col("host") == F.col("of"), "left").select(
        "page_id", "url", F.array_join(F.transform(content, lambda b: b["text"]), "\n\n").alias("text"))
