"""A small tolerant HTML reader: text blocks, and the tree of a page's layout."""

from __future__ import annotations

import html
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>"']|"[^"]*"|'[^']*')*+)>"""
    r"""|</?[a-zA-Z!?][^>]*(?:>|\Z)|<[!?][^>]*(?:>|\Z)|[^<]+|<""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s=/"'>]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+)))?""")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW = frozenset("script style textarea title noscript iframe xmp".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q ruby rp rt s samp small "
    "span strike strong sub sup time tt u var wbr".split())
#: Elements that end when one of the same group begins.
SIBLINGS = ({"li"}, {"dt", "dd"}, {"tr"}, {"td", "th"}, {"option"}, {"thead", "tbody", "tfoot"})
#: Neighbours of these kinds are repetitions of one slot.
REPEATED = frozenset("p li tr td th dt dd h2 h3 h4 h5 h6 blockquote pre option".split())

#: Elements that never hold article text.
SKIPPED_TAGS = frozenset(
    "head nav footer aside form script style noscript template iframe svg button select textarea dialog menu object".split())
#: Roles of page furniture.
SKIPPED_ROLES = frozenset(
    "navigation banner contentinfo complementary search form menu menubar dialog alert alertdialog".split())
#: Words that class and id names of page furniture begin or end with.
FURNITURE = (
    "ad ads advert adverts advertisement advertising sponsor sponsored promo banner cookie cookies consent notice notices "
    "alert popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs footer comment comments disqus "
    "reply replies respond share sharing social related recommended newsletter subscribe subscription paywall widget "
    "pagination pager login signup search toolbar skip").split()
_FURNITURE = re.compile(
    r"(?!(?:has|with|without|no)[-_])(?:(?:{0})(?:[-_0-9].*)?|.*[-_](?:{0}))".format("|".join(FURNITURE)), re.IGNORECASE)

_COMMENTS = re.compile(r"(?:.*[-_])?(?:comments?|disqus|reply|replies|respond)(?:[-_0-9].*)?", re.IGNORECASE)

MAX_DEPTH, MAX_CHILDREN = 60, 60


@dataclass
class Node:
    """A place in the layout; repeated neighbours share one."""

    label: str
    number: int
    depth: int = 0
    children: list[Node] = field(default_factory=list)
    text_hash: int = 0


@dataclass
class Block:
    text: str
    node: int
    skipped: bool
    in_article: bool
    link_share: float
    named: tuple[int, ...]  # elements around it with a name of page furniture, outermost first
    outside: int  # how many of them are around the marked article too


@dataclass
class Page:
    root: Node
    nodes: list[Node]
    blocks: list[Block]
    comments: set[int]  # those named elements that hold reader comments


@dataclass
class _Open:
    tag: str
    node: Node
    skipped: bool
    in_article: bool
    in_link: bool
    named: tuple[int, ...] = ()
    outside: int = 0


def _attributes(text: str) -> dict[str, str]:
    return {m[1].lower(): html.unescape(m[2] or m[3] or m[4] or "") for m in _ATTRIBUTE.finditer(text)} if text else {}


def _is_furniture(tag: str, attributes: dict[str, str], in_article: bool) -> bool:
    if tag in SKIPPED_TAGS or tag == "header" and not in_article:
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    return "hidden" in attributes or attributes.get("aria-hidden") == "true" or attributes.get("role") in SKIPPED_ROLES or (
        "display:none" in attributes.get("style", "").replace(" ", ""))


def _furniture_names(tag: str, attributes: dict[str, str]) -> list[str]:
    """Class and id names that page furniture has; layout around an article can have them too."""
    if not attributes or tag in ("html", "body", "main"):
        return []
    if tag == "article":  # Reader comments are often articles of their own.
        return [n for n in attributes.get("class", "").split() if n.lower().startswith("comment")]
    names = [*attributes.get("class", "").split(), attributes.get("id", "")]
    return [n for n in names if n and _FURNITURE.fullmatch(n)]


def parse(source: str) -> Page:
    """Text blocks of a page in order, each with its place in the layout."""
    root = Node("#page", 0)
    nodes, blocks, comments, n_named = [root], [], set(), 0
    stack = [_Open("#page", root, False, False, False)]
    words: list[str] = []
    linked = 0

    def flush() -> None:
        nonlocal linked
        text = " ".join("".join(words).split())
        if text:
            top = next(o for o in reversed(stack) if o.tag not in INLINE)
            top.node.text_hash = zlib.crc32(text.encode("utf-8", "replace"), top.node.text_hash)
            blocks.append(Block(text, top.node.number, top.skipped, top.in_article, linked / len(text), top.named, top.outside))
        words.clear()
        linked = 0

    def place(parent: Node, label: str, tag: str) -> Node:
        if parent.depth >= MAX_DEPTH:
            return parent
        same = [c for c in parent.children if c.label == label]
        if same and (tag in REPEATED or len(parent.children) >= MAX_CHILDREN):
            return same[-1]
        if len(parent.children) >= MAX_CHILDREN:
            return parent
        node = Node(label, len(nodes), parent.depth + 1)
        parent.children.append(node)
        nodes.append(node)
        return node

    at = 0
    while token := _TOKEN.match(source, at):
        at = token.end()
        tag = (token["tag"] or "").lower()
        if not tag:
            if token.group()[0] != "<" or token.group() == "<":
                text = html.unescape(token.group())
                words.append(text)
                if stack[-1].in_link:
                    linked += len(text.strip())
            continue
        block = tag not in INLINE
        if block:
            flush()
        elif tag == "br":
            words.append(" ")
        if token["close"]:
            if any(o.tag == tag for o in stack[1:]) and (block or stack[-1].tag in INLINE):
                while stack[-1].tag != tag:
                    if not block and stack[-1].tag not in INLINE:
                        break  # an inline end tag doesn't close a block
                    stack.pop()
                else:
                    stack.pop()
            continue
        if block:
            # A new block ends an open paragraph, and an open item ends when the next begins.
            ended = next((s for s in SIBLINGS if tag in s), frozenset())
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == "p" or stack[depth].tag in ended:
                    del stack[depth:]
                    break
                if stack[depth].tag not in INLINE:
                    break
            while stack[-1].tag in INLINE and stack[-1].tag != "a":
                stack.pop()
        if tag in VOID:
            continue
        attributes, top = _attributes(token["attributes"]), stack[-1]
        in_article = top.in_article or tag in ("article", "main") or attributes.get("role") == "main" or (
            attributes.get("itemprop") == "articleBody")
        skipped = top.skipped or _is_furniture(tag, attributes, top.in_article)
        named, outside = top.named, top.outside if top.in_article or not in_article else len(top.named)
        if names := _furniture_names(tag, attributes):
            named, n_named = (*named, n_named), n_named + 1
            if tag == "article" or any(map(_COMMENTS.fullmatch, names)):
                comments.add(named[-1])
        label = tag + "".join("." + re.sub(r"\d+", "", c) for c in attributes.get("class", "").split()[:2])
        node = place(top.node, label, tag) if block else top.node
        if not token["attributes"].endswith("/") or tag not in ("path", "rect", "circle", "use"):
            stack.append(_Open(tag, node, skipped, in_article, top.in_link or tag == "a", named, outside))
        if tag in RAW:
            end = re.compile(rf"</{tag}", re.IGNORECASE).search(source, at)
            at = end.start() if end else len(source)
    flush()
    return Page(root, nodes, blocks, comments)


def shape(node: Node) -> str:
    """The layout below a node as text, in which equal layouts are equal."""
    inner = " ".join(map(shape, node.children))
    return f"{node.label}({inner})" if inner else node.label


def read_shape(text: str) -> Node:
    """The layout that ``shape`` wrote; nodes are numbered in the order of writing."""
    numbers = iter(range(1 << 30))
    top = Node("", -1)
    stack = [top]
    for part in re.finditer(r"[^\s()]+|[()]", text):
        if part.group() == "(":
            stack.append(stack[-1].children[-1])
        elif part.group() == ")":
            stack.pop()
        else:
            stack[-1].children.append(Node(part.group(), next(numbers)))
    return top.children[0]


def in_order(node: Node) -> Iterator[Node]:
    """The node and all below it, in the order of writing."""
    yield node
    for child in node.children:
        yield from in_order(child)


def match_trees(a: Node, b: Node) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the largest ordered matching of two trees that keeps parents, as pairs of node numbers."""
    if a.label != b.label:
        return 0, []
    rows, columns = len(a.children), len(b.children)
    size = [[0] * (columns + 1) for _ in range(rows + 1)]
    found = {}
    for i, x in enumerate(a.children, 1):
        for j, y in enumerate(b.children, 1):
            own = match_trees(x, y) if x.label == y.label else (0, [])
            found[i, j] = own
            size[i][j] = max(size[i - 1][j], size[i][j - 1], size[i - 1][j - 1] + own[0])
    pairs, i, j = [(a.number, b.number)], rows, columns
    while i and j:
        if size[i][j] == size[i - 1][j]:
            i -= 1
        elif size[i][j] == size[i][j - 1]:
            j -= 1
        else:
            pairs += found[i, j][1]
            i, j = i - 1, j - 1
    return size[rows][columns] + 1, pairs
