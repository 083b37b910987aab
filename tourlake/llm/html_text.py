"""Main text of web pages, with a wrapper induced from all pages of a host.

The commonest layout of a host is its reference. Every page's tree is aligned
with it by simple tree matching; a text that nearly all pages hold at the same
node is template. A page's main text are its other blocks, also those that
differ at such a node, without page furniture that its markup names (menus,
adverts, comments), and inside the article where it marks one. An element that
holds most of the page's own text is layout around it, whatever its name.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tourlake.llm import html_tree as H
from tourlake.llm import words
from tourlake.session import materialize

#: A node's commonest text is template if so many pages have the node, and such a share of them that text.
MIN_PAGES, MIN_SAME = 5, 0.9
#: Share of link text above which a constant block outside a marked article is navigation.
MAX_LINKS = 0.5
#: Text counts that a task holds before it passes them on.
MAX_COUNTS = 100_000
HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)"


def _shapes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Layouts of each host over one partition, and how many pages have them."""
    found: Counter[tuple[str, str]] = Counter()
    for piece in words.slices(batches, "html"):
        for host, source in zip(piece.column("host").to_pylist(), words.text_column(piece, "html"), strict=True):
            found[host, H.shape(H.parse(source.as_py()).root)] += 1
    if found:
        yield pa.RecordBatch.from_pydict({
            "host": [h for h, _ in found], "shape": [s for _, s in found], "n": list(found.values())})


def _align(page: H.Page, shape: str, reference: H.Node) -> dict[int, int]:
    """Reference node of each page node that has one."""
    if H.shape(page.root) == shape:
        return {n.number: i for i, n in enumerate(H.in_order(page.root))}
    return dict(H.match_trees(page.root, reference)[1])


def _node_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each host, reference node and text hash: pages that have this text there."""
    counts: Counter[tuple[str, int, int]] = Counter()
    trees: dict[str, H.Node] = {}

    def batch() -> pa.RecordBatch:
        hosts, nodes, hashes = zip(*counts, strict=True)
        return pa.RecordBatch.from_pydict({"host": hosts, "node": nodes, "hash": hashes, "n": list(counts.values())})

    for piece in words.slices(batches, "html"):
        for host, shape, source in zip(*(piece.column(c).to_pylist() for c in ("host", "shape", "html")), strict=True):
            page = H.parse(source or "")
            if len(trees) > 1000:
                trees.clear()
            reference = trees.get(shape) or trees.setdefault(shape, H.read_shape(shape))
            counts.update((host, at, page.nodes[n].text_hash) for n, at in _align(page, shape, reference).items())
        if len(counts) > MAX_COUNTS:
            yield batch()
            counts.clear()
    if counts:
        yield batch()


def _layout(page: H.Page, own: list[H.Block]) -> set[int]:
    """Elements named like furniture that hold most of the page's ``own`` text."""
    if any(b.in_article and not b.named for b in own):
        own = [b for b in own if b.in_article and not b.outside]
    sizes: Counter[int] = Counter()
    for b in own:
        for element in b.named:
            sizes[element] += len(b.text)
    total = sum(len(b.text) for b in own)
    # Comments are often longer than the article, so they count only where nothing else is.
    return {e for e, size in sizes.items() if size == total or 2 * size > total and e not in page.comments}


def main_text(page: H.Page, template: set[int]) -> str:
    """Blocks of a page that are its article; ``template`` has the page's nodes with a template text."""
    blocks = [b for b in page.blocks if not b.skipped]
    if any(b.named for b in blocks):
        layout = _layout(page, [b for b in blocks if b.node not in template] or blocks)
        blocks = [b for b in blocks if layout.issuperset(b.named)]
    marked = [b for b in blocks if b.in_article]
    own = [b for b in marked or blocks if b.node not in template]
    # Where all is constant the pages are copies of each other, and nothing but links tells template from content.
    return "\n\n".join(b.text for b in own or marked or [b for b in blocks if b.link_share <= MAX_LINKS])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trees: dict[str, H.Node] = {}
    for piece in words.slices(batches, "html"):
        texts = []
        columns = [piece.column(c).to_pylist() for c in ("shape", "nodes", "hashes", "html")]
        for shape, nodes, hashes, source in zip(*columns, strict=True):
            page, template = H.parse(source or ""), set()
            if nodes:
                if len(trees) > 1000:
                    trees.clear()
                reference = trees.get(shape) or trees.setdefault(shape, H.read_shape(shape))
                constant = dict(zip(nodes, hashes, strict=True))
                template = {n for n, at in _align(page, shape, reference).items() if constant.get(at) == page.nodes[n].text_hash}
            texts.append(main_text(page, template))
        yield pa.RecordBatch.from_arrays(
            [piece.column("page_id"), piece.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page (``page_id``, ``url``, ``html``).

    Pages without a readable URL count as one host. Null and empty pages, and
    pages without an article, have an empty text.
    """
    words.prepare_python(pages.sparkSession)
    pages = pages.select("page_id", "url", "html", F.lower(F.coalesce(
        F.regexp_extract("url", HOST, 1), F.lit(""))).alias("host"))
    shapes = pages.select("host", "html").mapInArrow(_shapes, "host string, shape string, n long")
    references = (
        shapes.groupBy("host", "shape").agg(F.sum("n").alias("n"))
        .groupBy("host").agg(F.max_by("shape", F.struct("n", "shape")).alias("shape"))
    )
    references = materialize(references, "page-references")
    texts = pages.select("host", "html").join(references, "host").mapInArrow(
        _node_texts, "host string, node long, hash long, n long")
    constant = (
        texts.groupBy("host", "node", "hash").agg(F.sum("n").alias("n"))
        .groupBy("host", "node").agg(F.sum("n").alias("pages"), F.max(F.struct("n", "hash")).alias("top"))
        .where((F.col("pages") >= MIN_PAGES) & (F.col("top.n") >= MIN_SAME * F.col("pages")) & (F.col("top.hash") != 0))
        .groupBy("host").agg(F.collect_list(F.struct("node", "top.hash")).alias("constant"))  # nodes of one page at most
        .select("host", F.col("constant.node").alias("nodes"), F.col("constant.hash").alias("hashes"))
    )
    wrappers = materialize(references.join(constant, "host"), "page-wrappers")
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.join(wrappers, "host", "left").select("page_id", "url", "html", "shape", "nodes", "hashes").mapInArrow(
        _extract, f"page_id {kind}, url string, text string")
