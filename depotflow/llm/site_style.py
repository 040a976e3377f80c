"""Main text of web pages by site style trees.

The pages of one host are merged into one tree: a node stands for a chain of elements
(``body/div.teaser/p``), whatever the page. For each node, Spark counts the pages that
have it and how its presentation (child elements) and content (own text) vary between
them, measured as entropy. Branches that look and read the same on most pages are the
site's frame, not an article; they are removed from each page, with elements that name
themselves as menus, notices, adverts and the like. The blocks of text that a page keeps,
also those inside an element marked as the article, are nodes told apart by their content:
one that most different pages of the site repeat is removed as well, unless it is a heading
above text of the page's own.
"""

from __future__ import annotations

import re
import zlib
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotflow.session import ship_package, work_dir

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?\]\]>|<[!?][^>]*>"
                   r"|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>", re.DOTALL)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.IGNORECASE)
SPACE = re.compile(r"\s+")

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is text up to their own end tag.
RAW = set("script style textarea title noscript iframe xmp noembed noframes".split())
BLOCKS = set("address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption "
             "figure footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html li main menu nav ol p pre section "
             "summary table tbody td tfoot th thead tr ul".split())
PROSE = set("h1 h2 h3 h4 h5 h6 p".split())
#: Paths of headings.
HEADING = re.compile(r"/h[1-6](?:\.[^/]*)?$")
#: An opening tag ends an open element of its group.
SIBLINGS = [{"li"}, {"dt", "dd"}, {"td", "th"}, {"tr"}, {"option"}]
FRAME = set("nav header footer aside button select menu dialog template svg head".split()) | RAW
FRAME_ROLES = set("navigation banner contentinfo complementary search dialog alert menu".split())
#: Words in class names and ids of what surrounds an article.
#: Not after "no", "has" or "with", as in "no-sidebar": that describes the layout.
FRAME_NAMES = re.compile(
    r"(?:^|\s|(?<!\bno)(?<!\bhas)(?<!\bwith)(?<!\bwithout)[_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|header|masthead|menu"
    r"|modal|nav\w*|newsletter|notices?|pagination|popup|promo\w*|related|replies|respond|share|sharing|sidebar"
    r"|social|sponsor\w*|subscribe|toolbar|widget)(?:$|[\s_-])", re.IGNORECASE)
ARTICLE_NAMES = re.compile(r"(?:^|[\s_-])(?:article|content|entry|main|post|story)(?:$|[\s_-])", re.IGNORECASE)

#: What is counted for a node of the style tree.
LOOK, CONTENT, HAS_BLOCKS, BLOCK = range(4)


@dataclass
class Node:
    path: str
    #: "frame", "article" or "" by its own name; while parsing also "wrapper", which is frame or layout by what it holds.
    kind: str
    tag: str = ""
    #: Strings, and child nodes in page order.
    inside: list = field(default_factory=list)


def _kind(tag: str, attributes: dict[str, str], in_article: bool) -> str:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}"
    if tag in ("article", "main") or attributes.get("role") in ("main", "article"):
        return "article"
    if tag == "header" and in_article:
        return ""
    if tag in FRAME or attributes.get("role") in FRAME_ROLES:
        return "frame"
    if tag == "form" or attributes.get("role") == "form" or tag not in ("html", "body") and FRAME_NAMES.search(names):
        return "wrapper"
    return ""


def _outside(top: Node) -> tuple[int, bool]:
    """Letters below a node outside frames and wrappers, and whether a heading or paragraph is there."""
    size, prose, todo = 0, False, list(top.inside)
    while todo:
        node = todo.pop()
        if isinstance(node, str):
            size += len(node.strip())
        elif node.kind not in ("frame", "wrapper"):
            prose |= node.tag in PROSE
            todo += node.inside
    return size, prose


def _layout(page: Node) -> list[Node]:
    """The wrappers around the page's article, if it has none outside wrappers.

    Comments and teasers may be article elements as well: below an element named as frame,
    one counts only if it is longer than all that the page has outside. Without article
    elements, a form with more prose than the rest of the page is layout.
    """
    found, forms, todo = [], [], [(page, 0, None, True)]
    while todo:
        node, depth, around, only_forms = todo.pop()
        if node.kind == "article":
            if not depth:
                return []
            found.append((depth, node.tag != "main", -_outside(node)[0], len(found), around, only_forms))
        elif node.kind != "frame":
            if node.kind == "wrapper":
                depth, around, only_forms = depth + 1, (node, around), only_forms and node.tag == "form"
                if depth == 1 and only_forms:
                    forms.append(node)
            todo += [(c, depth, around, only_forms) for c in reversed(node.inside) if isinstance(c, Node)]
    rest = _outside(page)[0]
    found = [f for f in found if f[-1] or not f[1] or -f[2] > rest]
    if not found:
        return [form for form in forms for size, prose in [_outside(form)] if prose and size > rest]
    around, out = min(found)[-2], []
    while around:
        node, around = around
        out.append(node)
    return out


def parse(html: str | None) -> Node:
    """The page as a tree. Unclosed and stray tags are tolerated as browsers do."""
    root = Node("", "", "#page")
    open_nodes, wrappers, at, html = [root], [], 0, html or ""
    while token := TOKEN.search(html, at):
        if token.start() > at:
            open_nodes[-1].inside.append(html[at:token.start()])
        at = token.end()
        if not token[2]:
            continue
        tag = token[2].lower()
        if token[1]:
            depth = next((i for i in range(len(open_nodes) - 1, 0, -1) if open_nodes[i].tag == tag), 0)
            if depth and (tag in BLOCKS or not any(n.tag in BLOCKS for n in open_nodes[depth + 1:])):
                del open_nodes[depth:]
            continue
        if tag in BLOCKS and any(n.tag == "p" for n in open_nodes):
            del open_nodes[max(i for i, n in enumerate(open_nodes) if n.tag == "p"):]
        for group in SIBLINGS:
            if tag in group:
                for i in range(len(open_nodes) - 1, 0, -1):
                    if open_nodes[i].tag in group:
                        del open_nodes[i:]
                        break
                    if open_nodes[i].tag in ("ul", "ol", "dl", "table", "tr", "select") and open_nodes[i].tag != tag:
                        break
        attributes = {k.lower(): v.strip("\"'") for k, v in ATTRIBUTE.findall(token[3])} if token[3] else {}
        label = tag + "".join("." + c for c in attributes.get("class", "").split()[:2])
        node = Node(f"{open_nodes[-1].path}/{label}" if len(open_nodes) < 40 else open_nodes[-1].path,
                    _kind(tag, attributes, any(n.kind == "article" for n in open_nodes)), tag)
        open_nodes[-1].inside.append(node)
        if node.kind == "wrapper":
            wrappers.append(node)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\s*>", re.IGNORECASE).search(html, at)
            at = end.end() if end else len(html)
        elif tag not in VOID and not token[3].endswith("/"):
            open_nodes.append(node)
    open_nodes[-1].inside.append(html[at:])
    layout = _layout(root) if wrappers else []
    for node in wrappers:
        node.kind = "frame"
    for node in layout:
        node.kind = ""
    return root


def styles(page: Node) -> dict[str, tuple[int, int]]:
    """For each node outside named parts: hashes of its presentation and of its content on this page."""
    looks, reads, todo = {}, {}, [page]
    while todo:
        node = todo.pop()
        looks[node.path] = zlib.crc32(" ".join(dict.fromkeys(c.tag for c in node.inside if isinstance(c, Node))).encode(),
                                      looks.get(node.path, 0))
        own = SPACE.sub(" ", "".join(c for c in node.inside if isinstance(c, str))).strip()
        reads[node.path] = zlib.crc32(own.encode("utf-8", "replace"), reads.get(node.path, 0)) if own else reads.get(node.path, 0)
        todo += [c for c in node.inside if isinstance(c, Node) and not c.kind and c.tag not in VOID]
    return {path: (looks[path], reads[path]) for path in looks}


def blocks(page: Node, frame_paths: set[str] = frozenset()) -> list[tuple[str, str]]:
    """Path and text of each block of the page's article, without named frame parts and ``frame_paths``."""
    articles, todo = [], [page]
    while todo:
        node = todo.pop()
        if node.kind == "article":
            articles.append(node)
        elif node.kind != "frame":
            todo += [c for c in reversed(node.inside) if isinstance(c, Node)]
    found, line, path = [], [], ""

    def close():
        text = SPACE.sub(" ", unescape("".join(line))).strip()
        line.clear()
        if text:
            found.append((path, text))

    in_article = bool(articles)
    todo = [(n, None) for n in reversed(articles or [page])]
    while todo:
        node, outer = todo.pop()
        if node is None:
            close()
            path = outer
        elif isinstance(node, str):
            line.append(node)
        elif node.tag == "br":
            line.append(" ")
        elif node.kind != "frame":
            if node.tag in BLOCKS:
                close()
                todo.append((None, path))
                path = node.path
            # A branch goes if all its nodes are part of the frame; each answers for its own text.
            own = in_article or node.path not in frame_paths
            todo += [(c, None) for c in reversed(node.inside) if own or isinstance(c, Node)]
    close()
    return found


def block_hash(path: str, text: str) -> int:
    return xxhash.xxh3_64_intdigest(f"{path}\n{text}".encode("utf-8", "replace")) - 2**63


def main_text(page: Node, frame_paths: set[str] = frozenset(), frame_blocks: set[int] = frozenset()) -> str:
    """The page's article, one line for each block, without the site's frame."""
    lines, follows_own = [], False
    for path, text in reversed(blocks(page, frame_paths)):
        is_own = not frame_blocks or block_hash(path, text) not in frame_blocks
        if is_own or follows_own and HEADING.search(path):
            lines.append(text)
        follows_own = is_own
    return "\n".join(reversed(lines))


def host(url):
    """The host of a url column; a url that is null or has none belongs to the host ''."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^:/?#]+://(?:[^@/?#]*@)?([^:/?#]+)", 1)), F.lit(""))


def frame_nodes(pages: DataFrame, min_pages: int = 10, max_importance: float = 0.3, max_share: float = 0.5) -> DataFrame:
    """Nodes of each host's style tree that are part of its frame: host, paths, blocks (arrays).

    A node's importance is the larger of its presentation and content entropies, each
    divided by the entropy of that many pages that all differ (so 0: always the same; 1:
    different on each page). Nodes of low importance, and equal blocks of text, are part of the frame if more
    than ``max_share`` of all the host's pages have them, however many these are. Fewer than ``min_pages`` pages
    are no evidence. Pages with the same text count as one.
    """
    ship_package(pages.sparkSession)

    def observed(batches):
        for batch in batches:
            texts_of, ends, nodes = [], [0], []
            for html in batch.column(1).to_pylist():
                page = parse(html)
                texts = blocks(page)
                texts_of.append(block_hash("", "\n".join(text for _, text in texts)))
                for path, (look, content) in styles(page).items():
                    nodes += [(path, LOOK, look), (path, CONTENT, content)]
                nodes += [(path, HAS_BLOCKS, 0) for path in {path for path, _ in texts}]
                nodes += [(path, BLOCK, block_hash(path, text)) for path, text in set(texts)]
                ends.append(len(nodes))
            if nodes:
                columns = [pa.array(c, t) for c, t in zip(zip(*nodes), (pa.string(), pa.int32(), pa.int64()))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(texts_of, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, ["path", "kind", "hash"]))],
                    ["host", "text", "nodes"])

    seen = (pages.select(host(F.col("url")).alias("host"), "html")
            .mapInArrow(observed, "host string, text long, nodes array<struct<path: string, kind: int, hash: long>>")
            .dropDuplicates(["host", "text"]).select("host", F.explode("nodes").alias("node")).select("host", "node.*"))
    # Two steps, both combined before the shuffle: a host with a third of all pages is no hot key.
    counts = seen.groupBy("host", "path", "kind", "hash").agg(F.count("*").alias("n"))

    def total(kind, value):
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, value)), F.lit(0))

    repeated = F.col("n") * F.log("n")
    # No host has fewer pages than one of its nodes, so this keeps all blocks that may pass below.
    often = F.filter("blocks", lambda b: b["n"] > max_share * F.col("with_blocks"))
    nodes = (counts.groupBy("host", "path").agg(
        total(LOOK, F.col("n")).alias("pages"), F.least(total(LOOK, repeated), total(CONTENT, repeated)).alias("repeated"),
        total(HAS_BLOCKS, F.col("n")).alias("with_blocks"),
        F.collect_list(F.when((F.col("kind") == BLOCK) & (F.col("n") >= min_pages * max_share), F.struct("hash", "n"))).alias("blocks"))
        .withColumn("blocks", often))
    is_frame = (F.col("pages") >= min_pages) & (F.col("repeated") > (1 - max_importance) * F.col("pages") * F.log(F.greatest("pages", F.lit(1))))
    # Every page has the root, whose path is empty.
    of_host = nodes.groupBy("host").agg(
        F.sort_array(F.collect_list(F.when(is_frame, F.struct("path", F.col("pages").alias("n"))))).alias("paths"),
        F.flatten(F.collect_list("blocks")).alias("blocks"), F.max(F.when(F.col("path") == "", F.col("pages"))).alias("pages"))

    def on_most_pages(column: str, name: str):
        found = F.filter(column, lambda x: (F.col("pages") >= min_pages) & (x["n"] > max_share * F.col("pages")))
        return F.transform(found, lambda x: x[name]).alias(column)

    return (of_host.select("host", on_most_pages("paths", "path"), on_most_pages("blocks", "hash"))
            .where("size(paths) > 0 or size(blocks) > 0"))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Each row of ``pages`` (page_id, url, html) with its main text: page_id, url, text.

    A null, empty or article-less page has an empty text. Repeated rows and null ids or
    urls are kept as they are; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", "url", "html", host(F.col("url")).alias("host"))
    # Stored first, so that its size is known: Spark then broadcasts a small table instead of shuffling whole pages.
    path = work_dir(pages.sparkSession, "site-frames") + "/frames"
    frames = frame_nodes(pages)
    frames.write.parquet(path)
    frames = pages.sparkSession.read.schema(frames.schema).parquet(path)
    joined = rows.join(frames, "host", "left").select("page_id", "url", "html", "paths", "blocks")

    def extracted(batches):
        for batch in batches:
            texts = [main_text(parse(html), set(paths or ()), set(repeated or ()))
                     for html, paths, repeated in zip(*(batch.column(i).to_pylist() for i in (2, 3, 4)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    return joined.mapInArrow(extracted, "page_id long, url string, text string")
