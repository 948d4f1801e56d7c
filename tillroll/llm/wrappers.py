"""Main text of web pages by wrappers inferred for each host.

Pages of one host come from one template. A wrapper is a union-free regular expression for it: tags,
fixed texts, text slots, optional groups ``(...)?`` and repeated groups ``(...)+``. It starts as the
first page; every further page is aligned with it, and mismatches are resolved. Texts that differ
become slots, neighbouring groups of the same tags fold into one repeated group, and what only one
side has becomes optional. The part of the page with the bulk of the text in slots is the article.

Wrappers are inferred from a bounded sample of pages per host and applied to all.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher
from html import unescape

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.sampling import per_class
from tillroll.sources.workspace import work_dir

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    |<(script|style|textarea|title|noscript|template|iframe)\b[^>]*>.*?(?:</\1\s*>|\Z)
    |<(/?)([a-z][^\s/>]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+)>
    |<[/!?]?[a-z!?][^>]*>""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
ATTRIBUTE = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE)

#: The content of elements nested deeper than this counts as that of the element at this depth.
DEEPEST = 150
#: A line that stands on all of at least so many sampled pages of a host is no part of an article.
FIXED_FROM = 4
#: Elements that never have content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that hold other blocks; an article is one of them.
CONTAINERS = set("article body center div form html main section table tbody td tr".split())
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
#: Elements that start and end a line of text.
BLOCKS = CONTAINERS | set(
    "address aside blockquote caption dd details dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr legend li nav ol"
    " p pre summary tfoot th thead ul".split()
)
#: Open elements that a start tag ends, up to the nearest container.
ENDS = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements that are never part of an article.
FURNITURE = set("aside button dialog footer form head iframe menu nav noscript script select style svg template textarea title".split())
#: Whole names in class, id and role attributes that mark menus, notices, adverts, comments and the like.
CUES = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo related"
    " replies search share sharing sidebar signup social sponsor sponsored subscribe widget".split()
)


@dataclass
class Node:
    """An element of a page, or a group of a wrapper: ``mass`` is the length of its texts that vary,
    ``text`` a fixed text or None for a slot."""

    label: str
    tag: str = ""
    skip: bool = False
    items: list["Node"] = field(default_factory=list)
    text: str | None = None
    optional: bool = False
    repeated: bool = False
    length: int = 0

    @property
    def mass(self) -> int:
        if self.skip:
            return 0
        return (self.length if self.text is None else 0) if self.label == "#" else sum(i.mass for i in self.items)


def parse(html: str) -> Node:
    """The elements of a page. Unknown and unbalanced tags are tolerated; comments, scripts and
    styles are left out. What is marked as a menu, notice or the like is skipped, unless it holds
    the page's article."""
    root = Node("", "")
    stack, at = [root], 0
    #: The left-out elements around each article or main element.
    around: list[tuple[Node, list[Node]]] = []

    #: Open elements beyond the depth of the stack, and whether each is left out.
    deep: list[tuple[str, bool]] = []

    def add_text(end: int) -> None:
        if end > at and not any(skip for _, skip in deep[-1:]):
            text = html[at:end]
            stack[-1].items.append(Node("#", text=text, length=len(text.strip())))

    for m in TOKEN.finditer(html):
        add_text(m.start())
        at = m.end()
        if not m[3]:
            continue
        tag = m[3].lower()
        if m[2]:
            closed = next((k for k in range(len(deep) - 1, -1, -1) if deep[k][0] == tag), None)
            if closed is not None:
                del deep[closed:]
                continue
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag == tag:
                    del stack[depth:]
                    deep.clear()
                    break
                if stack[depth].tag in CONTAINERS and tag not in CONTAINERS:
                    break
            continue
        if tag in BLOCKS and not deep:
            ended = ENDS.get(tag, {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth].tag in ended:
                    del stack[depth:]
                    break
                if stack[depth].tag in BLOCKS:
                    break
        named = {k.lower(): (a or b or c).lower() for k, a, b, c in ATTRIBUTE.findall(m[4])} if "=" in m[4] else {}
        names = {w.strip("-_0123456789") for k, v in named.items() if k != "id" or tag not in HEADINGS for w in v.split()}
        inside = any(n.tag in ("article", "main") for n in stack)
        skip = tag in FURNITURE or bool(names & CUES and tag not in ("html", "body", "article", "main")) or tag == "header" and not inside
        name = re.sub(r"\d+", "", next(iter(named.get("class", named.get("id", "")).split()), ""))
        node = Node(f"{tag}.{name}" if name else tag, tag, skip)
        hidden = any(out for _, out in deep[-1:])
        if not hidden:
            stack[-1].items.append(node)
        if tag in ("article", "main") and not hidden:
            around.append((node, [n for n in stack if n.skip]))
        if tag not in VOID and not m[4].endswith("/"):
            if len(stack) < DEEPEST:
                stack.append(node)
            elif tag not in ENDS:  # these may have no end tag
                deep.append((tag, skip or hidden))
    add_text(len(html))
    if all(outer for _, outer in around):  # otherwise these are comments or teasers beside the article
        rest = _shown(root) if around else 0
        for node, outer in around:
            if all(n.tag not in FURNITURE or n.tag == "form" for n in outer) and (node.tag == "main" or _shown(node) > rest):
                for n in outer:
                    n.skip = False
    if not around:
        _open_forms(root)
    return root


def _open_forms(root: Node) -> None:
    """Take a form as a container if it has more text than the rest of the page, as on pages that
    are one form as a whole."""
    forms, nodes = [], [root]
    while nodes:
        node = nodes.pop()
        forms += [i for i in node.items if i.tag == "form" and i.skip]
        nodes += [i for i in node.items if not i.skip]
    rest = _shown(root) if forms else 0
    for form in forms:
        if _shown(form) > rest:
            form.skip = False
            _open_forms(form)


def _shown(node: Node) -> int:
    """Length of the texts in an element, without those of left-out elements inside it."""
    return node.length if node.label == "#" else sum(_shown(i) for i in node.items if not i.skip)


def fold(items: list[Node]) -> list[Node]:
    """Neighbouring groups of the same tags as one repeated group."""
    out, k = [], 0
    while k < len(items):
        for width in (1, 2, 3, 4):
            labels, runs = [i.label for i in items[k : k + width]], 1
            while len(labels) == width and [i.label for i in items[k + runs * width : k + (runs + 1) * width]] == labels:
                runs += 1
            if runs > 1:
                group = items[k : k + width]
                for r in range(1, runs):
                    group = [merge(a, b) for a, b in zip(group, items[k + r * width : k + (r + 1) * width])]
                out.append(Node("(" + " ".join(labels) + ")", items=group, repeated=True))
                k += runs * width
                break
        else:
            out.append(items[k])
            k += 1
    return out


def wrapper_of(node: Node) -> Node:
    """A page as a wrapper that fits nothing else yet."""
    if node.label == "#":
        return node
    return Node(node.label, node.tag, node.skip, fold([wrapper_of(i) for i in node.items if i.label != "#" or i.length]))


def merge(a: Node, b: Node) -> Node:
    """The wrapper that fits whatever fits one of two wrappers of the same label."""
    both = Node(a.label, a.tag, a.skip or b.skip, optional=a.optional or b.optional, repeated=a.repeated or b.repeated)
    if a.label == "#":
        both.text, both.length = (a.text if a.text == b.text else None), a.length + b.length
        return both

    def key(n: Node) -> str:
        return n.items[0].label if n.repeated and len(n.items) == 1 else n.label

    for kind, i, j, k, l in SequenceMatcher(None, [key(n) for n in a.items], [key(n) for n in b.items], autojunk=False).get_opcodes():
        if kind != "equal":
            for n in a.items[i:j] + b.items[k:l]:
                n.optional = True
                both.items.append(n)
            continue
        for x, y in zip(a.items[i:j], b.items[k:l]):
            if x.repeated != y.repeated:  # a single element meets a repeated one
                x, y = (n if n.repeated else Node(f"({n.label})", items=[n], repeated=True, optional=n.optional) for n in (x, y))
            both.items.append(merge(x, y))
    return both


def infer(pages: list[str]) -> Node:
    """The wrapper of pages from one template."""
    wrapper = None
    for html in pages:
        page = wrapper_of(parse(html))
        wrapper = page if wrapper is None else merge(wrapper, page)
    return wrapper or Node("")


def expression(node: Node) -> str:
    """A wrapper written as a regular expression over tags, ``#`` standing for a text slot."""
    inner = "".join(map(expression, node.items))
    if node.label == "#":
        inner = "#" if node.text is None else re.escape(" ".join(node.text.split()))
    elif node.tag:
        inner = f"<{node.label}>{inner}</{node.tag}>"
    return f"({inner})" + ("+" if node.repeated else "") + "?" * node.optional if node.repeated or node.optional else inner


def article_path(wrapper: Node) -> str:
    """Labels of the containers down to the article, joined by ``>``.

    The way leads on as long as one container, not a repeated one, has most of the varying text and
    leaves no main heading behind. Where no text varies, as in a single page, all of it counts.
    """
    fixed = wrapper.mass == 0
    size = (lambda n: 0 if n.skip else n.length if n.label == "#" else sum(map(size, n.items))) if fixed else (lambda n: n.mass)
    path, node = [], wrapper
    while node.tag not in ("article", "main"):
        inner = [i for i in node.items if i.tag in CONTAINERS and not i.repeated and not i.skip]
        best = max(inner, key=size, default=None)
        rest = [i for i in node.items if i is not best and i.tag in ("h1", "h2")]
        if best is None or size(best) < 0.5 * size(node) or rest or not size(node):
            break
        node = best
        path.append(node.label)
    return ">".join(path)


def _find(node: Node, path: list[str]) -> Iterator[Node]:
    if not path:
        yield node
        return
    for item in node.items:
        if item.label == path[0]:
            yield from _find(item, path[1:])


def main_text(html: str | None, path: str | None) -> str:
    """The blocks of the article at ``path``, or of the page's own largest part if it has none there."""
    page = parse(html or "")
    regions = list(_find(page, path.split(">"))) if path else []
    if not regions:
        own = article_path(wrapper_of(page))
        regions = list(_find(page, own.split(">"))) if own else [page]
    blocks: list[list[str]] = [[]]

    def collect(node: Node) -> None:
        stack = [(node, iter(node.items))]
        while stack:
            current, items = stack[-1]
            item = next(items, None)
            if item is None:
                stack.pop()
                if current.tag in BLOCKS:
                    blocks.append([])
            elif item.label == "#":
                blocks[-1].append(item.text)
            elif item.tag == "br":
                blocks[-1].append(" ")
            elif not item.skip:
                if item.tag in BLOCKS:
                    blocks.append([])
                stack.append((item, iter(item.items)))

    for region in regions:
        blocks.append([])
        collect(region)
    lines = (" ".join(unescape("".join(b)).split()) for b in blocks if b)
    return "\n".join(line for line in lines if line)


def article_text(html: str | None, path: str | None, fixed: list[str] | None) -> str:
    """The main text of a page without the lines that are on every page of its host."""
    text = main_text(html, path)
    if fixed is None or not len(fixed):
        return text
    return "\n".join(line for line in text.split("\n") if line not in set(fixed))


def fixed_lines(pages: list[str], path: str) -> list[str]:
    """Lines that stand in the main text of every page of a host, such as an invitation to subscribe.

    There are none if the pages are too few, or so alike that their articles are the same for the most part.
    """
    if len(pages) < FIXED_FROM:
        return []
    texts = [main_text(p, path) for p in pages]
    fixed = set.intersection(*[set(t.split("\n")) for t in texts]) - {""}
    return sorted(fixed) if 2 * sum(map(len, fixed)) < min(map(len, texts)) else []


def host_of(url: str):
    """Column expression for the host of a URL, empty if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))


def _fewest(most: int):
    """Passes on, from each task, only the ``most`` distinct pages of a host whose hashes are lowest."""

    def choose(batches):
        kept: dict[str, dict[int, str]] = {}
        for batch in batches:
            for host, code, html in zip(*[batch.column(k) for k in ("host", "code", "html")]):
                pages = kept.setdefault(host.as_py(), {})
                number = code.as_py()
                if len(pages) < most or number < max(pages):
                    pages[number] = html.as_py()
                    if len(pages) > most:
                        del pages[max(pages)]
        rows = [(h, c, t) for h, pages in kept.items() for c, t in pages.items()]
        for k in range(0, len(rows), 1000):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows[k : k + 1000]), (pa.string(), pa.int64(), pa.string()))], ["host", "code", "html"]
            )

    return choose


def infer_wrappers(pages: DataFrame, url: str = "url", html: str = "html", pages_per_host: int = 8) -> DataFrame:
    """``host``, ``wrapper``, ``article`` (the path to the main text) and ``fixed`` (lines of it that are
    on every page) of each host, inferred from ``pages_per_host`` of its distinct pages."""
    rows = pages.where(F.col(html).isNotNull()).select(host_of(url).alias("host"), F.xxhash64(html).alias("code"), F.col(html).alias("html"))
    few = rows.mapInArrow(_fewest(pages_per_host), "host string, code long, html string").dropDuplicates(["host", "code"])

    def of_host(group: pd.DataFrame) -> pd.DataFrame:
        sampled = group.sort_values("code")["html"].tolist()
        wrapper = infer(sampled)
        path = article_path(wrapper)
        return pd.DataFrame({"host": group["host"].iloc[:1].tolist(), "wrapper": [expression(wrapper)], "article": [path], "fixed": [fixed_lines(sampled, path)]})

    return per_class(few, "host", "code", pages_per_host).groupBy("host").applyInPandas(of_host, "host string, wrapper string, article string, fixed array<string>")


def extract(pages: DataFrame, url: str = "url", html: str = "html", out: str = "text", pages_per_host: int = 8) -> DataFrame:
    """The pages with their main text in the column ``out``: its blocks in page order, one a line.

    Character references are decoded and white space within a block, line breaks included, becomes
    one space. Null and empty pages have an empty text. Pages without a URL share a wrapper.
    Other columns stay.
    """
    # Written as a table, the wrappers have a known size, and Spark broadcasts them only if small.
    stored = work_dir(pages.sparkSession, "wrappers")
    infer_wrappers(pages, url, html, pages_per_host).write.parquet(stored)
    paths = pages.sparkSession.read.parquet(stored).select(F.col("host").alias("__host"), F.col("article").alias("__article"), F.col("fixed").alias("__fixed"))

    @F.pandas_udf("string")
    def text_of(texts: pd.Series, paths: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([article_text(*page) for page in zip(texts, paths, fixed)], dtype=object)

    joined = pages.withColumn("__of", host_of(url)).join(paths, F.col("__of") == F.col("__host"), "left")
    return joined.withColumn(out, text_of(html, "__article", "__fixed")).drop("__host", "__article", "__fixed", "__of")
