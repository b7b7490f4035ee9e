"""Main text of web pages by site style trees.

The pages of a host are merged into one style tree: a node is a path of tags
with their classes, and remembers on how many pages it stands, how its children
are laid out there and which texts it holds. A node is important when its layout
or its texts vary from page to page, and branches without an important node are
part of the site's frame and removed. A single text is never judged alone: what
many articles share among their own texts stays, and so does a heading whose
branch stays. Tag and class names that tell a framing role support this, but
never remove an element that holds the main content.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playerscope.llm.common import join_heavy_apart
from playerscope.session import written_once

# Comments, then tags with their attributes. Every part may end with the page, so
# a match once begun never fails and no character is read again and again.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)"
                     r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*(?:"|\Z)|'[^']*(?:'|\Z))?)*)(?:>|\Z)""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
# Elements without text of their own to read.
_RAW = {"script", "style", "noscript", "template", "textarea", "title", "iframe", "svg"}
_FRAME = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "button", "select", "head"} | _RAW
_FRAME_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|cookies?|disqus|footer|header|menu|nav\w*|newsletter|"
    r"notice|popup|promo\w*|related|respond|share|sharing|sidebar|social|sponsor\w*|subscribe|widget)(?:$|[\s_-])", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd",
           "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
           "br", "img", "wbr"}
_MAIN = {"article", "main"}
# These name what stands beside them and share its fate: no node of their own.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "th", "dt", "caption"}
# Elements nested more deeply belong to the node around them.
_DEEPEST = 200
# Weight of the texts below a node with one layout; each further layout lowers it.
_GAMMA = 0.9
# No task gets more than about one part in so many of all pages from one host.
_PARTS = 1000


def blocks(page: str | None) -> tuple[list[tuple[str, bool, str]], dict[str, list[str]]]:
    """The text blocks of a page in order, and the child elements of every path.

    A block has the path of block elements with their classes, whether it lies
    in an article, and the text with character references decoded and single
    spaces. Blocks whose element has a framing role are left out, unless that
    element holds the longest article or, on a page without one, over half of
    the text. Unclosed elements end with their parent, unclosed comments and
    quoted attributes with the page."""
    out: list[tuple[str, tuple[int, ...], str]] = []
    layout: dict[str, list[str]] = {}
    # Framing and main elements: whether it is a frame, a main one, the
    # elements of both kinds around it with itself, characters.
    marked: list[list] = []
    open_: list[tuple[str, str, tuple[int, ...]]] = []  # tag, path, marked elements around
    unclosed: Counter = Counter()
    parts: list[str] = []

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            around = open_[-1][2] if open_ else ()
            out.append((open_[-1][1] if open_ else "", around, text))
            for i in around:
                marked[i][3] += len(text)

    page, at = page or "", 0
    while at < len(page):
        tag = _MARKUP.search(page, at)
        parts.append(page[at:tag.start() if tag else len(page)])
        if not tag:
            break
        at, name = tag.end(), (tag[2] or "").lower()
        if not name:
            continue
        if name in _INLINE:
            if name == "br":
                parts.append(" ")
            continue
        close()
        if tag[1]:
            ended = "" if unclosed[name] else name
            while ended != name:
                ended = open_.pop()[0]
                unclosed[ended] -= 1
        elif name in _RAW:
            end = re.compile(rf"</{re.escape(name)}\s*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and not tag[3].endswith("/"):
            if name in ("p", "li") and open_ and open_[-1][0] == name:
                open_.pop()
                unclosed[name] -= 1
            unclosed[name] += 1
            if len(open_) >= _DEEPEST:
                open_.append((name, *open_[-1][1:]))
                continue
            names = " ".join(next(filter(None, m), "") for m in _NAMED.findall(tag[3]))
            _, path, around = open_[-1] if open_ else ("", "", ())
            main = name in _MAIN
            frame = (name in _FRAME and not (name == "header" and any(marked[i][1] for i in around))
                     or bool(_FRAME_NAMES.search(names)))
            if main or frame:
                around = (*around, len(marked))
                marked.append([frame, main, around, 0])
            step = (name + (f".{'.'.join(names.split())}" if names else "")).replace("/", "_")
            layout.setdefault(path, []).append(step)
            open_.append((name, path if name in _HEADINGS else f"{path}/{step}", around))
    close()
    longest = max((m for m in marked if m[1]), key=lambda m: m[3], default=None)
    if longest:
        holds = set(longest[2])
    else:
        half = sum(len(text) for *_, text in out) / 2
        holds = {i for i, m in enumerate(marked) if m[3] > half}
    frames = {i for i, m in enumerate(marked) if m[0]} - holds
    return [(path, any(marked[i][1] for i in around), text) for path, around, text in out
            if frames.isdisjoint(around)], layout


def _host(url: str | None) -> str:
    return re.split(r"[/?#]", (url or "").partition("://")[2], maxsplit=1)[0].lower()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("path", pa.string()), ("main", pa.bool_()), ("text", pa.string())]))
    styles = pa.list_(pa.struct([("path", pa.string()), ("style", pa.int64())]))
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            found = [blocks(page) for page in part["html"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [part["page_id"], part["url"], pa.array([_host(u) for u in part["url"].to_pylist()], pa.string()),
                 pa.array([[dict(zip(("path", "main", "text"), b)) for b in own] for own, _ in found], kind),
                 pa.array([[{"path": path, "style": zlib.crc32(" ".join(steps).encode("utf-8", "replace"))}
                            for path, steps in layout.items()] for _, layout in found], styles)],
                ["page_id", "url", "host", "blocks", "styles"])


def _site_frames(parsed: DataFrame, importance: float) -> DataFrame:
    """host, frame (paths of the nodes of its unimportant branches) and parts,
    the number of tasks that its pages are dealt to.

    The texts of an unimportant branch stand on most pages of the site, and a
    page has only so many texts: ``frame`` stays short however large the site."""
    # One row for each layout of a node, and one for each of its texts.
    features = F.concat(
        F.transform("styles", lambda s: F.struct(s["path"].alias("path"), F.lit(True).alias("layout"),
                                                 s["style"].alias("value"))),
        F.array_distinct(F.transform("blocks", lambda b: F.struct(
            b["path"].alias("path"), F.lit(False).alias("layout"), F.xxhash64(b["path"], b["text"]).alias("value")))))
    seen = written_once(parsed.select("host", F.explode(features).alias("f"))
                        .groupBy("host", "f.path", "f.layout", "f.value").agg(F.count("*").alias("n")), "style-tree")
    pages = seen.where("layout AND path = ''").groupBy("host").agg(F.sum("n").alias("pages"))
    share = F.col("pages") / pages.agg(F.sum("pages")).scalar()
    valued = join_heavy_apart(seen, pages, ["host"], share > 1 / _PARTS, "value")
    # A text on one page has importance 1, one on all pages of a large site
    # nearly 0; one page more than there are keeps two pages from proving much.
    valued = valued.where("pages IS NOT NULL").withColumn("own", 1 - F.log("n") / F.log(F.col("pages") + 1))
    texts, n = valued.where("NOT layout"), F.col("n")
    total = F.sum("n")
    layouts = valued.where("layout").groupBy("host", "path").agg(
        F.count("*").alias("styles"),
        F.when(total > 1, (F.log(total) - F.sum(n * F.log("n")) / total) / F.log(total)).otherwise(1.0).alias("varied"))

    def above(path: str):
        """The path and those of all elements around it."""
        steps = F.split(path, "/")
        return F.transform(F.sequence(F.lit(1), F.size(steps)), lambda i: F.array_join(F.slice(steps, 1, i), "/"))

    content = (texts.groupBy("host", "path").agg(F.sum(n * F.col("own")).alias("worth"), total.alias("held"))
               .select("host", F.explode(above("path")).alias("path"), "worth", "held")
               .groupBy("host", "path").agg((F.sum("worth") / F.sum("held")).alias("content")))
    weight = F.pow(F.lit(_GAMMA), F.coalesce("styles", F.lit(0)))
    nodes = content.join(layouts, ["host", "path"], "left").withColumn(
        "value", (1 - weight) * F.coalesce("varied", F.lit(0.0)) + weight * F.col("content"))
    # A branch goes when no node in it is important.
    frames = (nodes.select("host", F.explode(above("path")).alias("path"), "value")
              .groupBy("host", "path").agg(F.max("value").alias("value")).where(F.col("value") < importance)
              .groupBy("host").agg(F.collect_set("path").alias("frame")))
    return pages.select("host", F.ceil(share * _PARTS).alias("parts")).join(frames, "host", "left")


def main_text(pages: DataFrame, importance: float = 0.3) -> DataFrame:
    """page_id, url and text of every row of ``pages`` (page_id, url, html).

    Branches of a host's style tree are dropped when the importance of all their
    nodes, from 0 (the same on every page) to 1 (always another), is below
    ``importance``. An article that would lose half of its text or more, and a
    page without an article that would lose everything, is a copy shown under
    several addresses and stays whole. The remaining blocks are joined in page
    order by a line feed. Null and empty pages give an empty text, pages with a
    null url form a host of their own, repeated rows give equal texts, and an
    empty table gives an empty result.
    """
    parsed = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                          F.col("html").cast("string").alias("html")).mapInArrow(
        _parse, "page_id long, url string, host string, "
                "blocks array<struct<path: string, main: boolean, text: string>>, "
                "styles array<struct<path: string, style: long>>")
    frames = written_once(_site_frames(parsed, importance), "site-frames")
    # Fewer than _PARTS hosts are so large that their pages go to several tasks.
    large = F.broadcast(frames.where("parts > 1").select("host", "parts"))
    part = F.pmod(F.xxhash64("page_id", "url"), F.coalesce("parts", F.lit(1)))
    joined = parsed.drop("styles").join(large, "host", "left").withColumn("part", part).drop("parts").join(
        frames.select("host", "frame", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")),
        ["host", "part"], "left")

    def framing(b):
        return F.coalesce(F.array_contains("frame", b["path"]), F.lit(False))

    def size(found):
        return F.aggregate(found, F.lit(0), lambda total, b: total + F.length(b["text"]))

    judged = joined.withColumn("rest", F.filter("blocks", lambda b: ~framing(b)))
    article = F.filter("blocks", lambda b: b["main"])
    kept = (F.when(F.size("rest") == 0, F.when(F.size(article) > 0, article).otherwise(F.col("blocks")))
            .when(2 * size(F.filter("rest", lambda b: b["main"])) <= size(article),
                  F.filter("blocks", lambda b: b["main"] | ~framing(b)))
            .otherwise(F.col("rest")))
    return judged.select("page_id", "url", F.array_join(F.transform(kept, lambda b: b["text"]), "\n").alias("text"))
