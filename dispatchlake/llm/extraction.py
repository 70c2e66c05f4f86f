"""Main text of web pages, found by what the pages of a host have in common.

Pages of a host come from a few templates.  A page is read as a stream of text
slots, each named by the elements around it.  Within a page, runs that repeat
are folded into repeated groups; across the pages of a host the streams are
aligned, and what only some of them have becomes optional.  The result is a
regular expression without alternatives, the host's wrapper, which describes
its pages.  The article is found by elements, not by matching that expression:
it is the element marked as such, or else the one around most of the text that
varies between the host's pages, with the headings and paragraphs beside it.
Each page then gives up the texts of its slots in that element.

Equal streams are counted before they meet, and hosts are merged in salted
shares first, so a host with a large part of all pages makes no large group.
"""

from __future__ import annotations

import json
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from difflib import SequenceMatcher
from html import unescape

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.batches import row_slices
from dispatchlake.session import ensure_checkpoint_dir, sized_broadcast

SHARES = 32
#: Hosts up to which wrappers are broadcast; more are joined by shuffle.
BROADCAST_HOSTS = 20_000

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)|<[!?][^>]*>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)

#: Elements that run within a line of text.
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
          "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub",
          "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
        "track", "wbr"}
#: Elements that an element of the same kind, or for paragraphs any block, closes.
SELF_CLOSING = {"dd", "dt", "li", "option", "p", "td", "th", "tr"}
#: Elements that never belong to an article.
DROPPED = {"aside", "button", "dialog", "footer", "head", "label", "menu", "nav", "select"}
#: Elements that a head may hold; any other ends it, as browsers have it.
HEAD_PARTS = {"base", "basefont", "bgsound", "link", "meta", "title"}
#: Elements that are part of the text around them, whatever their class.
TEXT_PARTS = {"blockquote", "dd", "dl", "dt", "figure", "h1", "h2", "h3", "h4", "h5", "h6", "hgroup", "li", "ol",
              "p", "pre", "section", "table", "tbody", "td", "th", "tr", "ul"}
#: Elements that hold the whole page.
OUTERMOST = {"", "html", "body", "main"}
#: Follows the name of an element that its class sets apart.
APART = "!"
#: Follows that of one set apart within an article too.
ALIEN = "!!"
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6", "hgroup"}
#: Words in a class, id or role that set an element apart; within an article only if the
#: whole name consists of such words.
DROPPED_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "banner", "breadcrumb", "breadcrumbs",
                 "comment", "comments", "complementary", "consent", "cookie", "cookies", "disqus", "menu",
                 "nav", "navbar", "navigation", "newsletter", "notice", "popup", "promo", "related", "search",
                 "share", "sharing", "sidebar", "social", "sponsor", "sponsored", "subscribe", "widget"}
OUTER_WORDS = {"contentinfo", "footer", "header", "masthead"}
#: Words that may stand beside them in a name.
FILLING = {"area", "bar", "block", "box", "container", "form", "inner", "items", "links", "list", "posts",
           "section", "slot", "thread", "unit", "wrap", "wrapper"}


def _is_alien(name: str, attributes: list[tuple[str, str]]) -> bool:
    """Whether an element is an advert, a notice, a comment or the like by a whole name.

    An id also serves as the target of a link, so that of a part of the text says nothing
    but for comments.
    """
    if name in HEADINGS | OUTERMOST | {"article"}:
        return False
    for kind, value in attributes:
        for one in value.lower().split():
            words = set(re.findall("[a-z]+", one))
            if words & DROPPED_WORDS and words <= DROPPED_WORDS | FILLING and (
                    kind != "id" or name not in TEXT_PARTS or words & {"comment", "comments", "disqus"}):
                return True
    return False


def slots(html: str | None) -> list[tuple[str, str]]:
    """Text slots of a page in order: names of the elements around each, and its text.

    Slots of elements that never belong to an article are left out, as are forms, unless
    most of the page lies in one; elements that their class sets apart are marked.
    """
    found: list[tuple[str, str]] = []
    forms: list[int] = []  # the form of each slot, 0 for none
    sizes: Counter = Counter()
    stack: list[tuple[str, str, bool, int]] = []
    text: list[str] = []
    html = html or ""

    def end() -> None:
        joined = " ".join(unescape("".join(text)).split())
        text.clear()
        if joined and not (stack and stack[-1][2]):
            found.append(("/".join(s[1] for s in stack) or ".", joined))
            forms.append(stack[-1][3] if stack else 0)
            sizes[forms[-1]] += len(joined)

    def close(at: int) -> None:
        end()
        del stack[at:]

    last = 0
    for token in TOKEN.finditer(html):
        text.append(html[last:token.start()])
        last = token.end()
        name = (token[3] or "").lower()
        if not name or name in INLINE:
            if name == "br":
                text.append(" ")
            continue
        if token[2]:
            for at in range(len(stack) - 1, -1, -1):
                if stack[at][0] == name:
                    close(at)
                    break
            else:
                end()
            continue
        end()
        if stack and stack[-1][0] == "head" and name not in HEAD_PARTS:
            stack.pop()
        if stack and stack[-1][0] in SELF_CLOSING and (stack[-1][0] == name or stack[-1][0] == "p"):
            stack.pop()
        if name in VOID:
            continue
        attributes = [(m[1].lower(), next(filter(None, m.groups()[1:]), "")) for m in ATTRIBUTE.finditer(token[4])]
        named = [value for _, value in attributes]
        words = set(re.findall("[a-z]+", " ".join(named).lower()))
        drop = (bool(stack) and stack[-1][2]) or name in DROPPED
        apart = name not in TEXT_PARTS | OUTERMOST | {"article"} and (
            name == "header" or bool(words & (DROPPED_WORDS | OUTER_WORDS)))
        label = name + "".join(f".{re.sub('[0-9]+', '0', n.strip())}" for n in named if n.strip())
        mark = ALIEN if _is_alien(name, attributes) else APART * apart
        # Forms do not nest; each is known by its place in the page.
        form = (stack[-1][3] if stack else 0) or (last if name == "form" else 0)
        stack.append((name, label.replace("/", "_").replace(APART, "_") + mark, drop, form))
    text.append(html[last:])
    end()
    whole = sizes.total()
    return [slot for slot, form in zip(found, forms, strict=True) if not form or 2 * sizes[form] > whole]


def fold(stream: list) -> list:
    """Fold runs of up to four items that repeat into repeated groups, ``["+", ...]``."""
    for size in range(1, 5):
        out: list = []
        at = 0
        while at < len(stream):
            unit, stop = stream[at:at + size], at + size
            while stream[stop:stop + size] == unit:
                stop += size
            if stop > at + size:
                out.append(["+", *unit] if unit[0][0] != "+" or size > 1 else unit[0])
                at = stop
            else:
                out.append(stream[at])
                at += 1
        stream = out
    return stream


def align(one: list, other: list) -> list:
    """One expression for two: what they do not share becomes optional, ``["?", ...]``."""
    plain = lambda item: json.dumps(item[1:] if item[0] in ("?", "+") else [item])
    optional = lambda items: [i if i[0] == "?" else ["?", i] for i in items]
    out: list = []
    matcher = SequenceMatcher(None, [*map(plain, one)], [*map(plain, other)], autojunk=False)
    for kind, a, b, c, d in matcher.get_opcodes():
        if kind == "equal":  # an optional or repeated item stays so
            out += [x if x[0] in ("?", "+") else y for x, y in zip(one[a:b], other[c:d], strict=True)]
        else:
            out += optional(one[a:b]) + optional(other[c:d])
    return out


def _kind(path: str) -> str:
    return re.split(f"[.{APART}]", path.rsplit("/", 1)[-1])[0]


def article_part(weights: dict[str, int]) -> str:
    """Path of the element that holds the article, given characters per slot path
    (those that vary between pages, if any do)."""
    def within(paths: dict[str, int]) -> Counter:
        inner: Counter = Counter()
        for path, size in paths.items():
            parts = path.split("/")
            for depth in range(1, len(parts) + 1):
                inner["/".join(parts[:depth])] += size
        return inner

    free = {p: n for p, n in weights.items() if f"{APART}/" not in f"{p}/"} or weights
    for paths in (free, weights):
        inner = within(paths)
        if marked := [p for p in inner if _kind(p) == "article" or p.endswith(".article")]:
            return max(marked, key=lambda p: (inner[p], -len(p)))
    inner = within(free)
    if marked := [p for p in inner if _kind(p) == "main" or p.endswith(".main")]:
        main = max(marked, key=lambda p: (inner[p], -len(p)))
        free = {p: n for p, n in free.items() if f"{p}/".startswith(f"{main}/")}
        inner = within(free)
    most = [p for p in inner if 2 * inner[p] > sum(free.values()) and _kind(p) not in TEXT_PARTS]
    found = max(most, key=lambda p: p.count("/"), default="")
    # Headings and paragraphs beside the element belong to it, so the one around them all is the article.
    outer = found
    while "/" in outer:
        inside, outer = outer, outer.rsplit("/", 1)[0]
        if _kind(outer) in OUTERMOST and inside != found:
            break
        beside = (p[len(outer) + 1:] for p in free if p.startswith(f"{outer}/") and not f"{p}/".startswith(f"{found}/"))
        if any(_kind(p.split("/")[0]) in TEXT_PARTS for p in beside):
            found = outer
    return found


def article_texts(found: list[tuple[str, str]], article: str) -> list[str]:
    """Texts of the slots in the article, without adverts, notices and comments unless they
    are most of it.  Where it is the whole page, all elements set apart are left out."""
    within = [(path[len(article):], text) for path, text in found
              if not article or f"{path}/".startswith(f"{article}/")]
    own = [s for s in within if f"{ALIEN}/" not in f"{s[0]}/"]
    if 2 * sum(len(text) for _, text in own) > sum(len(text) for _, text in within):
        within = own
    if _kind(article) in OUTERMOST:
        within = [s for s in within if f"{APART}/" not in f"{s[0]}/"] or within
    return [text for _, text in within]


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][\w+.-]*://([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``host``, ``wrapper`` (the expression, as JSON) and ``article`` (path of the
    part that holds the article) of every host, from all of its pages."""
    def streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches):
            seen, ranges = Counter(), {}
            for host, html in zip(*(c.to_pylist() for c in part.columns), strict=True):
                found = slots(html)
                seen[host, "", json.dumps(fold([path for path, _ in found]))] += 1
                sums: Counter = Counter()
                for path, text in found:
                    seen[host, path, ""] += len(text)
                    sums[path] = zlib.crc32(text.encode(), sums[path])
                for path, value in sums.items():
                    low, high = ranges.get((host, path, ""), (value, value))
                    ranges[host, path, ""] = min(low, value), max(high, value)
            host, path, stream = zip(*seen, strict=True)
            low, high = zip(*(ranges.get(key, (0, 0)) for key in seen), strict=True)
            yield pa.RecordBatch.from_arrays(
                [*map(pa.array, (host, path, stream)),
                 *(pa.array(c, pa.int64()) for c in (seen.values(), low, high))], schema.names)

    def merge(group: pa.Table) -> pa.Table:
        wrapper, weights, ranges = None, Counter(), {}
        for row in group.sort_by([("stream", "ascending"), ("path", "ascending")]).to_pylist():
            if row["stream"]:
                stream = json.loads(row["stream"])
                wrapper = stream if wrapper is None else align(wrapper, stream)
            else:
                weights[row["path"]] += row["n"]
                low, high = ranges.get(row["path"], (row["low"], row["high"]))
                ranges[row["path"]] = min(low, row["low"]), max(high, row["high"])
        rows = [(group["host"][0].as_py(), path, "", n, *ranges[path]) for path, n in weights.items()]
        if wrapper is not None:
            rows.append((group["host"][0].as_py(), "", json.dumps(wrapper), 1, 0, 0))
        return pa.table(list(zip(*rows, strict=True)), schema=schema)

    def finish(group: pa.Table) -> pa.Table:
        rows = merge(group).to_pylist()
        wrapper = next((r["stream"] for r in rows if r["stream"]), "[]")
        texts = [r for r in rows if not r["stream"]]
        varied = [r for r in texts if r["low"] != r["high"]] or texts
        main = article_part({r["path"]: r["n"] for r in varied})
        return pa.table({"host": [group["host"][0].as_py()], "wrapper": [wrapper], "article": [main]})

    schema = pa.schema([("host", pa.string()), ("path", pa.string()), ("stream", pa.string()),
                        ("n", pa.int64()), ("low", pa.int64()), ("high", pa.int64())])
    columns = "host string, path string, stream string, n long, low long, high long"
    counted = pages.select(_host(F.col(url_col)).alias("host"), html_col).mapInArrow(streams, columns)
    counted = counted.groupBy("host", "path", "stream").agg(
        F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high"))
    share = F.pmod(F.hash("path", "stream"), F.lit(SHARES)).alias("share")
    merged = counted.groupBy("host", share).applyInArrow(
        lambda group: merge(group.select(schema.names)), columns)
    return merged.groupBy("host").applyInArrow(finish, "host string, wrapper string, article string")


def extract_text(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Replace the page's html by its main text, ``text``, and ``n_chars``, its length.

    Blocks stand in page order with a line break between them; character
    references are decoded and white space within a block is one space.  A page
    without the part that holds its host's articles is judged by itself.  Null and
    empty pages give an empty text; pages without a host share one wrapper; rows
    that repeat give the same text; an empty table gives an empty result.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    wrappers = infer_wrappers(pages, url_col, html_col).select(
        F.col("host").alias("_host"), F.col("article").alias("_article")).checkpoint()
    rest = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    joined = pages.withColumn("_host", _host(F.col(url_col))).join(
        sized_broadcast(wrappers, BROADCAST_HOSTS), "_host", "left").select(
        "_article", F.col(html_col).alias("_html"), *rest)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in row_slices(batches):
            texts = []
            for article, html in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                found = slots(html)
                own = article_texts(found, article or "")
                if not own and found:
                    weights: Counter = Counter()
                    for path, text in found:
                        weights[path] += len(text)
                    own = article_texts(found, article_part(weights))
                texts.append("\n".join(own))
            yield pa.RecordBatch.from_arrays(
                [*part.columns[2:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                [*rest, "text", "n_chars"])

    return joined.mapInArrow(run, pages.select(*rest).schema.add("text", "string").add("n_chars", "long"))
