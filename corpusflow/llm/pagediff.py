"""Main text of web pages, by what neighbouring pages of a site have in common.

Pages of one site are put in the order of their URL paths, and each is compared
with the page next to it. Both are lists of lines; the longest common
subsequence aligns them, and lines that the two share are the site's frame and
go. A line in a stated frame counts as shared when it fills the same place of
the same frame (a menu entry in the menu), whatever it says. Lines inside an
``article`` element are not compared and always stay, so two copies of an
article on one site do not erase each other, nor does a menu entry erase the
heading it leads to. Lines elsewhere, also in ``main``, are compared.

Some frames cannot be learnt from a neighbour, because a site has one page or
its neighbour has another layout. Elements whose purpose HTML itself states
(navigation, forms, scripts and the like) are therefore left out in any case.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: Text, place (a hash of the path of elements, or ``article`` inside one) and whether it stands in a stated frame.
Line = tuple[str, str, bool]

#: Elements that begin and end a block of text.
BLOCKS = set(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure footer "
    "form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section select summary table tbody td "
    "tfoot th thead title tr ul".split()
)

#: Elements that hold no text for readers, or that frame the main text by definition.
FRAME = set("nav header footer aside form button select dialog menu template noscript head iframe svg canvas object".split())

#: Elements without an end tag.
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())

#: Classes, ids and roles that name a part of the frame.
FRAME_NAMES = set(
    "ad ads advert advertisement banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies cookie-banner "
    "cookie-bar cookie-consent cookie-notice footer header main-menu main-nav menu modal nav nav-menu navbar navigation newsletter "
    "notice page-footer popup promo share share-buttons sharing sidebar site-footer site-header site-nav social social-links "
    "social-share sponsored subscribe toolbar widget widget-area".split()
)

#: Names of parts that hold articles of their own, such as comments, and never the page's.
ASIDE_NAMES = set(
    "comment comments comments-area comment-list commentlist disqus disqus_thread related related-posts replies respond".split()
)

#: What a form holds only if the whole page is inside it; the last two are signs of servers that put every page into one.
PAGE_PARTS = re.compile(r"<(?:article|main|nav|header|footer|h1)\b|\b(?:__VIEWSTATE|aspnetForm)\b", re.I)
FORM_END = re.compile("</form", re.I)

TOKEN = re.compile(
    r"<!--.*?(?:-->|$)|<(script|style|textarea|title)\b[^>]*>.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)>|<[!?][^>]*>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)


def forms_of_page(page: str) -> Callable[[int], bool]:
    """A function that says whether the form which begins at a place holds the page's parts."""
    parts, ends = ([m.start() for m in x.finditer(page)] for x in (PAGE_PARTS, FORM_END))

    def wraps(start: int) -> bool:
        part, end = bisect_left(parts, start), bisect_left(ends, start)
        return part < len(parts) and (end == len(ends) or parts[part] < ends[end])

    return wraps


def page_lines(page: str) -> list[Line]:
    """Every line of text on the page, in order."""
    # Name, inside the frame (2: in a part that cannot hold the article), inside main (1) or an article (2), and place.
    open_: list[tuple[str, int, int, str]] = []
    names: Counter[str] = Counter()
    out: list[Line] = []
    words: list[str] = []
    wraps_page = forms_of_page(page)

    def end_line() -> None:
        text = " ".join(html.unescape("".join(words)).split())
        words.clear()
        if text:
            _, framed, inside, place = open_[-1] if open_ else ("", 0, 0, "")
            out.append((text, "article" if inside == 2 and not framed else place, framed > 0))

    at = 0
    for token in TOKEN.finditer(page):
        words.append(page[at : token.start()])
        at = token.end()
        closing, name, attributes = token.group(2), (token.group(3) or "").lower(), token.group(4)
        if not name:
            continue
        if name in BLOCKS or name in FRAME:
            end_line()
        if closing:
            while names[name]:
                last = open_.pop()[0]
                names[last] -= 1
                if last == name:
                    break
        elif name not in EMPTY and not attributes.endswith("/"):
            if name in ("p", "li", "td", "th", "tr", "option", "dt", "dd") and open_ and open_[-1][0] == name:
                open_.pop()
                names[name] -= 1
            _, framed, inside, place = open_[-1] if open_ else ("", 0, 0, "")
            named = set(" ".join("".join(x) for x in NAMED.findall(attributes)).lower().split()) if attributes else set()
            if name == "main" or "main" in named and 'role="main"' in attributes:
                framed, inside = (framed if inside else 0), max(inside, 1)
            elif name == "article":
                # An article inside another one is a comment or a teaser.
                framed, inside = (framed if inside == 2 or framed == 2 else 0), 2
            elif name in FRAME and not (inside and name == "header") and not (name == "form" and wraps_page(token.start())):
                framed = 2
            elif name not in ("body", "html") and named:
                if named & ASIDE_NAMES:
                    framed = 2
                elif named & FRAME_NAMES - ({"header"} if inside else set()):
                    framed = max(framed, 1)
            open_.append((name, framed, inside, f"{name} {hash(place)}"))
            names[name] += 1
    words.append(page[at:])
    end_line()
    return out


def shared_lines(a: list[int], b: list[int]) -> set[int]:
    """Positions in ``a`` of its longest common subsequence with ``b``; the n-th copy of a line can only meet the n-th."""
    places = {line: j for j, line in enumerate(_numbered(b))}
    met = [(i, places[line]) for i, line in enumerate(_numbered(a)) if line in places]
    ends: list[int] = []  # the smallest last place of a common subsequence of each length
    chain: list[int] = []  # and the entry of ``met`` it ends with
    before: list[int] = []
    for k, (_, j) in enumerate(met):
        at = bisect_left(ends, j)
        before.append(chain[at - 1] if at else -1)
        ends[at : at + 1], chain[at : at + 1] = [j], [k]
    out, k = set(), chain[-1] if chain else -1
    while k >= 0:
        out.add(met[k][0])
        k = before[k]
    return out


def _numbered(lines: list[int]) -> Iterator[tuple[int, int]]:
    seen: Counter[int] = Counter()
    for line in lines:
        yield line, seen[line]
        seen[line] += 1


def frame_keys(lines: list[Line]) -> list[int]:
    """What a line outside an article is compared by: its place in a stated frame, else its text."""
    return [hash(place if framed else text) for text, place, framed in lines if place != "article"]


def main_text(lines: list[Line], neighbour: list[Line]) -> str:
    """The lines that ``neighbour`` does not share and that stand in no stated frame, joined by line breaks.

    When most of the text outside frames is shared, the two pages are copies of
    each other and their text stays.
    """
    outside = [line for line in lines if line[1] != "article"]
    shared = shared_lines(frame_keys(lines), frame_keys(neighbour))
    common = sum(len(text) for i, (text, _, framed) in enumerate(outside) if i in shared and not framed)
    if 2 * common > sum(len(text) for text, _, framed in lines if not framed):
        shared = {i for i in shared if outside[i][2]}
    kept, i = [], -1
    for text, place, framed in lines:
        i += place != "article"
        if place == "article" or not framed and i not in shared:
            kept.append(text)
    return "\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages(page_id, url, html)``.

    White space within a line becomes one space, character references are
    decoded and lines are joined by ``\\n``. A null or empty page has an empty
    text. Pages are spread by host, path and id, so a site of any size is split
    over tasks; each task also gets the pages next to its own, so results do not
    depend on where the borders are. Rows with equal ids are separate pages.
    """
    address = F.lower(F.regexp_replace(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", ""))
    host = F.regexp_replace(F.regexp_extract(address, r"^[^/?#]*", 0), r"^(www|m)\.", "")
    path = F.regexp_extract(address, r"^[^/?#]*([^?#]*)", 1)
    place = F.struct(host.alias("host"), path.alias("path"), F.coalesce("page_id", F.lit(-1)).alias("page_id"))

    # Borders come from the addresses alone; there is one row for each range.
    count = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = pages.select(place.alias("place")).repartitionByRange(count, "place")
    ranges = places.groupBy(F.spark_partition_id().alias("range")).agg(F.min("place").alias("first"), F.max("place").alias("last"))
    ranges = [(_literal(r["first"]), _literal(r["last"])) for r in ranges.orderBy("range").collect()]
    # A page goes to its own range; if it stands at a border, also to the range beyond, as a neighbour only.
    beyond = [(i - 1, first) for i, (first, _) in enumerate(ranges)] + [(i + 1, last) for i, (_, last) in enumerate(ranges)]
    own = F.size(F.filter(F.array(*[first for first, _ in ranges]), lambda first: first <= F.col("place"))) - 1 if ranges else F.lit(0)
    copies = F.array(F.struct(own.alias("range"), F.lit(True).alias("own")))
    if ranges:
        listed = F.array(*[F.struct(F.lit(i).alias("range"), at.alias("place")) for i, at in beyond])
        near = F.filter(listed, lambda b: b["place"] == F.col("place"))
        copies = F.concat(copies, F.transform(near, lambda b: F.struct(b["range"].alias("range"), F.lit(False).alias("own"))))
    located = pages.select("page_id", "url", "html", place.alias("place"))
    ordered = located.select("page_id", "url", "html", "place.host", "place.path", F.explode(copies).alias("to"))
    ordered = ordered.select("page_id", "url", "html", "host", "to.range", "to.own", "path").repartitionByRange("range")
    ordered = ordered.sortWithinPartitions("range", "host", "path", "page_id", F.xxhash64("html"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = waiting = None  # the last two pages as (id, url, (host, range), own, lines); the last waits for its neighbour
        for batch in _with_end(batches):
            done = []
            rows = zip(*(c.to_pylist() for c in batch.columns[:6]), strict=True) if batch else [(None,) * 6]
            for page_id, url, page, host_, range_, own_ in rows:
                current = (page_id, url, (host_, range_), own_, page_lines(page or "")) if batch else None
                if waiting and waiting[3]:
                    near = current if current and current[2] == waiting[2] else before
                    lines = near[4] if near and near[2] == waiting[2] else []
                    done.append((waiting[0], waiting[1], main_text(waiting[4], lines)))
                before, waiting = waiting, current
            if done:
                ids, urls, texts = zip(*done, strict=True)
                sizes = pa.array([len(t) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, pa.int64()), pa.array(urls, pa.string()), pa.array(texts, pa.string()), sizes],
                    ["page_id", "url", "text", "n_chars"],
                )

    return ordered.mapInArrow(compare, "page_id bigint, url string, text string, n_chars bigint")


def _literal(place: Row) -> Column:
    return F.struct(*[F.lit(value).alias(name) for name, value in place.asDict().items()])


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None
