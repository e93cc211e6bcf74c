"""Main text of web pages by wrapper induction.

Pages of a host that are built of the same sections share a layout, and one page of each layout
serves as its wrapper.  The block structure of every other page of the layout is aligned with it by
simple tree matching: the best order-preserving match of equal tags, level by level.  A text outside articles
that nearly all of these pages have at the same place belongs to the template; places whose text varies
hold content.  Varying texts in menus, adverts and other regions that are marked as such are left out too.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trilha.session import new_work_dir, ship_package

CONSTANT_SHARE = 0.9  # of a layout's pages that must agree on a text of the template
MATCH_CELLS = 1 << 22  # pairs of children that are held at once to find the best match of two lists
#: Opening tag of a section with its class up to the first digit, which may begin a page's own number.
_SECTION = (r"(?i)<((?:article|aside|body|div|footer|form|header|main|nav|section|table)\b"
            r"(?:[^<>]*?\sclass\s*=\s*[\"']?[^\"'>0-9]*)?)")

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|svg|textarea|select|button|iframe|object|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*(?:>|\Z)"
    # a quote belongs to a value only after an equals sign, and only if it is closed
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.I | re.S)
_BLOCKS = frozenset("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
                    "footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table "
                    "tbody td tfoot th thead tr ul".split())
_NO_CONTENT = frozenset("aside dialog footer form menu nav".split())
_CLOSED_BY_OWN = frozenset("p li dt dd tr td th h1 h2 h3 h4 h5 h6".split())
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_CONTENT = frozenset("html body main article".split())
#: Whole names; a part of one, as in ``has-sidebar``, says nothing about what the element holds.
_NO_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie "
    "cookies disclaimer footer menu modal nav navbar navigation newsletter notice notices popup promo promoted related "
    "search share sharing sidebar social sponsor sponsored subscribe widget "
    "cookie-banner cookie-notice main-menu main-nav nav-menu related-posts share-buttons site-footer site-nav".split())


@dataclass(slots=True)
class Page:
    """Elements and text blocks in order; element 0 is the page itself."""

    tags: list[str]
    children: list[list[int]]  # of each element: elements, and text blocks as -1 - their number
    texts: list[tuple[str, bool, bool]]  # text, whether it is content, and whether it is in an article


def parse(source: str | None) -> Page:
    """The block structure of a page and its texts; tags left open or unmatched do no harm.

    An element that holds an article or the main part is content, whatever its name.
    """
    text = source or ""
    tags, children, above, marked, main = [""], [[]], [0], [False], [False]
    stack, n_open, blocks, pieces, at = [0], Counter(), [], [], 0

    def close_block() -> None:
        own = "".join(pieces)
        own = " ".join((html.unescape(own) if "&" in own else own).split())
        pieces.clear()
        if own:
            children[stack[-1]].append(-1 - len(blocks))
            blocks.append((own, stack[-1]))

    for token in _TOKEN.finditer(text):
        start = token.start()
        if start > at:
            pieces.append(text[at:start])
        at = token.end()
        tag = token[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in _BLOCKS:
            if tag == "br":
                pieces.append(" ")
            continue
        if pieces:
            close_block()
        if token[2]:
            while n_open[tag]:
                last = tags[stack.pop()]
                n_open[last] -= 1
                if last == tag:
                    break
            continue
        if tag in _CLOSED_BY_OWN and tags[stack[-1]] == tag:
            stack.pop()
            n_open[tag] -= 1
        top = stack[-1]
        in_main = main[top] or tag == "main"
        if tag in ("article", "main"):
            # an article in a marked element may be a teaser, which must not displace the rest of the page
            in_main = in_main or not any(marked[n] for n in stack)
            for n in stack:
                marked[n] = False
        names = {w for m in _NAMED.findall(token[4]) for w in "".join(m).lower().replace("_", "-").split()} if "=" in token[4] else ()
        children[top].append(len(tags))
        marked.append(tag not in _CONTENT and (tag in _NO_CONTENT or (tag == "header" and not main[top])
                                               or not _NO_CONTENT_NAMES.isdisjoint(names)))
        if tag != "hr":
            stack.append(len(tags))
            n_open[tag] += 1
        tags.append(tag)
        children.append([])
        above.append(top)
        main.append(in_main)
    pieces.append(text[at:])
    close_block()
    content = [True]
    for node in range(1, len(tags)):
        content.append(content[above[node]] and not marked[node])
    return Page(tags, children, [(own, content[node], main[node]) for own, node in blocks])
class Matcher:
    """Aligns pages by simple tree matching: the best order-preserving match of equal tags, level by level.

    Subtrees of equal structure share a number, and any two structures are compared once, in however
    many pages they stand.
    """

    def __init__(self) -> None:
        self._numbers: dict[tuple, int] = {("#",): 0}  # a text block
        self._shapes: list[tuple] = [("#",)]  # tag and structures below
        self._sizes = [1]
        self._known: dict[tuple[int, int], tuple[int, list[tuple[int, int]]]] = {}

    def shapes(self, page: Page) -> list[int]:
        """The structure of every element of a page."""
        own = [0] * len(page.tags)
        for node in range(len(page.tags) - 1, -1, -1):  # children come after their parents
            shape = (page.tags[node], *[own[c] if c > 0 else 0 for c in page.children[node]])
            number = self._numbers.setdefault(shape, len(self._shapes))
            if number == len(self._shapes):
                self._shapes.append(shape)
                self._sizes.append(1 + sum(self._sizes[s] for s in shape[1:]))
            own[node] = number
        return own

    def _ends(self, a: tuple, b: tuple) -> tuple[int, int]:
        """How many children of two structures are equal at the start and at the end: these match in a best match."""
        most, first = min(len(a), len(b)), 1
        while first < most and a[first] == b[first]:
            first += 1
        last = 0
        while last < most - first and a[-1 - last] == b[-1 - last]:
            last += 1
        return first, last

    def _match_size(self, a: int, b: int) -> int:
        """Nodes in the best match of two structures, if it is known; 0 if their tags differ."""
        if a == b:
            return self._sizes[a]
        return self._known[a, b][0] if self._shapes[a][0] == self._shapes[b][0] else 0

    def _best(self, a: list[int], b: list[int]) -> list[tuple[int, int]]:
        """Places that the best match of two lists of structures pairs."""
        if not a or not b:
            return []
        kinds = {shape: i for i, shape in enumerate(dict.fromkeys(b))}
        column = np.array([kinds[shape] for shape in b])
        worth = {x: np.array([self._match_size(x, y) for y in kinds])[column] for x in set(a)}

        def scores(rows: list[int], columns: slice) -> np.ndarray:
            best = np.zeros((len(rows) + 1, len(b[columns]) + 1), dtype=np.int64)
            for i, x in enumerate(rows):
                np.maximum.accumulate(np.maximum(best[i, 1:], best[i, :-1] + worth[x][columns]), out=best[i + 1, 1:])
            return best

        pairs, parts = [], [(0, len(a), 0, len(b))]
        while parts:
            i, i_end, j, j_end = parts.pop()
            if i == i_end or j == j_end:
                continue
            if i_end - i > 1 and (i_end - i) * (j_end - j) > MATCH_CELLS:
                # the best match of a long list passes between the halves where both together are best
                half = (i + i_end) // 2
                before = self._last_row(a[i:half], worth, slice(j, j_end))
                after = self._last_row(a[half:i_end][::-1], {x: w[::-1] for x, w in worth.items()}, slice(len(b) - j_end, len(b) - j))
                cut = j + int(np.argmax(before + after[::-1]))
                parts += [(i, half, j, cut), (half, i_end, cut, j_end)]
                continue
            best, x, y = scores(a[i:i_end], slice(j, j_end)), i_end - i, j_end - j
            while x and y:
                if best[x, y] == best[x - 1, y]:
                    x -= 1
                elif best[x, y] == best[x, y - 1]:
                    y -= 1
                else:
                    x, y = x - 1, y - 1
                    pairs.append((i + x, j + y))
        return pairs

    @staticmethod
    def _last_row(rows: list[int], worth: dict[int, np.ndarray], columns: slice) -> np.ndarray:
        """Size of the best match of all rows with the first of the columns, for every number of these."""
        best = np.zeros(columns.stop - columns.start + 1, dtype=np.int64)
        for x in rows:
            best[1:] = np.maximum.accumulate(np.maximum(best[1:], best[:-1] + worth[x][columns]))
        return best

    def _compare(self, a: int, b: int) -> list[tuple[int, int]]:
        """Places of the children that the best match of two structures of one tag pairs."""
        waiting = [(a, b)]
        while waiting:
            pair = waiting[-1]
            if pair in self._known:
                waiting.pop()
                continue
            x, y = (self._shapes[s] for s in pair)
            first, last = self._ends(x, y)
            inner = x[first:len(x) - last], y[first:len(y) - last]
            missing = [(c, d) for c in set(inner[0]) for d in set(inner[1])
                       if c != d and self._shapes[c][0] == self._shapes[d][0] and (c, d) not in self._known]
            if missing:
                waiting += missing
                continue
            middle = [(i + first, j + first) for i, j in self._best(*map(list, inner))]
            pairs = ([(i, i) for i in range(1, first)] + middle + [(len(x) - i, len(y) - i) for i in range(1, last + 1)])
            self._known[pair] = 1 + sum(self._match_size(x[i], y[j]) for i, j in pairs), [(i - 1, j - 1) for i, j in pairs]
        return self._known[a, b][1]

    def align(self, page: Page, wrapper: Page) -> dict[int, int]:
        """Text blocks of a page by the text block of the wrapper that they match."""
        own, other = self.shapes(page), self.shapes(wrapper)
        aligned, open_pairs = {}, [(0, 0)]
        while open_pairs:
            a, b = open_pairs.pop()
            if a < 0:
                aligned[-1 - a] = -1 - b
                continue
            below, beside = page.children[a], wrapper.children[b]
            if own[a] == other[b]:
                open_pairs += zip(below, beside, strict=True)
            else:
                open_pairs += [(below[i], beside[j]) for i, j in self._compare(own[a], other[b])]
        return aligned


def main_text(page: Page, template: set[int]) -> str:
    """The content blocks of a page, one per line, without those in ``template``."""
    kept = [(text, main) for i, (text, content, main) in enumerate(page.texts) if content and i not in template]
    in_article = [text for text, main in kept if main]
    return "\n".join(in_article or [text for text, _ in kept])


def _with_wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Iterator[tuple[int, Page, Page, dict]]]]:
    """Each batch, and for each of its rows the layout, the page, the layout's wrapper and their alignment."""
    def rows(batch: pa.RecordBatch):
        wrappers: dict[int, Page] = {}
        matcher = Matcher()
        for layout, source, wrapper in zip(*(batch[c].to_pylist() for c in ("layout", "html", "wrapper")), strict=True):
            if layout not in wrappers:
                wrappers[layout] = parse(wrapper)
            page = parse(source)
            yield layout, page, wrappers[layout], matcher.align(page, wrappers[layout])

    for batch in batches:
        yield batch, rows(batch)


def _count_agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pages of a layout have the wrapper's own text at each place; place -1 counts the pages.

    Each of several equal pages counts as its share of one.
    """
    for batch, rows in _with_wrapper(batches):
        agreed: defaultdict[tuple[int, int], float] = defaultdict(float)
        for (layout, page, wrapper, aligned), copies in zip(rows, batch["copies"].to_pylist(), strict=True):
            agreed[layout, -1] += 1 / copies
            for a, b in aligned.items():
                if page.texts[a][0] == wrapper.texts[b][0]:
                    agreed[layout, b] += 1 / copies
        yield pa.RecordBatch.from_arrays(
            [pa.array([n for n, _ in agreed], pa.int64()), pa.array([p for _, p in agreed], pa.int32()),
             pa.array(agreed.values(), pa.float64())], ["layout", "place", "pages"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, rows in _with_wrapper(batches):
        texts = []
        for (_, page, _, aligned), constant in zip(rows, batch["constant"].to_pylist(), strict=True):
            fixed = set(constant or ())
            # what an article says belongs to it, however many others say the same
            template = {a for a, b in aligned.items() if b in fixed and not page.texts[a][2]}
            # a page that is like the others throughout is a near-copy, not a template
            texts.append(main_text(page, template) or main_text(page, set()))
        yield pa.RecordBatch.from_arrays([batch["page_id"], batch["url"], pa.array(texts, pa.string())],
                                         ["page_id", "url", "text"])


def _stored(df: DataFrame, purpose: str) -> DataFrame:
    """Written and read again, so that the optimizer knows its size when it plans the join to all pages."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """(page_id, url, text, n_chars) of every row of ``pages`` (page_id, url, html).

    A null or empty page has an empty text.  Pages without a host count as one host, and
    repeated rows give equal results.  A layout of a single page has no template, so all
    that is not marked as something else counts as content.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^\w+://([^/?#]*)", 1)), F.lit(""))
    sections = F.array_sort(F.array_distinct(F.regexp_extract_all("html", F.lit(_SECTION), F.lit(1))))
    hosted = (pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
              .withColumn("layout", F.xxhash64(host, sections)).withColumn("digest", F.xxhash64("html")))
    alike = _stored(hosted.filter("html != ''").groupBy("layout", "digest")
                    .agg(F.min("page_id").alias("page_id"), F.count("*").alias("copies")), "page-layouts")
    chosen = _stored(alike.groupBy("layout").agg(F.min(F.struct("page_id", "digest"))["digest"].alias("digest")), "wrapper-pages")
    wrappers = _stored(hosted.join(chosen, ["layout", "digest"]).groupBy("layout").agg(F.min("html").alias("wrapper")),
                       "wrappers")
    repeated = _stored(alike.filter("copies > 1").select("layout", "digest", "copies"), "repeated-pages")
    counts = (hosted.select("layout", "digest", "html").join(wrappers, "layout").join(repeated, ["layout", "digest"], "left")
              .select("layout", "html", "wrapper", F.coalesce("copies", F.lit(1)).alias("copies"))
              .mapInArrow(_count_agreement, "layout long, place int, pages double")
              .groupBy("layout", "place").agg(F.sum("pages").alias("pages")))
    # one row per layout, with a place per text of its wrapper
    places = counts.groupBy("layout").agg(F.max(F.when(F.col("place") < 0, F.col("pages"))).alias("all"),
                                          F.collect_list(F.struct("place", "pages")).alias("places"))
    agreed = F.filter("places", lambda p: (p["place"] >= 0) & (p["pages"] >= CONSTANT_SHARE * F.col("all") - 1e-6))
    constant = places.filter(F.col("all") > 1.5).select("layout", agreed["place"].alias("constant"))  # two pages or more
    induced = _stored(wrappers.join(constant, "layout", "left"), "wrappers")
    return (hosted.drop("digest").join(induced, "layout", "left")
            .mapInArrow(_extract, "page_id long, url string, text string")
            .withColumn("n_chars", F.length("text").cast("long")))
