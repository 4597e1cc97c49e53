"""Main text of web pages, by comparing each page with those at the nearest addresses of its host."""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter, deque
from collections.abc import Iterator
from functools import lru_cache
from math import isqrt
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.html_blocks import ARTICLE, FRAME, OPEN, blocks
from furrow.llm.store import slices

# Pages between two cuts of the address order, on average, while there are fewer than CUTS of them.
CELL_PAGES = 500
CUTS = 10_000
# Pages compared on either side.
REACH = 2
# Two pages are copies, which say nothing about their frame, if neither has words of its own with so many characters.
OWN_CHARS = 20

_SCHEMA = "page_id long, url string, text string, n_chars long"


def common_lines(a: list[str], b: list[str]) -> list[int]:
    """Places in ``a`` of a longest common subsequence with ``b``.

    One number holds a row of the comparison, a bit for each line of ``b``,
    so long tables of equal cells stay cheap. Of many rows only some are
    kept, and those between are made again on the way back.
    """
    known = set(a)
    places: dict[str, list[int]] = {}
    for j, line in enumerate(line for line in b if line in known):
        places.setdefault(line, []).append(j)
    at = [i for i, line in enumerate(a) if line in places]
    j = sum(map(len, places.values()))
    full, step = (1 << j) - 1, isqrt(len(at)) + 1

    @lru_cache(64)
    def bits(line: str) -> int:
        return sum(1 << j for j in places[line])

    def rows(row: int, part: list[int]) -> Iterator[int]:
        yield row
        for i in part:
            same = row & bits(a[i])
            row = (row + same | row - same) & full
            yield row

    parts = [at[k : k + step] for k in range(0, len(at), step)]
    firsts = [full]
    for part in parts:
        firsts.append(deque(rows(firsts[-1], part), 1)[0])
    out = []
    for part, first in zip(parts[::-1], firsts[-2::-1]):
        table, i = list(rows(first, part)), len(part)
        while i and j:
            if table[i] >> (j - 1) & 1:
                j -= 1
                continue
            i -= 1
            if table[i] >> (j - 1) & 1:
                j -= 1
                out.append(part[i])
    return out[::-1]


def are_copies(a: list[str], b: list[str]) -> bool:
    """Whether hardly a word is on one of two pages only, such as a date or a counter."""
    a, b = ({word for line in lines for word in line.split()} for lines in (a, b))
    return max(sum(map(len, a - b)), sum(map(len, b - a))) < OWN_CHARS


def main_text(page: list[tuple[str, int]], neighbours: list[list[tuple[str, int]]]) -> str:
    """The page's article, one block a line.

    Lines that neighbours have too, in the same order, are the site's frame
    and go. One neighbour is enough only if no other has lines in common with
    the page, as it may hold an earlier version of the same article. Lines
    that the page marks as its article stay even so, unless most of the text
    of its own stands outside the marks: then these are on cards that lead
    to other pages.
    """
    page = [(text, part) for text, part in page if part != FRAME]
    lines = [text for text, _ in page]
    found = []
    for other in neighbours:
        near = [text for text, part in other if part != FRAME]
        same = common_lines(lines, near)
        if same and not are_copies(lines, near):
            found.append(same)
    times = Counter(i for same in found for i in same)
    shared = {i for i, n in times.items() if n >= min(2, len(found))}
    own = {ARTICLE: 0, OPEN: 0}
    for i, (text, part) in enumerate(page):
        own[part] += len(text) * (i not in shared)
    marked = own[ARTICLE] >= own[OPEN]
    return "\n".join(text for i, (text, part) in enumerate(page) if i not in shared or (marked and part == ARTICLE))


def address(url: str | None) -> tuple[str, str]:
    """Host and path of a URL, by which pages are put in order."""
    try:
        parts = urlsplit(url or "")
        return (parts.hostname or "", parts.path)
    except ValueError:
        return ("", url or "")


def _place(cuts) -> object:
    """Adds the host, path and cell of each page; a cell holds the pages between two cuts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("page_id").to_pylist()
            where = [address(u) for u in batch.column("url").to_pylist()]
            cells = [bisect_right(cuts.value, (*w, i if i is not None else -1)) for w, i in zip(where, ids)]
            extra = [pa.array(cells, pa.int32()), pa.array([h for h, _ in where], pa.string()), pa.array([p for _, p in where], pa.string())]
            yield pa.RecordBatch.from_arrays([*batch.columns, *extra], names=["page_id", "url", "html", "cell", "host", "path"])

    return run


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pages come in address order; each is finished once the pages after it are known."""
    window: deque = deque()

    def finish(i: int) -> tuple:
        page_id, url, own, group = window[i]
        near = [w[2] for k, w in enumerate(window) if 0 < abs(k - i) <= REACH and w[3] == group]
        text = main_text(own, near)
        return page_id, url, text, len(text)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [pa.int64(), pa.string(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=["page_id", "url", "text", "n_chars"])

    ready = 0
    for batch in batches:
        for part in slices(batch):
            rows = []
            for page_id, url, page, cell, host in zip(*(part.column(n).to_pylist() for n in ("page_id", "url", "html", "cell", "host"))):
                window.append((page_id, url, blocks(page), (cell, host)))
                while ready + REACH < len(window):
                    rows.append(finish(ready))
                    ready += 1
                while ready > REACH:
                    window.popleft()
                    ready -= 1
            if rows:
                yield table(rows)
    if ready < len(window):
        yield table([finish(i) for i in range(ready, len(window))])


def extract_main_text(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Main text of every page: page_id, url, text and n_chars, one row per input row.

    ``pages`` has page_id, url and html; a null page has the text ''. Pages
    are put in the order of host, path and page_id. That order is cut at
    pages chosen by a hash, so a large host is spread over many cells, cells
    do not depend on how Spark deals rows, and reruns agree. Each page is
    compared with the nearest ones of its host in its cell. The html is
    shuffled once.
    """
    pages = pages.select("page_id", "url", "html")
    keys = pages.select("page_id", "url")
    count = keys.count()
    every = max(CELL_PAGES, -(-count // CUTS))
    chosen = keys.where(F.pmod(F.xxhash64("page_id", "url"), F.lit(every)) == 0).collect()
    cuts = spark.sparkContext.broadcast(sorted((*address(r.url), -1 if r.page_id is None else r.page_id) for r in chosen))
    placed = pages.mapInArrow(_place(cuts), "page_id long, url string, html string, cell int, host string, path string")
    ordered = placed.repartition("cell").sortWithinPartitions("cell", "host", "path", "page_id")
    return ordered.mapInArrow(_extract, _SCHEMA)
