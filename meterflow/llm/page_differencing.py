"""Extract the main text of web pages by removing lines shared with neighbouring pages on the same host.

Pages at neighbouring paths usually use the same template, so the lines they have in common are boilerplate.
"""

import pickle
from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, groupby, repeat
from os.path import commonprefix
from tempfile import SpooledTemporaryFile

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
    replace,
)

from meterflow.llm.batches import BATCH_BYTES, map_partitions, map_rows
from meterflow.llm.html_lines import ARTICLE, FURNITURE, MAIN, UNMARKED, parse_page
from meterflow.llm.neighbours import range_partition_with_anchors
from meterflow.llm.page_versions import (
    OUTLINE_SCHEMA,
    content_hash,
    host_scoped_hash,
    meets_version_threshold,
    is_prose,
    build_outline,
    assign_page_roles,
)
from meterflow.llm.tables import coalesce_to_empty

# Each page is compared with up to this many others, chosen from this many distinct pages on each side in path order.
MAX_NEIGHBOURS = 8
# Markup is only trusted to identify the article if the marked text is at least this fraction of the remaining text.
MIN_MARKED_FRACTION = 0.2

_URL_PATTERN = (
    r"(?s)^(?:[A-Za-z][A-Za-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#]*+)([^#]*+)"
)
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class _Page:
    key: str
    page_id: int | None
    url: str | None
    host: str
    path: str
    lines: list[str]
    zones: bytes
    prose: set[str]
    content: str
    leads: bool
    is_later_version: bool
    is_own: bool


class _PageGroup:
    """A leader and the pages up to the next leader. Those pages spill to disk as needed and can only be read once."""

    def __init__(self, leader: _Page | None = None):
        self.leader = leader
        self._count = 0
        self._waiting = None

    def add(self, page: _Page) -> None:
        if not self._count:
            self._waiting = SpooledTemporaryFile(BATCH_BYTES)
        pickle.dump(vars(page), self._waiting)
        self._count += 1

    def pages(self) -> Iterator[_Page]:
        if self.leader and self.leader.is_own:
            yield self.leader
        if self._count:
            with self._waiting as spill_file:
                spill_file.seek(0)
                yield from (
                    _Page(**pickle.load(spill_file)) for _ in range(self._count)
                )


def extract_main_text(
    pages: DataFrame, max_neighbours: int = MAX_NEIGHBOURS
) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` (one line per block) and ``n_chars`` for each page.

    Each page is aligned with its ``n_partners`` nearest neighbours by longest common subsequence, and the
    ``n_shared_lines`` found in a majority of them are removed. Because articles quote each other, a line in an
    article element is only removed if all of a full set of ``max_neighbours`` neighbours contain it. Neighbours
    exclude the page's duplicates and its versions: pages that repeat most of its prose, ignoring the host's
    template lines. One leader represents each run of duplicates or versions, so the neighbour search skips any
    number of them, as well as empty pages.

    Differencing cannot detect boilerplate that varies, such as reader comments, or any on a host's only page.
    The remaining ``n_marked_lines`` that the markup places outside the article are removed afterwards.

    Pages are range partitioned by host and path, so a large host is spread over many tasks, and a task holds only
    the pages around the current one. Null or empty HTML yields an empty text, and HTML is not truncated. A page
    without a host has no neighbours. Pages with the same URL are ordered by id, and duplicate rows each get a
    result. Other columns are ignored, and empty input returns no rows.
    """

    def build_outlines(rows):
        for key, html in rows:
            (host, path, _), page = key.split(_SEPARATOR), parse_page(html)
            if host and page.lines:
                digest = content_hash(host, page.lines, page.zones)
                yield f"{key}{_SEPARATOR}{digest}", digest, *build_outline(
                    host, path, page.lines, page.zones
                )

    def parse_lines(key, page_id, url, html):
        page = parse_page(html)
        digest = content_hash(key.split(_SEPARATOR)[0], page.lines, page.zones)
        return (
            f"{key}{_SEPARATOR}{digest}",
            page_id,
            url,
            "\n".join(page.lines),
            bytes(page.zones),
        )

    def extract_partition(rows):
        for _, host_pages in groupby(_iter_pages(rows), key=lambda page: page.host):
            for group, nearby_leaders in _with_nearby_leaders(
                _group_pages_by_leader(host_pages), max_neighbours
            ):
                for page in group.pages():
                    yield _extract_page_text(
                        page,
                        _rank_neighbours(page, nearby_leaders)[:max_neighbours],
                        max_neighbours,
                    )

    keyed = pages.select(
        _sort_key(), col("page_id").cast("bigint"), "url", coalesce_to_empty("html")
    )
    roles = assign_page_roles(
        map_partitions(keyed.select("key", "html"), build_outlines, OUTLINE_SCHEMA),
        max_neighbours,
    )
    parsed = map_rows(
        keyed,
        parse_lines,
        "key string, page_id bigint, url string, lines string, zones binary",
    )
    # Union so that each role row sorts just before its page. A join would shuffle all lines a second time.
    rows = parsed.unionByName(roles, allowMissingColumns=True).withColumn(
        "template", coalesce("template", array())
    )
    leader_keys = roles.filter("leads").select("key")
    partitioned = range_partition_with_anchors(
        rows, keyed.select("key"), leader_keys, max_neighbours + 1
    ).drop("range_no")
    return map_partitions(
        partitioned.sortWithinPartitions("key", "lines"),
        extract_partition,
        "page_id bigint, url string, text string, n_chars bigint, "
        "n_partners int, n_shared_lines int, n_marked_lines int",
    )


def align_lines(lines: Sequence[str], other_lines: Sequence[str]) -> list[int]:
    """Return the indices in ``lines`` of a longest common subsequence (LCS) with ``other_lines``."""
    codes = {
        line: code for code, line in enumerate(set(lines).intersection(other_lines))
    }
    shared_indices = [i for i, line in enumerate(lines) if line in codes]
    left = [codes[lines[i]] for i in shared_indices]
    right = [codes[line] for line in other_lines if line in codes]
    return (
        shared_indices
        if left == right
        else [shared_indices[i] for i in _lcs_indices(left, right, 0)]
    )


def _lcs_indices(left: list[int], right: list[int], offset: int) -> Iterator[int]:
    """Yield LCS indices in ``left``, using Hirschberg's linear-memory algorithm between the common prefix and suffix."""
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    left = left[prefix_len : len(left) - suffix_len]
    right = right[prefix_len : len(right) - suffix_len]
    start = offset + prefix_len

    yield from range(offset, start)
    if len(left) == 1 and left[0] in right:
        yield start
    elif len(left) > 1 and right:
        mid = len(left) // 2
        reverse_lengths = _lcs_lengths(left[mid:][::-1], right[::-1])
        lengths = _lcs_lengths(left[:mid], right) + reverse_lengths[::-1]
        split = int(lengths.argmax())
        yield from _lcs_indices(left[:mid], right[:split], start)
        yield from _lcs_indices(left[mid:], right[split:], start + mid)
    yield from range(start + len(left), start + len(left) + suffix_len)


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` with every prefix of ``right``."""
    right_codes = np.array(right, np.int32)
    lengths = np.zeros(len(right) + 1, np.int32)
    for code in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (right_codes == code)),
            out=lengths[1:],
        )
    return lengths


def _sort_key() -> Column:
    """Build a key that sorts pages by host, then path and query, then id."""
    url = replace(coalesce("url", lit("")), lit(_SEPARATOR))
    host = lower(regexp_extract(url, _URL_PATTERN, 1))
    path = regexp_extract(url, _URL_PATTERN, 2)
    page_id = coalesce(lpad(F.hex("page_id"), 16, "0"), lit(""))
    return concat_ws(_SEPARATOR, host, path, page_id).alias("key")


def _iter_pages(rows: Iterable[tuple]) -> Iterator[_Page]:
    """Merge sorted role rows and page rows into pages. Among duplicate rows, only the first can be a leader."""
    for key, key_rows in groupby(rows, key=lambda row: row[0]):
        host, path, _, digest = key.split(_SEPARATOR)
        is_leader, is_later_version, template = False, False, set()
        for _, page_id, url, text, zones, *role, template_hashes, is_own in key_rows:
            if text is None:
                (is_leader, is_later_version), template = role, set(
                    template_hashes.tolist()
                )
                continue
            lines = text.split("\n") if text else []
            prose = {line for line, zone in zip(lines, zones) if is_prose(line, zone)}
            if template:
                prose = {
                    line
                    for line in prose
                    if host_scoped_hash(host, line) not in template
                }
            yield _Page(
                key,
                page_id,
                url,
                host,
                path,
                lines,
                zones,
                prose,
                digest,
                is_leader,
                is_later_version,
                is_own,
            )
            is_leader = False


def _group_pages_by_leader(pages: Iterable[_Page]) -> Iterator[_PageGroup]:
    group = _PageGroup()
    for page in pages:
        if page.leads:
            yield group
            group = _PageGroup(page)
        elif page.is_own:
            group.add(page)
    yield group


def _with_nearby_leaders(
    groups: Iterable[_PageGroup], radius: int
) -> Iterator[tuple[_PageGroup, list[_Page]]]:
    """Yield each group with the leaders within ``radius`` positions of it, nearest first."""
    window = deque([None] * (2 * radius), maxlen=2 * radius + 1)
    nearest_first = sorted(range(2 * radius + 1), key=lambda i: abs(i - radius))
    for group in chain(groups, repeat(None, radius)):
        window.append(group)
        if window[radius]:
            yield window[radius], [
                window[i].leader
                for i in nearest_first
                if window[i] and window[i].leader
            ]


def _rank_neighbours(page: _Page, nearby_leaders: list[_Page]) -> list[_Page]:
    """Rank leaders by longest common path prefix with the page, excluding its duplicates and versions."""
    prose_chars = sum(map(len, page.prose))
    # After many versions, a page may have drifted far from its leader, so any shared prose is enough to match it.
    related = (
        other
        for other in nearby_leaders
        if other.key < page.key and not page.prose.isdisjoint(other.prose)
    )
    version_leader = next(related, None) if page.is_later_version else None

    def is_version(other):
        shared_chars = sum(map(len, page.prose.intersection(other.lines)))
        return (
            other is version_leader
            or other.content == page.content
            or meets_version_threshold(shared_chars, prose_chars)
        )

    candidates = [other for other in nearby_leaders if not is_version(other)]
    return sorted(
        candidates, key=lambda other: -len(commonprefix([page.path, other.path]))
    )


def _extract_page_text(
    page: _Page, neighbours: list[_Page], max_neighbours: int
) -> tuple:
    votes = [0] * len(page.lines)
    for neighbour in neighbours:
        for i in align_lines(page.lines, neighbour.lines):
            votes[i] += 1
    majority = len(neighbours) // 2 + 1
    unshared_lines = [
        (line, zone)
        for line, zone, count in zip(page.lines, page.zones, votes)
        if count < (max_neighbours if zone == ARTICLE else majority)
    ]
    article_lines = _select_article_lines(unshared_lines)
    text = "\n".join(article_lines)
    n_shared_lines = len(page.lines) - len(unshared_lines)
    n_marked_lines = len(unshared_lines) - len(article_lines)
    return (
        page.page_id,
        page.url,
        text,
        len(text),
        len(neighbours),
        n_shared_lines,
        n_marked_lines,
    )


def _select_article_lines(zoned_lines: list[tuple[str, int]]) -> list[str]:
    """Return the lines of the narrowest zone with at least ``MIN_MARKED_FRACTION`` of the non-boilerplate text."""
    min_chars = MIN_MARKED_FRACTION * sum(
        len(line) for line, zone in zoned_lines if zone != FURNITURE
    )
    candidates = (
        [line for line, zone in zoned_lines if min_zone <= zone <= ARTICLE]
        for min_zone in (ARTICLE, MAIN, UNMARKED)
    )
    return next(lines for lines in candidates if sum(map(len, lines)) >= min_chars)
