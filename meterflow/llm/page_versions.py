"""Detect duplicate pages and page versions within a host by comparing line hashes."""

import re
from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)
from xxhash import xxh3_64_intdigest

from meterflow.llm.batches import map_partitions
from meterflow.llm.html_lines import ARTICLE, FURNITURE
from meterflow.llm.neighbours import range_partition_with_overlap
from meterflow.sources.folders import materialize, scratch_scope

# Minimum length for text to count as prose rather than a label or slogan.
MIN_PROSE_CHARS = 80
# Unmarked prose repeated host-wide on at least this many paths is treated as a template, not as a single article.
TEMPLATE_PATH_THRESHOLD = 8

OUTLINE_SCHEMA = "key string, content bigint, host bigint, path bigint, hashes array<bigint>, sizes array<int>, kinds array<tinyint>"

_LABEL, _UNMARKED_PROSE, _ARTICLE_PROSE = range(3)


def host_scoped_hash(host: str, text: str) -> int:
    """Hash text together with its host, so identical texts match only within the same host."""
    return xxh3_64_intdigest(f"{host}/{text}".encode()) >> 1


def content_hash(host: str, lines: Sequence[str], zones: bytes) -> int:
    """Hash a page's non-boilerplate lines. Pages with the same hash are duplicates."""
    return host_scoped_hash(
        host, "\n".join(line for line, zone in zip(lines, zones) if zone != FURNITURE)
    )


def is_prose(line: str, zone: int) -> bool:
    return zone == ARTICLE or (zone != FURNITURE and len(line) >= MIN_PROSE_CHARS)


def meets_version_threshold(shared_chars: int, prose_chars: int) -> bool:
    """Return whether two pages share enough prose to count as versions of each other."""
    return shared_chars >= max(prose_chars / 2, MIN_PROSE_CHARS)


def build_outline(host: str, path: str, lines: Sequence[str], zones: bytes) -> tuple:
    """Build the ``OUTLINE_SCHEMA`` fields after ``content``, ignoring the path's query string and parameters."""
    kinds = {}
    for line, zone in zip(lines, zones):
        if zone == ARTICLE:
            kinds[line] = _ARTICLE_PROSE
        elif zone != FURNITURE:
            kinds.setdefault(line, _UNMARKED_PROSE if is_prose(line, zone) else _LABEL)
    url_hashes = host_scoped_hash(host, ""), host_scoped_hash(
        host, re.split("[?;]", path)[0]
    )
    return (
        *url_hashes,
        [host_scoped_hash(host, line) for line in kinds],
        list(map(len, kinds)),
        list(kinds.values()),
    )


def assign_page_roles(outlines: DataFrame, lookback: int) -> DataFrame:
    """Flag each page, by ``key``, as canonical (``leads``) or as a later version (``is_later_version``).

    Among a host's duplicates, only the page with the smallest key can be canonical. It is canonical unless it is a
    version of one of the preceding ``lookback`` distinct pages, so a version chain of any length has one canonical
    page, even when interleaved with other chains. Version detection excludes the page's template lines, whose
    hashes are returned in ``template``.
    """
    with scratch_scope() as persist_result:
        outlines = materialize(outlines)
        first_page = F.min(struct(*outlines.drop("content").columns)).alias("first")
        distinct_pages = materialize(
            outlines.groupBy("content").agg(first_page).select("content", "first.*")
        )
        with_templates = distinct_pages.join(
            materialize(_find_template_lines(distinct_pages)), "content", "left"
        )
        version_flags = _find_later_versions(
            with_templates, distinct_pages.select("key"), lookback
        )
        pages = outlines.select("key", "content").join(version_flags, "content")
        is_canonical = (col("key") == col("first_key")) & ~col("is_later_version")
        return persist_result(
            pages.select(
                "key", is_canonical.alias("leads"), "is_later_version", "template"
            )
        )


def _find_template_lines(pages: DataFrame) -> DataFrame:
    """Return the hashes of the host's ``template`` prose lines for each ``content`` that contains any.

    Versions of a page also share lines, so page frequency alone would misclassify their article as a template.
    A template line must either appear alongside two articles that are each longer than their page's shared prose,
    or appear unmarked on every page of the host that contains prose.
    """
    kind, size = col("kind"), col("size")
    line_fields = inline(arrays_zip("hashes", "sizes", "kinds")).alias(
        "line", "size", "kind"
    )
    lines = pages.select("content", "host", "path", line_fields)
    repeated = materialize(
        lines.groupBy("line")
        .count()
        .filter("count > 1")
        .select("line", lit(True).alias("shared"))
    )

    is_unique = col("shared").isNull()
    in_prose = kind != _LABEL
    conditions = {
        "own_text": is_unique,
        "own_prose": is_unique & in_prose,
        "shared_prose": ~is_unique & in_prose,
    }
    sums = [
        F.sum(when(condition, size).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    char_counts = (
        lines.join(repeated, "line", "left")
        .groupBy("content")
        .agg(*sums)
        .filter("shared_prose > 0")
    )
    shared_lines = lines.filter(in_prose).join(repeated, "line", "left_semi")

    # Short lines also vary between versions at the same path, so they only distinguish articles at different paths.
    has_own_prose = col("own_prose") > col("shared_prose")
    has_own_text = (col("own_text") > col("shared_prose")) & (kind == _UNMARKED_PROSE)
    article_ids = when(has_own_prose, col("content")), when(has_own_text, col("path"))
    line_stats = (
        shared_lines.join(char_counts, "content")
        .groupBy("host", "line")
        .agg(
            greatest(
                *[F.min(article_id) != F.max(article_id) for article_id in article_ids]
            ).alias("beside_articles"),
            count_if(kind == _UNMARKED_PROSE).alias("n_unmarked"),
            count_distinct("path").alias("n_paths"),
        )
    )
    host_counts = (
        pages.filter(array_max("kinds") != _LABEL)
        .groupBy("host")
        .agg(count("*").alias("n_contents"))
    )
    is_host_wide = (col("n_unmarked") == col("n_contents")) & (
        col("n_paths") >= TEMPLATE_PATH_THRESHOLD
    )
    template = (
        line_stats.join(host_counts, "host")
        .filter(col("beside_articles") | is_host_wide)
        .select("line")
    )
    return (
        shared_lines.join(template, "line")
        .groupBy("content")
        .agg(collect_list("line").alias("template"))
    )


def _find_later_versions(pages: DataFrame, keys: DataFrame, lookback: int) -> DataFrame:
    def flag_versions(rows):
        window = deque(maxlen=lookback)
        for content, key, hashes, sizes, kinds, template, in_range in rows:
            prose = dict(
                zip(hashes[kinds != _LABEL].tolist(), sizes[kinds != _LABEL].tolist())
            )
            for line_hash in template.tolist():
                del prose[line_hash]
            n_chars = sum(prose.values())
            if in_range:
                overlaps = (
                    (sum(map(prose.get, prose.keys() & other)), max(n_chars, size))
                    for other, size in window
                )
                yield content, key, any(
                    meets_version_threshold(*overlap) for overlap in overlaps
                ), template
            window.append((prose.keys(), n_chars))

    template = coalesce("template", array()).alias("template")
    ranges = range_partition_with_overlap(
        pages.select("content", "key", "hashes", "sizes", "kinds", template),
        keys,
        lookback,
    )
    schema = "content bigint, first_key string, is_later_version boolean, template array<bigint>"
    return map_partitions(
        ranges.drop("range_no").sortWithinPartitions("key"), flag_versions, schema
    )
