"""Detect license notices in texts with prioritized rules, using built-in Spark expressions and no shuffle."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    sort_array,
    split,
    transform,
    when,
)

from meterflow.llm.license_rules import BASE_PHRASES, MAX_RULE_WORDS, RULES, LicenseRule
from meterflow.llm.matches import (
    find_all,
    running_max_ends,
    flatten_non_null,
    let,
    record,
)
from meterflow.llm.tables import select_doc_texts

# Matches digits, a-z and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(docs: DataFrame, rules: Sequence[LicenseRule] = RULES) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the rule ``detections`` and the ``base_phrases`` matches for each row.

    Each match has a ``start`` and exclusive ``end`` (zero-based word offsets), a ``label`` and a ``confidence``.
    A rule only runs on texts that contain its keyword, so most texts are only tokenized. A detection nested in
    another is dropped, such as 'GPL' in 'Lesser GPL'. If two remaining detections overlap, the earlier rule wins.

    Null or empty texts have no words or detections, and long texts are not truncated. Rows are processed
    independently, including duplicates and rows with a null id. Other columns are ignored, and empty input
    returns no rows.
    """
    keywords = split(
        lit(" ".join(sorted({rule.keyword for rule in (*rules, *BASE_PHRASES)}))), " "
    )

    def scan_words(words, found_keywords):
        def scan_text(text):
            detections = _drop_nested_detections(
                _match_rules(text, found_keywords, rules)
            )
            base_phrases = sort_array(_match_rules(text, found_keywords, BASE_PHRASES))
            return record(
                n_words=size(words).cast("bigint"),
                detections=detections,
                base_phrases=base_phrases,
            )

        return let(
            when(size(found_keywords) > 0, concat_ws(" ", lit(""), words, lit(""))),
            scan_text,
        )

    all_words = regexp_extract_all(lower("text"), lit(WORD_PATTERN), 0)
    result = let(
        all_words,
        lambda words: let(
            array_intersect(words, keywords), lambda found: scan_words(words, found)
        ),
    )
    # A generator evaluates the struct once, whereas projecting its fields would re-evaluate it.
    return select_doc_texts(docs).select("doc_id", inline(array(result)))


def summarize_licenses(scan_results: DataFrame) -> DataFrame:
    """Flatten ``scan_licenses`` output into base phrase count and range, sorted labels and maximum confidence."""
    base_phrases = col("base_phrases")
    all_matches = concat("base_phrases", "detections")

    def format_labels(matches):
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    return scan_results.select(
        "doc_id",
        "n_words",
        size(base_phrases).cast("bigint").alias("n_base"),
        array_min(base_phrases["start"]).cast("bigint").alias("first_word"),
        array_max(base_phrases["start"]).cast("bigint").alias("last_word"),
        format_labels(base_phrases).alias("base_labels"),
        format_labels(all_matches).alias("labels"),
        coalesce(array_max(all_matches["confidence"]), lit(0.0)).alias("score"),
    )


def _match_rules(
    text: Column, found_keywords: Column, rules: Sequence[LicenseRule]
) -> Column:
    """Match the rules whose keyword was found. Every word follows a space, so counting spaces gives word offsets."""
    rule_dicts = [
        {**rule._asdict(), "pattern": f" (?:{rule.pattern})(?= )", "priority": priority}
        for priority, rule in enumerate(rules)
    ]
    rule_schema = (
        "label string, keyword string, pattern string, confidence double, priority int"
    )
    rule_array = from_json(lit(json.dumps(rule_dicts)), f"array<struct<{rule_schema}>>")

    def count_spaces(segment):
        return octet_length(segment) - octet_length(replace(segment, lit(" ")))

    def match_rule(rule):
        metadata = {name: rule[name] for name in ("priority", "label", "confidence")}
        matches = find_all(text, rule["pattern"], count_spaces)
        return transform(
            matches,
            lambda match: record(start=match["start"], end=match["end"], **metadata),
        )

    return flatten_non_null(
        transform(
            F.filter(
                rule_array, lambda rule: array_contains(found_keywords, rule["keyword"])
            ),
            match_rule,
        )
    )


def _drop_nested_detections(detections: Column) -> Column:
    """Drop nested detections, then resolve the remaining overlaps by rule priority.

    When sorted by start and descending length, a detection is nested if and only if an earlier one ends at or
    after its end.
    """

    def drop_nested(spans):
        return let(
            running_max_ends(spans),
            lambda max_ends: F.filter(spans, lambda span, i: span["end"] > max_ends[i]),
        )

    def resolve_overlaps(spans):
        def is_outranked(span, i):
            # Start offsets are now unique, so overlapping spans are within MAX_RULE_WORDS array positions.
            nearby = F.slice(
                spans, greatest(i - MAX_RULE_WORDS, lit(0)) + 1, 2 * MAX_RULE_WORDS + 1
            )
            overlaps = F.filter(
                nearby,
                lambda other: (other["start"] < span["end"])
                & (span["start"] < other["end"]),
            )
            return array_min(overlaps["priority"]) < span["priority"]

        return F.filter(spans, lambda span, i: ~is_outranked(span, i))

    with_sort_keys = transform(
        detections,
        lambda span: record(start=span["start"], reach=-span["end"], found=span),
    )
    return let(let(sort_array(with_sort_keys)["found"], drop_nested), resolve_overlaps)
