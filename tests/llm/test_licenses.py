import random
import re
from re import _parser

from meterflow.llm import queries
from meterflow.llm.license_rules import MAX_RULE_WORDS, RULES, LicenseRule
from meterflow.llm.licenses import WORD_PATTERN, scan_licenses, summarize_licenses
from meterflow.llm.queries_sql import BASE_PHRASE_POSITIONS
from tests.comparison import assert_matches_sql
from tests.execution import explain_plan
from tests.llm.corpus import documents
from tests.made_up import collect_sorted


def generate_matching_text(pattern, rng: random.Random) -> str:
    """Generate random text matching a parsed regex of literals, character classes, alternations and optional parts."""
    generators = {
        "LITERAL": chr,
        "RANGE": lambda bounds: chr(rng.randint(*bounds)),
        "IN": lambda members: generate_matching_text([rng.choice(members)], rng),
        "BRANCH": lambda branch: generate_matching_text(rng.choice(branch[1]), rng),
        "MAX_REPEAT": lambda repeat: generate_matching_text(repeat[2], rng)
        * rng.randint(*repeat[:2]),
        "ASSERT_NOT": lambda _: "",
    }
    return "".join(generators[str(opcode)](value) for opcode, value in pattern)


def brute_force(text: str) -> list[tuple]:
    """Apply every rule to the text and resolve overlapping detections by pairwise comparison."""
    normalized = " " + " ".join(re.findall(WORD_PATTERN, text.lower())) + " "
    detections = [
        (
            normalized[: match.start()].count(" "),
            normalized[: match.end()].count(" "),
            priority,
            rule.label,
        )
        for priority, rule in enumerate(RULES)
        for match in re.finditer(f" (?:{rule.pattern})(?= )", normalized)
    ]

    def is_contained_in(a, b):
        return b[0] <= a[0] and a[1] <= b[1] and (a[:2] != b[:2] or b < a)

    outermost = [
        a for a in detections if not any(is_contained_in(a, b) for b in detections)
    ]
    return sorted(
        a
        for a in outermost
        if not any(b[0] < a[1] and a[0] < b[1] and b[2] < a[2] for b in outermost)
    )


def test_rule_matches_contain_keyword_and_respect_word_limit():
    rng = random.Random(0)
    assert len(RULES) > 200
    for rule in RULES:
        for words in (
            generate_matching_text(_parser.parse(rule.pattern), rng).split(" ")
            for _ in range(20)
        ):
            assert (
                rule.keyword in words and all(words) and len(words) <= MAX_RULE_WORDS
            ), rule


def test_detections_match_brute_force_on_texts_with_many_license_phrases(spark):
    rng = random.Random(1)
    examples = [
        generate_matching_text(_parser.parse(rule.pattern), rng) for rule in RULES
    ]
    fragments = [
        *examples,
        *(example.partition(" ")[2] for example in examples),
        "é",
        "1",
        "LICENSE",
    ]
    texts = [
        *examples,
        *(
            rng.choice([" ", ",\n", "-"]).join(rng.choices(fragments, k=12)).title()
            for _ in range(200)
        ),
    ]
    results = (
        scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [[detection[:4] for detection in row.detections] for row in results] == list(
        map(brute_force, texts)
    )
    assert all(row.detections for row in results[: len(examples)])


def test_assigns_most_specific_label_to_notices_and_ignores_prose(spark):
    cases = {
        "Under the GNU Lesser General Public License, version 2.1.": "gpl,lgpl-2.1",
        "Licensed under CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "// SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3.0",
        "See https://www.apache.org/licenses/LICENSE-2.0. All Rights Reserved": "apache-2.0,reserved",
        "Released under the MIT License.": "mit",
        "Er kam mit dem Apache. The general took artistic license.": "",
    }
    summary = collect_sorted(
        summarize_licenses(scan_licenses(documents(spark, enumerate(cases)))),
        "doc_id",
        "labels",
        "score",
    )
    assert [(labels, score > 0) for _, labels, score in summary] == [
        (expected, bool(expected)) for expected in cases.values()
    ]


def test_containment_takes_precedence_over_rule_priority(spark):
    rules = [
        LicenseRule(pattern, "b", pattern, 1.0)
        for pattern in ("b", "b c", "a b", "a (?:b)")
    ]
    detections_df = scan_licenses(
        documents(spark, enumerate(["a b c", "a b", "b"])), rules
    )
    assert collect_sorted(detections_df.selectExpr("doc_id", "detections.label")) == [
        (0, ["b c"]),
        (1, ["a b"]),
        (2, ["b"]),
    ]


def test_base_phrases_match_sql_on_edge_cases(spark, tmp_path):
    texts = [
        None,
        "",
        "...",
        "cc cc BY by_cc-by",
        "accc by",
        "cc byé",
        "İ \N{KELVIN SIGN}\N{NO-BREAK SPACE}cc by",
    ]
    rows = [
        *enumerate(
            [*texts, "é general public license v3 " * 20_000 + "All rights\nreserved"]
        )
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    report_df = queries.license_labels(spark, str(tmp_path))
    assert_matches_sql(
        report_df.drop("labels", "score"), BASE_PHRASE_POSITIONS, str(tmp_path)
    )

    null_id_df = summarize_licenses(
        scan_licenses(documents(spark, [(None, "cc by")] * 2))
    )
    assert collect_sorted(null_id_df) == [(None, 2, 1, 0, 0, "cc-by", "cc-by", 0.5)] * 2


def test_report_on_realistic_documents_matches_sql_without_python_udfs_or_shuffle(
    spark, realistic_tables
):
    report_df = queries.license_labels(spark, realistic_tables)
    assert not re.search("EvalPython|Arrow|Pandas|Exchange", explain_plan(report_df))
    assert_matches_sql(
        report_df.drop("labels", "score"), BASE_PHRASE_POSITIONS, realistic_tables
    )
