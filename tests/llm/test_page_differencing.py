import random
import re
from html import unescape
from time import process_time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.html_lines import parse_page
from meterflow.llm.neighbours import range_partition_with_overlap
from meterflow.llm.page_differencing import align_lines, extract_main_text
from tests.comparison import run_sql
from tests.execution import eight_partitions, largest_partition
from tests.llm.corpus import prose, with_clashing_columns
from tests.made_up import make_df, collect_sorted


def run_extraction(spark, rows):
    return extract_main_text(
        with_clashing_columns(
            make_df(spark, "page_id bigint, url string, html string", rows)
        )
    )


@pytest.mark.parametrize(
    "html, lines",
    [
        (
            "<p>a &amp;amp; &#233;&nbsp; b\n<b>c</b>d<p>e<br>f",
            ["a &amp; é b cd", "e", "f"],
        ),
        (
            '<script>"</p>"</script><STYLE>p{}</STYLE><!-- <p>x --><title>t</title>1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a>b">x</p><div hidden><p>y</div><svg><text>z</text></svg><svg/>w',
            ["x", "w"],
        ),
        (
            "<p>read <button>more</button>on<p style='display: none'>x<p>y",
            ["read on", "y"],
        ),
        ("<p>cut off <a href='", ["cut off"]),
        ("", []),
    ],
)
def test_parses_pages_into_visible_text_blocks(html, lines):
    assert parse_page(html).lines == lines


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script>", '<p a="', "<div>", "</b>", "<", "&#9", "9"]
)
def test_parsing_malformed_html_avoids_quadratic_time(piece):
    start_time = process_time()
    parse_page("&#" + piece * 50_000)
    assert process_time() - start_time < 3


@given(*[st.lists(st.sampled_from("abcde"), max_size=14)] * 2)
@settings(deadline=None)
def test_alignments_are_longest_common_subsequences(left, right):
    lengths = [[0] * (len(right) + 1) for _ in range(len(left) + 1)]
    for i, left_line in enumerate(left):
        for j, right_line in enumerate(right):
            lengths[i + 1][j + 1] = max(
                lengths[i][j] + (left_line == right_line),
                lengths[i][j + 1],
                lengths[i + 1][j],
            )
    positions = align_lines(left, right)
    remaining = iter(right)
    assert positions == sorted(set(positions)) and all(
        left[pos] in remaining for pos in positions
    )
    assert len(positions) == lengths[-1][-1]


def test_removes_boilerplate_without_markup_hints_when_host_spans_partitions(spark):
    rng, rows, articles = random.Random(0), [], {}
    for page_id in range(400):
        section = rng.choice(["news", "sport"])
        lines = [" ".join(prose(rng, 8)) for _ in range(rng.randint(1, 4))]
        blocks = [
            f"Welcome to {section}",
            lines[0],
            f"Buy our {section} app",
            *lines[1:],
            "Imprint",
        ]
        html = "".join(f"<div>{block}</div>" for block in blocks)
        rows.append((page_id, f"https://big.test/{section}/{page_id % 300}", html))
        articles[page_id] = "\n".join(lines)
    with eight_partitions(spark):
        result_df = run_extraction(spark, rows)
        assert largest_partition(result_df) < 150
        assert collect_sorted(
            result_df, "page_id", "text", "n_shared_lines", "n_marked_lines"
        ) == [(page_id, text, 3, 0) for page_id, text in articles.items()]


def test_removes_article_line_only_if_shared_by_all_comparison_pages(spark):
    quotes = ["<p>A famous quote" if n < 7 else "" for n in range(10)]
    rows = [
        (n, f"http://a.test/{n}", f"<article><p>Story {n}{quote}<p>Pass it on")
        for n, quote in enumerate(quotes)
    ]
    texts = [
        text
        for _, text in collect_sorted(run_extraction(spark, rows), "page_id", "text")
    ]
    assert texts == [
        f"Story {n}" + quote.replace("<p>", "\n") for n, quote in enumerate(quotes)
    ]


@pytest.mark.parametrize("opening", ["<article>", "<div>"])
@pytest.mark.parametrize("versions", [2, 6, 30])
def test_preserves_article_shared_by_page_versions_at_adjacent_urls(
    spark, opening, versions
):
    rng = random.Random(0)
    story = ["Headline", *(" ".join(prose(rng, 30)) for _ in range(3))]
    articles = [[*story, f"Updated {n} times"] for n in range(versions)]
    rows = [
        (n, f"http://a.test/story?v={n}", opening + "<p>".join(lines))
        for n, lines in enumerate(articles)
    ]
    assert collect_sorted(run_extraction(spark, rows), "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


def test_removes_site_boilerplate_from_page_versions(spark):
    rng = random.Random(0)
    notice, *stories = (" ".join(prose(rng, count)) for count in (20, 60, 60, 60))
    articles = [[stories[0], f"Updated {n} times"] for n in range(6)] + [
        [story] for story in stories[1:]
    ]
    rows = [
        (n, f"http://a.test/{n}", "<p>".join(["Welcome", *lines, notice]))
        for n, lines in enumerate(articles)
    ]
    assert collect_sorted(run_extraction(spark, rows), "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


@pytest.mark.parametrize(
    "kind", ["copies", "versions", "alternating versions", "empty"]
)
@pytest.mark.parametrize("opening", ["<article>", "<div>"])
def test_finds_comparison_pages_beyond_run_of_similar_pages_spanning_partitions(
    spark, kind, opening
):
    rng = random.Random(0)
    stories = [" ".join(prose(rng, 30)) for _ in range(11)]
    articles = {f"{'az'[i % 2]}{i}": [story] for i, story in enumerate(stories[3:])}
    for version in range(160):
        story = stories[version % 2 if kind == "alternating versions" else 0]
        articles[f"m?v={version:03}"] = {"copies": [story], "empty": []}.get(
            kind, [story, f"Updated {version} times"]
        )
    articles["m?v=080a"] = [stories[2]]
    rows = [
        (
            n,
            f"http://a.test/{path}",
            f"Welcome{opening}" + "<p>".join([*lines, "Pass it on"]) if lines else "",
        )
        for n, (path, lines) in enumerate(articles.items())
    ]
    with eight_partitions(spark):
        result_df = run_extraction(spark, rows)
        assert largest_partition(result_df) < 60
        assert collect_sorted(result_df, "page_id", "text", "n_partners") == [
            (page_id, "\n".join(lines), 8)
            for page_id, lines in enumerate(articles.values())
        ]


def test_preserves_leading_paragraphs_when_each_version_appends_content(spark):
    rng = random.Random(0)
    story = [" ".join(prose(rng, 30)) for _ in range(40)]
    articles = [story[:length] for length in range(3, 40)]
    rows = [
        (n, f"http://a.test/live?v={n:02}", "<p>".join(lines))
        for n, lines in enumerate(articles)
    ]
    assert collect_sorted(run_extraction(spark, rows), "page_id", "text") == list(
        enumerate(map("\n".join, articles))
    )


def test_short_articles_sharing_long_unmarked_notice_are_not_treated_as_versions(spark):
    rng = random.Random(0)

    def make_lines(num_lines, words_per_line):
        return [" ".join(prose(rng, words_per_line)) for _ in range(num_lines)]

    notice = make_lines(1, 40)
    story = make_lines(3, 30)
    articles = {
        **{f"short.test/{n}": make_lines(1, 5 + n) for n in range(12)},
        **{f"short.test/story/{n}": [*story, f"Updated {n} times"] for n in range(30)},
        **{f"poems.test/{n}": make_lines(12, 5) for n in range(3)},
        **{
            f"mixed.test/?p={n}": make_lines(1, num_words)
            for n, num_words in enumerate((5, 80, 80))
        },
    }
    html_pages = [
        "<p>".join(["Welcome", *article, *notice]) for article in articles.values()
    ]
    rows = [
        (n, f"http://{url}", html)
        for n, (url, html) in enumerate(zip(articles, html_pages))
    ]
    assert collect_sorted(run_extraction(spark, rows), "page_id", "text") == list(
        enumerate(map("\n".join, articles.values()))
    )


def test_preserves_articles_for_single_page_hosts_duplicates_and_edge_cases(spark):
    html_with_boilerplate = """<body class="has-sidebar"><header>Site</header><div><a href="/">Home</a> <a href="/b">Blog</a></div>
        <div id="cookieNotice">Cookies</div><main><article><header><h1>Title 😀</h1></header><p>Text
        <div class="ad-slot">Buy</div><form>Search</form><p><a href="/x">Linked</a></article>
        <section class="comments"><article>First!</article></section></main><aside>More</aside><footer>Bye</footer>"""
    long_article = [f"line {n}" for n in range(50_000)]
    rows = [
        (1, "http://lone.test/", html_with_boilerplate),
        (2, "http://copies.test/a", "<p>Same"),
        (2, "http://copies.test/a", "<p>Same"),
        (3, "HTTP://Copies.test/a?x=1", "<p>Same"),
        (4, "http://copies.test/b", None),
        (5, None, "<p>Shared<p>One"),
        (None, None, "<p>Shared<p>Two"),
        (6, "not a url", ""),
        (7, "http://long.test/1", "<p>Menu<p>" + "<p>".join(long_article)),
        (8, "http://long.test/2", "<p>Menu<p>Short"),
    ]
    texts = [
        "Title 😀\nText\nLinked",
        *["Same"] * 3,
        "",
        "Shared\nOne",
        "Shared\nTwo",
        "",
        "\n".join(long_article),
        "Short",
    ]
    result = (
        run_extraction(spark, rows)
        .select("page_id", "url", "text", "n_chars")
        .collect()
    )
    expected = [(*row[:2], text, len(text)) for row, text in zip(rows, texts)]
    assert sorted(map(tuple, result), key=str) == sorted(expected, key=str)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).collect() == []


def test_extracts_article_blocks_from_realistic_pages(spark, realistic_tables):
    def extract_article(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    pages = run_sql("FROM pages ORDER BY page_id", realistic_tables).to_pylist()
    result_df = queries.main_texts(spark, realistic_tables)
    assert collect_sorted(result_df, "page_id", "text") == [
        (page["page_id"], extract_article(page["html"])) for page in pages
    ]


def test_each_row_has_one_primary_range_that_includes_its_neighbours(spark):
    df = spark.range(0, 900, 3)
    with eight_partitions(spark):
        assignments = collect_sorted(range_partition_with_overlap(df, df, reach=2))
    all_pairs = {(key, range_id) for key, range_id, _ in assignments}
    primary_pairs = [
        (key, range_id) for key, range_id, is_primary in assignments if is_primary
    ]
    assert [key for key, _ in primary_pairs] == list(range(0, 900, 3)) and len(
        {range_id for _, range_id in primary_pairs}
    ) == 8
    assert all(
        (neighbour, range_id) in all_pairs
        for key, range_id in primary_pairs
        for neighbour in range(max(key - 6, 0), min(key + 7, 900), 3)
    )
