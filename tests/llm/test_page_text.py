"""Tests for main text extraction from HTML pages. All sites are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmark.llm.html_lines import extract_visible_lines
from shelfmark.llm.page_text import find_lcs_indices, extract_main_text
from shelfmark.operators.literals import literal_table
from shelfmark.session import temporary_setting
from tests.comparing import assert_rows_equal
from tests.llm.builders import LONG_TEXT, generate_text, with_conflicting_columns
from tests.traffic import collect_with_shuffle_bytes

# These two layouts have no markup that identifies boilerplate, so only diffing pages can detect it.
FLAT_LAYOUT = "<p>Welcome to {site}<p>{title}<p>{first}<p>Subscribe to {site}!<p>{second}<p>&copy; {site}"
NESTED_LAYOUT = """<div><div>{site}</div><div><a href=/>Home</a></div></div>
    <div><div class=x1><h1>{title}</h1>
    <div><p>{first}</p><p>Read {site} daily</p><p>{second}</p></div></div>
    <div class=x2><div>{noise}</div></div></div><div>All rights reserved</div>"""
SEMANTIC_LAYOUT = """<head><title>{title}</title><script>var end = "</p>";</script></head>
    <body class=has-menu>
    <form><header><h1>{site}</h1></header><nav>{noise}</nav><div id=cookieNotice>{noise}</div>
    <article><header><h1>{title}</h1></header><p>{first}<div class="ad slot">{noise}</div>
    <p>{second}<section class=comments><article><p>{noise}</article></section></article>
    <aside>{noise}</aside><footer>{noise}</footer></form>"""


def make_pages(spark, rows):
    return literal_table(spark, rows, "page_id bigint, url string, html string")


def make_page(page_id, layout, site, article_id=None):
    """Return a row for the pages table and its expected main text."""
    article_id = page_id if article_id is None else article_id
    parts = {
        "title": generate_text(article_id, 5),
        "first": generate_text(-article_id - 1),
        "second": generate_text([article_id], 30),
    }
    html = layout.format(
        site=site, noise=generate_text(f"noise {page_id}", 12), **parts
    )
    return (page_id, f"https://{site}/{page_id:04}", html), " ".join(parts.values())


def test_removes_boilerplate_for_each_layout_and_site_section(spark):
    sites = [
        (FLAT_LAYOUT, "hot.example/a"),
        (NESTED_LAYOUT, "hot.example/b"),
        (SEMANTIC_LAYOUT, "other.example"),
    ]
    cases = [make_page(page_id, *sites[page_id % 3]) for page_id in range(150)]
    cases.append(make_page(200, SEMANTIC_LAYOUT, "alone.example"))
    result = extract_main_text(
        with_conflicting_columns(make_pages(spark, [row for row, _ in cases]))
    )
    assert_rows_equal(
        result.select("page_id", "text"), [(row[0], text) for row, text in cases]
    )


@pytest.mark.parametrize("layout", [FLAT_LAYOUT, NESTED_LAYOUT, SEMANTIC_LAYOUT])
def test_preserves_main_text_of_duplicate_pages(spark, layout):
    cases = [
        make_page(page_id, layout, "a.example", article_id)
        for page_id, article_id in enumerate([0, 0, 1])
    ]
    cases.append(cases[-1])
    result = extract_main_text(make_pages(spark, [row for row, _ in cases]))
    assert_rows_equal(
        result.select("page_id", "text"), [(row[0], text) for row, text in cases]
    )


def test_removes_boilerplate_from_heavily_duplicated_pages(spark, as_if_large):
    (_, url, html), text = make_page(1, FLAT_LAYOUT, "a.example")
    cases = [((100 + visit, f"{url}?utm={visit}", html), text) for visit in range(50)]
    cases += [
        cases[0],
        make_page(0, FLAT_LAYOUT, "a.example"),
        make_page(2, FLAT_LAYOUT, "a.example"),
    ]
    result = extract_main_text(make_pages(spark, [row for row, _ in cases]))
    assert_rows_equal(
        result.select("page_id", "text"), [(row[0], text) for row, text in cases]
    )


def test_reference_page_search_skips_long_runs_of_near_duplicates(spark):
    footer_layout = FLAT_LAYOUT + "<footer>{noise}</footer>"
    sites = [
        (footer_layout, "first.example", [0] * 50 + [1]),
        (NESTED_LAYOUT, "last.example", [1] + [0] * 50),
        (NESTED_LAYOUT, "amid.example", [0] * 37 + [1] + [0] * 20),
    ]
    cases = [
        make_page(100 * site_index + page_index, layout, site, article_id)
        for site_index, (layout, site, article_ids) in enumerate(sites)
        for page_index, article_id in enumerate(article_ids)
    ]
    result = extract_main_text(make_pages(spark, [row for row, _ in cases]))
    assert_rows_equal(
        result.select("page_id", "text"), [(row[0], text) for row, text in cases]
    )


def test_reference_page_search_skips_superset_pages(spark):
    short_page, text = make_page(0, FLAT_LAYOUT, "a.example")
    superset_pages = [
        make_page(page_id, FLAT_LAYOUT + "<p>{noise}", "a.example", 0)[0]
        for page_id in range(1, 30)
    ]
    result = extract_main_text(
        make_pages(
            spark,
            [short_page, *superset_pages, make_page(30, FLAT_LAYOUT, "a.example")[0]],
        )
    )
    assert_rows_equal(result.filter("page_id = 0").select("text"), [(text,)])


def test_does_not_shuffle_page_text(spark):
    bodies = [generate_text(seed, 3_000) for seed in range(100)]
    rows = [
        (n, f"https://a.example/{n}", f"<p>Welcome<p>{body}")
        for n, body in enumerate(bodies)
    ]
    tables_before = spark.catalog.listTables("default")
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        result, shuffle_bytes = collect_with_shuffle_bytes(
            spark, lambda: extract_main_text(make_pages(spark, rows))
        )
    assert [row.text for row in sorted(result)] == bodies
    assert 0 < shuffle_bytes < sum(map(len, bodies)) / 10
    assert spark.catalog.listTables("default") == tables_before


def test_extracts_available_text_from_edge_case_pages(spark):
    expected = {
        (1, "https://a.example/", None): "",
        (2, "https://a.example/", ""): "",
        (
            None,
            None,
            "un<b>closed &amp; <i>de</i>coded&#33;\n <br>next < one",
        ): "unclosed & decoded! next < one",
        (4, None, "<p>same<p>one"): "same one",
        (
            5,
            "no scheme",
            "<p>same<p>two<p hidden>unseen</div></p><![oops]><!-- note",
        ): "same two",
        (
            7,
            None,
            f"<div class=with-sidebar><h1>Short&#{'9' * 5_000};</h1></div><nav>{generate_text(7)}",
        ): ("Short\ufffd"),
        (6, "https://b.example/", "<div>" * 20_000 + LONG_TEXT): LONG_TEXT,
    }
    result = extract_main_text(make_pages(spark, expected)).select(
        "page_id", "url", "text"
    )
    assert_rows_equal(result, [(*row[:2], text) for row, text in expected.items()])
    assert extract_main_text(make_pages(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <a> <nav> <svg> <![ < > & x".split()
        )
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line.text == line.text.strip() != ""
        for line in extract_visible_lines("".join(fragments))
    )


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 5)))
def test_finds_longest_common_subsequence(left, right):
    lengths = [0] * (len(right) + 1)
    for left_value in left:
        prev_lengths, lengths = lengths, [0]
        for i, right_value in enumerate(right):
            lengths.append(
                prev_lengths[i] + 1
                if left_value == right_value
                else max(lengths[-1], prev_lengths[i + 1])
            )
    indices = find_lcs_indices(left, right)
    remaining = iter(right)
    assert indices == sorted(set(indices)) and len(indices) == lengths[-1]
    assert all(left[i] in remaining for i in indices)
