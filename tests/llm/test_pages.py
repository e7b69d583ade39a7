"""Tests for main-text extraction and URL rules. All pages and URLs here are synthetic."""

import html
import random
import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loomcast.llm import queries, queries_sql
from loomcast.llm.html_text import extract_main_text, html_to_main_text
from loomcast.llm.url_rules import RULE_SCHEMA, apply_url_rules
from loomcast.operators.frames import create_small_df
from tests.llm.corpora import random_words, assert_rows_equal, with_conflicting_columns
from tests.support import assert_same_rows, connect_duckdb, read_rows

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

ONE, TWO, REMARK = (" ".join(random_words(seed, 70)) for seed in range(3))
ARTICLE_HTML = (
    f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}</p><p>End.</p>"
)
EXPECTED_TEXT = f"Title\n\n{ONE}\n\nShort.\n\nPart\n\n{TWO}\n\nEnd."
LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <b> </b> <td> <tr> <li> <nav> <svg> <h1> x < & <![ <!--".split()

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><main><article>{ARTICLE_HTML}<footer>Filed under x"
    f"</footer></article><section id=comments><article><p>{REMARK * 5}</article></section></main>"
    f"<aside><p>{REMARK}</aside><footer>Legal</footer>",
    "classes": f"<div class=cookie-notice>{REMARK}</div><div class=post>{ARTICLE_HTML}<div class=adSlot>Buy</div></div>"
    f"<div class=sidebar><p>{REMARK}</div><div class=comment><p>{REMARK}</div>",
    "no hints": f"<div class=a>{LINKS_HTML}</div><div class=b>We use biscuits.</div><div class=c>{ARTICLE_HTML}{LINKS_HTML}</div>"
    f"<div class=d>{LINKS_HTML}</div><div class=e><b>All</b> <i>rights</i> <b>reserved</b></div>",
    "table": f"<table><tr><td>{LINKS_HTML}<td>{ARTICLE_HTML}<tr><td>{LINKS_HTML}<td>Fine print</table>",
    "bare": f"<title>Tab</title>{LINKS_HTML}{ARTICLE_HTML}<form><label>Mail</label><button>Send</button></form>",
    "wrapped in a form": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><nav>{LINKS_HTML}</nav></div></form>',
    "title apart": f"<nav>{LINKS_HTML}</nav><div>{ARTICLE_HTML.replace('</h1>', '</h1><div class=body>')}</div></div>",
    "article header": f"<article><header>{ARTICLE_HTML.replace('</h1>', '</h1><p>By someone</p></header>')}</article>",
    "hidden": f"<div>{ARTICLE_HTML}<p hidden>{REMARK}<p style='display: none'>x</p><script>a='</p>'</script></div>",
}


def create_pages_df(spark, rows):
    return with_conflicting_columns(
        spark,
        pa.Table.from_pylist(
            [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
        ),
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        html_to_main_text(
            f"<!DOCTYPE html><html><head><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == EXPECTED_TEXT
    )


def test_decodes_html_entities_and_collapses_whitespace():
    page = "<div><p> caf&eacute;\n &amp;amp; <b>t</b>ea<br>&#65;&#x42; <p><b>open<br><p>next</p><![odd]></div>"
    assert html_to_main_text(page) == "café &amp; tea AB\n\nopen\n\nnext"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
@settings(deadline=None)
def test_malformed_html_does_not_raise(fragments):
    text = html_to_main_text("".join(fragments))
    assert text == text.strip()


def test_extraction_handles_edge_case_pages(spark):
    nested_page = "<div>" * 5000 + "deep &#" + "9" * 5000 + ";"
    long_page = "<article>" + f"<p>{ONE}</p>" * 3000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", f"<nav>{LINKS_HTML}"),
        (4, "u", "plain"),
        (4, "u", "plain"),
    ]
    extracted_df = extract_main_text(
        create_pages_df(spark, [*rows, (5, "u", nested_page), (6, "u", long_page)])
    )
    expected = [
        (1, ""),
        (2, ""),
        (None, ""),
        (4, "plain"),
        (4, "plain"),
        (5, "deep \N{REPLACEMENT CHARACTER}"),
    ]
    assert_rows_equal(
        extracted_df.select("page_id", "text"),
        [*expected, (6, "\n\n".join([ONE] * 3000))],
    )
    assert extract_main_text(create_pages_df(spark, [])).collect() == []


def test_extraction_query_returns_article_text_on_sample_data(spark, sample_dir):
    expected = []
    for page in read_rows(sample_dir, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page["html"], re.S)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_rows_equal(queries.html_extraction(spark, sample_dir), expected)


def test_parses_urls_and_applies_longest_matching_rule(spark):
    cases = [
        (
            "https://WWW.Example.NET/en/a?x=/de/#y",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "pending"),
        ("http://example.net?a=/en/", "example.net", "", None, "pending"),
        ("http://example.net:80/", "example.net:80", "/", None, "pending"),
        ("http://É.org/fr/?to=http://a.net/", "É.org", "/fr/", "org/fr/", "allow"),
        ("x://net/" + "a" * 100_000, "net", "/" + "a" * 100_000, "net/", "block"),
        ("example.net/en/", "", "", None, "pending"),
        ("", "", "", None, "pending"),
        (None, "", "", None, "pending"),
    ]
    rules_df = create_small_df(spark, queries.URL_RULES, RULE_SCHEMA)
    verdicts_df = apply_url_rules(
        create_pages_df(spark, [(None, case[0], None) for case in cases * 2]),
        rules_df,
        "pending",
    )
    assert_rows_equal(verdicts_df, [(None, *case) for case in cases * 2])
    assert apply_url_rules(create_pages_df(spark, []), rules_df).collect() == []
    assert (
        apply_url_rules(
            create_pages_df(spark, [(1, "x://net/", None)]), rules_df.limit(0)
        )
        .first()
        .verdict
        == "allow"
    )


def test_nested_rules_match_across_range_partitions_with_skewed_host(spark):
    rng = random.Random(4)

    def random_host_and_path():
        labels = rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, 4))
        return ".".join(labels), "/" + "".join(rng.choices("xy/", k=rng.randint(0, 3)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(150)
    ]
    urls = [
        ("b.ab.a", random_host_and_path()[1]) if n % 3 == 0 else random_host_and_path()
        for n in range(1500)
    ]
    expected = []
    for n, (host, path) in enumerate(urls):
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        best_rule = max(
            matching_rules,
            key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
            default=None,
        )
        expected.append(
            (
                n,
                best_rule and best_rule[0] + best_rule[1],
                best_rule[2] if best_rule else "allow",
            )
        )
    pages_df = create_pages_df(
        spark,
        [(n, f"http://{host}{path}", None) for n, (host, path) in enumerate(urls)],
    )
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("a", "/x", None)]
    verdicts_df = apply_url_rules(
        pages_df, create_small_df(spark, rules + invalid_rules, RULE_SCHEMA)
    )
    assert_rows_equal(verdicts_df.select("page_id", "rule", "verdict"), expected)


def test_url_query_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        queries.url_filter(spark, sample_dir),
        connect_duckdb(sample_dir).sql(queries_sql.URL_VERDICTS_SQL),
    )
