"""Test URL rules and path templates on synthetic sites and against a reference prefix tree."""

import random

from pyspark.sql.functions import lit

from mastlens.llm.queries import URL_RULES, url_verdicts
from mastlens.llm.urls import classify_urls
from mastlens.runtime import create_local_df
from tests.llm.plain import column, path_templates, stored
from tests.support import assert_rows_equal, get_final_plan

URL_RULE_CASES = {
    "https://A.Example.ORG/es/x?q=/en/#f": (
        "a.example.org",
        "/es/x",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?x=/es/": ("example.org", "", None, "allow"),
    "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
    "://É.com/de/\n://y.org/": ("É.com", "/de/\n://y.org/", "com/de/", "block"),
    "http://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
    "http://x.net" + "/a" * 5_000: ("x.net", "/a" * 5_000, None, "allow"),
    "x.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def make_pages_df(spark, rows):
    return create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, spam boolean",
    )


def test_longest_matching_rule_takes_precedence(spark):
    urls = [*URL_RULE_CASES, *URL_RULE_CASES]
    pages_df = make_pages_df(spark, [(url, None) for url in urls]).withColumns(
        {"Host": lit(1), "shape": lit("kept")}
    )
    result = classify_urls(pages_df, URL_RULES).toArrow()
    actual = zip(
        *(
            column(result, name, "page_id")
            for name in ("host", "path", "rule", "verdict")
        )
    )
    assert list(actual) == [URL_RULE_CASES[url] for url in urls] and set(
        result["shape"].to_pylist()
    ) == {"kept"}


def test_merges_variable_and_similar_branches_and_blocks_high_purity_templates(spark):
    names = ["ada", "bo", "cy", "di", "ed", "flo", "gus", "hal"]
    labelled_rows = [
        (f"http://a.test/{name}/{leaf}", leaf == "ads")
        for name in names
        for leaf in ("ads", "posts")
    ]
    labelled_rows += [
        (f"http://b.test/{segment}/{n}", True)
        for segment in ("bets", "pills")
        for n in range(6)
    ]
    labelled_rows += [("http://c.test/few/1", True), ("http://c.test/few/2", True)]
    labelled_rows += [
        (f"http://d.test/{segment}/{n}", is_spam)
        for segment, is_spam in (("de", True), ("en", None))
        for n in range(9)
    ]
    expected_by_url = {
        "http://a.test/newcomer/ads": ("/*/ads", "block"),
        "http://a.test/newcomer/posts": ("/*/posts", "allow"),
        "http://b.test/loans/77": ("/*/{n}", "block"),
        "http://c.test/few/3": ("/*/*", "allow"),
        "http://d.test/de/123": ("/de/{n}", "block"),
        "http://d.test/en/123": ("/en/{n}", "allow"),
        "http://elsewhere.test/bets/1": ("/*/*", "allow"),
    }
    result = classify_urls(
        make_pages_df(spark, [(url, None) for url in expected_by_url] + labelled_rows),
        [],
        blocked="spam",
    ).toArrow()
    actual = list(
        zip(column(result, "template", "page_id"), column(result, "verdict", "page_id"))
    )
    assert actual[: len(expected_by_url)] == list(expected_by_url.values())
    assert column(result, "purity", "page_id")[:4] == [9 / 10, 1 / 10, 13 / 14, 3 / 4]


def test_templates_match_reference_tree_at_any_depth(spark):
    rng = random.Random(1)
    deep_prefix = "/a/b/c/d/e/f" * 10
    paths = [
        "/".join(["", *rng.choices("xxxyyzvw", k=rng.randint(0, 3))])
        for _ in range(600)
    ]
    rows = [
        (path, rng.choice([None, "/y" in path, "/y" in path, rng.random() < 0.2]))
        for path in paths
    ]
    rows += [
        (f"{deep_prefix}/{leaf}/{page}", leaf == "ads")
        for leaf in ("ads", "news")
        for page in "klmnopqrst"
    ]
    result = classify_urls(
        make_pages_df(
            spark, [(f"http://a.test{path}", is_spam) for path, is_spam in rows]
        ),
        [],
        blocked="spam",
    )
    expected = [
        (*row, "block" if row[-1] >= 0.85 else "allow") for row in path_templates(rows)
    ]
    assert_rows_equal(result.select("path", "template", "purity", "verdict"), expected)
    suffix_verdicts = {
        (template.rpartition("/f/")[2], verdict)
        for path, template, _, verdict in expected
        if deep_prefix in path
    }
    assert suffix_verdicts == {("ads/*", "block"), ("news/*", "allow")}


def test_empty_input_returns_empty_result(spark):
    assert classify_urls(make_pages_df(spark, []), URL_RULES).count() == 0


def test_report_classifies_every_page(spark, sample_dir):
    verdicts_df = url_verdicts(spark, sample_dir)
    result = verdicts_df.toArrow()
    assert "html" not in get_final_plan(verdicts_df)
    assert column(result, "page_id", "page_id") == column(
        stored(sample_dir, "pages"), "page_id", "page_id"
    )
    assert set(result["verdict"].to_pylist()) == {"allow", "block"}


def test_report_blocks_urls_with_spam_templates_when_no_rule_matches(spark, tmp_path):
    # These pages are made up for the test; the spam is deliberately corrupted text.
    spam_html, clean_html = (
        "<p>buy### now$$$ ok&amp;&amp;&amp;</p>",
        "<script>$$$ = '<p>###'</script><p>Tea &amp; th&#233;.</p>",
    )
    spam_html = f"<style>{'p {} ' * 100_000}</style>{spam_html * 10_000}"
    html_by_prefix = {
        "a.net/ads": spam_html,
        "a.net/news": clean_html,
        "a.net/blank": "<p> </p>",
        "a.com/fr": spam_html,
        "a.com/de": clean_html,
    }
    rows = [
        (f"http://{prefix}/{n}", html if n else None)
        for prefix, html in html_by_prefix.items()
        for n in range(9)
    ]
    pages_df = create_local_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        "page_id long, url string, html string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    result = url_verdicts(spark, str(tmp_path)).toArrow()
    actual = zip(
        *(column(result, name, "page_id") for name in ("verdict", "template", "purity"))
    )
    expected = [
        ("block", "/ads/{n}", 9 / 10),
        ("allow", "/news/{n}", 1 / 10),
        ("allow", "/blank/{n}", 1 / 2),
        ("allow", "/fr/{n}", 1 / 11),
        ("block", "/de/{n}", 10 / 11),
    ]
    assert list(actual) == [row for row in expected for _ in range(9)]
