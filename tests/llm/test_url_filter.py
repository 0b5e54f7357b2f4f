"""Tests for URL filter rules and learned path templates. All URLs are synthetic."""

import random
from collections import Counter

import pytest

from aislewise.llm.queries import URL_RULES
from aislewise.llm.url_filter import RULE_SCHEMA, classify_urls
from aislewise.llm.url_templates import fit_templates
from aislewise.sources.readers import create_small_df
from tests.llm.made_up import generate_text, tally, with_conflicting_columns


def run_url_filter(spark, pages, tree, rules=()):
    pages_df = with_conflicting_columns(
        create_small_df(spark, pages, "page_id long, url string")
    )
    return classify_urls(pages_df, create_small_df(spark, rules, RULE_SCHEMA), tree)


def fit_template_tree(spark, labelled_urls):
    return fit_templates(
        create_small_df(spark, labelled_urls, "url string, good boolean")
    )


@pytest.fixture(scope="module")
def bare_tree(spark):
    return fit_template_tree(spark, [(None, True), ("http://a.org/", None)])


def test_longest_matching_rule_takes_precedence(spark, bare_tree):
    long_path = "/en/" + "x/" * 50_000
    cases = {
        "https://B.EXAMPLE.com/en/1?a=/b#c": (
            "b.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://Ä.net/fr/a\nb#/x": ("Ä.net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/fr/": ("a.net:80", "/fr/", None, "allow"),
        "://net/es": ("net", "/es", None, "allow"),
        "http://tie.org/a": ("tie.org", "/a", "tie.org", "block"),
        f"http://example.com{long_path}": (
            "example.com",
            long_path,
            "example.com/en/",
            "block",
        ),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*enumerate(cases), *((None, url) for url in cases), *enumerate(cases)]
    edge_case_rules = [
        ("allow", "tie.org", None),
        ("block", "tie.org", ""),
        (None, "org", "/"),
    ]
    classified_df = run_url_filter(
        spark, pages, bare_tree, [*URL_RULES, *edge_case_rules]
    )
    assert tally(
        classified_df, "page_id", "host", "path", "rule", "verdict"
    ) == Counter((page_id, *cases[url]) for page_id, url in pages)


def test_template_tree_splits_where_labels_differ(spark):
    rng, labelled_urls = random.Random(1), []
    for n, user in enumerate(dict.fromkeys(generate_text(300, seed=1).split())):
        labelled_urls += [
            (f"http://a.org/news/{n}", rng.random() < 0.95),
            (f"http://a.org/blog/{n}", rng.random() < 0.95),
            (f"http://a.org/casino/{n}", rng.random() < 0.05),
            (f"http://b.org/{user}/posts/{n}.html", True),
            (f"http://b.org/{user}/tags/{n}.html", False),
            (f"http://b.org/{user}/tags/about", True),
            (f"http://spam.org/{user}", False),
        ]
    labelled_urls += [("http://c.org/only", False)] * 50
    cases = {
        "http://a.org/news/9999": ("/blog|.../*", "allow"),
        "http://a.org/blog/9999": ("/blog|.../*", "allow"),
        "http://a.org/casino/9999": ("/casino/*", "block"),
        "http://a.org/casino/rules": ("/casino/*", "allow"),
        "http://a.org/unseen/1": ("/*/*", "allow"),
        "http://b.org/newcomer/posts/7.html": ("/*/posts/*", "allow"),
        "http://b.org/newcomer/tags/7.html": ("/*/tags/{n}.html", "block"),
        "http://b.org/newcomer/tags/about": ("/*/tags/about", "allow"),
        "http://spam.org/a/b/c": ("/*/*/*", "block"),
        "http://c.org/only": ("/*", "allow"),
        "http://unseen.org/casino/1": ("/*/*", "allow"),
    }
    pages = list(enumerate(cases))
    labelled_urls += [(f"http://good.org/{n}", True) for n in range(2000)]
    classified_df = run_url_filter(
        spark,
        pages,
        fit_template_tree(spark, labelled_urls),
        [("allow", "a.org", "/casino/rules")],
    )
    assert tally(classified_df, "page_id", "template", "verdict") == Counter(
        (page_id, *cases[url]) for page_id, url in pages
    )


def test_empty_input_returns_no_rows(spark, bare_tree):
    assert run_url_filter(spark, [], bare_tree).isEmpty()
