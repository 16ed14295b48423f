"""Tests for URL filtering. All hosts and pages are synthetic."""

from collections import Counter

from pyspark.sql import functions as F

from barlytics.llm.jobs import URL_RULES
from barlytics.llm.url_filters import Rule, classify_urls, mentions_spam
from tests.build import create_df
from tests.compare import collect_tuples


def apply_url_rules(spark, labelled_urls, rules=()):
    pages = [
        (page_id, url, is_bad) for page_id, (url, is_bad) in enumerate(labelled_urls)
    ]
    pages_df = create_df(spark, "page_id bigint, url string, bad boolean", pages)
    classified_df = classify_urls(pages_df, rules, F.col("bad"))
    rows = sorted(classified_df.collect())
    assert len(rows) == len(pages)
    return {url: row for (url, _), row in zip(labelled_urls, rows)}


def slug(number):
    return "".join("ghijklmnop"[int(digit)] for digit in f"{number:03d}")


def test_parses_urls_and_applies_longest_matching_rule(spark):
    expected = {
        "http://a.example.net/en/1?x=/y#z": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "HTTP://Example.NET/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "https://example.com/de/#a": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "x://É.Org/fr/a\nb/http://net/": (
            "É.org",
            "/fr/a\nb/http://net/",
            "org/fr/",
            "allow",
        ),
        "file:///tmp": ("", "/tmp", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows_by_url = apply_url_rules(spark, [(url, None) for url in expected], URL_RULES)
    assert {url: tuple(row[1:5]) for url, row in rows_by_url.items()} == expected


def test_block_takes_precedence_for_equal_length_rules(spark):
    rules = [Rule("allow", "a.org", "/"), Rule("block", "org", "/ab")]
    assert (
        apply_url_rules(spark, [("http://a.org/abc", None)], rules)[
            "http://a.org/abc"
        ].verdict
        == "block"
    )


def test_merges_and_blocks_bad_templates_including_unlabelled_pages(spark, scattered):
    site = "https://shop.example"
    urls = [
        (
            f"{site}/{folder}/{slug(n)}",
            None if n % 2 else folder in ("tag", "search") and n != 2,
        )
        for folder in ("tag", "search", "news", "blog")
        for n in range(60)
    ]
    urls += [(f"{site}/tag/about", False), (f"{site}/search/about", False)] * 12
    urls += [(f"{site}/item/{n}/print", True) for n in range(30)]
    urls += [(f"{site}/item/{n}/view", False) for n in range(30)]
    urls += [(f"https://other.example/tag/{slug(n)}", None) for n in range(20)]
    urls += [("https://tiny.example/once", True), (f"{site}/{'deep/' * 3000}", None)]
    rows_by_url = apply_url_rules(
        spark, urls, [Rule("allow", "shop.example", f"/tag/{slug(7)}")]
    )

    def get_classification(url):
        return rows_by_url[url].template, rows_by_url[url].verdict

    assert get_classification(f"{site}/tag/{slug(1)}") == ("/(search|tag)/*", "block")
    assert get_classification(f"{site}/search/{slug(2)}") == (
        "/(search|tag)/*",
        "block",
    )
    assert get_classification(f"{site}/tag/{slug(7)}") == ("/(search|tag)/*", "allow")
    assert get_classification(f"{site}/tag/about") == ("/(search|tag)/about", "allow")
    assert get_classification(f"{site}/news/{slug(1)}") == ("/(blog|news)/*", "allow")
    assert get_classification(f"{site}/item/3/print") == ("/item/{n}/print", "block")
    assert get_classification(f"{site}/item/3/view") == ("/item/{n}/view", "allow")
    assert get_classification(f"https://other.example/tag/{slug(1)}") == (
        "/tag/*",
        "allow",
    )
    assert get_classification("https://tiny.example/once") == ("/*", "allow")


def test_classifies_folder_by_own_labels_regardless_of_sibling_count(spark, sliced):
    urls = [
        (f"https://{host}.example/{slug(folder)}/{page}", folder < num_bad_folders)
        for host, num_bad_folders in (("clean", 20), ("spam", 180))
        for folder in range(200)
        for page in range(10)
    ]
    rows_by_url = apply_url_rules(spark, urls)
    assert Counter((is_bad, rows_by_url[url].verdict) for url, is_bad in urls) == {
        (True, "block"): 2000,
        (False, "allow"): 2000,
    }
    assert {
        row.template for row in rows_by_url.values() if row.host == "clean.example"
    } == {
        f"/({'|'.join(map(slug, range(20)))})/{{n}}",
        f"/({slug(20)}|{{178 more}}|{slug(199)})/{{n}}",
    }


def test_distinguishes_paths_that_diverge_at_any_depth(spark):
    prefixes = {"near": "/a/b/c/d/e/", "far": "/" + "deep/" * 500}
    expected = {
        f"https://{host}.example{prefix}{folder}/{slug(n)}": (
            f"{prefix}{folder}/*",
            verdict,
        )
        for host, prefix in prefixes.items()
        for folder, verdict in (("spam", "block"), ("news", "allow"))
        for n in range(30)
    }
    rows_by_url = apply_url_rules(spark, [(url, "/spam/" in url) for url in expected])
    assert {
        url: (row.template, row.verdict) for url, row in rows_by_url.items()
    } == expected


def test_single_bad_label_does_not_block_deep_path(spark):
    url = "https://tiny.example/a/b/c/d/e/f/g"
    assert apply_url_rules(spark, [(url, True)])[url].purity == 0.25


def test_spam_terms_match_whole_words_only(spark):
    pages_df = create_df(
        spark, "n int, html string", enumerate(["<b>CASINO-win</b>", "alphabets", None])
    )
    labels = collect_tuples(pages_df.select("n", mentions_spam(F.col("html"))))
    assert labels == [(0, True), (1, False), (2, None)]
