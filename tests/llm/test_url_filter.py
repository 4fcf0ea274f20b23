"""URL filter tests. All hosts, paths and user names are synthetic."""

from urllib.parse import urljoin

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratelock.llm.url_filter import ALLOW, BLOCK, UrlFilter
from ratelock.llm.url_trie import UrlTrie, normalize_path
from tests.llm.made_up import sorted_rows, pages
from tests.support import physical_plan

RULES = [
    (ALLOW, "test/"),
    (BLOCK, "Shop.test"),
    (ALLOW, "shop.test/help/"),
    (BLOCK, "eu.shop.test/help/ad"),
    (ALLOW, "both.test/"),
    (BLOCK, "both.test/"),
    (BLOCK, "both.test/"),
    (BLOCK, "/wp-login"),
    (BLOCK, " "),
    (BLOCK, None),
]

LONG_HOST = "a." * 50_000 + "shop.test"
LONG_PATH = "/b" * 50_000

# Each case is a URL followed by its expected host, path, matching rule and verdict.
CASES = [
    ("https://news.test/a?b#c", "news.test", "/a", "test/", ALLOW),
    ("https://news.test?next=/a", "news.test", "", None, ALLOW),
    ("HTTP://WWW.SHOP.TEST", "www.shop.test", "", "shop.test", BLOCK),
    ("https://workshop.test/", "workshop.test", "/", "test/", ALLOW),
    ("https://shop.test/help", "shop.test", "/help", "shop.test", BLOCK),
    ("https://shop.test/Help/", "shop.test", "/Help/", "shop.test", BLOCK),
    (
        "https://eu.shop.test/help/a",
        "eu.shop.test",
        "/help/a",
        "shop.test/help/",
        ALLOW,
    ),
    (
        "https://eu.shop.test/help/adverts/1",
        "eu.shop.test",
        "/help/adverts/1",
        "eu.shop.test/help/ad",
        BLOCK,
    ),
    ("https://both.test/", "both.test", "/", "both.test/", BLOCK),
    ("https://guest@shop.test.:8080/", "shop.test", "/", "shop.test", BLOCK),
    (
        "https://É.example/wp-login.php",
        "É.example",
        "/wp-login.php",
        "/wp-login",
        BLOCK,
    ),
    (
        "https://a.example/go/http://shop.test/",
        "a.example",
        "/go/http://shop.test/",
        None,
        ALLOW,
    ),
    (f"x://{LONG_HOST}{LONG_PATH}", LONG_HOST, LONG_PATH, "shop.test", BLOCK),
    ("shop.test/", "", "", None, ALLOW),
    ("", "", "", None, ALLOW),
    (None, "", "", None, ALLOW),
]

hosts = st.lists(st.sampled_from(["a", "b", "ab", ""]), max_size=3).map(".".join)
paths = st.just("") | st.text("ab/", max_size=4).map("/".__add__)


@settings(deadline=None, database=None, max_examples=1000)
@given(st.lists(st.tuples(hosts, paths, st.booleans()), max_size=12), hosts, paths)
def test_trie_lookup_matches_brute_force(entries, host, path):
    matches = [
        (len(domain + prefix), is_blocked, domain + prefix)
        for domain, prefix, is_blocked in entries
        if (not domain or f".{host}".endswith(f".{domain}")) and path.startswith(prefix)
    ]
    assert UrlTrie(entries).longest_match(host, path) == max(matches, default=None)


@pytest.mark.parametrize(("max_trie_bytes", "n_tries"), [(2**20, 1), (2_500, 3)])
def test_longest_matching_rule_applies_regardless_of_trie_count(
    spark, max_trie_bytes, n_tries
):
    cases = [(n, *case) for n, case in enumerate(CASES)] + [
        (None, *CASES[0]),
        (None, *CASES[0]),
        (2, *CASES[2]),
    ]
    pages_df = pages(spark, [(page_id, url, None) for page_id, url, *_ in cases])
    url_filter = UrlFilter.of(spark, RULES, max_trie_bytes=max_trie_bytes)
    assert url_filter.n_tries == n_tries
    assert sorted_rows(url_filter.judge(pages_df)) == sorted_rows(
        (page_id, *expected) for page_id, _, *expected in cases
    )

    allowed_df = url_filter.drop_blocked(pages_df)
    assert allowed_df.columns == pages_df.columns
    assert sorted_rows(allowed_df.select("page_id", "url")) == sorted_rows(
        case[:2] for case in cases if case[-1] == ALLOW
    )
    assert n_tries > 1 or "Exchange" not in physical_plan(allowed_df) + physical_plan(
        url_filter.judge(pages_df)
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(["a", "b.c", ".", "..", "..."]), min_size=1, max_size=6)
)
def test_dot_segment_resolution_matches_urljoin_regardless_of_percent_encoding(
    segments,
):
    path = "/" + "/".join(segments)
    assert "http://a.test" + normalize_path(path) == urljoin("http://a.test/", path)
    assert normalize_path(
        path.replace(".", "%2e").replace("a", "%61")
    ) == normalize_path(path)


def test_path_normalization_prevents_rule_bypass(spark):
    rules = [
        (BLOCK, "a.test/admin"),
        (BLOCK, "a.test/café/"),
        (BLOCK, "a.test/%7eold"),
        (BLOCK, "a.test/."),
    ]
    url_filter = UrlFilter.of(
        spark,
        [*rules, (ALLOW, "a.test/admin/help/"), (BLOCK, "b.test/")],
        normal_paths=True,
    )
    blocked = [
        "/%61dmin",
        "/x/../admin",
        "/admin/help/%2E%2e/users",
        "/caf%c3%a9/menu",
        "/café/",
        "/~old",
        "/.git",
    ]
    allowed = [
        "",
        "/admin/../news",
        "/%2561dmin",
        "/x%2F..%2Fadmin",
        "/100%",
        "/./news",
        "/admin/help/a",
    ]
    expected = {f"http://a.test{path}": path in blocked for path in blocked + allowed}
    expected |= {"http://b.test": True, None: False}
    actual = sorted(
        url_filter.judge(
            pages(spark, [(n, url, None) for n, url in enumerate(expected)])
        ).collect()
    )
    assert dict(zip(expected, [row.verdict == BLOCK for row in actual])) == expected
    assert actual[0].path == "/%61dmin"


def test_parses_common_blocklist_formats(spark, tmp_path):
    lines = [
        "0.0.0.0 a.test\tb.test # two names",
        " 127.0.0.1  c.test",
        "*.d.test",
        ".e.test",
        "||f.test^",
    ]
    (tmp_path / "block.txt").write_text(
        "\n".join([*lines, "https://g.test/my page", "https://", "./", "*."])
    )
    urls = [f"http://www.{name}.test/my page" for name in "abcdefgh"] + [
        "http://g.test/",
        "http://other.page/",
    ]
    pages_df = pages(spark, [(n, url, None) for n, url in enumerate(urls)])
    allowed_df = UrlFilter.from_files(
        spark, block=str(tmp_path / "block.txt")
    ).drop_blocked(pages_df)
    assert sorted(row.url for row in allowed_df.collect()) == sorted(urls[-3:])


def test_host_keeps_port_when_bare_hosts_is_disabled(spark):
    result_df = UrlFilter.of(spark, RULES, bare_hosts=False).judge(
        pages(spark, [(1, "http://Shop.test:80/", None)])
    )
    assert result_df.collect() == [(1, "shop.test:80", "/", None, ALLOW)]


def test_empty_rules_use_default_verdict_and_empty_input_returns_empty_output(spark):
    url_filter = UrlFilter.of(spark, [], default=BLOCK)
    assert url_filter.drop_blocked(
        pages(spark, [(1, "https://news.test/", ""), (2, None, None)])
    ).isEmpty()
    assert url_filter.judge(pages(spark, [])).isEmpty()


def test_rejects_unknown_verdict(spark):
    for entries, options in (
        ([("deny", "a.test")], {}),
        ([(None, "a.test")], {}),
        ([], {"default": "deny"}),
    ):
        with pytest.raises(ValueError, match="allow or block"):
            UrlFilter.of(spark, entries, **options)
