"""Tests for the glob automaton against regexes, and URL rules against explicit cases and SQL."""

from __future__ import annotations

import random
import re
from dataclasses import astuple

import duckdb
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantscope.llm import queries, urls
from grantscope.llm.urls import (
    GlobAutomaton,
    UrlRule,
    filter_allowed_pages,
    normalise_url,
)
from tests.llm.corpus import create_df, add_conflicting_columns
from tests.support import rows, get_sample_dir

GLOB_TO_REGEX = {"**": ".*", "*": "[^/]*", "?": "[^/]"}
GLOBS = st.lists(st.sampled_from([*"aab/.é?*", "**", r"\*"]), max_size=9).map("".join)
CASES = [
    ("http://a.NET/x?q#f", "a.net", "/x", "net/", "block"),
    ("https://net/", "net", "/", "net/", "block"),
    ("https://a.net", "a.net", "", None, "allow"),
    ("https://a.net?x=/y", "a.net", "", None, "allow"),
    ("https://planet/", "planet", "/", None, "allow"),
    ("http://m.Example.net/en/1", "m.example.net", "/en/1", "example.net/en/", "allow"),
    ("http://example.net/EN/1", "example.net", "/EN/1", "net/", "block"),
    ("http://myexample.net/en/", "myexample.net", "/en/", "net/", "block"),
    ("http://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
    ("http://x.com/a.example.com/de/", "x.com", "/a.example.com/de/", None, "allow"),
    ("ftp://É.org/fr/\n", "É.org", "/fr/\n", "org/fr/", "allow"),
    ("a://b.com/r?to=c://d.net/", "b.com", "/r", None, "allow"),
    ("http://" + "a." * 20_000 + "net/", "a." * 20_000 + "net", "/", "net/", "block"),
    ("a.net/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def evaluate_urls(spark, page_urls: list, rules, **options) -> list[tuple]:
    pages_df = add_conflicting_columns(
        create_df(spark, "id long, url string", enumerate(page_urls))
    )
    result = urls.evaluate_url_rules(pages_df.url, rules, **options)
    cols = [
        urls.url_host(pages_df.url),
        urls.url_path(pages_df.url),
        result.rule,
        result.verdict,
    ]
    return [row[1:] for row in rows(pages_df.select("id", *cols))]


@settings(deadline=None, max_examples=150)
@given(
    st.lists(GLOBS, max_size=40), st.lists(st.text("ab/.é*😀", max_size=8), max_size=30)
)
def test_automaton_first_match_agrees_with_regex(globs, texts):
    tokenized_globs = (re.findall(r"\*\*|\\.|.", glob) for glob in globs)
    patterns = [
        "".join(GLOB_TO_REGEX.get(token, re.escape(token[-1])) for token in tokens)
        for tokens in tokenized_globs
    ]
    matches = [
        [bool(re.fullmatch(regex, text)) for regex in [*patterns, ".*"]]
        for text in texts
    ]
    assert GlobAutomaton(globs).first_match(texts).tolist() == [
        row.index(True) for row in matches
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(GLOBS, st.sampled_from(["", ".a/", ".b.a/", "./**"])).map("".join)
    ),
    st.lists(st.from_regex(r"[ab.]{0,3}(\.b)?\.a?/[a./]{0,3}", fullmatch=True)),
    st.integers(1, 60),
)
def test_sharded_automaton_matches_unsharded_for_any_shard_size(
    globs, texts, shard_bits
):
    globs = [*globs, "*.b.a/**", "**.a/", "*.a/*", "*./**"]
    sharded = urls.ShardedAutomaton(globs, shard_bits)
    assert (
        sharded.first_match(texts).tolist()
        == GlobAutomaton(globs).first_match(texts).tolist()
    )


def test_longest_matching_rule_takes_precedence_with_500k_rules(spark):
    rules = [UrlRule(f"s{i}.org/", f"*.s{i}.org/**", "block") for i in range(500_000)]
    rules += [
        UrlRule.for_site("allow", "org", "/the/longest/rule"),
        UrlRule("x", "**.x", "block"),
    ]
    page_urls = [
        "a://w.s499999.org/.x",
        "a://s7.org/the/longest/rule",
        "a://s.org/.x",
        "a://org/",
    ]
    matched_rules = [row[2] for row in evaluate_urls(spark, page_urls, rules)]
    assert matched_rules == ["s499999.org/", "org/the/longest/rule", "x", None]


def test_rule_table_and_rule_list_give_same_verdicts(spark):
    rng = random.Random(0)

    def make_host() -> str:
        return ".".join(
            [*rng.choices("abcdef", k=rng.randrange(3)), rng.choice(["net", "org"])]
        )

    def make_path() -> str:
        return "/" + "".join(rng.choices("xy/", k=rng.randrange(1, 5)))

    rules = [
        UrlRule.for_site(rng.choice(urls.VERDICTS), make_host(), make_path())
        for _ in range(150)
    ]
    rules = sorted([*rules, UrlRule("ends in yy", "**yy", "block")], key=astuple)
    page_urls = [
        *(f"http://{make_host()}{make_path()}" for _ in range(500)),
        *(case[0] for case in CASES),
    ]
    pages_df = add_conflicting_columns(
        create_df(spark, "page_id long, url string", enumerate(page_urls))
    )
    rules_df = create_df(
        spark, "name string, glob string, verdict string", [*map(astuple, rules), ()]
    )
    result_df = urls.evaluate_url_rule_table(
        pages_df, add_conflicting_columns(rules_df), "block", rows_per_task=20
    )
    expected = [
        row[2:] for row in evaluate_urls(spark, page_urls, rules, default="block")
    ]
    assert [row[2:] for row in rows(result_df)] == expected and len(set(expected)) > 40
    assert set(
        rows(urls.evaluate_url_rule_table(pages_df, rules_df.limit(0)), "verdict")
    ) == {("allow",)}


def test_glob_can_span_multiple_bitset_words():
    automaton = GlobAutomaton(["ab" * 100 + "*z", "ab" * 100])
    assert automaton.words > 6
    assert automaton.first_match(
        ["ab" * 100 + "yz", "ab" * 100, "ab" * 99]
    ).tolist() == [0, 1, 2]


def test_longest_matching_rule_takes_precedence(spark):
    actual = evaluate_urls(spark, [case[0] for case in CASES], queries.URL_RULES)
    assert actual == [case[1:] for case in CASES]


def test_ties_resolve_to_block_and_default_verdict_is_configurable(spark):
    rules = [UrlRule("one", "*/a*", "allow"), UrlRule("two", "**.exe", "block")]
    actual = evaluate_urls(
        spark, ["x://h/a.exe", "x://h/a.txt", "x://h/b"], rules, default="block"
    )
    assert [row[2:] for row in actual] == [
        ("two", "block"),
        ("one", "allow"),
        (None, "block"),
    ]
    assert evaluate_urls(spark, ["x://h/"], []) == [("h", "/", None, "allow")]
    assert evaluate_urls(spark, [], rules) == []
    with pytest.raises(ValueError):
        evaluate_urls(spark, [], [UrlRule("bad", "*", "maybe")])


def test_sample_page_verdicts_match_reference_sql(spark):
    data_dir = get_sample_dir("sf0.1")
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{data_dir}/pages.parquet'")
        expected = connection.sql(
            f"{queries.URL_VERDICTS_SQL} ORDER BY page_id"
        ).fetchall()
    assert rows(queries.url_verdicts(spark, data_dir)) == expected


def test_normalises_url_variants(spark):
    expected_by_url = {
        " HTTP://Ann:x@y@Example.COM.:8080?q#f": "http://example.com/",
        "http://ex%61mple.com/%64e/caf%C3%A9+x": "http://example.com/de/café+x",
        "http://a.org/en/../../de/.//x/%2e%2E": "http://a.org/de/",
        "http://a.org\\de\\.hid\tden": "http://a.org/de/.hidden",
        "http://a.org/a%2Fb%3f%23%2541%zz%": "http://a.org/a%2Fb%3f%23%2541%zz%",
        "http://[::1]:80/" + "x/" * 50_000: "http://[::1]/" + "x/" * 50_000,
        "a.org/de/": None,
        None: None,
    }
    pages_df = create_df(spark, "page_id long, url string", enumerate(expected_by_url))
    actual = rows(pages_df.select("page_id", normalise_url(pages_df.url)))
    assert actual == list(enumerate(expected_by_url.values()))


def test_obfuscated_urls_do_not_bypass_filter(spark):
    blocked = [
        "http://ok.org@bad.net:80",
        "http://BAD.net./en/../x",
        "http://b%61d.net/",
    ]
    allowed = ["http://bad.net/x/../en/", "http://bad.net@ok.org/", "", None]
    pages_df = add_conflicting_columns(
        create_df(spark, "page_id long, url string", enumerate(allowed + blocked))
    )
    rules = [
        UrlRule.for_site("block", "bad.net"),
        UrlRule.for_site("allow", "bad.net", "/en/"),
    ]
    filtered_df = filter_allowed_pages(pages_df, rules)
    assert filtered_df.schema == pages_df.schema
    assert rows(filtered_df, "page_id", "url") == list(enumerate(allowed))
