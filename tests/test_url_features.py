"""Tests for URL decoding, parsing and feature extraction. All URLs and embedded credentials are synthetic."""

import ipaddress
from urllib.parse import unquote, urlparse

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, length

from lurescan.functions import urls
from lurescan.functions.features import FEATURE_TYPES, KeywordLists
from lurescan.operators.cleaning import clean_urls, decode_urls, filter_valid_rows
from lurescan.operators.features import with_features
from lurescan.operators.host_rules import HostRules
from lurescan.operators.url_parts import COMPONENTS, with_components, with_domain_parts
from lurescan.plans import inputs_sql, urls_sql
from lurescan.sources.suffix_list import read_suffix_list
from lurescan.sources.tables import SCHEMAS, read_table, create_literal_df
from tests.odd_tables import HOST_RULES, EDGE_CASE_URLS
from tests.support import (
    assert_matches_sql,
    open_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)

WORKED_EXAMPLES = {
    "https://www.example.com/a/b?x=1&y=2#top": dict(
        zip(
            FEATURE_TYPES,
            [
                39,
                4,
                1,
                0,
                1,
                2,
                0,
                2,
                0,
                0,
                1,
                1,
                0,
                1,
                2 / 39,
                0,
                12,
                12 / 39,
                2,
                2,
                3,
                1,
                0,
                0,
                15,
                11 / 39,
                0,
            ],
        )
    ),
    "http://192.168.0.1/login": {
        "is_ip": 1,
        "rare_top_level_domain": 1,
        "number_of_subdomains": 0,
        "tld_length": 0,
    },
    "http://192.168.0.1:8080/": {
        "is_ip": 0,
        "number_of_subdirectories": 0,
        "domain_length": 16,
    },
    "192.168.0.1/a": {"is_ip": 0, "number_of_subdirectories": 2, "domain_length": 0},
    "http://192.168.0.01/": {"is_ip": 0},
    "http://[::1]/": {"is_ip": 0, "domain_length": 5},
    "http://::1/": {"is_ip": 1},
    "http://user:pw@a-b.c.example.co.uk/": {
        "number_of_subdomains": 2,
        "tld_length": 5,
        "has_credentials": 1,
    },
    "http://user@example.com:80/": {"has_at_symbol": 1, "has_credentials": 0},
    "http://example.com/?MONKEY=1&&b": {
        "number_of_query_params": 2,
        "has_credentials": 1,
    },
    "http://example.com/?#": {
        "contains_query": 0,
        "number_of_query_params": 0,
        "has_fragment_identifier": 0,
    },
    "https://bit.ly/x": {"is_known_shortening_service": 1},
    "https://BIT.LY/x": {"is_known_shortening_service": 0, "tld_length": 2},
    "HTTPS://example.com/LOGIN": {
        "is_https": 1,
        "number_of_https_occurrences": 1,
        "suspicious_keywords": 0,
    },
    "http://example.com/a///b/": {
        "number_of_slashes": 7,
        "number_of_double_slashes": 2,
        "number_of_subdirectories": 4,
    },
    "http://example.com/a/;x": {"number_of_subdirectories": 1},
    "http://example.com/a%3Fu=http%3A%2F%2Fb%23c": {
        "number_of_http_occurrences": 2,
        "has_fragment_identifier": 1,
    },
    "http://example.com/a+b%zz%2541": {"url_length": 28, "number_of_digits": 2},
    "http://example.com/a%20": {"url_length": 21},
    "http://example.com/caf%C3%A9_%D9%A3": {
        "number_of_digits": 0,
        "ratio_of_digits": 1 / 25,
        "number_of_special_chars": 6,
    },
    "http://example.com/²": {"ratio_of_digits": 1 / 20},
    "http://a.b.invalid/": {"number_of_subdomains": 2, "rare_top_level_domain": 1},
    "http://x.github.io/": {"number_of_subdomains": 1, "tld_length": 2},
    "http://a.b.c.ck/": {"number_of_subdomains": 1, "tld_length": 4},
    "http://www.ck/": {"number_of_subdomains": 0, "tld_length": 2},
}

URL_FRAGMENTS = [
    *"https:// HTTP:// // www co.uk ck bit.ly 1.2.3.4 key= login %0A %C3 %20".split(),
    *"/..:@?#&;[]-_ 1²é",
]

batch_settings = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def text_batch_strategy(fragments, max_fragments):
    """Return a Hypothesis strategy for batches of 1,000 strings built from randomly chosen fragments."""

    def generate_batch(rng):
        return [
            "".join(rng.choices(fragments, k=rng.randint(0, max_fragments)))
            for _ in range(1_000)
        ]

    return st.randoms(use_true_random=True).map(generate_batch)


def make_url_df(spark, texts):
    return create_literal_df(
        spark, ((text, text) for text in texts), "given string, url string"
    )


@pytest.fixture(scope="module")
def rule_table(spark):
    return create_literal_df(spark, HOST_RULES, SCHEMAS["host_rules"])


@pytest.fixture(scope="module")
def rules(rule_table):
    return HostRules.from_table(rule_table)


def test_features_match_worked_examples(spark, rules):
    features_df = with_features(decode_urls(make_url_df(spark, WORKED_EXAMPLES)), rules)
    assert features_df.dtypes[2:] == list(FEATURE_TYPES.items())
    for row in features_df.collect():
        assert {
            name: row[name] for name in WORKED_EXAMPLES[row.given]
        } == WORKED_EXAMPLES[row.given], row.given


@batch_settings
@given(
    text_batch_strategy(
        "% + a 4 é %25 %41 %00 %80 %90 %a0 %BF %c2 %E0 %e2 %ED %F0 %f4 %FF".split(), 8
    )
)
def test_url_decoding_matches_stdlib(spark, texts):
    assert dict(decode_urls(make_url_df(spark, texts)).collect()) == {
        text: unquote(text) for text in texts
    }


@batch_settings
@given(
    text_batch_strategy(
        [
            "http://",
            "https://",
            "HTTP",
            "tel",
            "x+1",
            "é",
            "\x01",
            "//",
            *":/?#;@. \t\n",
        ],
        9,
    )
)
def test_url_components_match_stdlib(spark, texts):
    for row in with_components(make_url_df(spark, texts)).collect():
        parsed = urlparse(row.url)
        assert [row[name] for name in COMPONENTS] == [
            getattr(parsed, name) for name in COMPONENTS
        ], row.url


@batch_settings
@given(
    text_batch_strategy(
        [
            "1:",
            "aF0:",
            "0:1:2:",
            ":",
            "::",
            "1",
            "fffff",
            "1.2.3.4",
            "1.2.03.256",
            "%eth0",
        ],
        6,
    )
)
def test_ip_address_detection_matches_stdlib(spark, texts):
    def is_ip_address(text):
        try:
            return bool(ipaddress.ip_address(text).version)
        except ValueError:
            return False

    actual_df = make_url_df(spark, texts).select(
        "url", urls.is_ipv4(col("url")) | urls.is_ipv6(col("url"))
    )
    assert dict(actual_df.collect()) == {text: is_ip_address(text) for text in texts}


@batch_settings
@given(text_batch_strategy(URL_FRAGMENTS, 9))
def test_all_features_match_reference_sql(spark, odd_dir, rules, texts):
    cleaned_df = clean_urls(make_url_df(spark, texts))
    expected_sql = urls_sql.build_features_query(
        f"SELECT given, {inputs_sql.percent_decode('url')} AS url FROM cleaned",
        "given, url",
    )
    with open_duckdb(odd_dir).register("cleaned", cleaned_df.toArrow()) as connection:
        assert_matches_sql(
            with_features(decode_urls(cleaned_df), rules), connection, expected_sql
        )


def test_labels_are_parsed_as_decimal_numbers(spark):
    labels = [
        "0",
        "1",
        "1.0",
        " +1 ",
        "01",
        "0e5",
        "2",
        "1d",
        "0x1",
        "١",
        "phishing",
        "",
        None,
    ]
    valid_df = filter_valid_rows(
        create_literal_df(
            spark, (("a", label) for label in labels), "url string, label string"
        )
    )
    assert [row.label for row in valid_df.collect()] == [0, 1, 1, 1, 1, 0]


def test_join_fallback_matches_inlined_host_rules(spark, rule_table, rules):
    joined_rules = HostRules.from_table(rule_table, most_inline=3)
    decoded_df = decode_urls(make_url_df(spark, EDGE_CASE_URLS))
    assert "Join" in get_physical_plan(with_features(decoded_df, joined_rules))
    assert collect_sorted_rows(
        with_features(decoded_df, joined_rules)
    ) == collect_sorted_rows(with_features(decoded_df, rules))


def test_host_rules_support_special_characters(spark, rules):
    assert (
        with_domain_parts(make_url_df(spark, ["http://a.o'dd${x}\\/"]), rules)
        .first()
        .domain
        == "a"
    )


def test_feature_extraction_avoids_shuffles_and_python_udfs(spark, small_dir, rules):
    decoded_df = decode_urls(
        filter_valid_rows(read_table(spark, small_dir, "labelled_urls"))
    )
    plan = get_physical_plan(with_features(decoded_df, rules))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("UrlCodec.decode") == 1


def test_keyword_lists_and_shorteners_are_configurable(spark, rules):
    feature_names = [
        "has_credentials",
        "is_known_shortening_service",
        "suspicious_keywords",
    ]
    urls_df = make_url_df(
        spark, ["http://s.io/prize?pin=1", "http://bit.ly/login?key=1"]
    )
    features_df = with_features(
        urls_df,
        rules.with_shorteners(["s.io"]),
        feature_names,
        words=KeywordLists(("pin",), ("prize",)),
    )
    assert [tuple(row) for row in features_df.select(*feature_names).collect()] == [
        (1, 1, 1),
        (0, 0, 0),
    ]


def test_custom_features_can_reference_url_components(spark):
    urls_df = make_url_df(spark, ["https://example.com/abc"])
    features_df = with_features(
        urls_df,
        names=["path_length", "is_https"],
        custom={"path_length": length("path")},
    )
    assert features_df.first()[2:] == (4, 1)


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        ({"names": ["colour"]}, "unknown"),
        ({"names": ["tld_length"]}, "host rules"),
        ({"names": ["is_ip"], "custom": {"is_ip": None}}, "redefined"),
    ],
)
def test_rejects_invalid_feature_selection(spark, arguments, message):
    with pytest.raises(ValueError, match=message):
        with_features(make_url_df(spark, []), **arguments)


def test_suffix_list_returns_icann_rules_in_unicode_and_punycode(spark, tmp_path):
    path = tmp_path / "suffixes.dat"
    path.write_text(
        "// comment\ncom\n\n*.ck remark\n!www.ck\nрф\n// ===BEGIN PRIVATE DOMAINS===\ngithub.io\n",
        "utf-8",
    )
    rule_rows = read_suffix_list(spark, str(path)).collect()
    assert {entry for entry, rule_type in rule_rows if rule_type == "public"} == {
        "com",
        "*.ck",
        "!www.ck",
        "рф",
        "xn--p1ai",
    }
    assert ("bit.ly", "shortener") in rule_rows
