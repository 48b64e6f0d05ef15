import random
import re
from collections import Counter

import pytest

from tests.llm.support import (
    assert_matches_sql_definition,
    is_native,
    keeps_clashing_columns,
    collect_records,
    table,
    value_counts,
    with_conflicting_columns,
)
from tillwise.errors import ConfigurationError
from tillwise.llm.queries import url_verdicts
from tillwise.llm.urls import apply_url_rules

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.net/x/",
    "://",
    "http://net",
    "http://a.net?/x/",
    "HTTP://B.A.NET/X/#/y",
    "http://İ.net/",
    "http://a.net:80/x/",
    "http://xa.net/x/",
    "http://.net./",
    "x?u=http://a.net/x/\n/y?z=ftp://b.org/",
    "http://" + "a." * 50_000 + "net" + "/x" * 50_000,
]


def reference_url_verdict(url: str | None, rules: list[tuple]) -> tuple:
    after_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", after_scheme)[0]
    path = re.split("[?#]", after_scheme[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(h + p), len(h), verdict, h + p)
        for h, p, verdict in rules
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


@pytest.mark.parametrize("prefix_bytes", [1, 4])
def test_verdicts_match_brute_force_reference(spark, prefix_bytes):
    rng = random.Random(1)

    def make_host(num_labels: int) -> str:
        return ".".join([*rng.choices("ab", k=num_labels), rng.choice(["net", "org"])])

    def make_path(length: int) -> str:
        return ("/" + "".join(rng.choices("xy/", k=length)))[:length]

    verdicts = ["allow", "block"]
    rules = [
        (make_host(n % 3), make_path(1 + n % 4), rng.choice(verdicts))
        for n in range(40)
    ]
    rules += [
        ("b.a.org", "", "block"),
        *(("a.net", "/x/", verdict) for verdict in verdicts),
    ]
    urls = [f"https://{make_host(n % 4)}{make_path(n % 7)}" for n in range(700)]
    urls += [*EDGE_CASE_URLS, *["http://a.net/x/"] * 600]
    pages = [*enumerate(urls), (None, urls[5]), (5, urls[5])]
    input_df = with_conflicting_columns(
        table(spark, pages, PAGES_SCHEMA), "host", "verdict", "scope"
    )
    result_df = apply_url_rules(
        input_df, table(spark, rules, RULES_SCHEMA), prefix_bytes=prefix_bytes
    )
    actual = collect_records(result_df)
    assert is_native(result_df) and keeps_clashing_columns(actual)
    expected = Counter(
        (page_id, *reference_url_verdict(url, rules)) for page_id, url in pages
    )
    assert (
        value_counts(actual, "page_id", "host", "path", "rule", "verdict") == expected
    )


def test_handles_empty_inputs_and_incomplete_rules(spark):
    pages_df = table(spark, [(1, "http://a.net"), (2, None)], PAGES_SCHEMA)
    rules = [("A.net", None, "allow"), (None, "", "allow"), ("", "", "allow")]
    rules_df = table(spark, rules, RULES_SCHEMA)
    result_df = apply_url_rules(pages_df, rules_df, default="block")
    assert value_counts(result_df, "rule", "verdict") == {
        ("a.net", "allow"): 1,
        (None, "block"): 1,
    }
    assert value_counts(apply_url_rules(pages_df, rules_df.limit(0)), "verdict") == {
        ("allow",): 2
    }
    assert collect_records(apply_url_rules(pages_df.limit(0), rules_df)) == []
    with pytest.raises(ConfigurationError, match="verdict"):
        apply_url_rules(pages_df, table(spark, [("net", "/", None)], RULES_SCHEMA))


def test_query_matches_sql_definition(spark, sample):
    assert_matches_sql_definition(spark, url_verdicts, sample)
