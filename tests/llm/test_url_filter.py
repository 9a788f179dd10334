import random
import re

from pyspark.sql.functions import lit

from tabwright.llm import url_filter
from tabwright.llm.url_filter import drop_blocked_urls, classify_urls
from tabwright.runtime import create_local_df
from tests.llm.support import ascii_lower, get_final_plan

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"
EDGE_CASE_URLS = [
    None,
    "",
    "a.com/x",
    "://",
    "http://A.com",
    "h://a.com?x=/y",
    "x?u=h://É.com/x#://b",
    "h://" + "a." * 5_000 + "com/",
]


def reference_url_verdict(url, rules):
    match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(match[1]), match[2]) if match else ("", "")
    matching_rules = [
        (len(suffix + prefix), len(suffix), verdict, suffix + prefix)
        for suffix, prefix, verdict in rules
        if f".{host}".endswith(f".{suffix}") and path.startswith(prefix)
    ]
    _, _, verdict, rule = max(matching_rules, default=(0, 0, "allow", None))
    return host, path, rule, verdict


def test_verdicts_match_brute_force_despite_hash_prefix_collisions(
    spark, at_any_size, monkeypatch
):
    monkeypatch.setattr(url_filter, "PREFIX_BYTES", 1)
    rng = random.Random(0)

    def random_host():
        return ".".join(
            [
                *rng.choices(["a", "ba", "www"], k=rng.randint(0, 3)),
                rng.choice(["com", "net"]),
            ]
        )

    def random_path():
        return "".join(rng.choices(["/", "/x", "/xy/", "/é"], k=rng.randint(0, 3)))

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(150)
    ]
    urls = [
        f"https://{random_host().title()}{random_path()}{rng.choice(['', '?/x', '#/x'])}"
        for _ in range(400)
    ] + EDGE_CASE_URLS
    invalid_rules = [
        (None, "/", "block"),
        ("com", "x", "block"),
        ("a.com", "/x/x/x/", None),
        ("", "", "block"),
    ]
    result = classify_urls(
        create_local_df(spark, list(enumerate(urls)) * 2, PAGES),
        create_local_df(spark, rules + invalid_rules, RULES),
    )
    assert sorted(map(tuple, result.collect())) == [
        (n, url, *reference_url_verdict(url, rules)) for n, url in enumerate(urls)
    ]
    assert not re.search("Python|Arrow|NestedLoop|Cartesian", get_final_plan(result))


def test_drops_blocked_rows_and_leaves_others_unchanged(spark):
    rows = [
        (1, "http://ok.org/"),
        (1, "http://ok.org/"),
        (None, None),
        (2, "http://x.Bad.org"),
    ]
    pages = create_local_df(spark, rows, PAGES).withColumns(
        {"verdict": lit("mine"), "row": lit(0)}
    )
    rules = create_local_df(spark, [("BAD.org", None, "block")], RULES)
    assert drop_blocked_urls(pages, rules).collect() == pages.collect()[:3]
    assert drop_blocked_urls(pages, rules.limit(0), default="block").collect() == []
    assert classify_urls(pages.limit(0), rules).collect() == []
