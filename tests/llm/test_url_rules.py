"""URL rules against a plain search through all rules. All URLs are made up for the tests."""

import random
import re
from collections import Counter

from rxforms.llm import url_rules

LABELS = ["a", "b", "c", "a-b", "", "net", "É"]


def judge(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match("[^/?#]*", rest)[0]
        path = re.match("[^?#]*", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return (host, path, best[0] + best[1], best[2]) if best else (host, path, None, "allow")


def test_rules_like_a_search_through_all(spark):
    rng = random.Random(4)

    def host():
        return ".".join(rng.choice(LABELS) for _ in range(rng.randint(1, 4)))

    def path():
        return rng.choice(["", "/", "/x", "/x/y", "/x/y/z", "/q"])

    rules = [(*r, rng.choice(["allow", "block"])) for r in sorted({(host(), path()) for _ in range(80)})]
    urls = [f"http://{host()}{path()}{rng.choice(['', '?u', '#v', '?://'])}" for _ in range(1500)]
    # One host holds two thirds of the rows, more than any range.
    urls += ["HTTP://A.b.c/x"] * 3000 + [None, "", "nothing", "://", "x://", "http://a.b/" + "x/y" * 100_000]
    pages = spark.createDataFrame([(i, u, "k", 0) for i, u in enumerate(urls)], "page_id int, url string, _key string, host int")
    table = spark.createDataFrame([*rules, *rules, (None, "/", "block"), ("a", "/", None)], "host string, path string, verdict string")
    got = url_rules.judge_urls(pages, table).collect()
    assert Counter(map(tuple, got)) == Counter((i, *judge(u, rules)) for i, u in enumerate(urls))


def test_repeated_rules_and_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([(1, "http://x.org/a")] * 2 + [(None, "http://y.org")], "page_id int, url string")
    rules = spark.createDataFrame([("ORG", "/", "allow"), ("org", "/", "block"), ("y.org", None, "block")], "host string, path string, verdict string")
    got = Counter(map(tuple, url_rules.judge_urls(pages, rules).collect()))
    assert got == {(1, "x.org", "/a", "org/", "block"): 2, (None, "y.org", "", "y.org", "block"): 1}
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in url_rules.judge_urls(pages, rules.limit(0), default="block").collect()} == {"block"}
