import re

from panelcast.llm import url_filter

#: Made-up addresses with host, path, site rule and verdict.
CASES = [
    ("http://A.Example.NET/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"),
    ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://net/", "net", "/", "net/", "block"),
    ("https://planet/", "planet", "/", None, "allow"),
    ("https://www.example.com/de/a", "www.example.com", "/de/a", "example.com/de/", "block"),
    ("https://myexample.com/de/a", "myexample.com", "/de/a", None, "allow"),
    ("https://x.org/fr/?affiliate=3", "x.org", "/fr/", "org/fr/", "allow"),
    ("https://x.org/?affiliate=3", "x.org", "/", None, "block"),
    ("https://casino.example.com/a\nb", "casino.example.com", "/a\nb", None, "block"),
    ("a://b?c://d/e", "b", "", None, "allow"),
    ("no scheme/x", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_hosts_paths_rules_and_verdicts(spark):
    rows = [(i, case[0]) for i, case in enumerate(CASES)] + [(0, CASES[0][0]), (None, CASES[8][0])]
    pages = spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, host string")
    got = url_filter.judge_urls(pages).drop("pattern").collect()
    want = [(i, *CASES[i][1:]) for i in range(len(CASES))] + [(0, *CASES[0][1:]), (None, *CASES[8][1:])]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert url_filter.judge_urls(pages.limit(0)).count() == 0


def test_filed_patterns_find_what_all_patterns_find(spark):
    hosts = ["www.cheap-pills.biz", "cheappills.biz", "my-casino.io", "casinos.io", "free-money.co", "adult-x.co", "spam-farm.co", "plain.co"]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/wp-login.php", "/a?b=1&affiliate=22", "/casino/")]
    got = {r.url: r.pattern for r in url_filter.matching_patterns(spark.createDataFrame([(u,) for u in urls], "url string"), url_filter.PATTERN_RULES).collect()}
    fits = {u: [p for p, _ in url_filter.PATTERN_RULES if re.search(p, u)] for u in urls}
    assert got == {u: min(p) for u, p in fits.items() if p}


def test_verdict_does_not_depend_on_other_addresses(spark):
    longer = "http://a.example/wp-login.php5"
    for others in ([], ["http://b.example/wp-login.php"], ["http://b.example/wp/login", "http://c.example/wp/login"]):
        urls = spark.createDataFrame([(u,) for u in [longer, *others]], "url string")
        assert longer in {r.url for r in url_filter.matching_patterns(urls, url_filter.PATTERN_RULES).collect()}
