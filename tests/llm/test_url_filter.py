"""URL rules against trying every rule on every URL."""

import re

from stationwise.llm.url_filter import DEFAULT_RULES, UrlRule, judge_urls

RULES = [
    UrlRule("||net/", "block"), UrlRule("||example.net/en/", "allow"), UrlRule("||example.com/de/", "block"),
    UrlRule("||org/fr/", "allow"), UrlRule("/wp-*.php", "block"), UrlRule("x", "block"), *DEFAULT_RULES,
]
URLS = [
    "http://a.example.net/en/1", "https://EXAMPLE.NET/en/?q", "http://net/", "http://net", "http://subnet/x", "http://a.net/en",
    "http://b.example.com/de/#x", "http://badexample.com/de/", "https://s.org/fr/a?b", "http://casino-win.org/", "http://mycasino.org/",
    "ftp://h.com/wp-login.php", "http://h.com/wp/a.html", "no scheme", "", None, "://", "http://h.com?a=/net/", "http://ads.net/", "http://h.com/ads", "http://ads.net/",
]


def judged(url):
    host, path = "", ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = host.lower()
    best = None
    for rule in RULES:
        if re.search(rule.regex(), host + path):
            best = max(best or (), (rule.pattern.startswith("||"), len(rule.pattern), rule.pattern, rule.verdict))
    return host, path, best and best[2], best[3] if best else "allow"


def test_every_url_gets_its_best_rule(spark):
    pages = spark.createDataFrame([(i, u, "t", "h") for i, u in enumerate(URLS)], "page_id int, url string, target string, host string")
    got = {r.page_id: (r.host, r.path, r.pattern, r.verdict) for r in judge_urls(pages, RULES).collect()}
    assert got == {i: judged(u) for i, u in enumerate(URLS)}
    assert got[0][2] == "||example.net/en/" and got[2][2] == "||net/" and got[3][2] is None
    assert judge_urls(pages.limit(0), RULES).count() == 0


def test_only_whole_tokens_index_a_rule():
    assert UrlRule("/wp-*.php", "block").tokens() == ["wp"]
    assert UrlRule("x", "block").tokens() == [] and UrlRule("||net/", "block").tokens() == ["net"]
