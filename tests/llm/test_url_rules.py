import random

from termsight.llm.url_rules import judge_urls

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"),
         ("com", "/de/", "block"), ("Shop.example.com", "", "block"), (None, "/", "block")]


def plain_verdict(url):
    """Compare the URL with every rule."""
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        end = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in rest[:end])
        path = rest[end:].split("?")[0].split("#")[0]
    fitting = [(len(h + p), len(h), v == "block", (h + p).lower() if h != "com" else h + p, v) for h, p, v in RULES
               if h and host and (host == h.lower() or host.endswith("." + h.lower())) and path.startswith(p)]
    best = max(fitting, default=None)
    return host, path, best and best[3], best[4] if best else "allow"


def test_equals_comparison_with_every_rule(spark):
    rng = random.Random(2)
    hosts = ["example.org", "WWW.Example.ORG", "badexample.org", "a.b.com", "shop.example.com", "x.shop.example.com", "org", "", "net", "..", "é.com"]
    paths = ["", "/", "/es", "/es/1", "/en/1", "/en/12?x=/es/", "/fr/", "/fr/a#b", "/de/?q", "?a/b", "#x", "/" + "long/" * 5000, "/a\nb"]
    urls = [f"http://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "a://b://c.org/", "x?u=http://example.org/es/", urls[0], urls[0]]
    pages = spark.createDataFrame([(i, u, "") for i, u in enumerate(urls)] + [(0, urls[0], ""), (None, urls[1], "")],
                                  "page_id long, url string, verdict string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = [tuple(r) for r in judge_urls(pages, rules).collect()]
    expected = [(i, *plain_verdict(u)) for i, u, _ in pages.collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def test_empty_pages_and_empty_rules(spark):
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://a.org/b")], "page_id long, url string")
    assert [tuple(r) for r in judge_urls(pages, rules, default="block").collect()] == [(1, "a.org", "/b", None, "block")]
    assert judge_urls(pages.limit(0), rules).collect() == []
