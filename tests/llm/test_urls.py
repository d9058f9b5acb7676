from follownet.llm.urls import CRAWL_RULES, judge_urls

URLS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "no scheme/en": ("", "", None, "allow"),
    "http://Example.ORG/en/12?q=/x#y": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://www.example.org/es/": ("www.example.org", "/es/", "example.org/es/", "block"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "https://a.com/de/x": ("a.com", "/de/x", "com/de/", "block"),
    "https://a.com?u=://b.org/": ("a.com", "", None, "allow"),
    "https://x.org": ("x.org", "", None, "allow"),
    "https://ÜBER.net/" + "p" * 5000: ("Über.net", "/" + "p" * 5000, None, "allow"),
}


def test_verdicts(spark):
    pages = spark.createDataFrame([(u, "x") for u in URLS] * 2, "url string, host string")
    found = judge_urls(pages, CRAWL_RULES).select("url", "_judged.*").collect()
    assert len(found) == 2 * len(URLS)
    for r in found:
        assert (r.host, r.path, r.rule, r.verdict) == URLS[r.url]


def test_many_rules_and_none(spark):
    pages = spark.createDataFrame([("http://h77.net/p/x",), ("http://h78.org/",)], "url string")
    rules = [(f"h{i}.net", "/p/", "block") for i in range(5000)]
    assert [r["_judged"].verdict for r in judge_urls(pages, rules).collect()] == ["block", "allow"]
    assert [r["_judged"].verdict for r in judge_urls(pages, [], otherwise="block").collect()] == ["block", "block"]
    assert judge_urls(pages.limit(0), rules).count() == 0
