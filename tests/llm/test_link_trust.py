"""URL verdicts: rules, and what links between made-up hosts say where no rule fits."""

from strata.llm import link_trust
from strata.llm.link_trust import Rule


def page(host, *targets):
    links = "".join(f'<a class=x HREF="{scheme}//{t}/p?q">t</a>' for t in targets for scheme in ("https:", ""))
    return f"https://{host}/page", f"<p>{links}<a href='/local'>here</a></p>"


def verdicts(spark, pages, **options):
    rows = spark.createDataFrame([(i, *p, "x") for i, p in enumerate(pages)], "page_id bigint, url string, html string, verdict string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in link_trust.judge(rows, **options).collect()}


def test_longest_rule_wins(spark):
    urls = ["http://A.B.com/x", "http://example.com/en/1?a#b", "https://www.EXAMPLE.com/en/", "http://shop.example.com/de/", "http://notexample.com/en/",
            "http://x.net/es/1", "http://x.net/en/1", "http://com?/en/", "http://com", "mailto:a@b.com", "x://y://com/", None, ""]
    found = verdicts(spark, [(u, None) for u in urls])
    assert [found[i] for i in range(len(urls))] == [
        ("a.b.com", "/x", "com/", "allow"), ("example.com", "/en/1", "example.com/en/", "block"),
        ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("shop.example.com", "/de/", "com/", "allow"),
        ("notexample.com", "/en/", "com/", "allow"), ("x.net", "/es/1", "net/es/", "block"), ("x.net", "/en/1", None, "allow"),
        ("com", "", None, "allow"), ("com", "", None, "allow"), ("", "", None, "allow"), ("y:", "//com/", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow")]


def test_distrust_flows_to_hosts_that_link_to_blocked_ones(spark):
    rules = [Rule("block", "spam.example"), Rule("allow", "library.example")]
    pages = [page("spam.example", "victim.example"), page("feeder.example", "spam.example"), page("second.example", "feeder.example"),
             page("victim.example"), page("library.example", "school.example", "critic.example"), page("school.example"),
             page("critic.example", "spam.example"), page("alone.example")]
    found = verdicts(spark, pages, rules=rules, threshold=0.3)
    assert {host: verdict for host, _, rule, verdict in found.values() if rule is None} == {
        "feeder.example": "block", "second.example": "block", "victim.example": "allow", "school.example": "allow",
        "critic.example": "allow",  # a trusted host vouches for it
        "alone.example": "allow"}


def test_scores_equal_power_iteration(spark):
    links = [("a", "b"), ("a", "c"), ("b", "c"), ("c", "a"), ("d", "c"), ("c", "e")]
    seeds = {"a": 1.0, "d": 0.5}
    score = dict.fromkeys("abcde", 0.0)
    for _ in range(200):
        score = {h: seeds.get(h, 0.0) + sum(0.85 * score[a] / sum(x == a for x, _ in links) for a, b in links if b == h) for h in score}
    found = link_trust.spread(spark.createDataFrame(list(seeds.items()), "host string, seed double"), spark.createDataFrame(links, "a string, b string"))
    assert all(abs(r.score - score[r.host]) < 0.05 for r in found.collect())


def test_no_pages(spark):
    assert verdicts(spark, []) == {}
