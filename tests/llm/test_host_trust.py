"""Trust and distrust over the links that pages hold."""

from starhouse.llm.host_trust import judge_pages

SCHEMA = "page_id long, url string, html string"


def chain(kind, hosts):
    """Made-up pages of `hosts` hosts, each of which links to the next."""
    return [(k, f"http://{kind}{k}.org/", f'<a href="http://{kind}{k + 1}.org/">next</a>') for k in range(hosts)]


def test_links_decide_on_hosts_without_a_rule(spark):
    rows = [(100, "http://good.com/", '<a href="http://liked.org/">x</a>'), (101, "http://liked.org/", None), (102, "http://fan.org/", '<a href="//shop.net/">x</a>')]
    rows += [(103, "http://shop.net/es/", None), (104, "http://alone.org/", '<a href="/es/">x</a>')]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {i: r.verdict for i, r in got.items()} == {100: "allow", 101: "allow", 102: "block", 103: "block", 104: "allow"}
    assert got[101].trust > 0 and got[102].distrust > 0 and got[104].trust == got[104].distrust == 0


def test_standing_reaches_hosts_many_links_away(spark):
    rows = [*chain("h", 12), (12, "http://h12.org/bad", None)]
    got = {r.page_id: r for r in judge_pages(spark.createDataFrame(rows, SCHEMA), [("block", "h12.org/bad")]).collect()}
    assert all(r.verdict == "block" and r.distrust > 0 for r in got.values())
