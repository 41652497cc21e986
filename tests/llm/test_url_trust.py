from __future__ import annotations

import re

from staylens.llm.jobs import URL_RULES
from staylens.llm.url_trust import Rule, judge_pages

SCHEMA = "page_id long, url string, html string, host int, rule string"


def slow_rule(host, path):
    fits = [r for r in URL_RULES if (host == r.host or host.endswith("." + r.host)) and path.startswith(r.path)]
    best = max(fits, key=lambda r: len(r.host + r.path), default=None)
    return (best.host + best.path, best.verdict) if best else (None, None)


def test_addresses_and_rules(spark, data_dir):
    odd = [None, "", "no scheme", "http://", "HTTP://WWW.Example.ORG/es/x?y#z", "http://example.org/en/12", "x://a://b/c", "http://org/", "http://org",
           "http://notexample.org/es/", "http://a.com/fr/?q=/de/", "http://a.com?x=/fr/", "http://É.com/de/É"]
    pages = spark.createDataFrame([(i, u, None, 1, "x") for i, u in enumerate(odd)], SCHEMA).select("page_id", "url", "html")
    pages = pages.union(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet").selectExpr("page_id + 100", "url", "html"))
    urls = {r["page_id"]: r["url"] for r in pages.collect()}
    rows = judge_pages(pages, URL_RULES).collect()
    assert len(rows) == len(urls)
    for r in rows:
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r["page_id"]] or "")
        host, path = ("".join(c.lower() if "A" <= c <= "Z" else c for c in found[1]), found[2]) if found else ("", "")
        assert (r["host"], r["path"]) == (host, path)
        rule, verdict = slow_rule(host, path)
        assert r["rule"] == rule and r["verdict"] == (verdict or r["verdict"]) and r["verdict"] in ("allow", "block")


def test_trust_follows_links_and_distrust_runs_against_them(spark):
    link = lambda host: f'<a href="https://{host}/x">x</a> <A HREF=//{host}>y</A> <a href="/own">z</a>'
    pages = spark.createDataFrame([
        (1, "http://good.net/", link("friend.net"), 1, ""), (2, "http://friend.net/", "", 1, ""), (3, "http://bad.biz/", None, 1, ""),
        (4, "http://fan.biz/", link("bad.biz"), 1, ""), (5, "http://alone.info/", link("alone.info"), 1, ""), (5, "http://alone.info/", None, 1, "")], SCHEMA)
    rules = [Rule("allow", "good.net", "/"), Rule("block", "bad.biz", "/")]
    rows = {r["host"]: r for r in judge_pages(pages, rules).collect()}
    assert {h: r["verdict"] for h, r in rows.items()} == {
        "good.net": "allow", "friend.net": "allow", "bad.biz": "block", "fan.biz": "block", "alone.info": "allow"}
    assert rows["friend.net"]["trust"] > 0 == rows["friend.net"]["distrust"]
    assert judge_pages(pages, rules).count() == 6 and judge_pages(pages.limit(0), rules).count() == 0
    assert {r["verdict"] for r in judge_pages(pages, []).collect()} == {"allow"}
