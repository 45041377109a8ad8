"""URL rules against a plain search over all rules. Hosts and rules are made up for the tests."""

from __future__ import annotations

import random
import re

from lakeshore.llm import url_rules

HOSTS = ["a", "b", "net", "ab", "", "A", "é"]
PATHS = ["/", "", "/en/", "/en", "/e", "/en/x/", "/fr"]


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m.group().lower(), text)


def judge(url: str | None, rules: list[tuple]) -> tuple:
    host = path = ""
    if url and "://" in url:
        host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
        host = lower(host)
    fitting = []
    for rule_host, rule_path, verdict in rules:
        rule_host, rule_path = lower(rule_host or ""), rule_path or ""
        if (not rule_host or f".{host}".endswith(f".{rule_host}")) and path.startswith(rule_path):
            rule = rule_host + rule_path
            fitting.append((len(rule), len(rule_host), verdict, rule))
    best = max(fitting, default=None)
    return host, path, best and best[3], best[2] if best else "allow"


def judged(spark, urls: list, rules: list[tuple]) -> dict[int, tuple]:
    table = spark.createDataFrame([(k, url, "theirs", 1) for k, url in enumerate(urls)], "id long, url string, rule string, open int")
    found = url_rules.judge_urls(table, spark.createDataFrame(rules, url_rules.RULE_SCHEMA))
    assert found.columns == ["id", "url", "open", "host", "path", "rule", "verdict"]
    rows = found.collect()
    assert len(rows) == len(urls)
    return {r["id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows}


def test_longest_rule_wins(spark):
    draw = random.Random(3)

    def host(labels: int) -> str:
        return ".".join(draw.choice(HOSTS) for _ in range(draw.randint(1, labels)))

    rules = [(host(3), draw.choice(PATHS), draw.choice(["allow", "block"])) for _ in range(40)] + [(None, "/fr", "block"), ("b", None, "block")]
    urls = [None, "", "no scheme", "http://", "http://a.net/en/" + "x" * 100_000]
    urls += [f"http://{host(4)}{draw.choice(PATHS)}{draw.choice(['', 'x', '?q=://a', '#/a', 'é'])}" for _ in range(800)]
    urls += ["http://www.a.net/en/1"] * 500  # one host with a third of all rows
    found = judged(spark, urls, rules)
    assert found == {k: judge(url, rules) for k, url in enumerate(urls)}


def test_without_rules_or_urls(spark):
    assert judged(spark, ["http://a.net/x", None], []) == {0: ("a.net", "/x", None, "allow"), 1: ("", "", None, "allow")}
    assert judged(spark, [], [("net", "/", "block")]) == {}


def test_plan_has_no_python(spark):
    table = spark.createDataFrame([("http://a.net/",)], "url string")
    plan = url_rules.judge_urls(table, spark.createDataFrame([("net", "/", "block")], url_rules.RULE_SCHEMA))
    assert "Python" not in plan._jdf.queryExecution().toString() and "Arrow" not in plan._jdf.queryExecution().toString()
