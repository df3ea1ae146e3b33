import random

from riskweave.llm.url_filter import Rule, fit, judge

RULES = [Rule("block", "bad.test", "/"), Rule("allow", "ok.bad.test", "/en/"), Rule("allow", "good.test", "/")]


def test_rules_and_parts(spark):
    urls = [None, "", "no scheme", "http://BAD.test/x?y#z", "http://bad.test", "https://a.ok.bad.test/en/1", "https://ok.bad.test/de/1",
            "http://notbad.test/x", "x://good.test/a?b://c/d", "http://h?q=/1", "http://h#f", "a\nb://Good.TEST/p\nq"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"]) for r in judge(pages, RULES).collect()}
    assert list(got[i] for i in range(len(urls))) == [
        ("", "", None), ("", "", None), ("", "", None), ("bad.test", "/x", "bad.test/"), ("bad.test", "", None),
        ("a.ok.bad.test", "/en/1", "ok.bad.test/en/"), ("ok.bad.test", "/de/1", "bad.test/"), ("notbad.test", "/x", None),
        ("good.test", "/a", "good.test/"), ("h", "", None), ("h", "", None), ("good.test", "/p\nq", "good.test/")]


def test_models_judge_like_the_rules(spark):
    rng = random.Random(13)
    path = {True: ["casino", "win", "bonus"], False: ["docs", "guide", "wiki"]}
    rows = []
    for i in range(1500):
        bad = rng.random() < 0.4
        host = rng.choice(["bad.test" if bad else "good.test", "other.test"])
        rows.append((i, f"http://{host}/{'-'.join(rng.choice(path[bad]) for _ in range(3))}/{rng.randint(1, 999)}", bad))
    pages = spark.createDataFrame(rows, "page_id long, url string, bad boolean")
    got = {r["page_id"]: r for r in judge(pages, RULES).collect()}
    assert len(got) == len(rows)
    open_rows = [(i, bad) for i, _, bad in rows if got[i]["rule"] is None]
    assert len(open_rows) > 500
    assert sum((got[i]["verdict"] == "block") == bad for i, bad in open_rows) >= 0.95 * len(open_rows)


def test_no_rule_applies(spark):
    pages = spark.createDataFrame([(1, "http://x.test/")], "page_id long, url string")
    assert judge(pages, RULES).first()["verdict"] == "allow"
    assert judge(pages.limit(0), RULES).count() == 0


def test_models_count_every_url(spark):
    urls = spark.range(60_000).selectExpr("concat('http://a.test/', id) AS __url", "id % 2 = 0 AS rejected")
    model = fit(urls)
    characters = sum(len(f"http://a.test/{i}$") for i in range(60_000))
    counted = sum(m.counts[0, 0].sum(dtype=float) for m in (model.accepted, model.rejected))
    assert 0.78 * characters < counted < 0.82 * characters  # a fifth is kept for the margin
