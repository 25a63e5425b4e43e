"""URL rules and host reputations on small tables."""

from pollstar.llm.host_reputation import host_reputation, judged_urls
from pollstar.llm.page_text import readable
from pollstar.llm.queries import url_verdicts

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def test_addresses_and_rules(spark):
    urls = {
        "http://A.Example.NET/en/1?x=/y": ("a.example.net", "/en/1", "example.net/en/", "allow"), "https://net/": ("net", "/", "net/", "block"),
        "http://b.net": ("b.net", "", None, "allow"), "http://planet/x": ("planet", "/x", None, "allow"), "x://É.org/fr/#/z": ("É.org", "/fr/", "org/fr/", "allow"),
        "http://example.com?a=/de/": ("example.com", "", None, "allow"), "u://example.com/de/\n1://q/": ("example.com", "/de/\n1://q/", "example.com/de/", "block"),
        "no address": ("", "", None, "allow"), None: ("", "", None, "allow"), "://": ("", "", None, "allow"), "a://b.example.net/EN/": ("b.example.net", "/EN/", "net/", "block"),
    }
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").selectExpr("*", "'x' as host")
    outcomes = spark.createDataFrame([], "page_id long, bad boolean")
    rows = judged_urls(pages, outcomes, RULES).orderBy("page_id").collect()
    assert [tuple(r)[1:5] for r in rows] == list(urls.values())
    assert judged_urls(pages.limit(0), outcomes, RULES).count() == 0


def test_reputation_shrinks_towards_the_domain(spark):
    pages, outcomes = [], []
    for host, n, bad in [("a.spam.com", 60, 57), ("b.spam.com", 60, 55), ("c.spam.com", 0, 0), ("d.fine.com", 80, 2), ("e.fine.com", 1, 1), ("f.fine.com", 60, 1), ("g.shop.co.uk", 3, 0)]:
        for k in range(n + 1):
            pages.append((len(pages), host))
            if k < n:
                outcomes.append((len(pages) - 1, k < bad))
    outcomes += [(10**6, True), (0, None)]
    tables = spark.createDataFrame(pages, "page_id long, host string"), spark.createDataFrame(outcomes, "page_id long, bad boolean")
    share = {r["host"]: r for r in host_reputation(*tables).collect()}
    assert share["c.spam.com"]["bad_share"] > 0.7 and share["e.fine.com"]["bad_share"] < 0.3
    assert share["a.spam.com"]["low_bad_share"] > 0.5 > share["e.fine.com"]["low_bad_share"]
    assert all(0 <= r["low_bad_share"] <= r["bad_share"] <= 1 for r in share.values()) and len(share) == 7


def test_readable_text_of_pages():
    page = "<html><head><title>T</title></head><nav>menu</nav><!-- <p>x --><article><p>a &lt; b<br>c</p><script>var t='</p>'</script></article><footer>f</footer>"
    assert readable(page).split() == ["a", "<", "b", "c"]
    assert readable("<body>2 < 3 <b>d</b><nav>menu") == "2 < 3  d" and readable("") == ""


def test_hosts_are_judged_by_their_own_pages(spark, tmp_path):
    # Advertising and prose, made up for this test. Labels belong to documents; pages have the same ids by chance.
    bad, good = "win cash now at our casino", "the river runs past old quiet towns"
    tables = {
        "documents": ([(k, bad if k % 2 else good) for k in range(200)], "doc_id long, text string"),
        "labels": ([(k, 1 - k % 2, 0) for k in range(200)], "doc_id long, quality int, toxic int"),
        "pages": ([(k, f"http://{'spam' if k < 100 else 'fine'}.shop/{k}", f"<article>{bad if k < 100 else good}</article>") for k in range(200)], "page_id long, url string, html string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    verdicts = {(r["host"], r["verdict"]) for r in url_verdicts(spark, str(tmp_path)).collect()}
    assert verdicts == {("spam.shop", "block"), ("fine.shop", "allow")}
