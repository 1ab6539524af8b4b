import random

import numpy as np
from pyspark.sql import functions as F

from kraal.llm.url_trust import DAMPING, Rule, judge_urls, spread, url_host, url_path

RULES = [Rule("block", "net"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]


def link(*hosts):
    return "".join(f'<a href="http://{host}/">x</a>' for host in hosts)


def verdicts(spark, pages):
    rows = judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), RULES).collect()
    return {r.page_id: (r.rule, r.verdict) for r in rows}


def test_address_parts(spark):
    urls = {"http://A.Ex.com/De/x?q#f": ("a.ex.com", "/De/x"), "x://h?a=/b": ("h", ""), "h/p": ("", ""), "://": ("", ""),
            None: ("", ""), "a://b://c/d": ("b:", "//c/d"), "http://É.com#/x": ("É.com", "")}
    docs = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: (r.h, r.p) for r in docs.select("url", url_host(F.col("url")).alias("h"), url_path(F.col("url")).alias("p")).collect()} == urls


def test_longest_rule_wins_and_covers_subdomains(spark):
    got = verdicts(spark, [(1, "http://a.example.net/en/1", None), (2, "http://a.example.net/fr/1", None), (3, "http://example.com/de/", ""),
                           (4, "http://notexample.com/de/", ""), (5, "http://x.org/fr/1", ""), (6, None, None), (7, "http://x.org/en/", "")])
    assert got == {1: ("example.net/en/", "allow"), 2: ("net/", "block"), 3: ("example.com/de/", "block"), 4: (None, "allow"),
                   5: ("org/fr/", "allow"), 6: (None, "allow"), 7: (None, "allow")}


def test_distrust_runs_against_links_and_trust_along_them(spark):
    pages = [
        (1, "http://bad.net/", ""), (2, "http://farm.com/", link("bad.net", "bad.net")), (3, "http://feeder.com/", link("farm.com")),
        (4, "http://good.org/fr/", link("friend.com")), (5, "http://friend.com/", link("bad.net", "good.org", "a.com", "b.com")),
        (6, "http://alone.com/", '<a href="/local">x</a>'), (6, "http://alone.com/", None)]
    want = {1: "block", 2: "block", 3: "block", 4: "allow", 5: "allow", 6: "allow"}
    assert {page: verdict for page, (_, verdict) in verdicts(spark, pages).items()} == want
    # Further trusted and blocked hosts elsewhere change nothing.
    more = [(10 + n, f"http://s{n}.org/fr/", link(f"t{n}.com")) for n in range(40)] + [(60 + n, f"http://b{n}.net/", "") for n in range(5)]
    got = verdicts(spark, pages + more)
    assert {page: got[page][1] for page in want} == want


def test_one_stray_link_blocks_no_host(spark):
    pages = [(1, "http://bad.net/", ""), (2, "http://big.com/", link("bad.net", *(f"h{n}.com" for n in range(40))))]
    assert verdicts(spark, pages)[2] == (None, "allow")


def test_scores_equal_a_plain_personalised_pagerank(spark):
    draw, size = random.Random(3), 30
    links = {(draw.randrange(size - 5), draw.randrange(size)): draw.randint(1, 4) for _ in range(90)}  # the last five link nowhere
    links = {(a, b): n for (a, b), n in links.items() if a != b}
    seeds = np.isin(np.arange(size), [0, 3, 7]) / 3
    step = np.zeros((size, size))
    for (a, b), count in links.items():
        step[a, b] = count
    ends = step.sum(1) == 0
    step = np.where(ends[:, None], seeds, step / np.where(ends, 1, step.sum(1))[:, None])
    want = seeds
    for _ in range(300):
        want = (1 - DAMPING) * seeds + DAMPING * want @ step
    hosts = spark.createDataFrame([(str(n), int(seeds[n] > 0)) for n in range(size)], "host string, seed int")
    edges = spark.createDataFrame([(str(a), str(b), n) for (a, b), n in links.items()], "source string, target string, links long")
    got = {int(r.host): r.score for r in spread(hosts, edges, "seed").collect()}
    total = sum(got.values())
    assert np.allclose([got[n] / total for n in range(size)], want, atol=1e-3)


def test_no_pages(spark):
    assert verdicts(spark, []) == {}
