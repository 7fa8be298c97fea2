"""Address rules against a plain comparison of hosts and paths. All addresses are made up."""

from __future__ import annotations

import fnmatch
import random
import re
import string

import numpy as np
import pyarrow as pa

from vireo.llm.textscan import text_bytes
from vireo.llm.url_rules import PAGE_RULES, GlobAutomaton, judge_urls, judged_pages

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def expected(url):
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (found[1].translate(LOWER), found[2]) if found else ("", "")
    best = None
    for verdict, rule in PAGE_RULES:
        name, _, rest = rule.partition("/")
        if (host == name or host.endswith("." + name)) and path.startswith("/" + rest):
            best = max(best or (0,), (len(rule), rule, verdict))
    return (host, path, best[1], best[2]) if best else (host, path, None, "allow")


URLS = [
    None, "", "no scheme.net/", "http://net/", "http://net", "HTTP://A.NET/x?y#z", "http://annet/", "http://x.org/a.net/b",
    "https://example.net/en/", "https://a.example.net/en/1", "https://example.net/EN/", "https://myexample.net/en/",
    "x://example.com/de/", "x://example.com?/de/", "x://b.org/fr/é", "x://ÉXAMPLE.org/fr/", "x://a#.net/", "http://a://b.net/",
    "http://h.com/" + "p" * 3000, "http://" + "sub." * 500 + "net/",
]


def test_rules_equal_a_plain_comparison(spark):
    rng = random.Random(1)
    parts = ["example", "net", "com", "org", "a", ".", ".", "/", "/", "en", "de", "fr", "?", "#"]
    urls = URLS + ["http://" + "".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(500)]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages).collect()}
    assert got == {i: expected(u) for i, u in enumerate(urls)}


def test_globs_over_several_words():
    rng = random.Random(2)
    globs = ["".join(rng.choice("ab?*") for _ in range(9)).replace("**", "*") for _ in range(40)]
    texts = ["".join(rng.choice("ab") for _ in range(rng.randrange(15))) for _ in range(300)]
    got = GlobAutomaton(globs).match(*text_bytes(pa.array(texts)))
    assert np.array_equal(got, [[fnmatch.fnmatchcase(t, g) for g in globs] for t in texts])


def test_whole_table_and_empty_table(spark, data_dir):
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    assert {r.page_id: tuple(r)[1:] for r in judged_pages(spark, data_dir).collect()} == {
        r.page_id: expected(r.url) for r in pages.select("page_id", "url").collect()
    }
    assert judge_urls(pages.limit(0)).count() == 0
