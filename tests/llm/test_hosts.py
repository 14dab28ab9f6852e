"""All addresses in these tests are made up."""

from __future__ import annotations

import math

import pytest

from marquee.llm.hosts import Segmenter, filter_urls, split_names, word_evidence

BLOCK, ALLOW = ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"]


def test_longest_rule_decides_and_words_judge_the_rest(spark):
    urls = {1: "https://a.example.net/en/5", 2: "http://A.Example.NET/de?x=/en/", 3: "https://example.com/de/1#a", 4: "https://b.org/fr/",
            5: "https://bnet/x", 6: None, 7: "no address", 8: "https://net", 9: "https://shop.freecasino.example.com/en/1",
            10: "https://reading.example.com/en/2", 11: "x://y://z?q", 12: "https://evil-net.com/"}
    rows = list(urls.items()) + [(100 + i, f"https://{h}.example.com/en/{i}") for i in range(60) for h in ["garden", "reading", "thehouse"]]
    rows += [(900 + i, "https://free-casino.example.org/en/1") for i in range(8)]
    pages = spark.createDataFrame([(i, u, "<p>the garden house <b>reading</b></p>" if i % 2 else None) for i, u in rows],
                                  "page_id long, url string, html string")
    found = {r.page_id: r for r in filter_urls(pages, BLOCK, ALLOW).collect()}
    assert len(found) == len({i for i, _ in rows})
    assert [found[i].rule for i in range(1, 9)] == ["example.net/en/", "net/", "example.com/de/", "org/fr/", None, None, None, None]
    assert [found[i].verdict for i in range(1, 5)] == ["allow", "block", "block", "allow"]
    assert (found[2].host, found[2].path) == ("a.example.net", "/de") and (found[6].host, found[7].path) == ("", "")
    assert (found[11].host, found[11].path) == ("y:", "//z")
    assert found[9].verdict == "block" and found[10].verdict == found[6].verdict == "allow" and found[100].verdict == "allow"


def test_names_split_into_known_words():
    segmenter = Segmenter({"the": 900, "house": 50, "garden": 40, "he": 100, "use": 30})
    assert segmenter.split("thehousegarden") == ("the", "house", "garden")
    assert segmenter.split("freebets") == ("free", "bets")
    assert segmenter.tokens("the-garden.example", "/En/123") [:2] == ("the", "garden")


def test_empty_table(spark):
    assert filter_urls(spark.createDataFrame([], "page_id long, url string, html string"), BLOCK, ALLOW).count() == 0


def test_rare_words_count_among_many(spark):
    frequent = spark.range(60_000).selectExpr("translate(string(id + 100000), '0123456789', 'qwrtzpsdfg') AS word", "100L AS count")
    words = frequent.union(spark.createDataFrame([("middlesex", 2), ("alphabet", 2), ("middle", 900), ("alpha", 900)], "word string, count long"))
    names = spark.createDataFrame([("middlesex",), ("alphabet",), ("alphacasino",), ("x",)], "name string")
    found = {r.name: (len(r.words), r.unwanted) for r in split_names(names, words).collect()}
    assert found == {"middlesex": (1, False), "alphabet": (1, False), "alphacasino": (2, True), "x": (1, False)}


def test_paths_of_clean_hosts_may_hold_listed_words(spark):
    urls = [f"https://{h}.example.org/{p}/{i}" for i in range(40) for h in ["garden", "reading"] for p in ["order/tracking", "calendar/slots", "en"]]
    urls += [f"https://free-casino.example.org/en/{i}" for i in range(8)] + ["https://garden.example.org/quiet/maple/lantern"]
    pages = spark.createDataFrame([(i, u, "<p>garden reading order calendar</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = filter_urls(pages, BLOCK, ALLOW).collect()
    assert {r.host for r in found if r.verdict == "block"} == {"free-casino.example.org"}
    assert {r.host for r in found if r.verdict == "allow"} == {"garden.example.org", "reading.example.org"}


def test_clean_words_keep_their_own_weight(spark):
    clean = ["stats", "weather", "library", "recipes", "museum", "orchard"]
    urls = [f"https://xxx.example.org/{i}" for i in range(20)] + [f"https://{host}.example.org/{i}" for host in clean for i in range(5)]
    urls += ["https://statistics.example.org/1"]
    pages = spark.createDataFrame([(i, u, f"<p>{' '.join(clean)} statistics</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    assert {r.host for r in filter_urls(pages, BLOCK, ALLOW).collect() if r.verdict == "block"} == {"xxx.example.org"}


def test_weights_equal_counts_by_hand(spark):
    examples = spark.createDataFrame([(3, ["a", "b"], False), (2, ["b", "c", "c"], True), (1, [], False)], "n long, words array<string>, blocked boolean")
    table, prior = word_evidence(examples)
    counts, weight = {"a": (3, 0), "b": (3, 2), "c": (0, 4)}, 0.1 * 4
    for word, evidence in table.collect():
        allowed, refused = counts.pop(word)
        common = weight * (allowed + refused) / 12
        assert evidence == pytest.approx(math.log((refused + common) / (6 + weight)) - math.log((allowed + common) / (6 + weight)))
    assert not counts and prior == pytest.approx(math.log(3 / 5))


def test_very_long_addresses_and_extra_columns(spark):
    rows = [(1, "https://garden.example.org/" + "reading/" * 20_000, "<p>garden reading</p>", "a"), (2, "https://garden.example.org/" + "readinggarden" * 4000, None, None), (1, "https://garden.example.org/en", None, None),
            (1, "https://garden.example.org/en", None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    assert [r.verdict for r in filter_urls(pages, BLOCK, ALLOW).collect()] == ["allow"] * 4
