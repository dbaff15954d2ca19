"""URL parts, rules, name splitting and verdicts."""

from __future__ import annotations

from pyspark.sql import functions as F

from churnlens.llm import urls


def test_names_split_into_known_words():
    counts = {"free": 50, "casino": 20, "win": 40, "in": 90, "news": 60}
    assert urls.split_name("freecasinowin", counts, 1000) == ["free", "casino", "win"]
    assert urls.split_name("newsin", counts, 1000) == ["news", "in"]
    assert "".join(urls.split_name("xq" * 40, counts, 1000)) == "xq" * 40


def test_rules_and_judgement(spark):
    rows = [
        ("http://A.Example.NET/en/x?q=/y", "a.example.net", "/en/x", "example.net/en/", "allow"),
        ("http://example.net/fr", "example.net", "/fr", "net/", "block"),
        ("http://badexample.com/de/", "badexample.com", "/de/", None, "allow"),
        ("http://x.example.com/de/a#b", "x.example.com", "/de/a", "example.com/de/", "block"),
        ("http://fr.org/fr/", "fr.org", "/fr/", "org/fr/", "allow"),
        ("http://org#/fr/", "org", "", None, "allow"),
        ("mailto:someone", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("http://bigcasinowin.example.com/en/1", "bigcasinowin.example.com", "/en/1", None, "block"),
    ]
    more = [f"http://daily{w}.example.com/en/{i}" for i in range(40) for w in ("news", "sport")] + ["http://bigcasino.example.com/en/2", "http://casinowin.example.com/en/2"]
    title = "<html><TITLE>big casino win daily news sport</title>"
    table = spark.createDataFrame([(i, r[0], title, "x") for i, r in enumerate(rows)] + [(100 + i, u, None, "x") for i, u in enumerate(more)], "page_id long, url string, html string, host string")
    got = {r.page_id: r for r in urls.judge_urls(table).collect()}
    assert len(got) == len(rows) + len(more)
    for i, (_, *want) in enumerate(rows):
        assert [got[i].host, got[i].path, got[i].rule, got[i].verdict] == want, i
    assert all(got[100 + i].verdict == "allow" for i in range(80))
    assert urls.judge_urls(table.limit(0)).count() == 0


def test_unwanted_words_are_found_whatever_the_pages_say(spark):
    hosts = {"freebets": ["free", "bets"], "cheappills": ["cheap", "pills"], "casino-win": ["casino", "win"], "ads-track": ["ads", "track"], "threads": ["threads"], "daily": ["daily"]}
    said = "<title>Be as t</title><script>var freebets</script><p>c as be t s ad s ino pi ll s free cheap win track threads daily. See freebets.example.com</p>"
    names = spark.createDataFrame([(h,) for h in hosts], "host string")
    for times in (1, 2000):
        pages = spark.createDataFrame([(said * times,)], "html string").select(urls.page_text(F.col("html")).alias("text"))
        assert {r.host: r.words for r in urls.host_words(names, pages, urls.UNWANTED).collect()} == hosts
    alone = urls.host_words(names, pages.limit(0), urls.UNWANTED).collect()
    assert all(set(r.words) & set(urls.UNWANTED) for r in alone if r.host not in ("threads", "daily"))
    rows = [(i, f"http://{'freebets' if i % 4 == 0 else 'daily'}.example.com/{i}", "<title>News</title>") for i in range(40)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(0, 40, 4))


def test_a_harmless_name_is_judged_by_what_its_pages_say(spark):
    """Made-up pages of a host whose name holds no unwanted word, some of them without a telling text."""
    sells = "<title>Lucky</title><p>Casino and poker, bets on all jackpot games</p>"
    plain = "<title>Daily</title><p>News of the day, lucky fox and garden ads</p>"
    rows = [(i, f"http://luckyfox.example.com/{i}", sells if i % 4 else None) for i in range(40)]
    rows += [(100 + i, f"http://dailynews.example.com/{i}", plain) for i in range(160)]
    got = urls.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == set(range(40))
