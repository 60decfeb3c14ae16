"""Url verdicts on hosts with many sections."""

from storelens.llm import url_filter


def test_small_blocked_sections_leave_others_alone(spark):
    sections = ["es", "fr"] + ["sport" + "abcdefghij"[k // 10] + "abcdefghij"[k % 10] for k in range(98)]
    urls = [(f"http://h.net/{s}/{k}",) for s in sections for k in range(10)]
    rows = url_filter.url_verdicts(spark.createDataFrame(urls, "url string")).collect()
    assert {r.path.split("/")[1] for r in rows if r.verdict == "block"} == {"es", "fr"}


def test_index_pages_go_with_their_section(spark):
    urls = [f"http://h.net/{s}/{a}/{k}" for s in ("es", "sport") for a in ("news", "people") for k in range(20)]
    urls += ["http://h.net/es", "http://h.net/sport", "http://h.net/about", "http://h.net/", "http://other.net/es"]
    rows = url_filter.url_verdicts(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    by_method = {r.url: r.verdict for r in rows if r.rule is None}
    assert {u for u, verdict in by_method.items() if verdict == "block"} == {"http://h.net/es"}
    assert len(by_method) == 45


def test_a_very_long_path(spark):
    urls = [("http://h.net/" + "a/" * 20000,), ("http://h.net/a",)]
    assert [r.verdict for r in url_filter.url_verdicts(spark.createDataFrame(urls, "url string")).collect()] == ["allow"] * 2
