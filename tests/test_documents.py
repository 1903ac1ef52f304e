"""Company documents and news pages.

Document bodies and page markup here are made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from barworks.sources import fundamentals as fu
from barworks.sources import news

DOC_SCHEMA = "doc_id bigint, symbol string, kind string, fetched_at timestamp, body string"
AT = datetime(2024, 5, 1, tzinfo=timezone.utc)


def test_company_profile_flattens_one_level(spark):
    body = json.dumps({"symbol": "AAA", "created_at": "x", "longName": "Acme Ünïcode",
                       "employees": 120, "isin": None, "active": True, "tags": ["a", "b"],
                       "address": {"city": "Springfield", "geo": {"lat": 1.5}, "zip": None}})
    docs = spark.createDataFrame([(1, "AAA", "info", AT, body), (2, "AAA", "info", AT, "{}")],
                                 DOC_SCHEMA)
    got = {r["key"]: r["value"] for r in fu.flatten_info(docs).collect()}
    assert got == {"longName": "Acme Ünïcode", "employees": "120", "active": "true",
                   "tags": '["a","b"]', "address.city": "Springfield",
                   "address.geo": '{"lat":1.5}'}


def test_statements_melt_drops_nulls_and_keeps_text_as_null(spark):
    body = json.dumps({"Revenue": {"2023-12-31": 100.5, "2022-12-31": None},
                       "Note": {"2023-12-31": "n/a"}})
    docs = spark.createDataFrame([(1, "AAA", "financials", AT, body)], DOC_SCHEMA)
    got = sorted((str(r["date"]), r["metric"], r["value"])
                 for r in fu.melt_statements(docs).collect())
    assert got == [("2023-12-31", "Note", None), ("2023-12-31", "Revenue", 100.5)]


def test_earnings_list_or_single_record(spark):
    docs = spark.createDataFrame([
        (1, "AAA", "earnings", AT, json.dumps([{"period": "2024-03-31", "eps": 1.2},
                                               {"period": "2023-12-31", "eps": "1.1"}])),
        (2, "BBB", "earnings", AT, json.dumps({"period": "2024-03-31", "eps": "n/a"})),
        (3, "CCC", "earnings", AT, "{}")], DOC_SCHEMA)
    recs = fu.earnings_records(docs).collect()
    assert sorted((r["doc_id"], r["position"]) for r in recs) == [(1, 0), (1, 1), (2, 0)]
    numeric = {r["field"]: r["numeric"] for r in fu.numeric_fields(docs).collect()}
    assert numeric == {"period": False, "eps": False}


def test_headlines_from_divs_with_nesting_entities_and_white_space():
    html = ("<html><body><div class='x headline big'>\n  <a href='#'>Shares &amp; "
            "bonds</a> rise \n</div><div class='headlines'>not this</div>"
            + "".join(f"<div class='headline'>H{i}</div>" for i in range(12))
            + "<h3>ignored heading</h3></body></html>")
    selector, found, titles = news.page_headlines(html)
    assert selector == "div.headline" and found == 13
    assert titles[0] == "Shares & bonds rise"
    assert titles[1:] == [f"H{i}" for i in range(9)]


def test_headlines_fall_back_to_h3_and_may_be_absent():
    assert news.page_headlines("<h3> Ünï </h3><h3>B</h3>") == ("h3", 2, ["Ünï", "B"])
    assert news.page_headlines("<p>nothing</p>") == (None, 0, [])
    assert news.page_headlines(None) == (None, 0, [])
