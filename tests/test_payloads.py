"""Provider replies: triage outcomes and parsing into typed bars.

Every reply body here is made up for the test.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

import pytest

from barworks.functions.columns import nan_as_null_json, single_json

SCHEMA = ("response_id bigint, job_type string, symbol string, interval string, status int, "
          "fetched_at timestamp, body string")
AT = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)


def daily_body(entries: dict, key: str = "Time Series (Daily)") -> str:
    return json.dumps({"Meta Data": {"2. Symbol": "AAA"}, key: entries})


ENTRY = {"1. open": "10.00", "2. high": "11.00", "3. low": "9.50", "4. close": "10.50",
         "5. volume": "12345"}
RESPONSES = [
    (1, "daily", "AAA", "Daily", 200, AT, daily_body({"2024-04-30": ENTRY,
                                                      "2024-04-29": {**ENTRY, "4. close": "None"}})),
    (2, "daily", "AAA", "Daily", 429, AT, None),
    (3, "daily", "AAA", "Daily", 200, AT, json.dumps({"Error Message": "Invalid API call."})),
    (4, "daily", "AAA", "Daily", 200, AT,
     json.dumps({"Note": "Thank you! Our standard API call frequency is 5 calls per minute."})),
    (5, "daily", "AAA", "Daily", 200, AT, json.dumps({"Information": "premium endpoint"})),
    (6, "daily", "AAA", "Daily", 200, AT, "{}"),
    (7, "daily", "AAA", "Daily", 200, AT, daily_body({"2024-04-30": ENTRY})[:40]),
    (8, "intraday", "AAA", "60min", 200, AT,
     daily_body({"2024-04-30 15:00:00": ENTRY}, "Time Series (15min)")),
    (9, "intraday", "AAA", "60min", 200, AT,
     daily_body({"2024-04-30 15:00:00": ENTRY, "2024-04-30 16:00:00": ENTRY},
                "Time Series (60min)")),
    (10, "crypto", "BTCUSDT", "1h", 200, AT, json.dumps([
        [1714521600000, "60000.1", "60100", "59900", "60050.5", "12.5", 1714525199999, "1",
         10, "1", "1", "0"],
        [1714525200000, "", "60100", "59900", "60050.5", "12.5", 1714528799999, "1", 10, "1",
         "1", "0"]])),
    (11, "crypto", "BTCUSDT", "1h", 503, AT, "<html>busy</html>"),
]


@pytest.fixture(scope="module")
def responses(spark):
    return spark.createDataFrame(RESPONSES, SCHEMA)


@pytest.mark.parametrize("body, valid", [
    ('{"a": 1}', True), ("[1, null]", True), ('"x"', True), ("7", True), (' {"a": "]}"} ', True), ('{"a": 1, "a": 2}', True),
    ("{'a':1}", False), ('{"a": "x\ny"}', False), ('{"a": {}},1] x', False), ('{"a": {}},"w":7} x', False), ("", False),
    ('{"a": 1', False), ('{"a": 1} 2', False), ("1,2", False), ('{"a": NaN}', False), ('{"a": Infinity}', False),
    ("{a: 1}", False), ("01", False), (None, False)])
def test_only_exact_json_is_valid(spark, body, valid):
    frame = spark.createDataFrame([(body,)], "body string")
    assert frame.select(single_json("body")).first()[0] is valid


def test_a_bare_nan_can_be_let_through(spark):
    frame = spark.createDataFrame([('{"a": NaN, "b": "NaN \\" NaN", "N": [NaN]}',), ("NaNa",)], "body string")
    assert [r[0] for r in frame.select(nan_as_null_json("body")).collect()] == [
        '{"a": null, "b": "NaN \\" NaN", "N": [null]}', "NaNa"]
