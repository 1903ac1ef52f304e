"""Scalar column expressions shared by the jobs.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE_FIELDS = ("open", "high", "low", "close", "volume")

# Arrival order of a landed bar: the earliest fetch wins ties on a key.
ARRIVAL_ORDER = ("fetched_at", "fetch_id", "seq")

# A decimal number as text: optional sign, digits with an optional fraction
# (or a bare fraction), optional exponent.  Surrounding blanks are allowed.
DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN becomes NULL; other values, including NULL, pass through."""
    c = col_of(c)
    return F.nanvl(c, F.lit(None).cast("double"))


def to_number(text: str | Column) -> Column:
    """Lenient decimal parse of text: anything that is not a decimal number is NULL.

    'NaN', 'Infinity', 'None' and empty text all give NULL, unlike a plain cast.
    """
    t = col_of(text)
    return F.when(t.rlike(DECIMAL_TEXT), F.trim(t).try_cast("double"))


def utc_date(ts: str | Column) -> Column:
    """Calendar date in UTC of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col_of(ts)) / 86400).cast("int"))


def utc_wall_time(ts: str | Column) -> Column:
    """An instant as a TIMESTAMP_NTZ wall time in UTC, independent of the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(col_of(ts)),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def instant(text: str) -> Column:
    """A literal instant from ISO text; a text without an offset is read as UTC."""
    moment = datetime.fromisoformat(text)
    if moment.tzinfo is None:
        moment = moment.replace(tzinfo=timezone.utc)
    micros = round(moment.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def epoch_ms_to_utc_wall_time(ms: str | Column) -> Column:
    """Epoch milliseconds as a TIMESTAMP_NTZ wall time in UTC."""
    return F.timestamp_add("MILLISECOND", col_of(ms).cast("long"),
                           F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def decision(prediction: str | Column, buy_above: float = 0.02,
             sell_below: float = -0.01) -> Column:
    """BUY above ``buy_above``, SELL below ``sell_below``, else HOLD.

    Both boundaries, NULL and NaN give HOLD.  NaN is cleared first because in
    Spark NaN compares greater than every number.
    """
    p = nan_to_null(prediction)
    return (F.when(p > F.lit(buy_above), F.lit("BUY"))
            .when(p < F.lit(sell_below), F.lit("SELL"))
            .otherwise(F.lit("HOLD")))


def sql_nan_to_null(name: str) -> str:
    """Reference-SQL (DuckDB) text reading a NaN double column as NULL.

    The test goes through text because DuckDB prunes Parquet row groups by
    min/max statistics that leave NaN out, which makes ``isnan(x)`` miss rows
    when it is pushed into a Parquet scan.
    """
    return f"CASE WHEN CAST({name} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {name} END"


_STRICT_JSON = {"allowSingleQuotes": "false", "allowUnquotedFieldNames": "false", "allowNonNumericNumbers": "false",
                "allowUnquotedControlChars": "false", "allowNumericLeadingZeros": "false", "allowComments": "false"}


def single_json(body: str | Column) -> Column:
    """True when the text is exactly one valid JSON value, with nothing after it.

    The text must fit both as the first of two array elements and as the first
    of two members of an object: text that closes one of them early and goes on
    leaves the other one open.
    """
    body = col_of(body)
    in_array = F.size(F.from_json(F.concat(F.lit("["), body, F.lit(",0]")), "array<string>", _STRICT_JSON)) == 2
    in_object = F.from_json(F.concat(F.lit('{"v":'), body, F.lit(',"w":7}')), "w int", _STRICT_JSON)["w"] == 7
    return F.coalesce(in_array & in_object, F.lit(False))


# What lies before a bare NaN (strings are skipped whole), then the NaN.
_UP_TO_NAN = (r'\G([^"N]*+(?:(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN\b))[^"N]*+)*+)NaN\b')


def nan_as_null_json(body: str | Column) -> Column:
    """JSON text with every bare NaN, which JSON does not know, turned into null."""
    return F.regexp_replace(body, _UP_TO_NAN, "$1null")


# Marks a JSON number kept as text; a private-use character, so no real text holds it.
_NUMBER_MARK = "\ue000"
# What lies between two numbers (strings are skipped whole), then a number.
_UP_TO_NUMBER = (r'\G([^"\-0-9]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"\-0-9]*+)*+)'
                 r'(-?[0-9][0-9.eE+\-]*+)')


def numbers_as_text(body: str | Column) -> Column:
    """JSON text with every number turned into a marked string, so that parsing
    keeps it as written (``58.0``, ``1.50``, ``1.5e10``)."""
    return F.regexp_replace(body, _UP_TO_NUMBER, f'$1"{_NUMBER_MARK}$2"')


def numbers_restored(text: Column) -> Column:
    """Undoes ``numbers_as_text`` in a plain value or in JSON text."""
    quoted = F.regexp_replace(text, f'"{_NUMBER_MARK}([^"]*)"', "$1")
    return F.replace(quoted, F.lit(_NUMBER_MARK), F.lit(""))
