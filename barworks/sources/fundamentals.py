"""Company documents: profiles, financial statements and earnings.

Landed documents are rows of ``(doc_id, symbol, kind, fetched_at, body)``
with a JSON body.  Bodies are decoded with ``from_json`` into maps whose
leaves are VARIANT values, so a JSON number, a JSON string, ``null`` and a
nested object stay distinguishable; all reshaping is done with generators
and higher-order functions inside one row, so no job here shuffles.

* statements (``financials``, ``balance``, ``cashflow``): metric -> period -> value
* ``info``: a profile object, flattened one level to ``(key, value)`` text
* ``earnings``: a list of period records, or a single record object
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barworks.functions.columns import numbers_as_text, numbers_restored, to_number

STATEMENT_KINDS = ("financials", "balance", "cashflow")
SKIPPED_INFO_KEYS = ("symbol", "created_at")
NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"


def is_json_number(v: Column) -> Column:
    return F.schema_of_variant(v).rlike(NUMERIC_VARIANT)


def variant_number(v: Column) -> Column:
    """The value as double when it is a JSON number, else NULL."""
    return F.when(is_json_number(v), F.try_variant_get(v, "$", "double"))


def variant_text(v: Column) -> Column:
    """Text of a JSON value: strings as they are, anything else as JSON text."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string")) \
        .otherwise(F.to_json(v))


def non_empty(body: str = "body") -> Column:
    """False for the empty documents ``{}`` and ``[]`` (blank-insensitive)."""
    body = F.col(body)
    return ~F.regexp_replace(body, r"\s", "").isin("{}", "[]")


def statements(docs: DataFrame) -> DataFrame:
    """Statement documents with ``_m`` = metric -> period -> VARIANT value."""
    return docs.filter(F.col("kind").isin(*STATEMENT_KINDS) & non_empty()).withColumn(
        "_m", F.from_json("body", "map<string,map<string,variant>>"))


def melt_statements(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Long statement rows ``(doc_id, symbol, kind, date, metric, value)``, with
    the document columns named in ``keep``.

    JSON nulls are dropped first; a text value (such as 'n/a') survives as a
    row with a NULL value.  Repeated fetches each give their own rows.
    """
    s = statements(docs)
    by_metric = s.select("doc_id", "symbol", "kind", *keep, F.explode("_m").alias("metric", "_periods"))
    cells = by_metric.select("doc_id", "symbol", "kind", *keep, "metric",
                             F.explode("_periods").alias("_period", "_v"))
    return cells.filter(~F.is_variant_null("_v")).select(
        "doc_id", "symbol", "kind", F.col("_period").try_cast("date").alias("date"), "metric",
        variant_number(F.col("_v")).alias("value"), *keep)


def transpose_statements(docs: DataFrame) -> DataFrame:
    """One row per (doc_id, period) with a map of every metric listing that
    period to its value (NULL for JSON null or text).  Built inside each
    document row, so a statement never leaves its task."""
    s = statements(docs)
    periods = F.array_distinct(F.flatten(F.transform(F.map_values("_m"), lambda x: F.map_keys(x))))
    rows = s.select("doc_id", "symbol", "kind", "_m", F.explode(periods).alias("_period"))
    listed = F.filter(F.map_entries("_m"), lambda e: F.map_contains_key(e["value"], F.col("_period")))
    pairs = F.transform(listed, lambda e: F.struct(
        e["key"].alias("key"),
        variant_number(F.element_at(e["value"], F.col("_period"))).alias("value")))
    return rows.select("doc_id", "symbol", "kind",
                       F.col("_period").try_cast("date").alias("date"),
                       F.map_from_entries(pairs).alias("metrics"))


def flatten_info(docs: DataFrame) -> DataFrame:
    """Company profiles as ``(doc_id, symbol, key, value)`` text rows.

    Objects expand one level as ``parent.child``; NULLs and the document's own
    ``symbol`` and ``created_at`` keys are skipped; booleans, arrays and nested
    objects become JSON text, strings stay plain, numbers stay as written.
    """
    info = docs.filter((F.col("kind") == "info") & non_empty())
    is_object = lambda k, v: F.schema_of_variant(v).startswith("OBJECT")
    top = info.select(
        "doc_id", "symbol", F.transform_values(F.from_json("body", "map<string,variant>"), is_object).alias("_objects"),
        F.explode(F.from_json(numbers_as_text("body"), "map<string,string>")).alias("_k", "_v"))
    top = top.filter(~F.col("_k").isin(*SKIPPED_INFO_KEYS) & F.col("_v").isNotNull())
    pairs = F.when(F.element_at("_objects", F.col("_k")), F.transform(
        F.map_entries(F.from_json("_v", "map<string,string>")), lambda e: F.struct(
            F.concat(F.col("_k"), F.lit("."), e["key"]).alias("key"), e["value"].alias("v")))) \
        .otherwise(F.array(F.struct(F.col("_k").alias("key"), F.col("_v").alias("v"))))
    flat = top.select("doc_id", "symbol", F.inline(pairs))
    return flat.filter(F.col("v").isNotNull()).select(
        "doc_id", "symbol", "key", numbers_restored(F.col("v")).alias("value"))


def earnings_records(docs: DataFrame) -> DataFrame:
    """Earnings documents as records: ``(doc_id, symbol, is_list, position, _rec)``
    with ``_rec`` a map of field -> VARIANT.  A list body gives one record per
    element, an object body other than ``{}`` gives itself."""
    e = docs.filter((F.col("kind") == "earnings") & non_empty())
    is_list = F.json_array_length("body").isNotNull()
    records = F.when(is_list, F.from_json("body", "array<map<string,variant>>")) \
        .otherwise(F.array(F.from_json("body", "map<string,variant>")))
    return e.select("doc_id", "symbol", is_list.alias("is_list"),
                    F.posexplode(records).alias("position", "_rec")).filter(F.col("_rec").isNotNull())


def earnings_texts(docs: DataFrame) -> DataFrame:
    """Earnings records as ``(doc_id, symbol, record, _texts)``: the position in the
    document and a map of field -> text, written as in ``flatten_info``."""
    e = docs.filter((F.col("kind") == "earnings") & non_empty())
    body = numbers_as_text("body")
    records = F.when(F.json_array_length("body").isNotNull(), F.from_json(body, "array<map<string,string>>")) \
        .otherwise(F.array(F.from_json(body, "map<string,string>")))
    rows = e.select("doc_id", "symbol", F.posexplode(records).alias("record", "_texts"))
    return rows.filter(F.col("_texts").isNotNull()).withColumn(
        "_texts", F.transform_values("_texts", lambda k, v: numbers_restored(v)))


def typed_earnings(docs: DataFrame) -> DataFrame:
    """One row per earnings record, one column per field that has any value: double
    if every value is a number, else string.

    Columns are named ``field_1``, ``field_2``, ... in order of the field names, which
    stand in their metadata under ``field``: names that differ only in case, or equal
    ``doc_id``, would clash as column names.  The fields are collected, as they are
    the table's schema.
    """
    fields = numeric_fields(docs).filter("n_values > 0").orderBy("field").select("field", "numeric").collect()

    def column(n: int, name: str, numeric: bool) -> Column:
        text = F.element_at("_texts", F.lit(name))
        return (to_number(text) if numeric else text).alias(f"field_{n}", metadata={"field": name})

    return earnings_texts(docs).select(
        "doc_id", "symbol", "record", *[column(n, f.field, f.numeric) for n, f in enumerate(fields, 1)])


def earnings_values(table: DataFrame) -> DataFrame:
    """A table of ``typed_earnings`` in long form: doc_id, symbol, record, field, and the
    value as ``number`` or as ``text``."""
    cells = [F.struct(F.lit(f.metadata["field"]).alias("field"), *[
        (F.col(f.name) if f.dataType.simpleString() == kind else F.lit(None).cast(kind)).alias(name)
        for name, kind in (("number", "double"), ("text", "string"))])
        for f in table.schema.fields if "field" in f.metadata]
    kind = "array<struct<field:string,number:double,text:string>>"
    return table.select("doc_id", "symbol", "record", F.inline(F.array(*cells).cast(kind))).filter(
        "number is not null or text is not null")


def numeric_fields(docs: DataFrame) -> DataFrame:
    """Per earnings field: how many records carry a value, and whether every
    value is a JSON number or decimal text.  Aggregated map-side first."""
    cells = earnings_records(docs).select(F.explode("_rec").alias("field", "_v"))
    present = F.col("_v").isNotNull() & ~F.is_variant_null("_v")
    parses = is_json_number(F.col("_v")) | (
        (F.schema_of_variant("_v") == "STRING")
        & to_number(F.variant_get("_v", "$", "string")).isNotNull())
    return cells.groupBy("field").agg(F.count_if(present).alias("n_values"),
                                      F.bool_and(F.when(present, parses)).alias("_all")) \
        .select("field", "n_values", (F.col("n_values") > 0) & F.coalesce("_all", F.lit(False))).toDF(
            "field", "n_values", "numeric")


def earnings_long(docs: DataFrame) -> DataFrame:
    """List-bodied earnings as long rows: every numeric field other than
    'period', dated by the record's period."""
    recs = earnings_records(docs).filter("is_list")
    period = F.try_variant_get(F.element_at("_rec", F.lit("period")), "$", "string")
    cells = recs.select("doc_id", "symbol", period.try_cast("date").alias("date"),
                        F.explode("_rec").alias("metric", "_v"))
    return cells.filter((F.col("metric") != "period") & is_json_number(F.col("_v"))).select(
        "doc_id", "symbol", F.lit("earnings").alias("data_type"), "date", "metric",
        variant_number(F.col("_v")).alias("value"))


def union_statements(docs: DataFrame) -> DataFrame:
    """All statement kinds and list-bodied earnings in one long table tagged by
    ``data_type``; nothing is deduplicated."""
    melted = melt_statements(docs).withColumnRenamed("kind", "data_type")
    cols = ["doc_id", "symbol", "data_type", "date", "metric", "value"]
    return melted.select(*cols).unionByName(earnings_long(docs).select(*cols))
