"""Validation and parsing of raw gateway messages into tagged meter readings.

A payload is parsed once with ``try_parse_json`` into a VARIANT, which keeps
the JSON type of every field; the checks below read those types, so a quoted
number, a JSON null, a bare ``NaN`` or an ISO time string is told apart from
a real number.  Everything runs as built-in expressions in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

READING_FIELDS = ("device_id", "name", "tag", "value", "timestamp")

# Variant types that hold a JSON number, and those that hold a JSON integer.
_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_PATTERN = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL\(\d+,\d+\))$"


def _kind(field: str) -> Column:
    """JSON type of a top-level field of the parsed payload ``_v``; null when absent."""
    return F.expr(f"schema_of_variant(variant_get(_v, '$.{field}'))")


def parse_messages(df: DataFrame, payload: str = "payload") -> DataFrame:
    """All input columns plus the reading fields and ``reason``.

    ``reason`` is null for a valid message and otherwise names the first rule
    the message breaks.  A message is valid when the payload is a JSON object
    whose ``device_id``, ``name`` and ``tag`` are strings, ``device_id`` and
    ``name`` are not empty, ``value`` is a finite JSON number and
    ``timestamp`` a JSON integer.  Other fields, repeated ones included, field
    order and spacing do not matter.  Strings are kept exactly as sent.
    """
    # The parser stops at the end of the first value.  Inside an array in front of a 0, only a payload
    # that is one whole value leaves that 0 in second place.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Exploding an array of one value keeps later filters from copying the parser into every rule.
    x = df.withColumn("_a", F.explode(F.array(F.expr(f"try_parse_json(concat('[', {payload}, ',0]'))"))))
    whole = "try_variant_get(_a, '$[1]', 'int') = 0 and variant_get(_a, '$[2]') is null"
    x = x.withColumn("_v", F.expr(f"case when {whole} then variant_get(_a, '$[0]') end"))
    kinds = {f: _kind(f) for f in READING_FIELDS}
    x = x.select("*", *[k.alias(f"_t_{f}") for f, k in kinds.items()],
                 F.expr("schema_of_variant(_v)").alias("_t_root"))

    def get(field, typ):
        return F.expr(f"try_variant_get(_v, '$.{field}', '{typ}')")

    device_id, name, tag = get("device_id", "string"), get("name", "string"), get("tag", "string")
    value, ts = get("value", "double"), get("timestamp", "bigint")
    p = F.col(payload)
    t = {f: F.col(f"_t_{f}") for f in READING_FIELDS}
    is_str = {f: t[f].eqNullSafe(F.lit("STRING")) for f in ("device_id", "name", "tag")}
    reason = (
        F.when(p.isNull(), F.lit("payload is null"))
        .when(p == F.lit(""), F.lit("payload is empty"))
        .when(F.col("_v").isNull(), F.lit("payload is not valid JSON"))
        .when(~F.col("_t_root").startswith("OBJECT"), F.lit("payload is not a JSON object"))
        .when(~is_str["device_id"], F.lit("device_id is missing or not a string"))
        .when(device_id == F.lit(""), F.lit("device_id is empty"))
        .when(~is_str["name"], F.lit("name is missing or not a string"))
        .when(name == F.lit(""), F.lit("name is empty"))
        .when(~is_str["tag"], F.lit("tag is missing or not a string"))
        .when(t["value"].isNull() | ~t["value"].rlike(_NUMBER_PATTERN), F.lit("value is not a JSON number"))
        .when(value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf"))), F.lit("value is not finite"))
        .when(t["timestamp"].isNull() | ~t["timestamp"].isin(*_INTEGER_TYPES), F.lit("timestamp is not a JSON integer"))
    )
    x = x.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    fields = [
        F.when(ok, device_id).alias("device_id"),
        F.when(ok, name).alias("name"),
        F.when(ok, tag).alias("tag"),
        F.when(ok, value).alias("value"),
        F.when(ok, ts).alias("timestamp"),
    ]
    return x.select(*df.columns, *fields, "reason")


def valid_readings(parsed: DataFrame) -> DataFrame:
    """Typed readings of the valid messages: id, gateway, arrival and the five fields."""
    return parsed.filter(F.col("reason").isNull()).select(
        "msg_id", "gateway", "received_at", *READING_FIELDS)


def quarantined(parsed: DataFrame, payload: str = "payload") -> DataFrame:
    """The invalid messages, kept whole, with the reason they fail."""
    return parsed.filter(F.col("reason").isNotNull()).select("msg_id", "gateway", "received_at", payload, "reason")
