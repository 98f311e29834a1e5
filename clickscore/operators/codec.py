"""Decoding and encoding of click and score payloads.

Clicks travel as UTF-8 JSON objects ``{"cookie","campId","isFake","timestamp"}``
and scores as ``{"campaign","clickFraud"}`` keyed by campaign. Decoding is
lenient in the ways producers are (unquoted names, single quotes, comments,
trailing text) and reports a reason for every record it cannot use:

* ``empty_payload``: the value is null or has zero bytes;
* ``malformed_json``: the text is not one JSON object (arrays, ``null``,
  truncated or non-JSON text);
* ``bad_flag``: ``isFake`` is present and not null, but is none of true, false,
  1, 0 or those words quoted in any case.

Field names match case-sensitively, unknown fields are ignored and a repeated
name keeps its last value. A numeric or object ``campId`` becomes its JSON text.
Each payload is parsed exactly once per row; the parse sits behind a generator
so the optimizer cannot copy it into every filter and projection that uses it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickscore.functions.flags import flag_form, flag_from_text
from clickscore.operators.once import spread_over_cores, with_column_once

CLICK_FIELDS = ("cookie", "campId", "isFake", "timestamp")
CORRUPT = "_corrupt"

EMPTY_PAYLOAD = "empty_payload"
MALFORMED_JSON = "malformed_json"
BAD_FLAG = "bad_flag"
DECODE_ERRORS = (EMPTY_PAYLOAD, MALFORMED_JSON, BAD_FLAG)

CLICK_SCHEMA = T.StructType([
    T.StructField("cookie", T.StringType()),
    T.StructField("campId", T.StringType()),
    T.StructField("isFake", T.BooleanType()),
    T.StructField("timestamp", T.StringType()),
])

# Payload schema as parsed: the flag as text (mapped explicitly), plus the corrupt-record column.
PAYLOAD_SCHEMA = T.StructType([
    T.StructField("cookie", T.StringType()),
    T.StructField("campId", T.StringType()),
    T.StructField("isFake", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField(CORRUPT, T.StringType()),
])

# The same payload with the flag kept as a VARIANT, to see how it was encoded.
PAYLOAD_FORM_SCHEMA = T.StructType([
    T.StructField("isFake", T.VariantType()),
    T.StructField(CORRUPT, T.StringType()),
])

LENIENT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowUnquotedFieldNames": "true",
    "allowSingleQuotes": "true",
    "allowComments": "true",
}

STRICT_JSON = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

SCORE_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("campaign", T.VariantType()),
    T.StructField("clickFraud", T.VariantType()),
    T.StructField(CORRUPT, T.StringType()),
])

NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(\d+,\d+\))$"


def payload_text(value: Column | str) -> Column:
    """Binary payload as text; invalid UTF-8 bytes become U+FFFD."""
    value = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(value.cast("string"))


def _is_empty(value: Column) -> Column:
    return value.isNull() | (F.octet_length(value) == 0)


def decode_clicks(records: DataFrame, value_col: str = "value", on_error: str = "keep",
                  stream_partitions: int | None = None) -> DataFrame:
    """Decode click payloads; returns the input columns except the value, the
    four click fields and ``error``.

    ``on_error="keep"`` returns every row with its reason (null when fine).
    ``on_error="fail"`` stops the job at the first row with a reason.
    ``stream_partitions`` spreads a streaming input before parsing.
    """
    if on_error not in ("keep", "fail"):
        raise ValueError("on_error must be 'keep' or 'fail'")
    value = F.col(value_col)
    parsed = F.from_json(payload_text(value), PAYLOAD_SCHEMA, LENIENT_JSON)
    df = with_column_once(spread_over_cores(records, stream_partitions), "_j", parsed)
    j = F.col("_j")
    flag = flag_from_text(j["isFake"])
    error = (
        F.when(_is_empty(value), F.lit(EMPTY_PAYLOAD))
        .when(j.isNull() | j[CORRUPT].isNotNull(), F.lit(MALFORMED_JSON))
        .when(j["isFake"].isNotNull() & flag.isNull(), F.lit(BAD_FLAG))
    )
    keep = [c for c in records.columns if c != value_col]
    ok_object = j.isNotNull() & j[CORRUPT].isNull()
    out = df.select(
        *keep,
        F.when(ok_object, j["cookie"]).alias("cookie"),
        F.when(ok_object, j["campId"]).alias("campId"),
        F.when(ok_object, flag).alias("isFake"),
        F.when(ok_object, j["timestamp"]).alias("timestamp"),
        error.alias("error"),
    )
    if on_error == "fail":
        out = fail_on_error(out)
    return out


def fail_on_error(decoded: DataFrame, error_col: str = "error") -> DataFrame:
    """Stop the job when any row carries a decode error.

    ``raise_error`` sits in a filter so that it is evaluated for every row;
    in an unused projection the optimizer would prune it.
    """
    err = F.col(error_col)
    where = [F.col(c).cast("string") for c in ("partition", "offset") if c in decoded.columns]
    position = F.concat_ws("/", *where) if where else F.lit("?")
    return decoded.where(
        F.when(err.isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("undecodable click record at "), position, F.lit(": "), err))
        )
    )


def flag_encoding(records: DataFrame, value_col: str = "value") -> DataFrame:
    """Rows whose payload is a JSON object, with ``form``: how ``isFake`` is encoded."""
    value = F.col(value_col)
    parsed = F.from_json(payload_text(value), PAYLOAD_FORM_SCHEMA, LENIENT_JSON)
    df = with_column_once(spread_over_cores(records), "_j", parsed)
    j = F.col("_j")
    ok_object = ~_is_empty(value) & j.isNotNull() & j[CORRUPT].isNull()
    keep = [c for c in records.columns if c != value_col]
    return df.where(ok_object).select(*keep, flag_form(j["isFake"]).alias("form"))


def flag_word(value: Column) -> Column:
    """The text of a payload's fake flag if it is a JSON string, else null."""
    flag = F.from_json(payload_text(value), PAYLOAD_FORM_SCHEMA, LENIENT_JSON)["isFake"]
    return F.when(F.schema_of_variant(flag) == "STRING", F.try_variant_get(flag, "$", "string"))


def encode_clicks(clicks: DataFrame, keep: tuple[str, ...] = ("seq",), as_binary: bool = True) -> DataFrame:
    """Compact JSON payload of the four click fields in schema order, with null
    fields left out and text written as is (non-ASCII raw)."""
    payload = F.to_json(F.struct(*[F.col(c) for c in CLICK_FIELDS]))
    if as_binary:
        payload = payload.cast("binary")
    return clicks.select(*[c for c in keep if c in clicks.columns], payload.alias("payload"))


def score_json(campaign: Column | str = "campaign", score: Column | str = "clickFraud") -> Column:
    """``{"campaign": c, "clickFraud": s}`` as compact JSON text, campaign first."""
    campaign = F.col(campaign) if isinstance(campaign, str) else campaign
    score = F.col(score) if isinstance(score, str) else score
    return F.to_json(F.struct(campaign.alias("campaign"), score.alias("clickFraud")))


def encode_scores(scores: DataFrame, as_binary: bool = False) -> DataFrame:
    """Keyed score records: key = campaign, value = JSON of campaign and score."""
    key, value = F.col("campaign"), score_json()
    if as_binary:
        key, value = key.cast("binary"), value.cast("binary")
    return scores.select(key.alias("key"), value.alias("value"))


def decode_scores(records: DataFrame, lenient_score: bool = False) -> DataFrame:
    """Parse score records; keeps every row.

    A null value is a deletion marker (``error='deleted'``). A value that is not
    a JSON object with a string ``campaign`` and a numeric ``clickFraud`` gives
    ``error='malformed'``, and so does text after the object. Escapes are resolved and any number
    notation accepted, but not NaN or numbers too large for a double.
    With ``lenient_score`` a numeric ``clickFraud`` is kept even when the
    campaign field is unusable.
    """
    value = F.col("value")
    text = payload_text(value)
    parsed = F.when(F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1,
                    F.from_json(text, SCORE_PAYLOAD_SCHEMA, STRICT_JSON))
    df = with_column_once(records, "_j", parsed)
    j = F.col("_j")
    campaign_ok = F.schema_of_variant(j["campaign"]) == "STRING"
    number = F.try_variant_get(j["clickFraud"], "$", "double")
    score_ok = F.schema_of_variant(j["clickFraud"]).rlike(NUMERIC_VARIANT) & (F.abs(number) < float("inf"))
    good = value.isNotNull() & j.isNotNull() & j[CORRUPT].isNull() & campaign_ok & score_ok
    error = F.when(value.isNull(), F.lit("deleted")).when(~good | good.isNull(), F.lit("malformed"))
    keep = [c for c in records.columns if c not in ("key", "value")]
    return df.select(
        *keep,
        payload_text(F.col("key")).alias("key_text"),
        F.when(good, F.variant_get(j["campaign"], "$", "string")).alias("campaign"),
        F.when(score_ok if lenient_score else good,
               number).alias("clickFraud"),
        error.alias("error"),
    )
