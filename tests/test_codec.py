"""Decoding and encoding of click and score payloads."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickscore.operators import codec
from clickscore.plans import topic_jobs

# (payload, campId, isFake, error); the payloads are made up for the test.
DECODE_CASES = [
    (b'{"campId":"a","isFake":true}', "a", True, None),
    (b'{"campId":"a","isFake":false,"extra":1}', "a", False, None),
    (b'{"campId":"a","isFake":1}', "a", True, None),
    (b'{"campId":"a","isFake":0}', "a", False, None),
    (b'{"campId":"a","isFake":"TRUE"}', "a", True, None),
    (b'{"campId":"a","isFake":"1"}', "a", True, None),
    (b'{"campId":"a","isFake":"False"}', "a", False, None),
    (b'{"campId":"a","isFake":"yes"}', "a", None, "bad_flag"),
    (b'{"campId":"a","isFake":2}', "a", None, "bad_flag"),
    (b'{"campId":"a","isFake":-1}', "a", None, "bad_flag"),
    (b'{"campId":"a","isFake":""}', "a", None, "bad_flag"),
    (b'{"campId":"a"}', "a", None, None),
    (b'{"campId":"a","isFake":null}', "a", None, None),
    (b'{"campId":null,"isFake":true}', None, True, None),
    (b'{"campid":"a","isFake":true}', None, True, None),
    (b'{"campId":"","isFake":true}', "", True, None),
    (b'{"campId":7,"isFake":true}', "7", True, None),
    (b'{"campId":"a","campId":"b","isFake":true}', "b", True, None),
    (b"{campId:'a',isFake:true}", "a", True, None),
    (b'/*c*/{"campId":"a","isFake":true}', "a", True, None),
    (b'{\n  "campId": "a",\n  "isFake": true\n}', "a", True, None),
    (b'{campId:a,isFake:true}', None, None, "malformed_json"),
    (b'{"campId":{"x":1},"isFake":true}', '{"x":1}', True, None),
    (b'{"campId":"a","isFake":true} x', "a", True, None),
    (b'[{"campId":"a","isFake":true}]', None, None, "malformed_json"),
    (b'{"campId":"a"', None, None, "malformed_json"),
    (b"pkg.Click@1b6d", None, None, "malformed_json"),
    (b"null", None, None, "malformed_json"),
    (b"", None, None, "empty_payload"),
    (None, None, None, "empty_payload"),
    (b'{"campId":"a\xffb","isFake":true}', "a�b", True, None),
    (b'{"campId":"retarget-\\u65e5\\u672c","isFake":false}', "retarget-日本", False, None),
    (b'{"campId":"promo-\xc3\xa9t\xc3\xa9","isFake":false}', "promo-été", False, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [(i, p) for i, (p, *_rest) in enumerate(DECODE_CASES)]
    records = spark.createDataFrame(rows, "offset long, value binary")
    return {r.offset: r for r in codec.decode_clicks(records).collect()}


@pytest.mark.parametrize("i", range(len(DECODE_CASES)))
def test_decode_case(decoded, i):
    _payload, camp, fake, error = DECODE_CASES[i]
    row = decoded[i]
    assert (row.campId, row.isFake, row.error) == (camp, fake, error)
    if error in ("malformed_json", "empty_payload"):
        assert (row.cookie, row.campId, row.isFake, row.timestamp) == (None, None, None, None)


def test_strict_mode_fails_whole_job(spark):
    records = spark.createDataFrame([(0, b'{"campId":"a","isFake":true}'), (1, b"junk")],
                                    "offset long, value binary")
    strict = codec.decode_clicks(records, on_error="fail")
    with pytest.raises(Exception, match="undecodable"):
        strict.where(F.col("campId").isNotNull()).collect()


def test_strict_mode_passes_clean_input(spark):
    records = spark.createDataFrame([(0, b'{"campId":"a","isFake":true}')], "offset long, value binary")
    keep = codec.decode_clicks(records).collect()
    strict = codec.decode_clicks(records, on_error="fail").collect()
    assert keep == strict


def test_payload_is_parsed_once(spark):
    records = spark.createDataFrame([(0, b'{"campId":"a","isFake":true}')], "offset long, value binary")
    df = codec.decode_clicks(records).where(F.col("campId").isNotNull() & F.col("error").isNull())
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


FLAG_FORM_CASES = [
    (b'{"isFake":true}', "boolean"), (b'{"isFake":false}', "boolean"), (b'{"isFake":1}', "number"),
    (b'{"isFake":0}', "number"), (b'{"isFake":"TRUE"}', "string"), (b'{"isFake":"0"}', "string"),
    (b'{"campId":"a"}', "missing"), (b'{"isFake":null}', "null"), (b'{"isFake":2}', "bad"),
    (b'{"isFake":"yes"}', "bad"), (b'{"isFake":""}', "bad"), (b'{"isFake":-1}', "bad"),
]


def test_flag_forms(spark):
    records = spark.createDataFrame([(i, p) for i, (p, _f) in enumerate(FLAG_FORM_CASES)] + [(99, b"junk")],
                                    "offset long, value binary")
    got = {r.offset: r.form for r in codec.flag_encoding(records).collect()}
    assert got == {i: f for i, (_p, f) in enumerate(FLAG_FORM_CASES)}


def _python_decode(value: bytes):
    """Strict-JSON payloads decoded with Python's json module."""
    text = value.decode("utf-8", errors="replace")
    obj = json.loads(text)
    if not isinstance(obj, dict):
        return None
    camp = obj.get("campId")
    if camp is not None and not isinstance(camp, str):
        camp = json.dumps(camp, separators=(",", ":"), ensure_ascii=False)
    flag = obj.get("isFake")
    words = {"true": True, "1": True, "false": False, "0": False}
    if flag is None:
        parsed, error = None, None
    elif isinstance(flag, bool):
        parsed, error = flag, None
    elif isinstance(flag, int) and flag in (0, 1):
        parsed, error = bool(flag), None
    elif isinstance(flag, str) and flag.lower() in words:
        parsed, error = words[flag.lower()], None
    else:
        parsed, error = None, "bad_flag"
    return camp, parsed, error, obj.get("cookie"), obj.get("timestamp")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_decode_agrees_with_python_json_on_strict_payloads(spark, folder):
    from tests.conftest import tables_dir
    records = spark.read.parquet(f"{tables_dir(folder)}/click_records.parquet")
    rows = topic_jobs.decode_keeping_value(records, errors_only=False).collect()
    checked = 0
    for r in rows:
        if not r.value:
            assert r.error == "empty_payload"
            continue
        try:
            want = _python_decode(bytes(r.value))
        except ValueError:
            continue
        if want is None:
            assert r.error == "malformed_json"
            continue
        camp, flag, error, cookie, ts = want
        assert (r.campId, r.isFake, r.error) == (camp, flag, error), bytes(r.value)
        if isinstance(cookie, str) and isinstance(ts, str):
            assert (r.cookie, r.timestamp) == (cookie, ts)
        checked += 1
    assert checked > len(rows) // 2


click_text = st.one_of(st.none(), st.text(max_size=20))


@settings(max_examples=40, deadline=None)
@given(st.lists(st.tuples(click_text, click_text, st.one_of(st.none(), st.booleans()), click_text),
                min_size=1, max_size=8))
def test_encode_then_decode_round_trips(spark, rows):
    clicks = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)],
                                   "seq long, cookie string, campId string, isFake boolean, timestamp string")
    encoded = codec.encode_clicks(clicks).withColumnRenamed("payload", "value")
    back = {r.seq: (r.cookie, r.campId, r.isFake, r.timestamp, r.error)
            for r in codec.decode_clicks(encoded).collect()}
    assert back == {i: (*r, None) for i, r in enumerate(rows)}


def test_encoded_payload_is_compact_and_omits_nulls(spark):
    clicks = spark.createDataFrame([(1, "c", "été <&>", True, None), (2, None, None, None, None)],
                                   "seq long, cookie string, campId string, isFake boolean, timestamp string")
    got = {r.seq: bytes(r.payload).decode() for r in codec.encode_clicks(clicks).collect()}
    assert got == {1: '{"cookie":"c","campId":"été <&>","isFake":true}', 2: "{}"}


def test_score_records_decode(spark):
    # Made-up output records for the test.
    rows = [
        (0, 0, b"a", b'{"campaign":"a","clickFraud":0.5}'),
        (0, 1, b"Holiday&Gifts", b'{"campaign":"Holiday\\u0026Gifts","clickFraud":1.0E-5}'),
        (0, 2, b"b", None),
        (0, 3, b"c", b'{"campaign":7,"clickFraud":0.5}'),
        (0, 4, b"d", b'{"campaign":"d","clickFraud":"0.5"}'),
        (0, 5, b"e", b"oops"),
        (0, 6, b"f", b'{"campaign":"f","clickFraud":1}'),
    ]
    records = spark.createDataFrame(rows, "partition int, offset long, key binary, value binary")
    got = {r.offset: (r.key_text, r.campaign, r.clickFraud, r.error) for r in codec.decode_scores(records).collect()}
    assert got == {
        0: ("a", "a", 0.5, None), 1: ("Holiday&Gifts", "Holiday&Gifts", 1e-5, None),
        2: ("b", None, None, "deleted"), 3: ("c", None, None, "malformed"),
        4: ("d", None, None, "malformed"), 5: ("e", None, None, "malformed"), 6: ("f", "f", 1.0, None),
    }


def test_score_encode_round_trip(spark):
    scores = spark.createDataFrame([("a <&>", 0.25), ("", 1e-5)], "campaign string, clickFraud double")
    enc = codec.encode_scores(scores, as_binary=True).withColumn("partition", F.lit(0)).withColumn(
        "offset", F.monotonically_increasing_id())
    back = {(r.key_text, r.campaign, r.clickFraud) for r in codec.decode_scores(enc).collect()}
    assert back == {("a <&>", "a <&>", 0.25), ("", "", 1e-5)}


def _python_form(value: bytes):
    obj = json.loads(value.decode("utf-8", errors="replace"))
    if not isinstance(obj, dict):
        return None
    if "isFake" not in obj:
        return "missing"
    flag = obj["isFake"]
    if flag is None:
        return "null"
    if isinstance(flag, bool):
        return "boolean"
    if isinstance(flag, int) and flag in (0, 1):
        return "number"
    if isinstance(flag, str) and flag.lower() in ("true", "false", "1", "0"):
        return "string"
    return "bad"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_flag_forms_agree_with_python_json(spark, folder):
    from tests.conftest import tables_dir
    records = spark.read.parquet(f"{tables_dir(folder)}/click_records.parquet").select("partition", "offset", "value")
    forms = {(r.partition, r.offset): r.form for r in codec.flag_encoding(records).collect()}
    checked = 0
    for r in records.collect():
        if not r.value:
            continue
        try:
            want = _python_form(bytes(r.value))
        except ValueError:
            continue
        if want is None:
            assert (r.partition, r.offset) not in forms
        else:
            assert forms[(r.partition, r.offset)] == want, bytes(r.value)
            checked += 1
    assert checked > 1000
