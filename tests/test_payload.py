"""Payload text, strict JSON decoding and encoding."""

import json

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from taskstream.functions.encode import encode_json
from taskstream.functions.payload import decode_json, json_field_types, payload_text
from taskstream.operators.messages import decode_messages
from taskstream.schema import RECORD_FIELDS
from tests import brute
from tests.builders import message, record, records_frame, topic_frame

# Made-up payloads covering every decoding rule; (payload, status, task_id, prompt).
CASES = [
    ('{"task_id":"a","prompt":"p"}', "ok", "a", "p"),
    ('{"task_id":"a"}', "ok", "a", None),
    ('{"task_id":"a","prompt":null}', "ok", "a", None),
    ('{"task_id":"a","x":1}', "ok", "a", None),
    ('{"task_id":7,"prompt":true}', "ok", "7", "true"),
    ('{"task_id":"a","prompt":1.50}', "ok", "a", "1.5"),
    ('{"task_id":"a","prompt":{"k": [1, 2]}}', "ok", "a", '{"k":[1,2]}'),
    ('{"task_id":"a","task_id":"b"}', "ok", "b", None),
    ('{"task_id":"a","task_id":null}', "missing_key", None, None),
    (' \n {"task_id":"a"} \t', "ok", "a", None),
    ('{"task_id":"a","prompt":"\\u00e9\\ud83d\\ude00"}', "ok", "a", "é😀"),
    (b'{"task_id":"a","prompt":"bad \xff byte"}', "ok", "a", "bad � byte"),
    ("{}", "missing_key", None, None),
    ('{"TASK_ID":"a"}', "missing_key", None, None),
    ('{"task_id":""}', "missing_key", "", None),
    ('{"task_id":"a","prompt":"p', "malformed_json", None, None),
    ("not json", "malformed_json", None, None),
    ("null", "malformed_json", None, None),
    ("42", "malformed_json", None, None),
    ('"text"', "malformed_json", None, None),
    ('[{"task_id":"a"}]', "malformed_json", None, None),
    ('{"task_id":"a","prompt":"line\nbreak"}', "malformed_json", None, None),
    ('{"task_id":"a","prompt":"foo([{\n}]);"}', "malformed_json", None, None),
    ('{"task_id":"a","prompt":"foo({[{\n}]});"}', "malformed_json", None, None),
    ("{'task_id':'a'}", "malformed_json", None, None),
    ('{"task_id":"a"} junk', "malformed_json", None, None),
    ('{"task_id":"a"} {"task_id":"b"}', "malformed_json", None, None),
    ('{"task_id":"a"}, 1', "malformed_json", None, None),
    ('{"task_id":"a"}] [{"b":1}', "malformed_json", None, None),
    ('{"task_id":"a"}} x {', "malformed_json", None, None),
    ('{"task_id":"a","prompt":NaN}', "malformed_json", None, None),
    ('{"task_id":"a","prompt":01}', "malformed_json", None, None),
    ('{"task_id":"a",}', "malformed_json", None, None),
    ('{task_id:"a"}', "malformed_json", None, None),
    (None, "empty_payload", None, None),
    ("", "empty_payload", None, None),
    ("  \n\t", "empty_payload", None, None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    rows = [message(0, i, payload) for i, (payload, *_rest) in enumerate(CASES)]
    return {r["offset"]: r for r in decode_messages(topic_frame(spark, rows)).collect()}


@pytest.mark.parametrize("index", range(len(CASES)))
def test_decoding_rules(decoded, index):
    payload, status, task_id, prompt = CASES[index]
    row = decoded[index]
    assert (row["status"], row["task_id"], row["prompt"]) == (status, task_id, prompt)
    value = payload.encode("utf-8") if isinstance(payload, str) else payload
    assert brute.decode(value)[0] == status


def test_payload_text_replaces_invalid_bytes(spark):
    values = [b"ab\xffcd", b"\xe2\x82", b"\xf0\x9f\x98", b"\xed\xa0\x80", None, b"", "é😀".encode()]
    df = spark.createDataFrame([(v,) for v in values], "value binary")
    got = [r[0] for r in df.select(payload_text(F.col("value"))).collect()]
    assert got == [None if v is None else v.decode("utf-8", errors="replace") for v in values]


def test_one_json_parse_per_message(spark):
    df = decode_messages(topic_frame(spark, [message(0, 0, '{"task_id":"a"}')]))
    plan = df.where(F.col("status") == "ok")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


text = st.one_of(st.none(), st.text(alphabet=st.characters(exclude_categories=("Cs",)), max_size=30))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(text, text, text), min_size=1, max_size=8))
def test_encoding_round_trip(spark, values):
    records = [record(f"T/{i}", prompt=p, docstring=d, import_=imp) for i, (p, d, imp) in enumerate(values)]
    frame = records_frame(spark, records)
    encoded = frame.select(payload_text(encode_json()).alias("payload"))
    payloads = [r["payload"] for r in encoded.collect()]
    assert [json.loads(p) for p in payloads] == records
    back = decode_json(encoded, "payload").select(*RECORD_FIELDS).collect()
    assert [r.asDict() for r in back] == records


def test_json_field_types(spark):
    # Made-up object with one value of every JSON type, and a repeated name.
    text = '{"a":"s","b":1.5,"c":true,"d":[1],"e":{"k":1},"f":null,"g":1,"g":"later"}'
    df = spark.createDataFrame([(text,)], "t string")
    row = json_field_types(df, "t", list("abcdefgh")).first()
    assert row.asDict() == {
        "a": "string", "b": "number", "c": "boolean", "d": "array", "e": "object", "f": "null",
        "g": "string", "h": None,
    }


def test_status_does_not_depend_on_the_fields_asked_for(spark):
    rows = spark.createDataFrame([(i, p) for i, (p, *_) in enumerate(CASES) if not isinstance(p, bytes)], "i int, text string")
    one, every = (
        {r["i"]: r["status"] for r in decode_json(rows, "text", fields, keep=["i"]).collect()}
        for fields in (["task_id"], RECORD_FIELDS)
    )
    assert one == every
