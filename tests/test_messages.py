"""Message decoding, parsing, rejects, recency and replay, checked against plain Python."""

import json
import re
import struct

import pyarrow.parquet as pq
import pytest

from helpers import tables_dir
from pyspark.sql import functions as F
from hepalens.operators import messages as ops
from hepalens.spec import ENVELOPE_SCHEMA, RECORD_SCHEMA

INT_FIELDS = {"Age", "Alkphos", "Sgpt", "Sgot", "Result"}
FLOAT_FIELDS = {"Total_Bilirubin", "Direct_Bilirubin", "Total_Proteins", "Albumin", "A_G_Ratio"}


def f32(x):
    return struct.unpack("f", struct.pack("f", x))[0]


def parse_by_rules(text):
    """Plain-Python statement of the parsing rules."""
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return (None,) * 11
    out = []
    for f in RECORD_SCHEMA.fields:
        v = obj.get(f.name)
        if f.name in INT_FIELDS:
            ok = isinstance(v, int) and not isinstance(v, bool) and -(2**31) <= v < 2**31
            out.append(v if ok else None)
        elif f.name in FLOAT_FIELDS:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(f32(float(v)) if ok else None)
        else:
            out.append(v if isinstance(v, str) else None)
    return tuple(out)


def is_empty(value):
    if value is None or len(value) == 0:
        return True
    text = value.decode("utf-8", errors="replace")
    return re.fullmatch(r"[ \t\n\x0b\f\r]*", text) is not None or re.fullmatch(r"[ \t\n\x0b\f\r]*null[ \t\n\x0b\f\r]*", text) is not None


def envelopes(name):
    return pq.read_table(f"{tables_dir(name)}/lab_messages.parquet").to_pylist()


def test_edge_payloads(spark):
    # Made-up payloads covering each parsing rule.
    payloads = [
        b'{"Age":50,"Sgpt":20}',
        b'{"Age":50,"extra":1}',
        b'{"Age":50,"Sgpt":"x"}',
        b'{"Age":50.5}',
        b'{"Age":"50"}',
        b'{"age":50}',
        b"{bad",
        b"",
        b"null",
        b"  ",
        None,
        b'{"Total_Bilirubin": 7}',
    ]
    rows = [(None, p, "t", 0, i, None) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    parsed = {r.offset: (r.Age, r.Sgpt, r.Total_Bilirubin) for r in ops.parse_envelopes(df).collect()}
    assert parsed == {
        0: (50, 20, None),
        1: (50, None, None),
        2: (50, None, None),
        3: (None, None, None),
        4: (None, None, None),
        5: (None, None, None),
        6: (None, None, None),
        11: (None, None, 7.0),
    }
    reasons = {r.offset: r.reason for r in ops.reject_reasons(df).collect()}
    assert reasons == {3: "missing Age", 4: "missing Age", 5: "missing Age", 6: "malformed", 7: "empty", 8: "empty",
                       9: "empty", 10: "empty", 11: "missing Age"}


def test_lenient_decoding_drops_invalid_bytes(spark):
    # Made-up payloads, one with a deliberately invalid UTF-8 byte.
    df = spark.createDataFrame(
        [(None, b"A\xffB", "t", 0, 0, None), (None, "é�".encode(), "t", 0, 1, None), (None, b"", "t", 0, 2, None),
         (None, None, "t", 0, 3, None)],
        ENVELOPE_SCHEMA,
    )
    got = {r.offset: r.payload for r in ops.lenient_payloads(df).collect()}
    assert got == {0: "AB", 1: "é�", 2: "", 3: None}


def test_recent_counts_copies_once(spark):
    # Offsets 0..249, every message stored three times: the last 100 are 150..249.
    rows = [(None, f'{{"Age": {i % 70}}}'.encode(), "t", i % 3, i, None) for i in range(250) for _ in range(3)]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA).withColumn(
        "timestamp", F.expr("timestamp_ntz '2026-03-01 00:00:00' + make_interval(0, 0, 0, 0, 0, 0, offset)")
    )
    got = ops.recent_messages(df, 100).orderBy("position").collect()
    assert [r.offset for r in got] == list(range(150, 250))
    assert [r.position for r in got] == list(range(100))


def test_gender_must_be_a_json_string(spark):
    # Made-up payloads with a gender of each JSON type.
    payloads = [b'{"Age":50,"Gender":"Male"}', b'{"Age":50,"Gender":5}', b'{"Age":50,"Gender":{"a":1}}',
                b'{"Age":50,"Gender":null}', b'{"Age":50,"Gender":true}', b'{"Age":50,"Gender":" F\\u00e9mme"}']
    df = spark.createDataFrame([(None, p, "t", 0, i, None) for i, p in enumerate(payloads)], ENVELOPE_SCHEMA)
    got = {r.offset: r.Gender for r in ops.parse_envelopes(df).collect()}
    assert got == {0: "Male", 1: None, 2: None, 3: None, 4: None, 5: " Fémme"}


def scorable(dataset):
    """Distinct messages with an Age, by partition and offset."""
    found = {}
    for r in envelopes(dataset):
        if not is_empty(r["value"]) and parse_by_rules(r["value"].decode("utf-8", errors="replace"))[0] is not None:
            found[r["topic"], r["partition"], r["offset"]] = r
    return found


def test_many_copies_with_one_key_are_numbered_over_tasks(spark):
    # Made-up payloads: one message sent 3,000 times without a key, and others that differ in key or value alone.
    same = b'{"Age":50}'
    rows = [(None, same, "t", 0, k, None) for k in range(3000)]
    rows += [(b"", same, "t", 0, 5000, None), (b"a", same, "t", 0, 5001, None), (None, same + b" ", "t", 0, 5002, None)]
    rows += [(None, same, "t", 1, 0, None), (b"", same, "t", 0, 6000, None), (None, same, "t", 0, 7, None), (None, b"", "t", 0, 9000, None)]
    found = ops.resent_messages(spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(6)).collect()
    assert {(r.offset, r.original_offset, r.resend_number) for r in found} == {(k, 0, k) for k in range(1, 3000)} | {(6000, 5000, 1)}
