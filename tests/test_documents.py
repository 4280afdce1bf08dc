"""Tests for JSON parsing and schema inference on synthetic, sometimes malformed, documents."""

import json

from pyspark.sql.functions import unix_micros

from reelrank.sources.documents import infer_schemas, parse_documents
from tests.compare import rows


def documents(spark, texts):
    return spark.createDataFrame(
        [("any", text) for text in texts], ["collection_name", "doc"]
    )


def test_accepts_only_a_single_strict_json_object(spark):
    valid = ["{}", ' \t{"a": [1, {"b": null}]}\n']
    malformed = ['{"a":1}{"a":1}', '{"a":1},2', '{"a":1}] x']
    malformed += ["{'a':1}", '{"a":NaN}', '{"a":1,}', "null"]
    readable_df = parse_documents(documents(spark, valid + malformed)).filter(
        "readable"
    )
    assert rows(readable_df, "doc") == sorted((text,) for text in valid)


def test_type_mismatch_does_not_affect_other_fields(spark):
    text = (
        r'{"userid": 1e3, "movieid": -0, "rating": 45e-1, "title": "é\n", "genres": {}}'
    )
    parsed_df = parse_documents(documents(spark, [text]))
    assert rows(parsed_df, "userid", "movieid", "rating", "title", "genres") == [
        (None, 0, 4.5, "é\n", None)
    ]


def test_timestamps_require_date_time_and_timezone(spark):
    expected_micros = {
        "1970-01-01T00:00:01Z": 1_000_000,
        "1970-01-01T00:01Z": 60_000_000,
        "1970-01-01T05:30:00,25+05:30": 250_000,
        "19700101T010000+01": 0,
        "1969-12-31T23:00:00.000001-0100": 1,
        "1970-01-01T00:00:00": None,
        "1970-01-01": None,
        "1970-02-30T00:00:00Z": None,
    }
    texts = [json.dumps({"title": text, "ts": text}) for text in expected_micros]
    parsed_df = parse_documents(documents(spark, texts)).select(
        "title", unix_micros("ts")
    )
    assert dict(parsed_df.collect()) == expected_micros


def test_infers_numeric_type_from_literal_syntax(spark):
    digits_20, digits_50 = "9" * 20, "9" * 50
    text = f'{{"a": {digits_20}, "b": {digits_20}.0, "c": -{digits_50}, "d": 1e30, "e": 5.0, "f.g": "5"}}'
    assert rows(
        infer_schemas(documents(spark, [text, "{}"])), "field", "json_type", "share"
    ) == [
        ("a", "integer", 0.5),
        ("b", "double", 0.5),
        ("c", "integer", 0.5),
        ("d", "double", 0.5),
        ("e", "double", 0.5),
        ("f.g", "string", 0.5),
    ]
