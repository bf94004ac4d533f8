"""Tests for strict JSON parsing and schema inference. The malformed documents are synthetic."""

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, VariantType

from rowtide.functions.documents import (
    canonical_json,
    is_json_object,
    parse_json_object,
    parse_variant,
    parse_with_quoted_numbers,
    quote_numbers,
)
from rowtide.functions.envelopes import strip_payload
from rowtide.model import RECORD_SCHEMA, struct_of
from rowtide.operators import inference, inspection
from rowtide.operators.decode import split_corrupt
from tests.builders import frame, record, strict_object
from tests.compare import assert_same_rows


def make_text_df(spark, *documents):
    return frame(spark, [(document,) for document in documents], "text string")


def collect_values(df):
    return [value for (value,) in df.collect()]


def test_validation_matches_strict_parser_on_fuzzed_documents(spark):
    valid_json = (
        '{"skip":[1,{"a":"]}\\""},null],'
        '"payload":{"op":"c","n":-1.5e3,"after":{"id":10,"l":[true]}}}'
    )
    rng = random.Random(3)
    documents = [valid_json[:length] for length in range(len(valid_json) + 1)]
    documents += [
        "null",
        "[]",
        "[{}]",
        "{},{}",
        "{}]",
        "{}{}",
        "{'a':1}",
        '{"a":NaN}',
        " {}\n",
    ]
    documents += [None, '{,"payload":1}', '{"a":{"b":1,"payload":2},"payload":3}']
    documents += ['{"payload":{"op":"c"}},{"__end_of_document__":true}]} junk']
    for _ in range(6000):
        text = valid_json
        for _ in range(rng.choice([1, 1, 2])):
            pos = rng.randrange(len(text) + 1)
            insertion = rng.choice(["", *'{}[]",:\\ x0'])
            num_removed = rng.randrange(2)
            text = text[:pos] + insertion + text[pos + num_removed :]
        documents.append(text)

    row_type = "struct<id:bigint,l:array<boolean>>"
    text, schema = F.col("text"), StructType.fromDDL(
        f"payload struct<op:string,after:{row_type}>"
    )
    parsed_cols = (
        parse_json_object(text, schema),
        parse_variant(text),
        canonical_json(text),
    )
    checks = [
        is_json_object(text),
        is_json_object(quote_numbers(text)),
        *map(F.isnotnull, parsed_cols),
    ]
    mismatches = [
        (document, check_results)
        for document, *check_results in make_text_df(spark, *documents)
        .select(text, *checks)
        .collect()
        if set(check_results) != {strict_object(document) is not None}
    ]
    assert not mismatches, f"{len(mismatches)} wrong verdicts, such as {mismatches[:5]}"


def test_type_mismatch_nulls_only_affected_fields(spark):
    schema = StructType.fromDDL("id bigint, row struct<n:bigint>, op string")
    invalid_values = ['"5"', "1.5", "[1]", "true", '""', str(2**70)]
    df = make_text_df(
        spark, *(f'{{"id":{value},"row":{value},"op":"c"}}' for value in invalid_values)
    )
    parsed_df = df.select(
        parse_json_object(F.col("text"), schema).alias("parsed")
    ).select("parsed.*")
    assert_same_rows(parsed_df, [(None, None, "c")] * len(invalid_values))


def test_canonical_json_sorts_keys_by_code_point_with_minimal_escaping(spark):
    keys = [
        "b",
        "B",
        "",
        "é",
        chr(0xFF5E),
        chr(0x1F600),
        chr(0xFFFF),
        chr(0xFFFF) + "1",
        "a/",
    ]
    nested_object = dict.fromkeys(keys, f'"\\\n\t\x01\x7f/{chr(0x1F600)}{chr(0xFFFF)}0')
    document = {"z": [3, None, nested_object], "a": 2**62}
    expected = json.dumps(
        document, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    df = make_text_df(spark, json.dumps(document, indent=1), expected)
    assert collect_values(df.select(canonical_json(F.col("text")))) == [expected] * 2


def test_canonical_json_normalizes_equal_numbers(spark):
    df = make_text_df(
        spark, '{"a":100,"b":1.5}', '{"b":15e-1,"a":1e2}', '{"a":100.0,"b":1.50}'
    )
    assert (
        collect_values(df.select(canonical_json(F.col("text"))))
        == ['{"a":100,"b":1.5}'] * 3
    )


def test_preserves_numeric_precision(spark):
    numbers = [
        "12345678901234567.89",
        "12345678901234567.11",
        "1e400",
        "-2.5E-9999",
        "7" * 45,
    ]
    documents = [
        f'{{"payload": {{"n": {number} , "s": "\\" 0.10,"}}}}' for number in numbers
    ]
    records_df = frame(
        spark,
        [record(None, text, offset) for offset, text in enumerate(documents)],
        RECORD_SCHEMA,
    )
    extracted_rows = inspection.extract_fields(
        records_df, {"all": "payload", "n": "payload.n"}
    ).collect()
    canonical_docs = collect_values(
        records_df.select(canonical_json(F.col("msg_value")))
    )
    for number, row, canonical_doc in zip(
        numbers, extracted_rows, canonical_docs, strict=True
    ):
        payload = {"n": Decimal(number), "s": '" 0.10,'}
        assert row.n == number and json.loads(row.all, parse_float=Decimal) == payload
        assert json.loads(canonical_doc, parse_float=Decimal) == {"payload": payload}
    assert (
        collect_values(
            make_text_df(spark, *canonical_docs).select(canonical_json(F.col("text")))
        )
        == canonical_docs
    )


def test_number_quoting_skips_embedded_schema(spark, monkeypatch):
    def quote_numbers_or_fail_on_schema(text):
        has_schema = text.cast("string").contains('"fields"')
        return F.when(has_schema, F.raise_error("schema searched")).otherwise(
            quote_numbers(text)
        )

    for module in ("rowtide.functions.documents", "rowtide.operators.inspection"):
        monkeypatch.setattr(
            f"{module}.quote_numbers", quote_numbers_or_fail_on_schema, raising=False
        )
    value = '{"schema":{"fields":[{"default":0.5}]},"payload":{"n":1.50}}'
    records_df = frame(spark, [record(None, value, 1)], RECORD_SCHEMA)
    assert inspection.extract_fields(records_df, {"n": "payload.n"}).first().n == "1.50"


@pytest.mark.parametrize(
    "names", [["payload"], ["payload", "schema"], ["absent"], [","]]
)
def test_skipping_unselected_fields_does_not_change_results(spark, names):
    valid_json = '{"é":"a","schema":{"d":0.10},"payload":{"s":":1.0,\\"","n":[2.50,1e400]},",":3.0}'
    documents = [valid_json[:length] for length in range(len(valid_json) + 1)]
    documents += [
        valid_json[:pos] + insertion + valid_json[pos + num_removed :]
        for pos in range(len(valid_json))
        for insertion in ["", *'{}",\\0']
        for num_removed in (0, 1)
    ]
    documents += [
        '{"p\\u0061yload":1.50,"other":"payload"}',
        '{"a":"\\"payload","payload":1.50}',
        '{"a":{"payload":0.10},"b":"payload","payload":1.50}',
        '{"payload":0.10,"payload":1.50}',
        '{"a":' + "7" * 1500 + ',"payload":1.50}',
    ]
    values = [
        None,
        b'{"a":"\xf0","payload":{"\xff":1.50}}',
        *(doc.encode() for doc in documents),
    ]
    df = frame(spark, [(value,) for value in values], "text binary")
    text = F.col("text")
    schema = struct_of(**dict.fromkeys(names, VariantType()))
    assert_same_rows(
        df.select(text, F.to_json(parse_with_quoted_numbers(text, schema))),
        df.select(text, F.to_json(parse_json_object(quote_numbers(text), schema))),
    )


def test_string_payload_has_no_fields(spark):
    records_df = frame(
        spark, [record(None, json.dumps({"payload": '{"op":"c"}'}), 1)], RECORD_SCHEMA
    )
    assert inspection.payload_keys(records_df).first().member_names is None
    assert (
        inspection.extract_fields(records_df, {"op": "payload.op"}).first().op is None
    )


def test_strip_payload_returns_same_schema_regardless_of_whitespace(spark):
    documents = [
        {"schema": {"fields": [{"field": "op"}]}, "payload": {"n": n}} for n in range(3)
    ]
    df = make_text_df(
        spark,
        *(json.dumps(doc, indent=indent) for doc in documents for indent in (None, 1)),
    )
    assert df.select(strip_payload(F.col("text"))).distinct().count() == 1


def test_split_corrupt_separates_valid_and_corrupt_records(spark):
    valid_records = [record("broken", "{}", 1)]
    corrupt_records = [record(None, "", 2), record(None, '{"a":', 3)]
    output_dfs = split_corrupt(
        frame(
            spark,
            [*valid_records, *corrupt_records, record("k", None, 4)],
            RECORD_SCHEMA,
        )
    )
    for output_df, expected in zip(output_dfs, (valid_records, corrupt_records)):
        assert_same_rows(output_df, expected)


@pytest.mark.parametrize(
    "values, expected",
    [
        (["1", "null"], "bigint"),
        (["1", "2.0"], "double"),
        (["1e3"], "double"),
        (["1", str(2**63)], "decimal(38,0)"),
        (["2.0", str(2**63)], "double"),
        ([str(10**38)], "double"),
        (["null"], "string"),
        (["[]"], "array<string>"),
        (["[]", "[1]", "[0.5]"], "array<double>"),
        (["1", "true"], "string"),
        (['{"b":1}', "[1]"], "string"),
        (['{"b":1}', '{"B":1}'], "struct<B:bigint,b:bigint>"),
        (['{"OBJECT<`":{}}'], "struct<OBJECT<`:struct<>>"),
    ],
)
def test_inferred_types(spark, values, expected):
    df = make_text_df(
        spark, *(f'{{"a":{value}}}' for value in values), '{"cut":', "[1]", None
    )
    inferred_schema = inference.infer_json_schema(df, F.col("text"))
    assert inferred_schema.simpleString() == f"struct<a:{expected}>"


def test_sample_per_key_selects_max_value_rather_than_latest(spark):
    older = record("k", '{"z":1}', 1)
    newer = record("k", '{"a":1,"z":1}', 2)
    records_df = frame(spark, [older, newer], RECORD_SCHEMA)
    value = F.col("msg_value")
    assert inference.infer_json_schema(
        inference.sample_per_key(records_df), value
    ).names == ["z"]
    assert inference.infer_json_schema(records_df, value).names == ["a", "z"]


def test_expand_json_documents_creates_column_per_field(spark):
    df = make_text_df(
        spark, '{"no":1,"a.b":[1],"X":1}', '{"x":0.5,"s":{"t":true}}', "{", None
    )
    expanded_df = inference.expand_json_documents(df.withColumn("no", F.lit(9)), "text")
    assert expanded_df.columns == ["no", "X", "a_b", "no_", "s", "x_"]
    assert_same_rows(
        expanded_df, [(9, 1, [1], 1, None, None), (9, None, None, None, (True,), 0.5)]
    )
    assert (
        inference.expand_json_documents(make_text_df(spark, "{}", "{"), "text").count()
        == 1
    )
