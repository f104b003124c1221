import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ridelake.functions import utc, values
from ridelake.functions.json_text import with_json_keys, with_json_object
from tests.support.compare import make_dataframe, records

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture(params=["true", "false"], ids=["ansi", "not_ansi"])
def check(spark, request):
    """Assert that an expression maps each key of ``cases`` to its value, with ANSI mode on and off."""

    def assert_maps(expression, cases: dict):
        input_df = make_dataframe(spark, given=list(cases))
        results = records(input_df.select(expression(F.col("given")).alias("result")))
        assert dict(zip(cases, (row["result"] for row in results))) == cases

    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield assert_maps
    spark.conf.unset("spark.sql.ansi.enabled")


def map_to_nulls(*inputs) -> dict:
    return dict.fromkeys([*inputs, None])


def test_int64(check):
    valid_cases = {
        "7": 7,
        "-7": -7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    check(
        values.int64,
        valid_cases | map_to_nulls(str(2**63), "7.0", "1e3", " 7", "7\n", "", "x", "٧"),
    )


def test_int32_truncates_towards_zero(check):
    valid_cases = {8.9: 8, -0.9: 0, 2**31 - 0.5: 2**31 - 1, -(2**31) - 0.5: -(2**31)}
    check(
        values.int32, valid_cases | map_to_nulls(2.0**31, -(2.0**31) - 1, NAN, INFINITY)
    )


def test_finite(check):
    check(
        values.finite,
        {-1e308: -1e308, 0.0: 0.0} | map_to_nulls(NAN, INFINITY, -INFINITY),
    )


def test_decimal_number(check):
    valid_cases = {"4.25": 4.25, "-1": -1.0, ".5": 0.5, "1.0E-5": 1e-5}
    check(
        values.decimal_number,
        valid_cases | map_to_nulls("AZ8=", "NaN", "Infinity", "4d", "1e999", ""),
    )


def test_flag(check):
    true_cases = dict.fromkeys(["true", " TRUE ", "t", "Yes", "y", "1"], True)
    false_cases = dict.fromkeys(["false", "F", "no", "n", "0"], False)
    check(values.flag, true_cases | false_cases | map_to_nulls("maybe", "2", "1.0", ""))


def test_captured_decimal(check):
    valid_cases = {
        "AZ8=": "4.15",
        "nA==": "-1.00",
        "AA==": "0.00",
        "AAGf": "4.15",
        "AAAAAAAAAZ8=": "4.15",
        "//////////8=": "-0.01",
        "4.125": "4.13",
        "-4.125": "-4.13",
        "9.994": "9.99",
        "0004": "4.00",
        "1e-9": "0.00",
    }
    invalid_cases = map_to_nulls(
        "A+g=", "9.995", "1e99", "AZ8", "AZ8= ", "AAAAAAAAAAGf", "gAAAAAAAAAA=", ""
    )
    cases = {
        text: Decimal(number) for text, number in valid_cases.items()
    } | invalid_cases
    check(lambda text: values.captured_decimal(text, 3, 2), cases)


def test_ascii_lower_preserves_non_ascii_letters(check):
    check(values.ascii_lower, {"ÉmIL Z": "Émil z"})


def test_from_whole_second_text(check):
    valid_cases = {
        "2025-03-09T02:30:00": datetime(2025, 3, 9, 2, 30),
        "2024-02-29T23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "0001-01-01T00:00:00": datetime(1, 1, 1),
    }
    out_of_range = map_to_nulls(
        "2025-02-29T00:00:00", "2025-03-07T24:00:00", "2025-03-07T18:04:60"
    )
    unsupported_formats = map_to_nulls(
        "2025-03-07 18:04:59", "2025-03-07T18:04:59Z", "2025-03-07T18:04:59.0"
    )
    check(utc.from_whole_second_text, valid_cases | out_of_range | unsupported_formats)


def test_iso_text_includes_microseconds_only_when_nonzero(check):
    cases = {
        1741370699000000: "2025-03-07T18:04:59",
        1741370699500000: "2025-03-07T18:04:59.500000",
        -1: "1969-12-31T23:59:59.999999",
    }
    check(
        lambda micros: utc.to_iso_text(F.timestamp_micros(micros)),
        cases | map_to_nulls(),
    )


def test_epoch_micros_support_years_1_to_9999(check):
    boundary_cases = {
        -62135596800000000: datetime.min,
        253402300799999999: datetime.max,
    }
    check(
        utc.from_epoch_micros,
        boundary_cases | map_to_nulls(-62135596800000001, 253402300800000000),
    )


def test_hour_and_date_truncate_in_utc_before_and_after_epoch(spark):
    timestamps_df = make_dataframe(spark, micros=[-1, 3_599_999_999]).select(
        F.timestamp_micros("micros").alias("t")
    )
    truncated_df = timestamps_df.select(
        utc.hour_start("t").alias("hour"), utc.date_of("t").alias("day")
    )
    assert records(truncated_df) == [
        {"hour": datetime(1969, 12, 31, 23), "day": date(1969, 12, 31)},
        {"hour": datetime(1970, 1, 1), "day": date(1970, 1, 1)},
    ]


def test_floor_div_is_exact_at_int64_bounds(check):
    numbers = [0, 9, 10, -1, -10, -11, 2**63 - 1, -(2**63)]
    check(lambda number: utc.floor_div(number, 10), {n: n // 10 for n in numbers})


def parse(spark, texts: list, **options) -> list:
    schema = "n double, inner struct<s string>"
    parsed_df = with_json_object(
        make_dataframe(spark, text=texts), "object", "text", schema, **options
    )
    objects = [row["object"] for row in records(parsed_df)]
    return [obj and {name: obj[name] for name in ("n", "inner")} for obj in objects]


def test_json_parsing_requires_single_complete_object(spark):
    # Synthetic invalid inputs.
    invalid_texts = [
        *(
            None,
            "",
            " ",
            "null",
            "7",
            '"text"',
            "[]",
            '[{"n": 1}]',
            "{'n': 1}",
            '{"n": NaN}',
        ),
        *('{"n": 1', '{"n": 1,', '{"n": 1,}', '{"inner": {"s": "a",, "t": 1}, "n": 1}'),
        *(
            '{"n": 1} x',
            '{"n": 1}}',
            '{"n": 1}]}',
            '{"n": 1}{"n": 2}',
            '{"n": 1}, {"n": 2}',
        ),
    ]
    assert parse(spark, invalid_texts) == [None] * len(invalid_texts)
    valid_text = '{"a": {"b": 1}, "A": null} '
    keys_df = with_json_keys(
        make_dataframe(spark, text=[*invalid_texts, valid_text]), "keys", "text"
    )
    assert [row["keys"] for row in records(keys_df)] == [None] * len(invalid_texts) + [
        ["a", "A"]
    ]


def test_type_mismatch_does_not_affect_other_fields(spark):
    texts = [" {}\n", '{"n": "1", "inner": {"s": 2}}', '{"inner": [3], "n": 4, "N": 5}']
    assert parse(spark, texts) == [
        {"n": None, "inner": None},
        {"n": None, "inner": {"s": "2"}},
        {"n": 4.0, "inner": None},
    ]


def test_allow_nan_accepts_unquoted_infinity(spark):
    assert parse(spark, ['{"n": Infinity}'], allow_nan=True) == [
        {"n": INFINITY, "inner": None}
    ]


def test_json_validation_matches_strict_parser_on_fuzzed_input(spark):
    # Synthetic valid JSON strings, randomly mutated below.
    valid_texts = [
        '{"n": 1.5, "inner": {"s": "é}", "t": [1, {}]}}',
        '{"x": {"n": "1"}, "n": "a"}',
        "{}",
    ]
    rng = random.Random(3)

    def mutate(text: str) -> str:
        position = rng.randrange(len(text) + 1)
        insertion = rng.choice([*'{}[],:" \\1', "", "", *valid_texts])
        return (
            text[:position]
            + insertion
            + text[position + rng.choice([0, 0, 1, 2, 99]) :]
        )

    def is_json_object(text: str) -> bool:
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    mutated_once = [mutate(rng.choice(valid_texts)) for _ in range(3_000)]
    texts = sorted({*mutated_once, *map(mutate, mutated_once)})
    key_rows = records(
        with_json_keys(make_dataframe(spark, text=texts), "keys", "text")
    )
    expected = list(filter(is_json_object, texts))
    assert [
        text for text, parsed in zip(texts, parse(spark, texts)) if parsed
    ] == expected
    assert [row["text"] for row in key_rows if row["keys"] is not None] == expected
