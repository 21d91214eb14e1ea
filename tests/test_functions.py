"""Tests for column expressions."""

import json
import random
import sys
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallytree.functions import dates, maps, money, paths, text
from tallytree.functions.audit import Stamp
from tallytree.functions.documents import parse_json, variant_to_bigint
from tests.builders import create_df


def evaluate(spark, data_type, values, expression):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(expression).collect()]


def test_exact_sum_matches_decimal_arithmetic_regardless_of_partitioning(spark):
    rng = random.Random(7)
    amounts = [Decimal(rng.randint(-(10**14), 10**15)).scaleb(-6) for _ in range(2000)]
    df = create_df(spark, "cost double", [(float(amount),) for amount in amounts])
    for partitions in (1, 7):
        assert df.repartition(partitions).agg(money.exact_sum("cost")).first()[
            0
        ] == sum(amounts)


def test_exact_sum_handles_totals_exceeding_int64_micros(spark):
    df = spark.range(100_000).select(F.lit(999_999_999.999999).alias("cost"))
    assert df.agg(money.exact_sum("cost")).first()[0] == Decimal("99999999999999.9")


def test_strip_trims_all_unicode_whitespace_and_preserves_other_characters(spark):
    spaces = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if chr(code).isspace()
    )
    # Python treats four ASCII separators as whitespace, but Unicode does not.
    spaces = spaces.translate(dict.fromkeys(range(0x1C, 0x20)))
    zero_width = chr(0x200B)
    values = [f"{spaces}a b{spaces}", f"{zero_width}a", spaces, None]
    stripped = evaluate(spark, "string", values, text.strip("value"))
    assert stripped == ["a b", f"{zero_width}a", "", ""]


def test_parse_yes_flag_is_true_only_for_y_prefix(spark):
    values = ["Y", " yes", "N", "", None, "ay"]
    assert (
        evaluate(spark, "string", values, text.parse_yes_flag("value"))
        == [True] * 2 + [False] * 4
    )


def test_missing_levels_are_null_but_raw_segments_may_be_empty(spark):
    values = [None, "", "/10/", "//10//21"]
    assert evaluate(spark, "string", values, paths.level_id("value", 1)) == [
        None,
        None,
        None,
        "21",
    ]
    segments = evaluate(spark, "string", values, paths.path_segment("value", 2))
    assert segments == [None, None, "", "10"]
    organizations = evaluate(spark, "string", values, paths.organization_id("value"))
    assert organizations == [None, None, "10", "10"]


@pytest.mark.parametrize(
    ("substring", "expected"), [(False, [True, False]), (True, [True, True])]
)
def test_has_ancestor_matches_substrings_only_when_enabled(spark, substring, expected):
    has_ancestor = paths.has_ancestor("value", "21", substring)
    assert (
        evaluate(spark, "string", ["/10/21/31/", "/10/210/"], has_ancestor) == expected
    )


def test_usage_date_between_includes_full_start_and_end_days(spark):
    epsilon = timedelta(microseconds=1)
    start = datetime(2019, 1, 1)
    end_exclusive = datetime(2019, 1, 3)
    timestamps = [
        (start - epsilon,),
        (start,),
        (end_exclusive - epsilon,),
        (end_exclusive,),
    ]
    df = create_df(spark, "usage_start_time timestamp_ntz", timestamps)
    in_range = dates.usage_date_between(date(2019, 1, 1), date(2019, 1, 2))
    assert df.where(in_range).collect() == timestamps[1:3]


def test_audit_stamp_defaults_to_session_user_and_current_utc_time(spark):
    row = spark.range(1).withColumns(Stamp().columns()).first()
    assert row.create_user == spark.sparkContext.sparkUser()
    assert abs(
        row.create_timestamp.replace(tzinfo=UTC) - datetime.now(UTC)
    ) < timedelta(minutes=5)


def test_parse_json_accepts_only_single_complete_valid_value(spark):
    # Synthetic invalid documents.
    invalid = [
        '{"a":"1"',
        '{"a":"1"} x',
        '{"a":"1"}}',
        '{"a":"1"},{}',
        "{'a':'1'}",
        '{"a":NaN}',
    ]
    invalid += ['[{"a":"1"}]', '{"a":"1",}', "null", "3", "", None]
    values = [' {"a": "1"}\n', *invalid]
    parsed = evaluate(spark, "string", values, parse_json("value", "struct<a string>"))
    assert parsed == [("1",)] + [None] * len(invalid)


def test_parse_json_validation_matches_strict_parser(spark):
    def is_json_object(document):
        try:
            return isinstance(json.loads(document), dict)
        except ValueError:
            return False

    # Fuzz with synthetic malformed documents, some of which try to close an enclosing JSON wrapper.
    tokens = [
        *'{}[],:" 1\\',
        '"x":',
        '],"x":[1',
        ',"x":1',
        '],"closed":true}',
        ',"closed":true}',
    ]
    rng, documents = random.Random(1), []
    for _ in range(5000):
        parts = ["{", '"a":', '"1"', ",", '"b":', "[", "{}", "]", "}"]
        for _ in range(rng.randint(0, 3)):
            index = rng.choice([len(parts), rng.randint(0, len(parts))])
            parts[index : index + rng.randint(0, 1)] = rng.choices(
                tokens, k=rng.randint(0, 2)
            )
        documents.append("".join(parts))
    is_valid = parse_json("value", "struct<a string>").isNotNull()
    assert evaluate(spark, "string", documents, is_valid) == list(
        map(is_json_object, documents)
    )


def test_variant_to_bigint_accepts_only_json_integers_and_digit_strings(spark):
    values = [
        "1",
        "-2",
        '"03"',
        '"-2"',
        "1.0",
        "1e2",
        '" 1"',
        '""',
        "true",
        "null",
        "1" + "0" * 20,
    ]
    numbers = evaluate(
        spark, "string", values, variant_to_bigint(F.parse_json("value"))
    )
    assert numbers == [1, -2, 3] + [None] * 8


def test_duplicate_json_keys_keep_last_value(spark):
    parsed = maps.keep_last_of_each_key(parse_json("value", "map<string,string>"))
    entries = F.sort_array(F.map_entries(parsed))
    actual = evaluate(spark, "string", ['{"a":"1","b":"2","a":null}'], entries)
    assert actual == [[("a", None), ("b", "2")]]


def test_merge_maps_prefers_new_values_and_preserves_existing_keys(spark):
    cases = [
        ({"a": "1", "b": None}, {"a": "2", "c": ""}),
        (None, {"a": "1"}),
        ({"a": "1"}, None),
    ]
    df = create_df(spark, "old map<string,string>, new map<string,string>", cases)
    merged = [row[0] for row in df.select(maps.merge_maps("old", "new")).collect()]
    assert merged == [{"a": "2", "b": None, "c": ""}, {"a": "1"}, {"a": "1"}]
