import json
from datetime import UTC, date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st

from recordhub.functions import headers, text
from recordhub.functions.calls import Tariff
from recordhub.operators import dedup, quality, shaping
from recordhub.queries import feeds
from tests import plain_readers
from tests.plain_readers import sha256
from tests.support import assert_rows, to_dicts, create_df, read_table_rows


def test_headers_are_normalized_and_duplicates_suffixed():
    raw_headers = [
        " Größe (cm)",
        "Phone",
        "phone #",
        "#",
        "__a__b__",
        "phone_2",
        "PHONE",
    ]
    expected = ["größe_cm", "phone", "phone_2", "col_3", "a_b", "phone_2_2", "phone_3"]
    assert headers.normalize(raw_headers) == expected


@given(st.lists(st.text("aA_2 col1", max_size=5)))
def test_resolved_column_names_are_unique(raw_headers):
    [names] = headers.resolve_column_names([raw_headers])
    assert len(set(names)) == len(raw_headers)


def test_alias_precedence_applies_across_all_header_lists_in_file():
    assert headers.resolve_column_names([["E-Mail", "mobile", "phone_number"]]) == [
        ["email", "mobile", "phone"]
    ]
    assert headers.resolve_column_names([["mobile", "fname"], ["Phone"]]) == [
        ["mobile", "first_name"],
        ["phone"],
    ]
    assert headers.resolve_column_names(
        [["Tel"]], {"tel": "mobile", "mobile": "phone"}
    ) == [["phone"]]


@pytest.mark.parametrize(
    ("row", "hashed"),
    [
        (
            {"dob": " X", "phone": "01", "email": "A@X ", "name": " ÉVA\t"},
            "éva\t||a@x||01|| X",
        ),
        ({"name": "ΟΔΟΣ İ", "email": None, "phone": "", "dob": None}, "οδος i̇||||||"),
        ({"name": "a", "email": "", "phone": ""}, "a||||"),
        ({"first_name": "a"}, "no_key"),
    ],
)
def test_canonical_key_hashes_available_identity_columns(spark, row, hashed):
    df = create_df(spark, [row], ", ".join(f"{name} STRING" for name in row))
    assert shaping.key_records(df).first()["canonical_key"] == sha256(hashed)


def test_flatten_handles_deep_nesting_and_name_collisions(spark):
    schema = (
        "a_b INT, a STRUCT<b: DOUBLE, `c.d`: ARRAY<STRUCT<e: STRUCT<f: DATE>, g: ARRAY<INT>>>>, "
        "m MAP<STRING, INT>"
    )
    nested = [{"e": {"f": date(2000, 1, 2)}, "g": [1, None]}, {"g": [9]}]
    rows = [
        (1, {"b": 0.5, "c.d": nested}, [("k", 1)]),
        (None, {"b": float("nan"), "c.d": []}, []),
    ]
    flat_df = shaping.flatten(create_df(spark, rows, schema))
    assert flat_df.columns == ["a_b", "a_b_2", "a_c.d_e_f", "a_c.d_g", "m"]
    assert_rows(
        flat_df,
        [(1, "0.5", "2000-01-02", "[1,null]", '{"k":1}'), (None, "", "", "", "")],
    )


def test_stringified_profiles_round_trip_through_json(spark, data_dir):
    def drop_null_fields(json_text):
        options = {
            "object_hook": lambda obj: {k: v for k, v in obj.items() if v is not None}
        }
        return repr(json.loads(json_text or "null", **options))

    nested_columns = ("account", "addresses", "tags")
    assert_rows(
        [
            (
                row["profile_id"],
                *(drop_null_fields(row[name]) for name in nested_columns),
            )
            for row in to_dicts(feeds.stringify_nested(spark, data_dir))
        ],
        [
            (
                row["profile_id"],
                *(drop_null_fields(json.dumps(row[name])) for name in nested_columns),
            )
            for row in read_table_rows(data_dir, "member_profiles")
        ],
    )


def test_harmonized_profiles(spark, data_dir):
    def build_expected_row(row):
        strings = {
            name: "" if v is None or v != v else str(v) for name, v in row.items()
        }
        normalized = {name: value.lower().strip(" ") for name, value in strings.items()}
        names = [
            normalized[name]
            for name in ("full_name", "fname", "lname", "email_address")
        ]
        contact = (
            strings["e_mail"],
            normalized["phone_number"],
            strings["mobile"],
            strings["birth_date"],
        )
        details = strings["score"], strings["visits"], normalized["opted_in"]
        return row["profile_id"], *names, *contact, *details

    harmonized_df = feeds.harmonize_profiles(spark, data_dir)
    profiles = read_table_rows(data_dir, "member_profiles")
    assert_rows(
        harmonized_df.drop("ingest_timestamp"), map(build_expected_row, profiles)
    )
    assert harmonized_df.select("ingest_timestamp").dropna().distinct().count() == 1


def test_ingest_timestamps_parse_as_utc_or_null(spark):
    expected_ts = datetime(2025, 3, 9, 2, 30, 59, tzinfo=UTC)
    valid = ["2025-03-09 02:30:59", "2025-03-09T02:30:59.9999999999"]
    invalid = [
        None,
        "",
        "2025-03-09",
        "2025-02-30 00:00:00",
        "2025-03-09 24:00:00",
        "2025-3-9 2:30:59",
    ]
    invalid += [" 2025-03-09 02:30:59", "2025-03-09 02:30:59Z", "2025-03-09 02:30:59\n"]
    df = create_df(spark, zip(valid + invalid), "`Ingest-Timestamp` STRING")
    assert_rows(
        shaping.conform_for_load(df), [(expected_ts,)] * 2 + [(None,)] * len(invalid)
    )


def test_cleaning_and_truncation_operate_on_code_points(spark):
    # Synthetic, deliberately corrupted text.
    special_chars = "x".join(
        map(chr, [*range(0xA1), 0x180E, 0x200B, 0x2028, 0x3000, 0xFEFF])
    )
    values = [special_chars, "a \x00 b\x0bc", "📇" * 10_001]
    values += [" " * 9_999 + "ab", "a" + " " * 9_000 + "b"]
    df = create_df(spark, zip(values), "v STRING")
    assert_rows(
        quality.clean_columns(df), [(plain_readers.clean_text(v),) for v in values]
    )
    assert_rows(
        quality.sanitize_columns(df),
        [(plain_readers.clean_text(v[:10_000]),) for v in values],
    )
    stripped_df = df.select(text.strip("v", text.WHITE_SPACE_OR_SEPARATOR))
    assert_rows(stripped_df, [(value.strip(),) for value in values])


def test_required_fields_must_be_truthy(spark):
    rows = [
        (None,) * 4,
        ("", -0.0, False, []),
        ("0", float("nan"), True, [None]),
        (" ", 1, True, [1]),
    ]
    df = create_df(spark, rows, "s STRING, n DOUBLE, b BOOLEAN, l ARRAY<INT>")
    valid_df, rejected_df = quality.split_valid(df, ["l", "s", "n", "b"])
    assert_rows(valid_df.select("s"), [("0",), (" ",)])
    assert_rows(rejected_df.select("missing_fields"), [(["l", "s", "n", "b"],)] * 2)
    assert quality.split_valid(df)[0].count() == 4
    assert quality.split_valid(df, ["absent"])[0].isEmpty()


def test_deduplicate_keeps_whole_rows_regardless_of_input_order(spark):
    rows = [("k", "b", None), ("k", "a", "z"), ("k", "b", "a"), ("j", None, None)]
    schema = "canonical_key STRING, `x y` STRING, z STRING"
    for input_rows in (rows, rows[::-1]):
        deduplicated_df = dedup.deduplicate(create_df(spark, input_rows, schema))
        assert_rows(deduplicated_df, [("k", "a", "z", 3), ("j", None, None, 1)])


@pytest.mark.parametrize(
    ("tariff", "costs"),
    [
        (Tariff(), [1, 1, 2, 10, 10]),
        (Tariff(3, 250), [3, 3, 6, 9, 9]),
        (Tariff(0), [1] * 5),
    ],
)
def test_cost_is_based_on_clamped_limit(spark, tariff, costs):
    limits_df = create_df(spark, zip([1, 100, 101, 1_000, 2**31 - 1, None]), "n INT")
    assert_rows(limits_df.select(tariff.cost(limits_df["n"])), zip([*costs, None]))
