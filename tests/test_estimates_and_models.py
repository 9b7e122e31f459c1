"""Test approximate aggregates against exact results, and models against held-out data."""

import json
import random
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from statistics import mean, median

import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Observation
from pyspark.sql import functions as F

from recordhub.models import abuse, charsets, duplicates
from recordhub.operators import profiling
from recordhub.queries import (
    feeds,
    feeds_sql,
    files,
    master,
    master_sql,
    models,
    usage,
    usage_sql,
)
from recordhub.sources import scan
from recordhub.sources.tables import read_tables
from tests import plain_readers
from tests.odd_tables import LOOKUP, SEARCH, generate_edge_case_tables
from tests.support import (
    assert_rows,
    bag,
    to_dicts,
    create_drop_folder,
    measure_peak_memory,
    run_sql,
    get_sample_data_dir,
    read_table_rows,
    write_tables,
)


def near(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_approx_distinct_people_per_source(spark, data_dir):
    exact = {
        r["source_name"]: r
        for r in to_dicts(run_sql(data_dir, feeds_sql.EXACT_DISTINCT_PEOPLE))
    }
    estimates = {
        r["source_name"]: r
        for r in to_dicts(feeds.approx_distinct_people(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for name, row in estimates.items():
        assert row["n_rows"] == exact[name]["n_rows"]
        assert near(row["approx_people"], exact[name]["people"])


def test_duplicates_do_not_change_high_cardinality_estimate(spark):
    keyed_df = spark.range(200_000).selectExpr(
        "string(id % 3) source_name", "string(id) canonical_key"
    )
    duplicated_df = keyed_df.union(
        keyed_df.filter("canonical_key LIKE '%7'")
    ).repartition(5)
    baseline, with_duplicates = (
        bag(profiling.estimate_distinct_identities(df).drop("n_rows"))
        for df in (keyed_df, duplicated_df)
    )
    assert baseline == with_duplicates
    assert all(
        near(n, 200_000 if kind == "total" else 200_000 / 3) for kind, _, n in baseline
    )


def test_match_count_estimates_are_exact_for_small_table(spark, data_dir):
    exact = run_sql(data_dir, master_sql.COUNT_MATCHES)
    assert_rows(master.estimate_match_counts(spark, data_dir), exact)


def test_latency_percentiles_are_within_rank_error_bound(spark, data_dir):
    exact = {
        row[:2]: row[2] for row in bag(run_sql(data_dir, usage_sql.SORTED_LATENCIES))
    }
    estimates = {
        row[:2]: row[2:] for row in bag(usage.latency_percentiles(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    for group, (n_calls, *percentiles) in estimates.items():
        assert n_calls == len(exact[group])
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(exact[group], value) + 1,
                bisect_right(exact[group], value) + 1,
            )
            assert any(
                abs(rank - quantile * n_calls) <= 0.005 * n_calls + 1 for rank in ranks
            )


def test_frequent_lookup_keys(spark, data_dir):
    exact = dict(bag(run_sql(data_dir, usage_sql.EXACT_LOOKUP_COUNTS)).keys())
    total = sum(exact.values())
    expected = [(key, n, total) for key, n in exact.items() if n >= 0.005 * total]
    assert expected
    assert_rows(usage.frequent_lookup_keys(spark, data_dir), expected)


def test_rolling_active_users(spark, data_dir):
    exact = {
        row[:2]: row[2:] for row in bag(run_sql(data_dir, usage_sql.EXACT_ACTIVE_USERS))
    }
    estimates = {
        row[:2]: row[2:] for row in bag(usage.rolling_active_users(spark, data_dir))
    }
    assert estimates.keys() == exact.keys()
    assert all(all(map(near, estimates[day], exact[day])) for day in exact)


def test_duplicate_model_is_accurate_without_label_leakage(spark, data_dir, tmp_path):
    pairs = read_table_rows(data_dir, "match_reviews")
    scored_df = models.duplicate_match_model(spark, data_dir)
    predictions = {row["review_id"]: row["is_match"] for row in to_dicts(scored_df)}
    eval_pairs = [
        pair for pair in pairs if pair["held_out"] and pair["same_person"] is not None
    ]
    assert (
        mean(
            predictions[pair["review_id"]] == pair["same_person"] for pair in eval_pairs
        )
        >= 0.95
    )

    flipped_pairs = [
        p | {"same_person": not p["same_person"]} if p["held_out"] else p for p in pairs
    ]
    flipped_dir = write_tables(
        tmp_path,
        match_reviews=flipped_pairs,
        contact_feed=read_table_rows(data_dir, "contact_feed"),
    )
    assert_rows(models.duplicate_match_model(spark, flipped_dir), scored_df)


def test_duplicate_model_scores_match_after_save_and_load(spark, data_dir, tmp_path):
    tables = read_tables(spark, data_dir, "match_reviews", "contact_feed")
    features_df = duplicates.pair_features(*tables).dropna().checkpoint()
    model = duplicates.train(features_df)
    model.save(str(tmp_path / "model"))
    loaded_model = LogisticRegressionModel.load(str(tmp_path / "model"))
    assert_rows(
        duplicates.score(loaded_model, features_df),
        duplicates.score(model, features_df),
    )


def test_scores_pairs_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    field_exprs = (
        f"string(id div 2) AS {name}"
        for name in "name email phone dob company city".split()
    )
    feed_df = spark.range(41).selectExpr("id AS row_id", *field_exprs)
    pairs_df = spark.range(40).selectExpr(
        "id AS left_row_id", "id + 1 AS right_row_id", "id % 2 = 0 AS same_person"
    )
    features_df = duplicates.pair_features(pairs_df, feed_df)
    scored_df = duplicates.score(duplicates.train(features_df), features_df)
    assert_rows(
        scored_df.select("left_row_id", "is_match"),
        [(i, i % 2 == 0) for i in range(40)],
    )


def test_column_role_model_is_accurate_on_held_out_files(spark, data_dir):
    held_out = to_dicts(models.column_role_model(spark, data_dir).filter("held_out"))
    assert len(held_out) >= 30
    assert mean(row["predicted_role"] == row["header_role"] for row in held_out) >= 0.85


def test_renaming_held_out_headers_does_not_change_predictions(
    spark, data_dir, tmp_path
):
    raw_files = read_table_rows(data_dir, "raw_files")
    for row in raw_files:
        if row["arrived_at"].day >= 21:
            header, newline, body = row["content"].partition(b"\n")
            row["content"] = (
                header.replace(b"e", b"q").replace(b"E", b"q") + newline + body
            )
    input_dirs = data_dir, write_tables(tmp_path, raw_files=raw_files)
    before_df, after_df = (
        models.column_role_model(spark, input_dir) for input_dir in input_dirs
    )
    assert bag(before_df) != bag(after_df)
    assert_rows(before_df.drop("header_role"), after_df.drop("header_role"))


def test_latency_model_beats_median_baseline_without_label_leakage(
    spark, data_dir, tmp_path
):
    logs = [
        r
        for r in read_table_rows(data_dir, "usage_logs")
        if r["created_at"] and r["response_time_ms"]
    ]
    train_logs = [row for row in logs if row["created_at"] < datetime(2025, 3, 1)]
    baseline_ms = median(row["response_time_ms"] for row in train_logs)
    predictions_df = models.latency_model(spark, data_dir)
    rows = to_dicts(predictions_df)
    median_abs_error = median(
        abs(row["predicted_ms"] - row["response_time_ms"]) for row in rows
    )
    assert (
        median_abs_error
        <= median(abs(baseline_ms - row["response_time_ms"]) for row in rows) / 3
    )

    masked_logs = [
        r | {"response_time_ms": 1}
        for r in logs
        if r["created_at"] >= datetime(2025, 3, 1)
    ]
    masked_predictions_df = models.latency_model(
        spark, write_tables(tmp_path, usage_logs=train_logs + masked_logs)
    )
    assert_rows(
        masked_predictions_df.drop("response_time_ms"),
        predictions_df.drop("response_time_ms"),
    )


@pytest.mark.parametrize("days_earlier", [0, 20])
def test_latency_model_handles_edge_case_or_empty_training_data(
    spark, tmp_path, days_earlier
):
    logs = [row for row in generate_edge_case_tables(seed=1)["usage_logs"] if row[-1]]
    logs = [(*row[:-1], row[-1] - timedelta(days_earlier)) for row in logs]
    rows = to_dicts(
        models.latency_model(spark, write_tables(tmp_path, usage_logs=logs))
    )
    assert rows and all(0 <= row["predicted_ms"] < float("inf") for row in rows)


def test_usage_anomalies_flags_only_injected_abuse(spark, tmp_path):
    rng, calls = random.Random(1), []

    def add_call(user_id, day, hour, endpoint, n_records, **params):
        created_at = datetime(2025, 1, day, hour, rng.randrange(60))
        calls.append(
            (
                len(calls),
                user_id,
                endpoint,
                json.dumps(params),
                n_records,
                1,
                10,
                created_at,
            )
        )

    for user_id in range(100):
        for _ in range(rng.randrange(5, 30)):
            day, hour = rng.randrange(1, 20), rng.randrange(8, 18)
            add_call(user_id, day, hour, SEARCH, rng.randrange(100), offset=0)
    for page in range(12):
        add_call(1, 5, 9, SEARCH, 1_000, offset=page * 1_000)
    for i in range(200):
        add_call(2, 1 + i % 10, 10, LOOKUP, 1, key=str(i))
        add_call(3, 25, 3, SEARCH, 0, offset=0)
    users = [(user_id, "n", f"u{user_id}", False, None) for user_id in range(100)]

    input_dir = write_tables(tmp_path, usage_logs=calls, users=users)
    scored_df = models.usage_anomalies(spark, input_dir)
    flagged_df = scored_df.filter("is_flagged").select("user_id", "suspicion")
    assert_rows(flagged_df, [(1, "scraping"), (2, "scraping"), (3, "leaked_key")])


def test_abuse_model_per_class_recall_on_held_out_reviews(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    scored_df = models.abuse_model(spark, sample_dir)
    predictions = dict(scored_df.select("user_id", "predicted_verdict").collect())
    held_out = [
        row for row in read_table_rows(sample_dir, "abuse_reviews") if row["held_out"]
    ]
    for verdict in abuse.VERDICTS:
        correct = [
            predictions[row["user_id"]] == verdict
            for row in held_out
            if row["verdict"] == verdict
        ]
        assert mean(correct) >= 0.8


# Synthetic person and place names, grouped by the charsets used to encode them.
WORDS_BY_CHARSETS = {
    ("windows-1252", "cp850", "mac-roman"): (
        "José Müller Zoë François Peña Søren Köln Málaga Genève"
    ),
    ("windows-1250", "iso-8859-2"): (
        "Łukasz Dvořák Šimon Wiśniewski Gdańsk Plzeň Győr Dąbrowa Žilina"
    ),
    ("windows-1251", "koi8-r", "cp866", "iso-8859-5"): (
        "Иван Петрова Москва Ольга Сергей Казань Юрий"
    ),
    ("windows-1253",): "Γιώργος Μαρία Αθήνα Νίκος Ελένη Πάτρα Δημήτρης",
    ("windows-1254",): "Ayşe Yılmaz İzmir Doğan Şahin Çağla Muğla",
    ("windows-1255",): "דוד שרה חיפה משה רחל ירושלים",
    ("shift_jis", "euc-jp"): "山田 さくら 東京 鈴木 ゆうき 大阪 タナカ",
    ("gbk",): "王伟 李娜 北京 张敏 上海 刘洋",
    ("euc-kr",): "김민준 이서연 서울 박지훈 부산",
}


def test_detects_legacy_encodings_using_unicode_reference_files(spark, tmp_path):
    rng, contents, texts = random.Random(1), {}, {}

    def generate_csv(words):
        return "".join(",".join(rng.sample(words.split(), 3)) + "\n" for _ in range(12))

    for encodings, words in WORDS_BY_CHARSETS.items():
        contents[f"example of {encodings[0]}.csv"] = generate_csv(words)
        for encoding in encodings:
            texts[encoding] = generate_csv(words)
            contents[f"{encoding}.csv"] = texts[encoding].encode(encoding)
    drop_folder = create_drop_folder(spark, tmp_path / "in", contents)
    scan.transcode(
        drop_folder.with_encodings(charsets.choose_encodings(drop_folder)),
        str(tmp_path / "out"),
    )
    assert {
        encoding: (tmp_path / "out" / f"{encoding}.csv").read_text()
        for encoding in texts
    } == texts


def test_spelling_heuristics_detect_encoding_without_reference_files(spark, tmp_path):
    texts = {"windows-1252": "José Müller,Köln\n", "koi8-r": "Иван Петров,Москва\n"}
    drop_folder = create_drop_folder(
        spark,
        tmp_path,
        {f"{encoding}.csv": text.encode(encoding) for encoding, text in texts.items()},
    )
    detected_df = charsets.choose_encodings(drop_folder).select("file_name", "encoding")
    assert_rows(detected_df, [(f"{encoding}.csv", encoding) for encoding in texts])


def test_invalid_byte_does_not_change_detected_encoding(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    results = models.guess_legacy_charsets(spark, sample_dir), files.text_transcode(
        spark, sample_dir
    )
    assert_rows(*(df.select("file_name", "text_sha256") for df in results))


def test_held_out_legacy_file_keys_match_correctly_decoded_text(spark):
    sample_dir = get_sample_data_dir("sf0.1")
    file_matches = []
    keys = {
        row["canonical_key"]
        for row in to_dicts(files.consolidate_legacy_folder(spark, sample_dir))
    }
    for row in read_table_rows(sample_dir, "legacy_files"):
        if row["held_out"] and row["declared_charset"] in {
            *charsets.LEGACY_CHARSETS
        } - {"latin-1"}:
            text = row["content"].decode(row["declared_charset"])
            records = plain_readers.read(row["file_name"], text.encode()).keyed()
            file_matches.append({record["canonical_key"] for record in records} <= keys)
    assert len(file_matches) > 200 and mean(file_matches) >= 0.98


@pytest.mark.parametrize("encoding", ["koi8-r", "utf-16"])
def test_profiles_entire_large_file_with_bounded_memory(
    spark, tmp_path, monkeypatch, encoding
):
    content = "".join(f"{n:020},Иван{n % 20_000}\n" for n in range(300_000)).encode(
        encoding
    )
    drop_folder = create_drop_folder(spark, tmp_path, {"long.csv": content})
    profiles_df = charsets._decode_with_candidates(drop_folder, ["koi8-r"]).filter(
        "encoding IS NOT NULL"
    )
    assert_rows(profiles_df.selectExpr("pairs['Ив']", "size(pairs)"), [(20_000, 14)])

    monkeypatch.setattr(charsets, "flat_map", lambda df, func, *args: func)
    profile_file = charsets._decode_with_candidates(drop_folder, ["koi8-r"])
    assert (
        measure_peak_memory(lambda: list(profile_file("long.csv", None, 0)))
        < len(content) / 2
    )
