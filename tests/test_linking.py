import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest

from recordhub.operators import components, linking, similar_names
from tests.support import LARGE_DATA_CONF, assert_rows, create_df, settings


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for char_a in a:
        prev_row, row = row, [row[0] + 1]
        for j, char_b in enumerate(b):
            row.append(
                min(row[-1] + 1, prev_row[j + 1] + 1, prev_row[j] + (char_a != char_b))
            )
    return row[-1]


@pytest.mark.parametrize("block_edges", [components.BLOCK_EDGES, 7])
def test_connected_components_of_chains_stars_and_rings(spark, block_edges):
    nodes = random.Random(1).sample(range(100_000), 1_500)
    chain = nodes[:800]
    star = nodes[800:1_400]
    ring = nodes[1_400:1_498]
    pair = nodes[1_498:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *pairwise(ring + ring),
        pair,
    ]
    with settings(spark, LARGE_DATA_CONF):
        labels_df = components.connected_components(
            create_df(spark, edges, "a INT, b INT"), block_edges
        )
        nodes_by_component = defaultdict(list)
        for node, component in labels_df.collect():
            nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain, star, ring, pair])
    )


def test_links_rows_only_on_valid_emails_and_phones(spark):
    rows = [
        (5, "A@x ", None),
        (3, "a@x", "0000000001"),
        (9, "b@x", " 0000000001"),
        (9, "b@x", " 0000000001"),
        (1, "no at", "123"),
        (2, "no at", "123"),
        (4, None, "0000000001\n"),
    ]
    clusters_df = linking.cluster_rows(
        create_df(spark, rows, "row_id BIGINT, email STRING, phone STRING")
    )
    assert_rows(
        clusters_df, [(5, 3, 3), (3, 3, 3), (9, 3, 3), (1, 1, 1), (2, 2, 1), (4, 4, 1)]
    )


@pytest.mark.parametrize("crowded_names", [10_000, 6, 0])
def test_similar_name_pairs_match_brute_force(spark, crowded_names):
    rng = random.Random(1)
    names = {"".join(rng.choices("ab📇", k=rng.randrange(1, 11))) for _ in range(450)}
    names |= {
        "x" * length + suffix
        for length in (126, 128, 129)
        for suffix in ("", "y", "yz")
    }
    rows = [("1900-01-01", name) for name in names] * 2
    rows += [
        ("1900-01-02", "a"),
        ("1900-01-01", ""),
        ("unknown", "a"),
        ("unknown", "b"),
    ]
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(names), 2))
    master_df = create_df(spark, rows, "dob STRING, name STRING")
    assert_rows(
        similar_names.find_similar_name_pairs(master_df, crowded_names),
        [
            ("1900-01-01", a, b, distance)
            for a, b, distance in distances
            if distance <= 2
        ],
    )


def test_shortening_names_preserves_all_matching_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_names, "_LONGEST_FOR_DELETIONS", 8)
    rng = random.Random(2)
    names = {"".join(rng.choices("a📇", k=rng.randrange(4, 12))) for _ in range(300)}
    distances = ((a, b, edit_distance(a, b)) for a, b in combinations(sorted(names), 2))
    master_df = create_df(
        spark, [("1900-01-01", name) for name in names], "dob STRING, name STRING"
    )
    assert_rows(
        similar_names.find_similar_name_pairs(master_df, 1),
        [
            ("1900-01-01", a, b, distance)
            for a, b, distance in distances
            if distance <= 2
        ],
    )


def test_large_block_of_long_names_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(3)
    original_close_pairs = similar_names._close_pairs
    candidate_counts = []

    def generate_letters(count):
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=count))

    def close_pairs_spy(left_df, right_df):
        aliased_df = right_df.selectExpr("signature", "name AS other")
        candidate_counts.append(
            left_df.join(aliased_df, "signature").filter("name != other").count()
        )
        return original_close_pairs(left_df, right_df)

    monkeypatch.setattr(similar_names, "_close_pairs", close_pairs_spy)
    prefix = generate_letters(250)
    suffix = generate_letters(20)
    names = [prefix + generate_letters(15) + suffix for _ in range(200)]
    rows = [("1900-01-01", name) for name in [*names, names[0] + "z"]]
    pairs_df = similar_names.find_similar_name_pairs(
        create_df(spark, rows, "dob STRING, name STRING")
    )
    assert_rows(pairs_df, [("1900-01-01", names[0], names[0] + "z", 1)])
    assert sum(candidate_counts) < 10 * len(names)
