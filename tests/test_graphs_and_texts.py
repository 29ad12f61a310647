"""Test connected components and string similarity joins against brute-force results."""

import random
import string

import duckdb
import pytest
from pyspark.sql.functions import collect_list, sort_array

from pumpledger.operators.components import connected_components
from pumpledger.operators.similarity import candidate_pairs, similar_pairs
from tests.comparing import assert_rows_equal, create_df, collect_rows


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(10_000), 700)
    chain = nodes[:400]
    star = nodes[400:690]
    cycle = nodes[690:697]
    *pair, isolated_node = nodes[697:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
        *(pair, pair, pair[::-1], (isolated_node, isolated_node)),
    ]
    components_df = connected_components(create_df(spark, "here int, there int", edges))
    members = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")))
        .collect()
    )
    assert sorted(group for _, group in members) == sorted(
        map(sorted, (chain, star, cycle, pair))
    )
    assert all(component in group for component, group in members)


def test_empty_graph_has_no_components(spark):
    assert connected_components(
        create_df(spark, "here string, there string", [])
    ).isEmpty()


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return costs[-1]


def add_typos(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(4)):
        pos = rng.randint(0, len(text))
        text = text[:pos] + rng.choice(["", *"abcxyz"]) + text[pos + rng.randrange(2) :]
    return text


@pytest.mark.parametrize("max_edits", [1, 3])
def test_similar_pairs_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    stems = ["".join(rng.choices("abcdefgh", k=length)) for length in range(22)]
    stems += ["a" * 15, "ab" * 8, *(f"{stem}fillingstation" for stem in stems[:6])]
    texts = sorted({(rng.randrange(2), add_typos(rng, stem)) for stem in stems * 14})
    expected = [
        (key, left, right, distance)
        for key, left in texts
        for other_key, right in texts
        if key == other_key
        and left < right
        and abs(len(left) - len(right)) <= max_edits
        if (distance := edit_distance(left, right)) <= max_edits
    ]
    input_df = create_df(spark, "key int, text string", texts)
    assert_rows_equal(similar_pairs(input_df, ["key"], "text", max_edits), expected)


@pytest.mark.parametrize(
    "shape, letters", [("{}", 9), ("servicestation{}", 7), ("the{}garage", 7)]
)
def test_candidate_pairs_scale_near_linearly_for_hot_key(spark, shape, letters):
    def create_hot_key_df(size: int):
        rng = random.Random(size)
        stems = [
            "".join(rng.choices(string.ascii_lowercase, k=letters))
            for _ in range(size // 2)
        ]
        texts = {
            shape.format(stem)
            for stem in stems + [add_typos(rng, stem) for stem in stems]
        }
        return create_df(spark, "key int, text string", [(1, text) for text in texts])

    small_df = create_hot_key_df(1000)
    large_df = create_hot_key_df(4000)
    pair_counts = [
        candidate_pairs(df, ["key"], "text", 3).count() for df in (small_df, large_df)
    ]
    assert pair_counts[1] < 8 * pair_counts[0] and pair_counts[1] < 30 * 4000

    brute_force_sql = """
        SELECT a.key, a.text, b.text, levenshtein(a.text, b.text) AS edits
        FROM texts a, texts b WHERE a.text < b.text AND edits <= 3
    """
    expected = (
        duckdb.from_arrow(small_df.toArrow())
        .query("texts", brute_force_sql)
        .to_arrow_table()
    )
    assert_rows_equal(
        similar_pairs(small_df, ["key"], "text", 3), collect_rows(expected)
    )
