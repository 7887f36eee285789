"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from sensorlake.llm.components import connected_components
from sensorlake.llm.minhash import MinHashSpec
from sensorlake.llm.near_duplicates import near_duplicate_groups
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    encode_valid_rows,
    generate_text,
    with_edge_case_rows,
)

LONG = generate_text(1, 400).split()
BASE = generate_text(2, 150)
TEMPLATE = generate_text(3, 100)
ROWS = with_edge_case_rows(
    [
        *(" ".join(LONG[start : start + 100]) for start in range(200, 0, -8)),
        *(
            replace_words(BASE, position, position + 40, 149 - position)
            for position in range(100)
        ),
        *[
            BASE,
            BASE,
            BASE.replace("b", "B").replace(" ", "\t "),
            BASE.replace("é", "É"),
        ],
        # With four-word shingles, these pairs have Jaccard similarities of exactly 40/50 and 39/49.
        *[
            generate_text(4, 43),
            generate_text(4, 53),
            generate_text(5, 42),
            generate_text(5, 52),
            "two words",
            "Two  words",
        ],
    ]
)
# Pages from one template, each with exactly one near-duplicate. With a single LSH table, neither
# page of a pair is its bucket's minimum, so only the join on rare shingles can match them.
NEAR_DUPLICATE_TEXTS = [
    f"{TEMPLATE} {generate_text(10 + n // 2, 16)} {'end' * (n % 2)}" for n in range(80)
]
DEDUP_CASES = {
    "four words": (ROWS, MinHashSpec(shingle_words=4)),
    "five words": (ROWS, MinHashSpec()),
    "crowded buckets": (
        list(enumerate(NEAR_DUPLICATE_TEXTS)),
        MinHashSpec(halves=2, half_width=1, seed=1),
    ),
    "no rows": ([], MinHashSpec()),
}


@pytest.fixture(scope="module")
def results(side_by_side):
    def run_case(session, case):
        rows, spec = DEDUP_CASES[case]
        return near_duplicate_groups(make_documents_df(session, rows), spec).collect()

    return side_by_side(run_case)


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_shingles(text: bytes, width: int) -> set[tuple]:
    words = text.lower().split()
    starts = range(max(1, len(words) - width + 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


@pytest.mark.parametrize("case", DEDUP_CASES)
def test_groups_match_brute_force_jaccard(results, case):
    rows, spec = DEDUP_CASES[case]
    shingles = {
        doc_id: get_shingles(text, spec.shingle_words)
        for doc_id, text in encode_valid_rows(rows)
    }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if shingles[a] & shingles[b]
        and 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])
    ]
    component_ids = find_connected_components(shingles, edges)
    ids = [doc_id for doc_id, _ in encode_valid_rows(rows)]
    expected = [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in ids
    ]
    assert_same_rows(results[case].result(), expected)


def test_false_negative_rate_is_negligible_at_threshold():
    assert MinHashSpec().miss_chance(0.8) < 1e-6
    assert MinHashSpec().miss_chance(0.1) > 0.999


def test_connected_components_on_long_path_and_star_graphs(spark):
    ids = random.Random(1).sample(range(-500, 500), 700)
    edges = [
        *zip(ids[:199], ids[1:200]),
        *((max(ids[200:]), node) for node in ids[200:650]),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    components_df = connected_components(
        frame(session, edges, "a long, b long").repartition(5)
    )
    component_ids = find_connected_components(ids, edges)
    assert_same_rows(
        components_df,
        [(node, root) for node, root in component_ids.items() if node != root],
    )
