"""Tests that retrieval matches exhaustive BM25 and that only contaminated documents are flagged."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from sensorlake.llm.block_max import K1, B, BlockMaxIndex
from sensorlake.llm.decontamination import (
    LeakSpec,
    find_leaks,
    flag_leaks,
    split_question_answer,
)
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    encode_valid_rows,
    generate_text,
    with_edge_case_rows,
)

BENCHMARK_SCHEMA = "item_id long, question string, answer string"
BENCHMARK_ITEMS = [
    (n, generate_text(n, 30) + "?", generate_text(50 + n, 10)) for n in range(20)
]
BENCHMARK_ITEMS += [
    (20, generate_text(20, 300), None),
    (21, None, None),
    (22, "?!", ""),
    BENCHMARK_ITEMS[0],
]


def embed_in_text(seed: int, snippet: str) -> str:
    return f"{generate_text(seed, seed)} {snippet} {generate_text(1_000 + seed, 70)}"


@pytest.mark.parametrize("threshold", [0.05, 0.3, 0.7])
def test_block_max_wand_matches_exhaustive_bm25(threshold):
    rng = random.Random(4)
    terms = range(60)
    zipf_weights = [1 / rank for rank in range(1, 61)]
    entries = [
        list(terms),
        *(rng.choices(terms, zipf_weights, k=rng.randint(1, 25)) for _ in range(70)),
    ]
    queries = [
        set(rng.choices(terms, zipf_weights, k=rng.randint(0, 40))) for _ in range(200)
    ]
    mean_length = sum(map(len, entries)) / len(entries)

    def compute_bm25_weights(entry):
        for term, term_freq in Counter(entry).items():
            doc_freq = sum(term in other for other in entries)
            idf = math.log(1 + (len(entries) - doc_freq + 0.5) / (doc_freq + 0.5))
            yield term, idf * term_freq / (
                term_freq + K1 * (1 - B + B * len(entry) / mean_length)
            )

    expected = []
    for entry_id, weights in enumerate(
        dict(compute_bm25_weights(entry)) for entry in entries
    ):
        scores = [
            sum(weights.get(term, 0) for term in query) / sum(weights.values())
            for query in queries
        ]
        expected += [
            (query_id, entry_id, score)
            for query_id, score in enumerate(scores)
            if score >= threshold
        ]

    index = BlockMaxIndex(
        np.concatenate(entries), np.array([len(entry) for entry in entries])
    )
    query_terms = np.array(
        [(query_id, term) for query_id, query in enumerate(queries) for term in query]
    )
    hit_batches = index.search(*query_terms.T, threshold)
    assert_same_rows(
        [hit for hits in hit_batches for hit in zip(*(a.tolist() for a in hits))],
        expected,
    )


@pytest.mark.parametrize("index_bytes", [1 << 24, 3_000])
def test_detects_leaks_regardless_of_position_and_formatting(spark, index_bytes):
    item_texts = [f"{question} {answer}" for _, question, answer in BENCHMARK_ITEMS]
    snippets = [
        item_texts[0],
        item_texts[1].upper().replace(" ", " —\n"),
        replace_words(item_texts[2], 15),
        BENCHMARK_ITEMS[3][1],
        BENCHMARK_ITEMS[20][1],
        " ".join(sorted(item_texts[4].split())),
        BENCHMARK_ITEMS[5][2],
    ]
    rows = with_edge_case_rows(
        embed_in_text(100 + 9 * n, text) for n, text in enumerate(snippets)
    )
    spec = LeakSpec(max_index_bytes=index_bytes)
    leaks_df = find_leaks(
        make_documents_df(spark, rows),
        frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA),
        spec,
    )
    assert_same_rows(
        leaks_df.drop("bm25"),
        [
            (rows[0][0], 0, 1.0, 1.0, 1.0),
            (rows[1][0], 1, 1.0, 1.0, 1.0),
            (rows[2][0], 2, 39 / 40, 29 / 30, 1.0),
            (rows[3][0], 3, 0.75, 1.0, 0.0),
            (rows[4][0], 20, 1.0, 1.0, None),
        ],
    )


def test_detects_question_without_long_answer_unless_generic(spark):
    distinctive = generate_text(30, 20)
    generic = "Which of these is true?"
    items = [
        *BENCHMARK_ITEMS,
        (30, distinctive, generate_text(31, 40)),
        (31, generic, generate_text(32, 150)),
    ]
    truncated = " ".join(distinctive.split()[:10])
    snippets = [
        distinctive,
        replace_words(distinctive, 9),
        truncated,
        generic,
        f"{generic} {generate_text(32, 150)}",
    ]
    rows = [(n, embed_in_text(200 + n, text)) for n, text in enumerate(snippets)]
    leaks_df = find_leaks(
        make_documents_df(spark, rows), frame(spark, items, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "question_overlap", "answer_overlap"),
        [(0, 30, 1.0, 0.0), (1, 30, 0.95, 0.0), (4, 31, 1.0, 1.0)],
    )


def test_detects_item_at_every_passage_offset(spark):
    rows = [
        (n, f"{generate_text(900, n)} {BENCHMARK_ITEMS[7][1]} {BENCHMARK_ITEMS[7][2]}")
        for n in range(200)
    ]
    leaks_df = find_leaks(
        make_documents_df(spark, rows), frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert_same_rows(
        leaks_df.select("doc_id", "item_id", "bm25"), [(n, 7, 1.0) for n in range(200)]
    )


@pytest.mark.parametrize("items", [[], BENCHMARK_ITEMS[21:23]])
def test_flags_no_documents_when_benchmark_has_no_words(spark, items):
    rows = with_edge_case_rows([])
    flags_df = flag_leaks(
        make_documents_df(spark, rows), frame(spark, items, BENCHMARK_SCHEMA)
    )
    expected = [(doc_id, False, None) for doc_id, _ in encode_valid_rows(rows)]
    assert_same_rows(flags_df.select("doc_id", "contaminated", "item_id"), expected)


def test_empty_corpus_returns_no_rows(spark):
    assert flag_leaks(
        make_documents_df(spark, []), frame(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()


def test_splits_last_sentence_as_answer(spark):
    qa_pairs = [
        ("One. Is 2.5 more? ", "Yes, by 1.5."),
        ("Sum\n", "42 "),
        ("Just one.", ""),
    ]
    rows = [(n, question + answer) for n, (question, answer) in enumerate(qa_pairs)] + [
        (3, None)
    ]
    items_df = split_question_answer(frame(spark, rows, "item_id long, text string"))
    assert_same_rows(items_df.drop("item_id"), [*qa_pairs, (None, None)])
