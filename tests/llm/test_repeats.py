"""Test repeated byte and phrase removal against a brute-force reference."""

import os
from collections import Counter
from itertools import compress, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorlake.llm.repeated_bytes import remove_repeated_bytes
from sensorlake.llm.repeated_phrases import remove_repeated_phrases
from sensorlake.llm.suffix_array import adjacent_common_prefixes, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    encode_valid_rows,
    generate_text,
    with_edge_case_rows,
)

PASSAGE = generate_text(1, 70)
BASE = generate_text(2, 400)
BOUNDARY_TEXT = "".join(
    character for character in generate_text(3, 200) if character.isascii()
)
ROWS = with_edge_case_rows(
    [
        *(
            f"{generate_text(100 + n, n % 30)} {PASSAGE}\n{generate_text(200 + n, n % 7)}"
            for n in range(60)
        ),
        *[
            BASE,
            BASE,
            replace_words(BASE, 90, 250),
            BASE.replace(" ", " \n"),
            BASE.upper(),
        ],
        *[
            f"{generate_text(4, 80)} | {generate_text(4, 80)}",
            "ab " * 700,
            "x" * 400,
            "y" * 401,
            "é" * 1_500,
        ],
        *[
            f"<{BOUNDARY_TEXT[:400]}>",
            f"[{BOUNDARY_TEXT[:400]}]",
            f"<{BOUNDARY_TEXT[500:899]}>",
            f"[{BOUNDARY_TEXT[500:899]}]",
        ],
        *[
            generate_text(5, 13),
            generate_text(5, 13) + " more",
            generate_text(6, 12),
            generate_text(6, 12) + " more",
        ],
    ]
)
DUPLICATE_ID_ROWS = [*ROWS, (ROWS[0][0], BASE), (ROWS[0][0], "short")]
UNIQUE_ID_ROWS = list(dict(ROWS).items())
# Each case is (operator, input rows, window size, maximum text size per anchor).
DEDUP_CASES = {
    "bytes": (remove_repeated_bytes, DUPLICATE_ID_ROWS, 400, 1 << 20),
    "crowded bytes": (remove_repeated_bytes, UNIQUE_ID_ROWS, 50, 1_000),
    "no bytes": (remove_repeated_bytes, [], 400, 1 << 20),
    "words": (remove_repeated_phrases, UNIQUE_ID_ROWS, 13, 1 << 18),
    "crowded words": (remove_repeated_phrases, DUPLICATE_ID_ROWS, 13, 200),
    "no words": (remove_repeated_phrases, [], 13, 1 << 18),
}


@pytest.fixture(scope="module")
def results(side_by_side):
    def run_case(session, case):
        remove, rows, *args = DEDUP_CASES[case]
        return remove(make_documents_df(session, rows), *args).collect()

    return side_by_side(run_case)


def build_coverage_mask(size: int, width: int, starts) -> np.ndarray:
    mask = np.zeros(size, bool)
    for start in starts:
        mask[start : start + width] = True
    return mask


def get_sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"b", b"\xff", b"aaaaaaa", b"abab"]), max_size=40
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(parts):
    text = b"".join(parts)
    data = np.frombuffer(text, np.uint8)
    order = suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]])) for a, b in pairwise(order)
    ]
    assert adjacent_common_prefixes(data, order)[1:].tolist() == expected_lcp


@pytest.mark.parametrize("case", ["bytes", "crowded bytes", "no bytes"])
def test_removes_repeated_bytes(results, case):
    _, rows, width, _ = DEDUP_CASES[case]
    counts = Counter(
        window
        for _, text in encode_valid_rows(rows)
        for window in get_sliding_windows(text, width)
    )
    expected = []
    for doc_id, text in encode_valid_rows(rows):
        starts = (
            start
            for start, window in enumerate(get_sliding_windows(text, width))
            if counts[window] > 1
        )
        removed_mask = build_coverage_mask(len(text), width, starts)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removed_mask.item)
            if is_removed
        ]
        spans = [(run[0], run[-1] + 1) for run in runs]
        expected.append(
            (doc_id, len(text), spans, bytes(compress(text, ~removed_mask)))
        )
    assert_same_rows(results[case].result(), expected)


@pytest.mark.parametrize("case", ["words", "crowded words", "no words"])
def test_removes_repeated_phrases(results, case):
    _, rows, width, _ = DEDUP_CASES[case]
    first_doc_by_ngram, expected = {}, []
    for doc_id, text in sorted(encode_valid_rows(rows)):
        words = tuple(text.split())
        first_ids = [
            first_doc_by_ngram.setdefault(ngram, doc_id)
            for ngram in get_sliding_windows(words, width)
        ]
        removed_mask = build_coverage_mask(
            len(words),
            width,
            (start for start, first_id in enumerate(first_ids) if first_id < doc_id),
        )
        deduped_text = b" ".join(compress(words, ~removed_mask)).decode()
        expected.append((doc_id, len(words), int(removed_mask.sum()), deduped_text))
    assert_same_rows(results[case].result(), expected)


@pytest.mark.parametrize("remove", [remove_repeated_bytes, remove_repeated_phrases])
def test_rejects_zero_window_size(spark, remove):
    with pytest.raises(ValueError):
        remove(make_documents_df(spark, []), 0)
