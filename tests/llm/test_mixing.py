"""Tests that budgets match hand-computed values and samples are exact prefixes of seeded epochs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from sensorlake.llm.mixing import (
    Level,
    Mixture,
    sample_mixture,
    epoch_sort_key,
    leaf_budgets,
)
from tests.building import frame
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import CONFLICTING_COLUMNS, generate_text

LEVELS = [
    Level("domain", {"web": 3, "books": 1}),
    Level("lang", {"en": 1, ("web", "en"): 2, "xx": 0}),
    Level("source"),
]
AVAILABLE_TOKENS = {
    ("web", "en", "a"): 50,
    ("web", "en", "b"): 5_000,
    ("web", "de", "a"): 400,
    ("web", "xx", "a"): 900,
    ("books", "en", "c"): 100,
    ("books", None, None): 300,
}


def corpus(spark, rows):
    schema = "doc_id long, text string, domain string, lang string, source string"
    return frame(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    )


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "budgets"),
    [
        # Siblings cover a leaf's shortfall, so both domains keep their weights.
        (1_200, 1, [50, 550, 300, 100, 200]),
        # The web domain exceeds its 75% share only once the books domain is exhausted.
        (2_400, 1, [50, 1_550, 400, 100, 300]),
        (2_400, 2, [100, 1_100, 600, 200, 400]),
        (10**9, 1, [50, 5_000, 400, 100, 300]),
    ],
)
def test_redistributes_shortfall_to_siblings_before_ancestors(
    spark, tokens, max_epochs, budgets
):
    rows = [(*leaf, n_tokens) for leaf, n_tokens in AVAILABLE_TOKENS.items()]
    token_counts_df = frame(
        spark, rows, "domain string, lang string, source string, n_tokens long"
    )
    budgets_df = leaf_budgets(
        token_counts_df, Mixture(LEVELS, tokens, max_epochs=max_epochs)
    )
    leaves = [leaf for leaf in AVAILABLE_TOKENS if "xx" not in leaf]
    expected = [(*leaf, budget) for leaf, budget in zip(leaves, budgets)]
    assert_same_rows(budgets_df.drop("documents", "supply"), expected)


def test_each_leaf_samples_a_prefix_of_its_epochs(spark):
    leaves = [*AVAILABLE_TOKENS, *[("web", "en", "b")] * 14]
    rows = [
        (n, generate_text(n, 1 + n % 23), *leaves[n % len(leaves)]) for n in range(400)
    ]
    rows += [rows[1], (400, generate_text(0, 20_000), *leaves[1])]
    invalid_rows = [
        (401, None, *leaves[0]),
        (402, " ", *leaves[0]),
        (None, "no id", *leaves[0]),
    ]
    docs_df = corpus(spark, rows + invalid_rows)
    mixture = Mixture(LEVELS, 3_001, max_epochs=3, seed=5)
    sampled = sample_mixture(docs_df, mixture).collect()
    assert sum(row.tokens_used for row in sampled) == 3_001

    epoch_keys = [
        docs_df.select("doc_id", epoch_sort_key(5, F.lit(epoch))) for epoch in range(3)
    ]
    epoch_keys, expected = [dict(sort_keys.collect()) for sort_keys in epoch_keys], []
    for leaf in AVAILABLE_TOKENS:
        remaining_tokens = sum(row.tokens_used for row in sampled if row[1:4] == leaf)
        leaf_docs = [
            (doc_id, len(text.split()))
            for doc_id, text, *path in rows
            if tuple(path) == leaf
        ]
        for epoch, sort_keys in enumerate(epoch_keys):
            for doc_id, n_tokens in sorted(
                leaf_docs, key=lambda doc: sort_keys[doc[0]]
            ):
                if remaining_tokens > 0:
                    expected.append(
                        (
                            doc_id,
                            *leaf,
                            epoch,
                            n_tokens,
                            min(n_tokens, remaining_tokens),
                        )
                    )
                remaining_tokens -= n_tokens
    assert_same_rows(sampled, expected)
    assert {row.epoch for row in sampled} == {0, 1, 2}
    assert_same_rows(sample_mixture(docs_df.repartition(7), mixture), sampled)
    assert to_sorted_rows(
        sample_mixture(docs_df, replace(mixture, seed=6))
    ) != to_sorted_rows(sampled)


def test_handles_empty_corpus_and_rejects_negative_weights(spark):
    assert sample_mixture(corpus(spark, []), Mixture(LEVELS)).isEmpty()
    with pytest.raises(ValueError):
        Level("source", {"a": -1})
