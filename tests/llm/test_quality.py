"""Held-out accuracy of co-training. Low-quality texts and toxic words are synthetic test data."""

from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sensorlake.llm.cue_words import learn_cue_words, term_hashes
from sensorlake.llm.quality import CoTrainingSpec, co_train
from sensorlake.llm.recipe import train_quality_model
from tests.building import frame
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    generate_text,
    with_edge_case_rows,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int"
EDGE_CASE_LABELS = [(-5, 1), (-2, None), (None, 0), (77, 0), (7, 1), (7, 1)]


def compute_accuracy(model, df, label_col) -> float:
    return (
        model.score(df).agg(F.avg((F.col("keep") == label_col).cast("int"))).first()[0]
    )


def test_co_training_improves_accuracy_on_unseen_source(spark):
    def make_row(doc_id: int) -> tuple:
        text = generate_text(doc_id, 80)
        is_good = doc_id % 2 == 0
        if not is_good:
            # Labelled negatives are uppercase. Others repeat one word, some from an unseen source.
            text = (
                text.upper()
                if doc_id % 4 == 1 or doc_id < 400
                else f"{text.split()[0]} " * 80
            )
        source = "unseen" if doc_id >= 1_200 else ("press" if is_good else "farm")
        return doc_id, text, "en", source, None

    corpus = frame(spark, map(make_row, range(1_600)), SCHEMA)
    labels = frame(
        spark, [(doc_id, 1 - doc_id % 2) for doc_id in range(400)], LABELS_SCHEMA
    )
    spec = CoTrainingSpec(rounds=2, pseudo_labels=400, confidence=0.9)
    baseline, co_trained = (
        co_train(corpus, labels, config) for config in (replace(spec, rounds=0), spec)
    )
    unseen_df = corpus.where("source = 'unseen'")
    is_good = F.col("doc_id") % 2 == 0
    assert min(co_trained.learnt.values()) > 0
    assert (
        compute_accuracy(baseline, unseen_df, is_good)
        < 0.95
        < compute_accuracy(co_trained, unseen_df, is_good)
    )


def test_held_out_accuracy_on_sample_corpus(spark, fleet):
    corpus, labels = (
        spark.read.parquet(f"{fleet}/../sf0.01/{name}.parquet")
        for name in ("documents", "labels")
    )
    model = train_quality_model(corpus, labels.where("doc_id % 2 = 0"))
    held_out = model.score(
        corpus.join(labels.where("doc_id % 2 = 1"), "doc_id")
    ).toPandas()
    assert ((held_out.quality_score >= 0.5) == (held_out.quality == 1)).mean() >= 0.97
    assert held_out.query("quality == 1 and toxic == 0").keep.mean() >= 0.97


def test_rejects_toxic_documents_regardless_of_quality(spark):
    def make_row(doc_id: int) -> tuple:
        text = generate_text(doc_id, 120)
        if doc_id % 5 == 0:
            text = replace_words(
                text, 9, 60, word=("Grumblewort!", "snarfle,", "(drongle)")[doc_id % 3]
            )
        return doc_id, text.upper() if doc_id % 7 == 0 else text, "en", "press", None

    corpus = frame(spark, map(make_row, range(700)), SCHEMA).withColumn(
        "toxic", F.lit("extra")
    )
    # Either label may be null while the other is set.
    label_rows = [
        (n, int(n % 7 > 0) if n % 11 else None, int(n % 5 == 0) if n % 13 else None)
        for n in range(500)
    ]
    spec = CoTrainingSpec({"quality": 1, "toxic": 0}, rounds=1)
    model = co_train(
        corpus, frame(spark, label_rows, f"{LABELS_SCHEMA}, toxic int"), spec
    )
    scored_df = model.score(corpus.where("doc_id >= 500"))
    assert_same_rows(
        scored_df.selectExpr(
            "doc_id", "quality_score > 0.5", "toxic_score > 0.5", "keep"
        ),
        [(n, n % 7 > 0, n % 5 == 0, n % 7 > 0 and n % 5 > 0) for n in range(500, 700)],
    )


def test_cue_words_require_min_precision_and_document_frequency(spark):
    negatives = ["Sure, mixed"] * 8 + ["rare " * 50, None]
    positives = ["mixed"] * 8 + ["plain"] * 82
    rows = [
        (text, label)
        for label, texts in enumerate([negatives, positives])
        for text in texts
    ]
    labelled_df = frame(spark, rows + [("sure", None)] * 30, "text string, tone int")
    [cues] = learn_cue_words(labelled_df, {"tone": 0.9}, most=10)
    assert cues.tolist() == term_hashes(pa.array(["sure"]))[1].tolist()


@pytest.mark.parametrize("verdicts", [[], EDGE_CASE_LABELS])
def test_keeps_all_edge_case_rows_without_negative_examples(spark, verdicts):
    rows = with_edge_case_rows([generate_text(1, 50)])
    null_column_types = {
        "lang": "string",
        "source": "string",
        "n_chars": "long",
        "quality_score": "string",
    }
    corpus = make_documents_df(spark, rows).withColumns(
        {n: F.lit(None).cast(t) for n, t in null_column_types.items()}
    )
    model = co_train(corpus, frame(spark, verdicts, LABELS_SCHEMA))
    assert_same_rows(
        model.score(corpus).select("doc_id", "keep"), [(row[0], True) for row in rows]
    )
    assert_same_rows(model.accepted(corpus), corpus)


def test_empty_corpus_returns_no_scores(spark):
    corpus = frame(spark, [], SCHEMA)
    assert (
        co_train(corpus, frame(spark, [(1, 1)], LABELS_SCHEMA)).score(corpus).isEmpty()
    )
