"""Tests that each pipeline stage drops the expected documents and each query covers all rows."""

from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import corpus_pipeline
from sensorlake.llm import queries, queries_sql
from sensorlake.llm.steps import stored
from tests.building import add_parquet_file
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    generate_text,
    with_edge_case_rows,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long, domain int",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
}
BENCHMARK_ITEM = f"{generate_text(900, 25)}? {generate_text(901, 9)}."
CLEAN_DOCS = {doc_id: generate_text(doc_id, 150) for doc_id in range(60)}
LOW_QUALITY_DOCS = {
    doc_id: generate_text(doc_id, 150).upper().replace(" ", "!! ")
    for doc_id in range(100, 130)
}
DUPLICATE_DOCS = {200: CLEAN_DOCS[1], 201: replace_words(CLEAN_DOCS[2], 70)}
CONTAMINATED_DOCS = {
    300: f"{generate_text(300, 60)} {BENCHMARK_ITEM} {generate_text(301, 60)}"
}
# Each query's input table and expected leading output columns.
RESULTS = {
    "suffix_array_dedup": ("documents", "doc_id n_bytes n_removed n_spans kept_sha256"),
    "minimax_shards": (
        "documents",
        "doc_id size text_crc32 law shard slot grown_shard",
    ),
    "benchmark_leaks": ("documents", "doc_id contaminated"),
    "seekable_token_files": ("documents", "doc_id start n_tokens ids_crc32"),
    "projected_neighbours": ("embeddings", "query_id rank vec_id score"),
    "page_main_text": ("pages", "page_id url text n_chars"),
    "repeated_phrase_dedup": ("documents", "doc_id n_words n_removed kept_sha256"),
    "minhash_near_dedup": ("documents", "doc_id n_shingles component_id kept"),
    "co_trained_quality": ("documents", "doc_id keep quality_score"),
}
EDGE_CASE_ROWS = with_edge_case_rows([])
EDGE_CASE_IDS = [doc_id for doc_id, _ in EDGE_CASE_ROWS]
# The edge-case IDs that each stage retains when no documents are labelled.
EXPECTED_EDGE_CASE_IDS = {
    "quality_filter": EDGE_CASE_IDS,
    "near_dedup": set(EDGE_CASE_IDS) - {None, EDGE_CASE_IDS[5]},
    "decontamination": EDGE_CASE_IDS,
    "token_output": EDGE_CASE_IDS[:-1],
}


def write_corpus(corpus_dir: str, texts: dict[int, str]) -> str:
    sources = {n: f"src{n % 3}" for n in texts if n}
    rows = [(n, text, "en", sources.get(n), len(text), 7) for n, text in texts.items()]
    tables = {
        "documents": rows + rows[:1],
        "labels": [(n, int(n in CLEAN_DOCS)) for n in texts if n % 3 and n < 200],
        "benchmark": [(1, BENCHMARK_ITEM)],
    }
    for name, table_rows in tables.items():
        add_parquet_file(
            f"{corpus_dir}/{name}.parquet",
            table_rows,
            StructType.fromDDL(SCHEMAS[name]),
        )
    return corpus_dir


@pytest.fixture(scope="module")
def results(side_by_side, fleet, tokenizer_file, tmp_path_factory):
    def run_case(session, case):
        if case in RESULTS:
            return getattr(queries, case)(session, fleet).toArrow()
        null_columns = dict.fromkeys(
            ["lang", "source", "n_chars"], F.lit(None).cast("string")
        )
        docs_df = make_documents_df(session, EDGE_CASE_ROWS).withColumns(null_columns)
        return (
            docs_df.columns,
            dict(corpus_pipeline.STAGES)[case](
                session, docs_df, empty_corpus_dir
            ).toArrow(),
        )

    empty_corpus_dir = write_corpus(str(tmp_path_factory.mktemp("bare")), {})
    return side_by_side(run_case)


@pytest.mark.parametrize("case", RESULTS)
def test_query_returns_expected_columns_and_rows(spark, results, fleet, case):
    table, columns = RESULTS[case]
    result = results[case].result()
    assert result.column_names[: len(columns.split())] == columns.split()
    assert len(result) == spark.read.parquet(f"{fleet}/{table}.parquet").count()
    if sql := getattr(queries_sql, case.upper(), None):
        with duckdb.connect() as connection:
            connection.sql(f"CREATE VIEW documents AS FROM '{fleet}/documents.parquet'")
            assert_same_rows(result, connection.sql(sql).to_arrow_table())


@pytest.mark.parametrize("case", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(results, case):
    columns, result = results[case].result()
    assert case == "token_output" or result.column_names == columns
    retained_ids = result["doc_id"].to_pylist()
    if case == "source_mixing":
        assert EDGE_CASE_IDS[7] in retained_ids and not {
            None,
            *EDGE_CASE_IDS[:4],
        } & set(retained_ids)
    else:
        assert Counter(retained_ids) == Counter(EXPECTED_EDGE_CASE_IDS[case])


def test_each_stage_retains_expected_documents(spark, at, tokenizer_file):
    corpus_dir = write_corpus(
        at("corpus"), CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_DOCS | CONTAMINATED_DOCS
    )
    docs_df = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = stored(stage(spark, docs_df, corpus_dir))
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage[:3] == [
        [0, *CLEAN_DOCS, *DUPLICATE_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS, *CONTAMINATED_DOCS],
        [*CLEAN_DOCS],
    ]
    assert set(ids_by_stage[3]) < set(CLEAN_DOCS) and 48 <= len(ids_by_stage[3]) <= 52
    assert ids_by_stage[4] == ids_by_stage[3]


def test_empty_corpus_returns_no_rows(spark, at, tokenizer_file):
    assert corpus_pipeline.run(spark, write_corpus(at("corpus"), {})).isEmpty()
