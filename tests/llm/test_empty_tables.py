"""Test that each query and stage returns no rows and the expected columns for empty input."""

import pytest

import corpus_pipeline
from covershift.llm import queries
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns
from tests.running import run_selected

TABLES = {
    "documents": "doc_id bigint, text string, source string",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}
STAGES = dict(corpus_pipeline.STAGES[:-1])
COLUMNS = {
    "fuzzy_repeats": "doc_id source_ids n_passages n_words_removed text",
    "near_duplicate_classes": "doc_id class_id class_size keep",
    "source_mix": "doc_id size source_size target taken source",
    "document_token_counts": "doc_id n_bytes n_tokens over_limit",
    "page_texts": "page_id url text n_chars",
    "stored_token_ids": "doc_id start n_tokens ids_crc32 copy",
    "quality_scores": "doc_id held_out score predicted",
    "exact_repeats": "doc_id n_bytes n_removed n_spans kept_sha256",
    "benchmark_contamination": "doc_id contaminated n_items item_id coverage reparameterised",
    "embedding_neighbours": "query_id rank vec_id score",
    "embedding_codes": "vec_id code error label_error codebooks_sha256",
    "rule_verdicts": (
        "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept policy "
        "failed_rules deciding_rule n_regained"
    ),
} | dict.fromkeys(STAGES, " ".join(["doc_id text source", *CONFLICTING_COLUMNS]))


@pytest.fixture(scope="module")
def empty_corpus_results(request, spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table, schema in TABLES.items():
        empty_df = with_conflicting_columns(spark.createDataFrame([], schema).limit(0))
        empty_df.write.parquet(f"{data_dir}/{table}.parquet")

    def run_stage_or_query(name: str):
        if name in STAGES:
            return STAGES[name](spark, queries.read_table(spark, data_dir), data_dir)
        return getattr(queries, name)(spark, data_dir)

    return run_selected(request, run_stage_or_query)


@pytest.mark.parametrize("name", COLUMNS)
def test_empty_corpus_returns_empty_result(empty_corpus_results, name):
    result = empty_corpus_results[name].result()
    assert (result.num_rows, result.column_names) == (0, COLUMNS[name].split())
