from concurrent.futures import ThreadPoolExecutor

import pytest

from covershift.llm import queries

SMALL_SAMPLE_QUERIES = [
    queries.near_duplicate_classes,
    queries.exact_repeats,
    queries.stored_token_ids,
    queries.document_token_counts,
]
MEDIUM_SAMPLE_QUERIES = [
    queries.fuzzy_repeats,
    queries.source_mix,
    queries.page_texts,
    queries.benchmark_contamination,
    queries.quality_scores,
    queries.embedding_neighbours,
    queries.embedding_codes,
    queries.rule_verdicts,
]


@pytest.fixture(scope="session")
def sample_result(request, spark, small_dir, medium_dir):
    """The result of a ready-made query on the samples.

    Those that the selected tests name all run at once, as each mostly waits.
    """
    folders = dict.fromkeys(SMALL_SAMPLE_QUERIES, small_dir) | dict.fromkeys(
        MEDIUM_SAMPLE_QUERIES, medium_dir
    )
    users = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    named = {name for test in users for name in test.function.__code__.co_names}

    def run(query):
        return spark.createDataFrame(query(spark, folders[query]).toArrow())

    with ThreadPoolExecutor(6) as pool:
        results = {
            query: pool.submit(run, query)
            for query in folders
            if query.__name__ in named
        }
    return lambda query: results[query].result()
