"""Pipeline that turns raw documents into training-ready token IDs.

Each stage takes a SparkSession, the previous stage's output, and the data directory. All stages
except the last return rows from their input and preserve every column, regardless of its name.
Every stage processes texts without truncation, treats null text as empty, and accepts empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from covershift.llm import decontamination, mixing, near_duplicates, queries
from covershift.llm.frames import staging, storage_order_columns


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass the quality filter.

    Ranking depends only on the text, so duplicate rows are kept or dropped together. Ties at the
    threshold are kept.
    """
    return queries.rank_by_quality(docs, sf_dir).select(docs)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID (nulls last) in each near-duplicate cluster.

    Identical rows are deduplicated, and all blank texts form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that contain no benchmark item.

    Empty texts are kept. Rows with null or duplicate IDs are checked independently by their text.
    """
    return decontamination.drop_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents by source, each at most twice, and return them in mixture order.

    Null counts as a separate source, ties are broken by source, and texts without words are never
    sampled.
    """
    return mixing.mix_sources(docs, **queries.MIX).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store in ``docs`` order and return each document's position and checksum.

    Preserving the order means every token prefix follows the source mixture. Rows sharing an ID,
    including null, are numbered as copies. An empty text is encoded as just the end-of-text token.
    """
    return queries.store_and_verify_tokens(docs, order=storage_order_columns(docs))


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("token_ids", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on ``documents``, staging intermediate Parquet in the shared directory."""
    *filter_stages, (_, final_stage_fn) = STAGES
    docs = queries.read_table(spark, sf_dir)
    with staging(spark) as materialize:
        for _, stage_fn in filter_stages:
            docs = materialize(stage_fn(spark, docs, sf_dir))
        # The final result is read from the token store, which outlives the staging tables.
        return final_stage_fn(spark, docs, sf_dir)
