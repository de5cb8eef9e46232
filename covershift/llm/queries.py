"""Queries that run the corpus operators on full tables with production parameters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from covershift.llm import (
    decontamination,
    mixing,
    near_duplicates,
    neighbours,
    page_templates,
    passages,
    prefix_trie,
    quality,
    repeated_spans,
    rule_ledger,
    token_counts,
    token_store,
    vector_codes,
)
from covershift.llm.frames import skew_safe_join
from covershift.llm.pretokens import get_tokenizer_path
from covershift.session import materialize, resolve_output_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
QUALITY_CUTOFF = 0.3
FOLDS = 5
REPEAT_BYTES = 200
QUERY_EVERY = 50
N_NEIGHBOURS = 5
MIX = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir)
    counts = token_counts.count_tokens(docs, get_tokenizer_path(COUNTING_TOKENIZER))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    texts = page_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("bigint"))


def store_and_verify_tokens(
    docs: DataFrame, out_dir: str | None = None, order: Sequence[Column] = ()
) -> DataFrame:
    """Write a token store, read each document back through the index and return its checksum."""
    spark = docs.sparkSession
    folder = resolve_output_folder(spark, out_dir)
    tokenizer_path = get_tokenizer_path(TRAINING_TOKENIZER)
    store = token_store.write_tokens(docs, tokenizer_path, folder, END_ID, order=order)
    return store.fetch(store.catalog(spark), packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "copy"
    )


def stored_token_ids(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the documents to a token store and return each one's offset, length and checksum."""
    return store_and_verify_tokens(read_table(spark, data_dir), out_dir)


def is_held_out() -> Column:
    """Return whether a row is in the holdout fold, the fifth of ids excluded from training."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    return fold.eqNullSafe(0)


def rank_by_quality(docs: DataFrame, data_dir: str) -> quality.RankedCorpus:
    """Rank ``docs``, fitting the model and quantile threshold on labels that are not held out."""
    train_labels = read_table(docs.sparkSession, data_dir, "labels").where(
        ~is_held_out()
    )
    return quality.rank_corpus(docs, train_labels, QUALITY_CUTOFF)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    scores = rank_by_quality(read_table(spark, data_dir), data_dir).scores(
        QUALITY_CUTOFF
    )
    scored = scores.select("doc_id", is_held_out().alias("held_out"), "score")
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_CUTOFF).cast("int")
    )


def exact_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings; return each document's removal counts and a hash of what remains."""
    deduplicated = repeated_spans.remove_repeated_spans(
        read_table(spark, data_dir), REPEAT_BYTES
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def fuzzy_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that match an earlier document."""
    return passages.remove_passages(read_table(spark, data_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different values."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(read_table(spark, data_dir), benchmark)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix 1.5 times the size of the corpus."""
    return mixing.mix_sources(read_table(spark, data_dir), **MIX).account()


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether it is the copy to keep."""
    clusters = near_duplicates.near_duplicate_classes(read_table(spark, data_dir))
    return clusters.select(
        "doc_id", "class_id", "class_size", F.col("is_first").alias("keep")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding by cosine similarity."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_EVERY == 0)
    return neighbours.find_nearest_neighbours(vectors, queries, N_NEIGHBOURS)


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's hex code, its squared error and the total error for its label."""
    vectors = read_table(spark, data_dir, "embeddings")
    codebooks = vector_codes.train_codebooks(vectors)
    encoded = vector_codes.encode_vectors(vectors, codebooks, ["vec_id", "label"])
    # Wrap the join key in a struct so that null labels match each other.
    encoded = materialize(encoded.withColumn("label", F.struct("label")))
    label_errors = materialize(
        encoded.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    return skew_safe_join(encoded, label_errors, "label", ["vec_id"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def build_trie_report(trie: prefix_trie.Trie) -> DataFrame:
    """Report each node by smallest member and depth, with a digest of the members ending there."""
    count_columns = "n_convs", "n_children", "n_leaves", "saved_tokens"
    digest = F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    nodes = trie.nodes.join(trie.end_digests(), "node", "left")
    return nodes.select("conv_id", "depth", "parent_conv_id", *count_columns, digest)


def rule_verdicts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a rule ledger to ``out_dir`` and return each document's metrics and filter results.

    ``n_regained`` counts the documents recovered by disabling this row's deciding rule.
    """
    ledger = rule_ledger.write_ledger(
        read_table(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    # Safe to broadcast: one row per rule, and at most 63 rules.
    ablations = F.broadcast(ledger.ablations(rule_ledger.PROSE_POLICY))
    return (
        ledger.verdicts(rule_ledger.PROSE_POLICY)
        .join(ablations, F.col("deciding_rule") == F.col("rule"), "left")
        .select(
            "doc_id",
            *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
            (~ledger.keeps(rule_ledger.BASE_POLICY)).alias("base_failed"),
            *("kept", "policy", "failed_rules", "deciding_rule", "n_regained"),
        )
    )
