"""Detect and remove near-duplicate passages that a document shares with an earlier document.

Seeds are word k-mers, one per word position. Each occurrence of a seed is joined to its first
occurrence in the corpus, so a passage in n documents yields n matches rather than all pairs. The
matches (anchors) of each document pair are chained in collinear order with a gap penalty. The words
around every chain, including single-seed chains, are then fetched and aligned. An alignment that
reaches the boundary of that excerpt is retried on the full texts.

In a large corpus, each seed of a passage may first occur in a different document, so none points to
the document containing the whole passage. A second pass therefore searches only the shared spans
that are still uncovered, using two seed types that a short phrase cannot match. Seed pairs, up to a
passage length apart, tolerate any edits between them. Passage-length seeds guarantee that no run of
``min_words`` words remains duplicated across documents.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covershift.llm.alignment import EditBudget, Chains, Strand, align_uncovered
from covershift.llm.batches import (
    changes,
    to_list_array,
    merge_spans,
    mix64,
    lengths_to_offsets,
    chunk_by_size,
    concat_ranges,
    runs,
    slice_batches,
)
from covershift.llm.chaining import Anchor, build_chains
from covershift.llm.frames import (
    DOC_KEY_COLUMNS,
    Stage,
    fetch,
    find_hot_keys,
    key_columns,
    staging,
    sanitize_text,
)
from covershift.llm.parcels import stable_argsort
from covershift.llm.seeds import (
    ANCHOR_COLUMNS,
    WORD_CODE_DTYPE,
    find_anchors,
    hash_seeds,
    shard_texts,
    flatten_word_codes,
)
from covershift.operators.skew import broadcast_if_small
from covershift.session import materialize

SPAN_COLUMNS = ("start", "end", "source_start", "source_end", "edits")

Seeds = Iterator[tuple[np.ndarray, np.ndarray]]

_CHUNK_SIZE = 2**19
_WORD_AND_SPACE_PATTERN = re.compile(r"\S+\s*", re.ASCII)


@dataclass(frozen=True)
class PassageSearchConfig:
    """Parameters for near-duplicate passage search.

    A passage has at least ``min_words`` words and at most ``max_edit_share`` edits per word. Any
    ``seed_words`` consecutive unchanged words form a seed. An alignment extends from its seeds
    until it exceeds its edit budget by ``overdraft`` edits.
    """

    min_words: int = 50
    max_edit_share: float = 0.2
    seed_words: int = 6
    gap_cost: float = 0.1
    overdraft: int = 10


def _get_window_starts(offsets: np.ndarray, width: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.maximum(np.diff(offsets) - width + 1, 0))


def _generate_all_seeds(batch: pa.RecordBatch, search: PassageSearchConfig) -> Seeds:
    codes, offsets = flatten_word_codes(batch)
    positions = _get_window_starts(offsets, search.seed_words)
    yield positions, hash_seeds(codes, search.seed_words)[positions]


def _flatten_list_columns(batch: pa.RecordBatch, *columns: str) -> list[np.ndarray]:
    """Flatten parallel list columns, returning each element's row index and then the values."""
    rows = np.repeat(
        np.arange(len(batch)), batch[columns[0]].value_lengths().fill_null(0)
    )
    return [rows, *(batch[name].flatten().to_numpy() for name in columns)]


def _remaining_span_lengths(
    starts: np.ndarray, ends: np.ndarray, n_words: int
) -> np.ndarray:
    """Return each word's distance to the furthest end of a span containing it, or 0 if none."""
    max_ends = np.arange(n_words)
    np.maximum.at(max_ends, starts, ends)
    return np.maximum.accumulate(max_ends) - np.arange(n_words)


def _remaining_anchor_lengths(
    batch: pa.RecordBatch, offsets: np.ndarray, borrowed_only: bool
) -> np.ndarray:
    rows, source, x, size = _flatten_list_columns(batch, "source", "x", "size")
    if borrowed_only:
        size = size * (source != batch["node"].to_numpy()[rows])
    return _remaining_span_lengths(
        offsets[rows] + x, offsets[rows] + x + size, offsets[-1]
    )


def _remaining_passage_lengths(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> np.ndarray:
    rows, starts, ends = _flatten_list_columns(batch, "starts", "ends")
    return _remaining_span_lengths(
        offsets[rows] + starts, offsets[rows] + ends, offsets[-1]
    )


def _generate_uncovered_window_seeds(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Seeds:
    """Yield a seed for each ``min_words`` window of only shared seeds that no passage covers."""
    codes, offsets = flatten_word_codes(batch)
    width = search.min_words
    n_seeds = search.min_words - search.seed_words + 1
    n_shared = lengths_to_offsets(
        _remaining_anchor_lengths(batch, offsets, borrowed_only=False)
        >= search.seed_words
    )
    positions = _get_window_starts(offsets, width)
    positions = positions[
        n_shared[positions + n_seeds] - n_shared[positions] == n_seeds
    ]
    positions = positions[_remaining_passage_lengths(batch, offsets)[positions] < width]
    yield positions, hash_seeds(codes, width)[positions]


def _find_previous_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Return the index of each hash's previous occurrence, or -1 if there is none."""
    order = stable_argsort((hashes >> np.uint64(1)).view(np.int64))
    previous = np.empty_like(order)
    previous[order] = np.where(changes(hashes[order]), -1, np.roll(order, 1))
    return previous


def _generate_uncovered_pair_seeds(
    batch: pa.RecordBatch, search: PassageSearchConfig
) -> Seeds:
    """Yield a combined seed for each seed pair within ``min_words`` that no passage covers.

    A pair takes the position of its first seed. Only seeds from earlier documents are paired, since
    a seed that first occurs here already points all later documents to this one. Pairs within a
    single matched span are skipped because they would only find the same source again.
    """
    codes, offsets = flatten_word_codes(batch)
    width = search.seed_words
    match_lengths = _remaining_anchor_lengths(batch, offsets, borrowed_only=True)
    positions = np.flatnonzero(match_lengths >= width)
    seeds = hash_seeds(codes, width)[positions]
    previous = _find_previous_occurrences(seeds)
    row_ends = offsets[np.searchsorted(offsets, positions, "right")]
    covered_ends = (
        positions
        + np.maximum(match_lengths, _remaining_passage_lengths(batch, offsets))[
            positions
        ]
    )
    low = np.searchsorted(positions + width, covered_ends, "right")
    high = np.searchsorted(
        positions + width, np.minimum(positions + search.min_words, row_ends), "right"
    )
    n_pairs = np.maximum(high - low, 0)
    for start, length in chunk_by_size(n_pairs, _CHUNK_SIZE):
        chunk = np.arange(start, start + length)
        first = np.repeat(chunk, n_pairs[chunk])
        second = concat_ranges(low[chunk], n_pairs[chunk])
        is_new = previous[second] < low[first]
        first, second = first[is_new], second[is_new]
        yield positions[first], mix64(seeds[first]) + seeds[second]


def _select_covering_anchors(
    node: np.ndarray,
    source: np.ndarray,
    x: np.ndarray,
    y: np.ndarray,
    sizes: np.ndarray,
) -> np.ndarray:
    """Return the indices of a subset of anchors that preserves word coverage per document pair.

    Repetitive text matches the same source span at every repetition. Among such anchors that start
    less than their size apart, only the first and last are needed.
    """
    order = np.lexsort([x, sizes, y, source, node])
    is_first = changes(
        *(column[order] for column in (node, source, y, sizes, x // sizes))
    )
    return order[is_first | np.append(is_first[1:], True)]


def _build_chain_batch(
    anchors: np.ndarray, seed_words: int, gap_cost: float
) -> pa.RecordBatch:
    """Build chains from (node, source, x, y, size) rows. Most pairs have only one anchor."""
    starts, counts = runs(changes(anchors[:, 0], anchors[:, 1]))
    pair_starts = starts[counts == 1].tolist()
    chain_lengths = [1] * len(pair_starts)
    chain_values = []
    for start, count in zip(starts[counts > 1].tolist(), counts[counts > 1].tolist()):
        pair_anchors = [*map(Anchor._make, anchors[start : start + count, 2:].tolist())]
        for chain in build_chains(pair_anchors, gap_cost, seed_words - 1):
            pair_starts.append(start)
            chain_lengths.append(len(chain))
            chain_values += (value for anchor in chain for value in anchor)
    values = np.append(
        anchors[starts[counts == 1], 2:], np.array(chain_values, np.int64)
    )
    chain_array = to_list_array(
        values.astype(np.int32), 3 * lengths_to_offsets(chain_lengths)
    )
    node, source = anchors[pair_starts, :2].T
    return pa.record_batch({"node": node, "source": source, "chain": chain_array})


def _chain_anchors(anchors: DataFrame, seed_words: int, gap_cost: float) -> DataFrame:
    """Return one row per ``chain`` of each document pair, as flattened (x, y, size) triples."""

    def chain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, count in chunk_by_size(
                batch["x"].value_lengths().to_numpy(), _CHUNK_SIZE
            ):
                rows, *fields = _flatten_list_columns(
                    batch.slice(start, count), *ANCHOR_COLUMNS
                )
                table = np.column_stack(
                    [batch["node"].to_numpy()[start + rows], *fields]
                )
                if len(table := table[table[:, 0] != table[:, 1]]):
                    yield _build_chain_batch(
                        table[_select_covering_anchors(*table.T)], seed_words, gap_cost
                    )

    return anchors.mapInArrow(
        chain_batches, "node bigint, source bigint, chain array<int>"
    )


def _with_words(
    pairs: DataFrame, docs: DataFrame, margin: Column | None = None
) -> DataFrame:
    """Add both documents' words, limited to ``margin`` words around the first chain if given."""

    def build_excerpt_columns(words_col: str, axis: int) -> dict[str, Column]:
        chain = F.col("chains")[0]
        n_words = F.shiftright(F.octet_length(words_col), 1)
        start, end = F.lit(0), n_words
        if margin is not None:
            start = F.greatest(chain[axis] - margin, start)
            end = F.element_at(chain, axis - 3) + F.element_at(chain, -1) + margin
        excerpt = F.substring(
            words_col,
            start * WORD_CODE_DTYPE.itemsize + 1,
            (end - start) * WORD_CODE_DTYPE.itemsize,
        )
        return {
            words_col: excerpt,
            f"{words_col}_before": start,
            f"{words_col}_follow": end < n_words,
        }

    sources = docs.select("node", "doc_key", "doc_id", "words")
    sources = sources.toDF("source", "source_key", "source_id", "source_words")
    return (
        fetch(pairs, docs, find_hot_keys(pairs, "node"), ["source", "chains"])
        .withColumns(build_excerpt_columns("words", 0))
        .transform(fetch, sources, find_hot_keys(pairs, "source"), ["node", "chains"])
        .withColumns(build_excerpt_columns("source_words", 1))
        .where(F.col("doc_key") > F.col("source_key"))
    )


def _align_batch(
    batch: pa.RecordBatch, budget: EditBudget
) -> Iterator[tuple[np.ndarray, dict]]:
    """Yield batch row indices with a passage's ``SPAN_COLUMNS`` or an unresolved ``chain``."""
    counts = batch["chains"].value_lengths().to_numpy()
    chain_array = batch["chains"].flatten()
    rows = np.repeat(np.arange(len(batch)), counts)
    n_values = chain_array.value_lengths().to_numpy()
    x, y, size = chain_array.flatten().to_numpy().astype(np.int64).reshape(-1, 3).T

    def build_strand(words_col: str) -> tuple[Strand, np.ndarray]:
        codes, offsets = flatten_word_codes(batch, words_col)
        n_before, has_more = (
            np.array(batch[f"{words_col}_{side}"]) for side in ("before", "follow")
        )
        bounds = np.array([offsets[:-1], offsets[1:]])
        is_truncated = np.array([n_before > 0, has_more])
        return (
            Strand(codes, bounds, is_truncated).of(rows),
            (offsets[:-1] - n_before)[rows],
        )

    (doc_strand, x_offset), (source_strand, y_offset) = build_strand(
        "words"
    ), build_strand("source_words")
    x = x + np.repeat(x_offset, n_values // 3)
    y = y + np.repeat(y_offset, n_values // 3)
    chains = Chains(x, y, size, lengths_to_offsets(n_values // 3))
    ranks = concat_ranges(0, counts)
    span_offsets = np.array(
        [x_offset, x_offset, y_offset, y_offset, np.zeros_like(rows)]
    )
    for (*spans, chain_indices), unresolved in align_uncovered(
        doc_strand, source_strand, chains, ranks, budget
    ):
        yield rows[chain_indices], dict(
            zip(SPAN_COLUMNS, spans - span_offsets[:, chain_indices])
        )
        yield rows[unresolved], {"chain": chain_array.take(unresolved)}


def _align_pairs(pairs: DataFrame, search: PassageSearchConfig) -> DataFrame:
    budget = EditBudget(search.min_words, search.max_edit_share, search.overdraft)
    id_columns = ["node", "source", *DOC_KEY_COLUMNS, "doc_id", "source_id"]
    schema = pa.schema(
        dict.fromkeys([*id_columns, *SPAN_COLUMNS], pa.int64())
        | {"chain": pa.list_(pa.int32())}
    )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "words"):
            for rows, result in _align_batch(batch, budget):
                result |= {name: batch[name].take(rows) for name in id_columns}
                columns = [
                    result.get(f.name, pa.nulls(len(rows), f.type)) for f in schema
                ]
                yield pa.record_batch(columns, schema)

    columns = [
        *(f"{name} bigint" for name in (*id_columns, *SPAN_COLUMNS)),
        "chain array<int>",
    ]
    return pairs.mapInArrow(align_batches, ", ".join(columns))


def _align_chains(
    chains: DataFrame, docs: DataFrame, search: PassageSearchConfig, stage: Stage
) -> DataFrame:
    """Align each chain on an excerpt sized by its edit budget, falling back to the full texts."""
    single_chains = stage(chains).withColumn("chains", F.array("chain"))
    chain = F.col("chains")[0]
    span_length = F.element_at(chain, -3) + F.element_at(chain, -1) - chain[0]
    margin = (3 * (search.overdraft + search.max_edit_share * span_length)).cast("int")
    first_pass = stage(
        _align_pairs(_with_words(single_chains.drop("chain"), docs, margin), search)
    )
    passages = first_pass.where(F.isnull("chain"))
    unresolved = first_pass.where(F.isnotnull("chain"))
    if unresolved.isEmpty():
        return passages
    # The collected list is bounded: a pair has at most one chain per seed of its later document.
    sorted_chains = F.sort_array(F.collect_list("chain")).alias("chains")
    pairs = stage(unresolved.groupBy("node", "source").agg(sorted_chains))
    retry_nodes = pairs.select(
        F.explode(F.array("node", "source")).alias("node")
    ).distinct()
    retry_docs = docs.join(broadcast_if_small(retry_nodes), "node", "left_semi")
    return passages.union(stage(_align_pairs(_with_words(pairs, retry_docs), search)))


def _select_covering_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Return a subset of ``passages`` that preserves word coverage for each source.

    Among passages that start in the same bucket of ``min_words`` positions, only those with the
    earliest start and the latest end are needed.
    """
    id_columns = [*DOC_KEY_COLUMNS, "doc_id", "source_id"]
    span = F.struct(*SPAN_COLUMNS)
    first = F.min_by(span, F.struct("start", -F.col("end"), "edits", span))
    last = F.min_by(span, F.struct(-F.col("end"), "start", "edits", span))
    return (
        passages.groupBy("node", *id_columns, F.floor(F.col("start") / min_words))
        .agg(F.array_distinct(F.array(first, last)).alias("spans"))
        .select(*id_columns, F.inline("spans"))
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        *key_columns(), F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def find_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return one row per passage that ``doc_id`` shares with the earlier document ``source_id``.

    ``start``, ``end``, ``source_start`` and ``source_end`` define half-open word spans, and
    ``edits`` counts word insertions, deletions and substitutions. Matching ignores case and
    whitespace. Null ids sort last, and rows with the same id are not compared with each other.
    Null, empty and short texts yield no passages, texts are never truncated, and other columns are
    ignored.
    """
    with staging(docs.sparkSession) as stage:
        seed_words = search.seed_words
        min_words = search.min_words
        gap_cost = search.gap_cost
        encoded_docs, sharding = shard_texts(_texts(docs), stage)

        def find_seed_anchors(
            df: DataFrame, generate_seeds, width: int, **options
        ) -> DataFrame:
            seed_fn = partial(generate_seeds, search=search)
            return find_anchors(df, sharding, seed_fn, width, stage, **options)

        words = encoded_docs.select("node", "words")
        anchors = stage(
            find_seed_anchors(words, _generate_all_seeds, seed_words, n_shares=2)
        )
        first_pass = _align_chains(
            _chain_anchors(anchors, seed_words, gap_cost), encoded_docs, search, stage
        )
        spans = F.collect_set(F.struct("start", "end"))
        covered_spans = first_pass.groupBy("node").agg(
            *(spans[n].alias(f"{n}s") for n in ("start", "end"))
        )
        coverage = words.join(anchors.drop("y"), "node").join(
            covered_spans, "node", "left"
        )
        coverage = stage(sharding.arranged(coverage))
        window_chains = _chain_anchors(
            find_seed_anchors(coverage, _generate_uncovered_window_seeds, min_words),
            min_words,
            gap_cost,
        )
        pair_anchors = find_seed_anchors(
            coverage,
            _generate_uncovered_pair_seeds,
            seed_words,
            several_at_a_place=True,
        )
        second_pass = _align_chains(
            window_chains.union(_chain_anchors(pair_anchors, seed_words, gap_cost)),
            encoded_docs,
            search,
            stage,
        )
        return materialize(
            _select_covering_passages(first_pass.union(second_pass), min_words)
        )


def remove_passages(
    docs: DataFrame, search: PassageSearchConfig = PassageSearchConfig()
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, with passages from earlier documents removed.

    ``n_passages`` and ``n_words_removed`` count the merged removed spans and their words, and
    ``source_ids`` lists the documents where they first occurred. Null text is treated as empty,
    duplicate rows get identical results, and empty input produces empty output.
    """

    def remove_spans(text: str, spans: pa.ListScalar) -> tuple[int, int, str]:
        if not spans.is_valid:
            return 0, 0, text
        starts, ends = merge_spans(
            *(bounds.to_numpy() for bounds in spans.values.flatten())
        )
        words = _WORD_AND_SPACE_PATTERN.findall(text)
        retained_parts = (
            "".join(words[end:start])
            for end, start in zip([0, *ends], [*starts, len(words)])
        )
        leading_whitespace = text[: _WORD_AND_SPACE_PATTERN.search(text).start()]
        return (
            len(starts),
            int((ends - starts).sum()),
            leading_whitespace + "".join(retained_parts),
        )

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            results = zip(*map(remove_spans, batch["text"].to_pylist(), batch["spans"]))
            yield pa.record_batch(
                [batch["doc_id"], batch["source_ids"], *map(pa.array, results)],
                ["doc_id", "source_ids", "n_passages", "n_words_removed", "text"],
            )

    spans_by_doc = (
        find_passages(docs, search)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.collect_set(F.struct("start", "end")).alias("spans"),
            F.sort_array(F.collect_set("source_id")).alias("source_ids"),
        )
    )
    schema = "doc_id bigint, source_ids array<bigint>, n_passages bigint, n_words_removed bigint"
    return (
        _texts(docs)
        .join(spans_by_doc, DOC_KEY_COLUMNS, "left")
        .withColumn("source_ids", F.coalesce("source_ids", F.array()))
        .mapInArrow(deduplicate_batches, f"{schema}, text string")
    )
