"""Exact word, line, character and repetition counts over full texts, for rule-based filtering."""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from covershift.llm.batches import flatten_bytes, lengths_to_offsets, slice_batches

MEASURES = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters out of SYMBOLS",
    "n_digits": "ASCII digits",
    "n_letter_words": "words that have a letter",
    "n_capital_words": "words that have letters in upper case only",
    "n_top_word": "occurrences of the commonest word",
    "n_repeat_words": "words in a window of three that occurs twice or more, the first included",
    "n_lines": "lines, cut at line feeds, that have a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "line_chars": "code points in lines that have a word",
    "dup_line_chars": "code points in lines that equal an earlier one",
}
# Characters that are common in markup and decoration, and rare in prose.
SYMBOLS = "#*$%&|<>"

# DuckDB reference implementation of five of the measures, used as an independent check.
TEXT_MEASURES_SQL = r"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS body,
         regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
         [line FOR line IN string_split(body, chr(10))
          IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM documents
), placed AS (
  SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
  SELECT *, lead(word) OVER in_text AS second, lead(word, 2) OVER in_text AS third
  FROM placed WINDOW in_text AS (PARTITION BY doc_id ORDER BY place)
), repeated AS (
  SELECT doc_id, place FROM windows WHERE third IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY doc_id, word, second, third) > 1
), covered AS (
  SELECT doc_id, count(DISTINCT place + step) AS n FROM repeated, range(3) steps(step) GROUP BY ALL
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words
FROM texts LEFT JOIN covered USING (doc_id)
"""


def _sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Assign each distinct pair a zero-based code, in order of first appearance."""
    pairs = first.astype(np.int64) << 32 | second
    return pa.array(pairs).dictionary_encode().indices.to_numpy()


def _count_characters(characters: str, texts: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    return _sum_segments(
        np.isin(np.arange(256), list(characters.encode()))[data], offsets
    )


class _EncodedParts:
    """Dictionary-encoded non-blank words or lines, where ``codes`` index into ``distinct``."""

    def __init__(self, parts: pa.ListArray):
        encoded = parts.flatten().dictionary_encode()
        self.distinct = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_nonblank = (
            pc.binary_length(pc.ascii_trim_whitespace(self.distinct)).to_numpy() > 0
        )[codes]
        self.codes = codes[is_nonblank]
        self.rows = pc.list_parent_indices(parts).to_numpy()[is_nonblank]
        self.offsets = np.searchsorted(self.rows, np.arange(len(parts) + 1))
        self.within_text = _factorize_pairs(self.rows, self.codes)

    def total(
        self, values_by_code: pa.Array | np.ndarray, mask: np.ndarray | int = 1
    ) -> np.ndarray:
        """Look up each part in ``values_by_code`` and sum per text, counting only ``mask``."""
        return _sum_segments(
            np.asarray(values_by_code)[self.codes] * mask, self.offsets
        )


def _compute_word_measures(words: _EncodedParts) -> dict[str, np.ndarray]:
    starts = np.flatnonzero(words.rows[:-2] == words.rows[2:])
    bigrams = _factorize_pairs(words.within_text[starts], words.codes[starts + 1])
    trigrams = _factorize_pairs(bigrams, words.codes[starts + 2])
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[np.bincount(trigrams)[trigrams] > 1, None] + np.arange(3)] = True
    top_word_counts = np.zeros(len(words.offsets) - 1, np.int64)
    np.maximum.at(
        top_word_counts, words.rows, np.bincount(words.within_text)[words.within_text]
    )
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": words.total(pc.utf8_length(words.distinct)),
        "n_symbols": words.total(_count_characters(SYMBOLS, words.distinct)),
        "n_digits": words.total(_count_characters(string.digits, words.distinct)),
        "n_letter_words": words.total(pc.match_substring_regex(words.distinct, r"\pL")),
        "n_capital_words": words.total(pc.utf8_is_upper(words.distinct)),
        "n_top_word": top_word_counts,
        "n_repeat_words": _sum_segments(is_repeated, words.offsets),
    }


def _compute_line_measures(lines: _EncodedParts) -> dict[str, np.ndarray]:
    is_duplicate = np.diff(np.maximum.accumulate(lines.within_text), prepend=-1) == 0
    lengths = pc.utf8_length(lines.distinct)
    return {
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": _sum_segments(is_duplicate, lines.offsets),
        "line_chars": lines.total(lengths),
        "dup_line_chars": lines.total(lengths, is_duplicate),
    }


def measure_texts(texts: DataFrame) -> DataFrame:
    """Replace the non-null ``text`` column with the ``MEASURES`` columns, without a shuffle."""

    def measure_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            measures = _compute_word_measures(
                _EncodedParts(pc.ascii_split_whitespace(batch["text"]))
            )
            measures |= _compute_line_measures(
                _EncodedParts(pc.split_pattern(batch["text"], "\n"))
            )
            passthrough = {
                name: batch[name] for name in batch.schema.names if name != "text"
            }
            yield pa.record_batch(
                passthrough | {name: measures[name] for name in MEASURES}
            )

    columns = [
        texts.drop("text").schema.toDDL(),
        *(f"{name} bigint" for name in MEASURES),
    ]
    return texts.mapInArrow(measure_batches, ", ".join(columns))
