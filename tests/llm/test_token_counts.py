"""Tests for token counts against the reference tokenizer libraries, run on unsplit texts."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from covershift.llm import queries
from covershift.llm.pretokens import PieceEncoder, get_tokenizer_path
from covershift.llm.token_counts import count_tokens
from tests.builders import collect_tuples
from tests.llm.corpus import documents, edge_case_rows, get_executed_plan, prose

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"
# Fragments that could expose incorrect splits during pre-tokenization.
FRAGMENTS = [
    *"  \n\r\t\v\f\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}\N{ZERO WIDTH SPACE}\0",
    *"\N{COMBINING ACUTE ACCENT}\N{COMBINING LONG SOLIDUS OVERLAY}",
    *"'''sStdaZ19.,!<=|>_éÉİΣ漢🙂²",
    *(
        "the",
        " the",
        "'ll",
        "'re",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endoftext",
        "…",
        "\r\n",
    ),
]


def edge_case_texts(count: int) -> list[str]:
    rng = Random(0)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def reference_token_ids(name: str, texts: list[str]) -> list[list[int]]:
    if name == PIECE_BPE:
        return SentencePieceProcessor(model_file=get_tokenizer_path(name)).encode(texts)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
def test_piece_encoder_matches_full_text_encoding(spark, name):
    texts = edge_case_texts(20_000)
    ids, offsets = PieceEncoder(spark, get_tokenizer_path(name)).encode_texts(
        pa.array(texts)
    )
    for text, actual, expected in zip(
        texts, np.split(ids, offsets[1:-1]), reference_token_ids(name, texts)
    ):
        assert actual.tolist() == expected, ascii(text)


@pytest.mark.parametrize(
    ("name", "slots"), [(BYTE_BPE, 2**18), (BYTE_BPE, 8), (PIECE_BPE, 64)]
)
def test_token_counts_match_reference_regardless_of_cache_size(spark, name, slots):
    rows = [
        *enumerate([*edge_case_texts(500), prose(Random(1), 900)]),
        *edge_case_rows(),
    ]
    texts = [text or "" for _, text in rows]
    counts_df = count_tokens(documents(spark, rows), get_tokenizer_path(name), slots)
    expected = [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, reference_token_ids(name, texts))
    ]
    assert sorted(collect_tuples(counts_df), key=str) == sorted(expected, key=str)


def test_token_count_plan_has_no_shuffle(spark, small_dir):
    assert "Exchange" not in get_executed_plan(
        queries.document_token_counts(spark, small_dir)
    )


def test_sample_document_token_counts_match_reference(spark, small_dir, sample_result):
    rows = collect_tuples(queries.read_table(spark, small_dir), "doc_id", "text")
    expected_counts = map(
        len, reference_token_ids(BYTE_BPE, [text or "" for _, text in rows])
    )
    counts_df = sample_result(queries.document_token_counts)
    assert collect_tuples(counts_df, "doc_id", "n_tokens", "over_limit") == [
        (doc_id, n_tokens, n_tokens > 512)
        for (doc_id, _), n_tokens in zip(rows, expected_counts)
    ]
