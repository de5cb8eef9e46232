"""Tests for token store round trips and the store's perfect hash function."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

from covershift.llm import perfect_hash, queries
from covershift.llm.pretokens import get_tokenizer_path
from covershift.llm.token_store import TokenStore, write_tokens
from tests.builders import collect_tuples
from tests.llm.corpus import documents, edge_case_rows, prose

EOS_TOKEN_ID = 1


@pytest.fixture(scope="module")
def vocabulary() -> str:
    return get_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="module")
def encode(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = Random(0)
    doc_ids = [-(2**63), 2**63 - 1, *rng.sample(range(-500, 500), 200)]
    return [
        (doc_id, prose(rng, rng.randrange(40))) for doc_id in doc_ids
    ] + edge_case_rows()


@pytest.fixture(scope="module")
def folder(spark, rows, vocabulary, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("token store")
    write_tokens(
        documents(spark, rows),
        vocabulary,
        str(store_dir),
        EOS_TOKEN_ID,
        shard_tokens=9,
        part_keys=50,
    )
    return store_dir


@pytest.mark.parametrize("size", [0, 1, 2, 65, 20_000])
def test_hash_function_is_minimal_and_perfect(size):
    keys = np.column_stack([np.arange(size) // 3, np.arange(size) % 3]).astype(
        np.uint64
    )
    serialized = perfect_hash.build_perfect_hash(keys)
    assert sorted(perfect_hash.PerfectHash(serialized).slots(keys)) == list(range(size))
    assert 8 * len(serialized) < 4 * size + 1500


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        perfect_hash.build_perfect_hash(np.ones((2, 2), np.uint64))


def test_rows_round_trip_in_id_order_with_no_extra_shard_data(
    spark, rows, folder, encode
):
    store = TokenStore(spark, str(folder))
    fetched_rows = collect_tuples(
        store.fetch(store.catalog(spark)), "start", "doc_id", "copy", "ids"
    )
    offsets, doc_ids, _, payloads = zip(*fetched_rows)
    assert list(doc_ids) == [
        *sorted(row[0] for row in rows if row[0] is not None),
        None,
    ]
    assert list(offsets) == [0, *accumulate(map(len, payloads[:-1]))]
    assert sorted(zip(map(str, doc_ids), payloads)) == sorted(
        (str(i), encode(t)) for i, t in rows
    )
    assert [copy for _, doc_id, copy, _ in fetched_rows if doc_id == 9050] == [0, 1, 2]
    shards = [
        np.fromfile(file, "<u2") for file in sorted((folder / "shards").iterdir())
    ]
    assert len(shards) > 1
    assert np.array_equal(np.concatenate(shards), np.concatenate(payloads))


def test_get_returns_tokens_by_key_and_none_for_unknown_keys(
    spark, rows, folder, encode
):
    store = TokenStore(spark, str(folder))
    texts = dict(rows)
    for doc_id in [None, 9000, *range(-600, 600)]:
        token_ids = store.get(doc_id)
        assert (
            token_ids.tolist() == encode(texts[doc_id])
            if doc_id in texts
            else token_ids is None
        )
    assert store.get(9050, copy=3) is None


def test_supports_large_token_ids_and_detects_truncated_shards(
    spark, vocabulary, tmp_path
):
    store = write_tokens(
        documents(spark, [(1, "a")]), vocabulary, str(tmp_path), end_id=70_000
    )
    assert store.get(1)[-1] == 70_000
    [shard] = (tmp_path / "shards").iterdir()
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(OSError, match="shorter"):
        store.get(1)
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), vocabulary, str(tmp_path), EOS_TOKEN_ID)


def test_sample_document_checksums_match_reference(
    spark, small_dir, sample_result, encode
):
    expected, offset = [], 0
    for doc_id, text in collect_tuples(
        queries.read_table(spark, small_dir), "doc_id", "text"
    ):
        token_ids = np.array(encode(text), "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids), 0))
        offset += len(token_ids)
    assert collect_tuples(sample_result(queries.stored_token_ids)) == expected
