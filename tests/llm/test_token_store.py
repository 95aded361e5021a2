"""Tests that token IDs read from the token store exactly match the tokenizer output."""

import hashlib
import os
import random
import string
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airtally.llm import queries, tokenizing
from airtally.llm.perfect_hash import DIGEST_BYTES, IndexFile, build_index
from airtally.llm.token_store import TokenStore, write_token_store
from airtally.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import collect_sorted_rows, read_table_rows

BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"


def tokenizer_file(filename: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def reference_token_ids(
    texts: list[str | None], end_id: int, filename: str = queries.TOKENIZER_FILE
) -> list:
    tokenizer = Tokenizer.from_file(tokenizer_file(filename))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, end_id]
        for text in texts
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


@pytest.mark.parametrize("keys", [1, 2, 3, 7, 20_000])
def test_index_has_one_slot_per_key_and_returns_none_for_missing_keys(keys):
    digests = [
        hashlib.sha256(b"%d" % key).digest()[:DIGEST_BYTES] for key in range(keys + 100)
    ]
    indices = np.arange(keys)
    locations = {"shard": indices, "offset": indices << 33, "length": indices}
    index_bytes = build_index(pa.table({"digest": digests[:keys], **locations}))
    assert len(index_bytes) == 24 + 4 * (keys // 2 + 1) + 24 * keys
    actual = list(map(IndexFile(pa.BufferReader(index_bytes)).locate, digests))
    assert actual == [(key, key << 33, key) for key in range(keys)] + [None] * 100


def test_per_word_encoding_matches_full_text_encoding_after_cache_eviction(monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 20_000)
    rng = random.Random(18)
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301'.^sİΣé7語😀",
        "'ll",
        "Word",
        "<|endoftext|>",
    ]
    encoder = Encoder(tokenizer_file(), 2, by_word=True)
    for _ in range(6):
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(fragments, k=40)) for _ in range(60)),
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert encoded.to_arrow().to_pylist() == reference_token_ids(texts, 2)


def test_latin_words_with_trailing_punctuation_match_reference_ids():
    rng = random.Random(24)
    latin_chars = [*string.ascii_letters, *map(chr, range(0xA0, 0x100))]
    words = [
        "".join(
            rng.choices(latin_chars, k=1 + n % 7)
            + rng.choices(string.punctuation, k=n % 4)
        )
        for n in range(5000)
    ]
    encoded = Encoder(tokenizer_file(), 2, by_word=True).encode(pa.array(words))
    assert encoded.to_arrow().to_pylist() == reference_token_ids(words, 2)


def test_per_word_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), 0, by_word=True)


def test_edge_case_rows_round_trip_with_32_bit_ids_and_multiple_index_files(
    spark, tmp_path
):
    texts = [*EDGE_CASE_TEXTS, generate_text(random.Random(19), 40_000)]
    rows = [(None, "nameless"), *enumerate(texts), *[(50, "again")] * 30]
    ids_per_doc = reference_token_ids(
        [text for _, text in rows], 70_000, BYTE_LEVEL_TOKENIZER
    )
    offsets = np.cumsum([0, *map(len, ids_per_doc)]).tolist()
    expected = [
        (row[0], offset, len(ids), as_bytes(ids))
        for row, offset, ids in zip(rows, offsets, ids_per_doc)
    ]
    docs = make_documents_df(
        spark, [(*row, 1) for row in reversed(rows)], key="int"
    ).repartition(5)
    encoder = Encoder(tokenizer_file(BYTE_LEVEL_TOKENIZER), 70_000)
    store = write_token_store(docs, str(tmp_path), encoder, shards=4, part_keys=10)

    assert collect_sorted_rows(store.scan()) == expected
    assert collect_sorted_rows(
        store.fetch(
            docs.distinct().union(make_documents_df(spark, [(99, "", 1)], key="int"))
        )
    ) == (expected[:-29])
    shard_files = sorted(tmp_path.glob("v000001/payload/*.bin"))
    assert len(shard_files) > 2 and len(list(tmp_path.glob("v000001/index/*.idx"))) > 1
    assert b"".join(map(Path.read_bytes, shard_files)) == b"".join(
        map(as_bytes, ids_per_doc)
    )
    for key, *_, payload in expected:
        assert store.reader.get(key).tobytes() == payload
    assert store.reader.get(99) is None


def test_store_ignores_orphaned_files_and_supports_empty_overwrite(spark, tmp_path):
    docs = make_documents_df(spark, [(1, "one")])
    encoder = Encoder(tokenizer_file(), 2)
    write_token_store(docs, str(tmp_path), encoder, key_col="text")
    (tmp_path / "v000001/payload/000000-lost.bin").write_bytes(b"half written")
    assert [
        TokenStore(spark, str(tmp_path)).reader.get("one").tolist()
    ] == reference_token_ids(["one"], 2)
    empty_store = write_token_store(docs.limit(0), str(tmp_path), encoder)
    assert (
        empty_store.scan().isEmpty()
        and empty_store.fetch(docs).isEmpty()
        and empty_store.reader.get(1) is None
    )


def test_stored_token_ids_query_matches_reference_checksums(spark, corpus_dir):
    docs = read_table_rows(corpus_dir, "documents")
    offset = 0
    expected = []
    for doc, ids in zip(
        docs, reference_token_ids([doc["text"] for doc in docs], queries.END_ID)
    ):
        expected.append((doc["doc_id"], offset, len(ids), zlib.crc32(as_bytes(ids))))
        offset += len(ids)
    assert collect_sorted_rows(queries.stored_token_ids(spark, corpus_dir)) == expected
