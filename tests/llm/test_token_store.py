import io
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from offerlake.llm.queries import store_token_ids
from offerlake.llm.token_file import (
    TokenReader,
    TokenWriter,
    get_bit_width,
    pack_bits,
    unpack_bits,
)
from offerlake.llm.token_store import TokenStore
from offerlake.llm.tokenizing import Vocabulary
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, table_rows
from tests.support import to_sorted_tuples

FRAGMENTS = [*" \n\t\r.,!'<aZ7é日🙂\xa0 　\x1c\x85", "'s", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return vocabulary.encoder()


def test_token_ids_use_minimum_bit_width():
    assert [get_bit_width(size) for size in (1, 2, 3, 32_768, 32_769, 50_257)] == [
        1,
        1,
        2,
        15,
        16,
        16,
    ]
    with pytest.raises(ValueError):
        pack_bits(np.array([8]), 3)


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
@settings(deadline=None)
def test_bit_packing_is_lsb_first_and_round_trips(bit_width, values):
    ids = [value >> 32 - bit_width for value in values]
    packed = pack_bits(np.array(ids, np.uint32), bit_width)
    expected_int = sum(token_id << pos * bit_width for pos, token_id in enumerate(ids))
    assert packed == expected_int.to_bytes((len(ids) * bit_width + 7) // 8, "little")
    assert unpack_bits(packed, bit_width, len(ids)).tolist() == ids


def test_reader_supports_arbitrary_token_ranges():
    ids = np.random.default_rng(0).integers(0, 2**11, 50)
    stream = io.BytesIO()
    writer = TokenWriter(stream, 11)
    writer.add_block([4, 6], ids[:21], np.array([0, 3, 21]))
    writer.add_block([9], ids[21:], np.array([0, 29]))
    with pytest.raises(ValueError):
        TokenReader(stream)
    writer.finish()
    reader = TokenReader(stream)
    for start in range(51):
        for stop in range(start, 51):
            assert reader.tokens(start, stop).tolist() == ids[start:stop].tolist()
    assert reader.document(6).tolist() == ids[3:21].tolist()
    with pytest.raises(KeyError):
        reader.document(5)


@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
@settings(deadline=None, max_examples=300)
def test_cached_encoding_matches_full_text_tokenization(encoder, ids_of, texts):
    ids, offsets = encoder.encode([text.encode() for text in texts])
    assert [[*token_ids, 0] for token_ids in np.split(ids, offsets[1:-1])] == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, _ = Vocabulary.load(spark, path).encoder().encode([b"Hello,  World"])
    expected = Tokenizer.from_file(path).encode(
        "Hello,  World", add_special_tokens=False
    )
    assert ids.tolist() == expected.ids


def test_edge_case_documents_round_trip(spark, vocabulary, ids_of, tmp_path):
    store = TokenStore(spark, str(tmp_path / "token store"))
    store.write(documents(spark, EDGE_CASE_ROWS), vocabulary, docs_per_file=2)
    expected, start = [], 0
    for doc_id, text in sorted(EDGE_CASE_TEXTS.items()):
        ids = ids_of(text)
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert to_sorted_tuples(store.read()) == expected
    assert store.document(7).tolist() == ids_of(EDGE_CASE_TEXTS[7])
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.bin")) < 2 * start + 1000
    )

    store.write(documents(spark, []), vocabulary)
    assert store.read().isEmpty()


def test_sample_checksums(spark, sample, ids_of):
    texts = sorted(
        (row["doc_id"], row["text"]) for row in table_rows(sample, "documents")
    )
    expected = [
        (doc_id, zlib.crc32(np.array(ids_of(text), "<u4"))) for doc_id, text in texts
    ]
    assert (
        to_sorted_tuples(store_token_ids(spark, sample), "doc_id", "ids_crc32")
        == expected
    )
