import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from offerlake.llm.corpus import deduplicate_by_doc_id
from offerlake.llm.key_filter import KeyFilter
from offerlake.llm.texts import Texts, iter_text_chunks
from tests.llm.support import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents, get_shingles
from tests.support import create_df, to_sorted_tuples

TEXT_FRAGMENTS = st.sampled_from(
    ["a", "A", "b", "é", "\0", " ", "\n", "\t", "x" * 8, "y" * 70]
)


@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join), min_size=1), st.integers(1, 4))
@settings(deadline=None)
def test_shingle_hashes_match_iff_shingles_are_equal(texts, width):
    hashes, offsets = (
        Texts.of([text.encode() for text in texts]).words().shingles(width)
    )
    expected = [get_shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, expected))
    all_shingles = [shingle for shingles in expected for shingle in shingles]
    assert (
        len(set(zip(all_shingles, hashes)))
        == len(set(all_shingles))
        == len(set(hashes))
    )


def test_chunking_does_not_split_texts():
    chunks = list(
        iter_text_chunks(pa.array(["a" * 5000, None, "b", "c" * 900]), size=2048)
    )
    assert [row_slice for row_slice, _ in chunks] == [
        slice(0, 1),
        slice(1, 3),
        slice(3, 4),
    ]
    assert chunks[1][1].data == b"\nb\n"


def test_deduplicates_by_doc_id_and_preserves_columns(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    deduplicated_df = deduplicate_by_doc_id(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == sorted(
        EDGE_CASE_TEXTS.items()
    )


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = [(-(2**63), 0), (2**63 - 1, 7), (5, 2**31 - 1), (-1, 63)]
    key_filter = KeyFilter.of(create_df(spark, keys, "doc_id bigint, line_no int"))
    assert key_filter.may_hold(*np.array(keys).T).all()
    assert not key_filter.may_hold(np.arange(10, 1000), np.zeros(990)).any()
