import os
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from retailmart.llm import bpe
from retailmart.operators.frames import create_local_frame
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents,
    get_query_plan,
    prose,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"'stdma1!\n\t é😀٣\xa0\u3000\x1c\x85",
    "re",
    "ll",
    "ve",
    "  ",
    "<|",
    "<|endoftext|>",
]


def expected_ids(tokenizer, texts):
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(max_examples=60, deadline=None, database=None)
@given(texts=st.lists(st.text(), max_size=5))
def test_encoding_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string()))

    assert ids.to_pylist() == expected_ids(tokenizer, texts)
    assert vocabulary.decode(ids).to_pylist() == texts


def test_contractions_whitespace_and_special_tokens_do_not_cross_text_boundaries(
    vocabulary, tokenizer
):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(10))) for _ in range(5000)]

    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


@pytest.mark.parametrize("size", [bpe.SHORT_WORD_BYTES, bpe.SHORT_WORD_BYTES + 1, 3000])
def test_rank_ties_merge_leftmost_pair_in_short_and_long_words(
    vocabulary, tokenizer, size
):
    rng = random.Random(size)
    texts = [
        "a" * size,
        "=" * size,
        " " * size,
        "".join(rng.choices("etaoinsh", k=size)),
    ]

    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected_ids(
        tokenizer, texts
    )


def test_edge_cases_round_trip_with_one_udf_pass_each_way(
    spark, vocabulary, tokenizer, capsys
):
    texts = [*EDGE_CASE_TEXTS, prose(0), prose(0), prose(1, 100_000)]
    docs_df = with_conflicting_columns(make_documents(spark, texts), "ids", "decoded")

    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)

    rows = collect_sorted(result_df)
    assert [row.ids for row in rows] == expected_ids(tokenizer, texts)
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert {row["a.b"] for row in rows} == {"extra"}
    assert collect_sorted(bpe.round_trip(docs_df, vocabulary)) == rows
    plan = get_query_plan(result_df.filter("size(ids) > 1"), capsys)
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (2, 0)


def test_decode_handles_invalid_ids_and_partial_characters(
    spark, vocabulary, tokenizer
):
    partial_char_ids = tokenizer.encode("😀").ids[:1]
    id_lists = [None, [], [64, None, -5, 99_999, 65], partial_char_ids]
    encoded_df = create_local_frame(
        spark, "doc_id int, ids array<int>", list(enumerate(id_lists))
    )

    decoded = [
        row.decoded for row in collect_sorted(bpe.decode(encoded_df, vocabulary))
    ]

    assert decoded == ["", "", "ab", tokenizer.decode(partial_char_ids)]


def test_empty_table(spark, vocabulary):
    assert (
        bpe.decode(
            bpe.encode(make_documents(spark, []), vocabulary), vocabulary
        ).collect()
        == []
    )


def test_load_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
