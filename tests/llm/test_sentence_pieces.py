"""Tests that the max-plus scan matches SentencePiece token IDs and that the IDs decode to the original text."""

import random
from functools import reduce
from itertools import pairwise, product

import pytest
from sentencepiece import SentencePieceProcessor

from riskloom.llm import queries
from riskloom.llm.max_plus import decode_boundary_states, multiply
from riskloom.llm.sentence_pieces import Tokenizer
from riskloom.operators.frames import create_local_frame
from tests.llm.corpora import sort_rows_null_safe, make_edge_case_rows, prose


@pytest.fixture(scope="module")
def tokenizer(spark, tokenizer_dir):
    return queries.load_tokenizer(spark, tokenizer_dir)


@pytest.fixture(scope="module")
def library(tokenizer_dir):
    return SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    )


def test_max_plus_product_is_associative_and_scan_finds_best_path():
    rng = random.Random(0)
    matrices = [
        {i: {j: -rng.randrange(50) for j in range(3)} for i in range(3)}
        for _ in range(7)
    ]
    full_product = reduce(multiply, matrices)
    assert full_product == multiply(
        reduce(multiply, matrices[:2]), reduce(multiply, matrices[2:])
    )

    def score_path(states):
        return sum(
            matrix[i][j]
            for matrix, (i, j) in zip(matrices, pairwise(states), strict=True)
        )

    best_score = max(
        score_path((1, *inner_states, 2))
        for inner_states in product(range(3), repeat=6)
    )
    assert (
        score_path(decode_boundary_states(matrices, 1, 2))
        == full_product[1][2]
        == best_score
    )


def test_corpus_encoding_matches_sentencepiece(spark, corpus_dir, corpus, library):
    expected = [
        (doc_id, len(ids := library.encode(text)), ids, True)
        for doc_id, text in corpus.text.items()
    ]
    assert sort_rows_null_safe(
        queries.token_round_trips(spark, corpus_dir).collect()
    ) == sort_rows_null_safe(expected)


@pytest.mark.parametrize(
    ("section_length", "count"), [(32_768, 2000), (150, 20), (16, 4)]
)
def test_random_pieces_and_ties_match_sentencepiece_across_section_lengths(
    tokenizer, library, documents, section_length, count
):
    rng = random.Random(section_length)
    pieces = [
        library.id_to_piece(i).replace("▁", " ")
        for i in range(259, library.vocab_size())
    ]
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(count)]
    texts += [prose(1).replace(" ", ""), "a" * 301, "x" + " " * 170 + "y ", "=-" * 90]
    texts += ["\n🧪\x00" * 60, "b" * section_length]
    encoded_rows = (
        Tokenizer(tokenizer.model, section_length)
        .encode(documents(texts))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.token_ids, row.round_trip) for row in encoded_rows] == [
        (ids, True) for ids in library.encode(texts)
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, tokenizer, library):
    rng = random.Random(1)
    sequences = [
        rng.choices(range(rng.choice([300, 32_000])), k=rng.randint(0, 12))
        for _ in range(2000)
    ]
    ids_df = create_local_frame(
        spark,
        [{"ids": ids} for ids in [*sequences, None, [None, 264, 99_999]]],
        "ids array<int>",
    )
    decoded = [text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()]
    assert decoded == [
        *map(library.decode, sequences),
        "",
        library.decode([264, library.unk_id()]),
    ]


def test_handles_edge_case_rows_whitespace_marker_and_empty_input(
    tokenizer, library, odd_docs, documents
):
    expected = [
        (row["doc_id"], library.encode(row["text"] or ""), True)
        for row in make_edge_case_rows()
    ]
    assert sort_rows_null_safe(
        tokenizer.encode(odd_docs).drop("n_tokens").collect()
    ) == sort_rows_null_safe(expected)
    marker_df = tokenizer.encode(documents(["a▁b"])).select(
        "token_ids", "round_trip", tokenizer.decode("token_ids")
    )
    assert tuple(marker_df.first()) == (library.encode("a▁b"), False, "a b")
    assert tokenizer.encode(documents([])).isEmpty()
