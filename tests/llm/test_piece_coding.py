import os
import random
from itertools import accumulate, pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql.functions import col

from billsieve.llm.jobs import sentencepiece_tokens
from billsieve.llm.lattice import segment_words
from billsieve.llm.piece_coding import decode, encode
from billsieve.llm.piece_model import PieceModel, load_piece_model
from billsieve.llm.word_cuts import WordSplitter
from tests.llm.corpus import (
    EXTRA_COLUMNS,
    assert_extra_columns_preserved,
    documents,
    get_executed_plan,
    generate_text,
    read_supplied_table,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model")
    )


def encode_and_decode(docs_df, model):
    return collect_rows(
        encode(docs_df, model).withColumn("decoded", decode(col("token_ids"), model))
    )


def test_token_ids_match_sentencepiece(spark, model, library):
    rng, pieces = random.Random(1), list(model.pieces)
    texts = [
        "".join(rng.choices(pieces[:limit], k=8))
        for limit in (300, 3_000, 32_000)
        for _ in range(1_500)
    ]
    texts += [
        "".join(rng.choices(alphabet, k=30))
        for alphabet in ("ab", "st e", "-=* ", ".\r\n)")
        for _ in range(200)
    ]
    texts += [
        char * length + suffix
        for char in " a=-*/.#_"
        for length in range(1, 70)
        for suffix in ("", "x")
    ]
    texts += [
        "<s> <0x41> </s>",
        "ﬁ\x00\U000e0001 日本語 👩‍👩‍👧",
        generate_text(1, 100_000),
    ]
    actual = encode_and_decode(documents(spark, list(enumerate(texts))), model)
    assert sorted(row["doc_id"] for row in actual) == list(range(len(texts)))
    for row in actual:
        text = texts[row["doc_id"]]
        assert (row["decoded"], row["token_ids"]) == (text, library.encode(text))


def test_long_runs_without_safe_split_point_match_sentencepiece(spark, model, library):
    rng = random.Random(3)
    texts = [
        prefix + unit * 700 + "s"
        for unit in ("a", "ab", " ", "-", "ing", "ст")
        for prefix in ("", "e")
    ]
    texts += [
        "".join(rng.choices(alphabet, k=2_000))
        for alphabet in ("aeinrst", "ab", "остаен")
    ] + ["e" * 200_001]
    actual = {
        row["doc_id"]: row["token_ids"]
        for row in encode_and_decode(documents(spark, list(enumerate(texts))), model)
    }
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if actual[doc_id] != library.encode(text)
    ] == []


def test_word_splits_respect_max_chars_and_sentencepiece_boundaries(model, library):
    rng = random.Random(4)
    splitter = WordSplitter(model, max_chars=20)
    for alphabet in ("ab", "aeinrst", "-=", " ", "*/ ", "остаен", "eé") * 30:
        text = "".join(rng.choices(alphabet, k=rng.randint(1, 400)))
        words = splitter.cut(pa.array([f" {text}".encode()]))[0].to_pylist()
        assert "".join(words) == f" {text}" and max(map(len, words)) <= 20
        assert set(accumulate(map(len, words))) <= set(
            accumulate(map(len, library.encode(text, out_type=str)))
        )


def test_handles_edge_case_rows(spark, model):
    long_word = "é" * 5_000 + "a" + "日" * 300 + "ab" * 3_000
    rows = [
        (1, None),
        (2, ""),
        (3, "a▁b"),
        (3, "a▁b"),
        (None, " ", None, None),
        (4, long_word),
    ]
    actual = encode_and_decode(
        documents(spark, rows, "token_ids", "block", "word", "ids", *EXTRA_COLUMNS),
        model,
    )
    expected = [(1, ""), (2, ""), (3, "a b"), (3, "a b"), (4, long_word), (None, " ")]
    assert (
        sorted(((row["doc_id"], row["decoded"]) for row in actual), key=str) == expected
    )
    assert_extra_columns_preserved(actual, ("block", "word", "ids", *EXTRA_COLUMNS))


def test_handles_empty_input_and_null_text(spark, model):
    assert encode_and_decode(documents(spark, []), model) == []
    assert encode_and_decode(documents(spark, [(1, None)]).select("text"), model) == [
        {"token_ids": [], "decoded": ""}
    ]


def test_decodes_special_and_invalid_token_ids(spark, model, library):
    word_id = library.piece_to_id("▁the")
    id_sequences = [
        None,
        [1, word_id, 2],
        [word_id, 0, None, -1, 10**6],
        [library.piece_to_id("<0xC3>"), word_id],
    ]
    ids_df = spark.createDataFrame([(ids,) for ids in id_sequences], "ids array<int>")
    texts = [row[0] for row in ids_df.select(decode(col("ids"), model)).collect()]
    assert texts == [None, "the", "the" + " ⁇ " * 4, "� the"]


def test_unigram_segmentation_maximizes_log_probability(spark):
    rng = random.Random(2)
    pieces = [
        "a",
        "b",
        *rng.sample(
            ["".join(p) for size in (2, 3, 4) for p in product("ab", repeat=size)], 14
        ),
    ]
    scores = [rng.uniform(-6, -1) for _ in pieces]
    unigram = PieceModel(
        {piece: (n, scores[n]) for n, piece in enumerate(pieces)},
        byte_ids=range(100, 356),
    )

    def enumerate_paths(word):
        prefix_ids = [n for n, piece in enumerate(pieces) if word.startswith(piece)]
        return (
            [
                [n, *rest]
                for n in prefix_ids
                for rest in enumerate_paths(word[len(pieces[n]) :])
            ]
            if word
            else [[]]
        )

    words = [
        "".join(letters)
        for size in range(1, 9)
        for letters in product("ab", repeat=size)
    ]
    long_word = "".join(rng.choices("ab", k=300))
    chunks = (
        WordSplitter(unigram, max_chars=10)
        .cut(pa.array([long_word.encode()]))[0]
        .to_pylist()
    )
    words_df = spark.createDataFrame(
        [(word,) for word in {*words, "aé", long_word, *chunks}], "word string"
    )
    actual = {
        row["word"]: row["ids"]
        for row in collect_rows(segment_words(words_df, unigram))
    }
    assert actual["aé"] == [0, 100 + 0xC3, 100 + 0xA9]
    for word in words:
        path_scores = {
            tuple(path): sum(scores[n] for n in path) for path in enumerate_paths(word)
        }
        assert path_scores[tuple(actual[word])] == pytest.approx(
            max(path_scores.values())
        )
    chunked_score = sum(scores[n] for chunk in chunks for n in actual[chunk])
    assert len(chunks) > 1 and chunked_score == pytest.approx(
        sum(scores[n] for n in actual[long_word])
    )


def test_unigram_tie_break_prefers_longer_trailing_pieces(spark):
    unigram = PieceModel({"a": (0, -1.0), "aa": (1, -2.0)}, byte_ids=range(100, 356))
    actual = collect_rows(
        segment_words(
            spark.createDataFrame(pa.table({"word": ["aaaaa", "aaa!aa"]})), unigram
        )
    )
    assert {row["word"]: row["ids"] for row in actual} == {
        "aaaaa": [0, 1, 1],
        "aaa!aa": [0, 1, 100 + ord("!"), 1],
    }


@pytest.mark.parametrize("pieces_per_rank", [1, 6])
def test_synthetic_bpe_model_matches_sequential_merges(spark, pieces_per_rank):
    rng = random.Random(pieces_per_rank)
    vocab = {"a": 0, "b": 1}
    while len(vocab) < 30:
        if len(piece := "".join(rng.choices(list(vocab), k=2))) <= 6:
            vocab.setdefault(piece, len(vocab))
    ranks = {piece: piece_id // pieces_per_rank for piece, piece_id in vocab.items()}
    model = PieceModel(
        {piece: (vocab[piece], -float(ranks[piece])) for piece in vocab},
        range(100, 356),
        by_merges=True,
    )

    def encode_sequentially(word):
        symbols = list(word)
        while candidates := [
            (ranks[pair], i)
            for i, pair in enumerate(map("".join, pairwise(symbols)))
            if pair in ranks
        ]:
            i = min(candidates)[1]
            symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
        return [vocab[symbol] for symbol in symbols]

    words = [
        "".join(letters)
        for size in range(1, 12)
        for letters in product("ab", repeat=size)
    ]
    actual = collect_rows(
        segment_words(spark.createDataFrame(pa.table({"word": words})), model)
    )
    assert {row["word"]: row["ids"] for row in actual} == {
        word: encode_sequentially(word) for word in words
    }


def test_job_matches_sentencepiece_and_shuffles_only_words(spark, sample_dir, library):
    result_df = sentencepiece_tokens(spark, sample_dir)
    assert get_executed_plan(result_df).count("Exchange hashpartitioning") == 2
    expected = sorted(
        (doc["doc_id"], library.encode(doc["text"]), True)
        for doc in read_supplied_table(sample_dir)
    )
    assert (
        sorted(
            (row["doc_id"], row["token_ids"], row["round_trip"])
            for row in collect_rows(result_df)
        )
        == expected
    )
