"""Token ids and counts against the libraries that define them."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from ledgerline.llm.bpe import PATTERN, ByteBPE, Transducer, with_ids
from ledgerline.llm.common import read_ranks, segments, tokenizer_file
from ledgerline.llm.token_counts import SPACE, Counter, read_pieces, token_count


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(4)
    made = ["".join(draw.choice("theinga ers\n'01é日İ💩  ") for _ in range(draw.randint(0, 80))) for _ in range(300)]
    return [None, "", " ", "a" * 500, "word " * 3000, "don't've", "x  \n y", *made]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, ranks):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    bpe = ByteBPE(spark, ranks)
    for row in with_ids(docs, bpe).withColumn("back", bpe.decode(F.col("ids"))).collect():
        text = texts[row.doc_id] or ""
        assert row.ids == own.encode_ordinary(text)
        assert row.back == text


def test_round_trip_equals_encoding_and_decoding(spark, texts, ranks):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    bpe = ByteBPE(spark, ranks)
    both = docs.select("text", bpe.encode(F.col("text")).alias("ids"), bpe.round_trip(F.col("text")).alias("t"))
    for row in both.collect():
        assert row["t"]["ids"] == row["ids"] and row["t"]["text"] == (row["text"] or "")


def test_states_stay_bounded_within_one_long_word(ranks):
    own = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    machine, draw = Transducer(ranks, most_states=1000), random.Random(5)
    for word in ("".join(draw.choices("etaoinshrdlu", k=50_000)), "ab" * 5000, "a" * 5000):
        assert machine.encode(word.encode()) == own.encode_ordinary(word)
        assert len(machine.pending) < 1100


def test_decoding_joins_characters_cut_between_tokens_and_marks_bad_bytes(spark, ranks):
    pieces = [ranks[bytes([b])] for b in "é".encode()]
    rows = spark.createDataFrame([(pieces,), (pieces[:1],), (None,)], "ids array<int>")
    assert [r[0] for r in rows.select(ByteBPE(spark, ranks).decode(F.col("ids"))).collect()] == ["é", "�", ""]


def test_long_texts_are_cut_between_word_and_space():
    text = "ab  cd\n" * 50
    parts = list(segments(text, 20))
    assert "".join(parts) == text and len(parts) > 5
    assert all(not a[-1].isspace() and b[0].isspace() for a, b in zip(parts, parts[1:]))


def test_counts_equal_a_unigram_tokenizer(spark, texts):
    pieces = read_pieces(tokenizer_file("piece_bpe_32k.model"))
    vocabulary = [("<unk>", 0.0), *((f"<0x{i:02X}>", 0.0) for i in range(256)), *pieces.items()]
    library = Tokenizer(models.Unigram(vocabulary, 0, True))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    for row in docs.select("doc_id", token_count(spark, pieces, F.col("text")).alias("t")).select("doc_id", "t.*").collect():
        text = texts[row.doc_id]
        assert row.n_tokens == (len(library.encode(SPACE + text.replace(" ", SPACE)).ids) if text else 0)


def test_equal_scores_keep_the_piece_that_starts_first():
    assert Counter({"a": -1.0, "b": -1.0, "ab": -2.0, SPACE: 0.0})["ab"] == (1, -2.0)


def test_vocabulary_folder_is_a_parameter():
    assert tokenizer_file("x", "/folder") == os.path.join("/folder", "x")
