from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

from gridlake.llm import queries, sentence_pieces
from gridlake.llm.token_ids import pack_ids, unpack_ids, resolve_vocabulary_path
from tests.compare import values
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sha256_hex,
    make_documents,
    generate_text,
    load_sample_documents,
)


@pytest.fixture(scope="module")
def model():
    return resolve_vocabulary_path(queries.PIECE_VOCABULARY)


@pytest.fixture(scope="module")
def library(model):
    return SentencePieceProcessor(model_file=str(model), add_bos=True, add_eos=True)


def test_codec_matches_sentencepiece_on_edge_cases_ties_and_long_texts(
    spark, model, library
):
    rng = Random(3)
    alphabets = " a", "  ▁\n.", "tehin -=", "éß你🙂\U0010ffff� 1"
    random_texts = [
        "".join(rng.choices(alphabet, k=n % 120))
        for alphabet in alphabets
        for n in range(250)
    ]
    long_texts = generate_text(rng, 30_000), "ab" * 40_000, " " * 1_000, "=" * 999
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *random_texts, *long_texts]
    docs = make_documents(spark, enumerate(texts))
    encoded_df = docs.withColumn("ids", sentence_pieces.encode("text", model))
    actual = encoded_df.select(
        "doc_id", unpack_ids("ids"), sentence_pieces.decode("ids", model)
    ).collect()
    assert len(actual) == len(texts)
    for doc_id, ids, decoded in actual:
        assert ids == library.encode(texts[doc_id] or "") and decoded == library.decode(
            ids
        )


def test_decode_handles_null_ids_and_invalid_utf8(spark, model, library):
    cases = lit(None).cast("binary"), pack_ids(library.piece_to_id("<0xC3>"))
    decoded_df = spark.range(1).select(
        *(sentence_pieces.decode(ids, model) for ids in cases)
    )
    assert tuple(decoded_df.first()) == ("", "�")


def test_encode_validation_detects_incorrect_merge(model):
    codec = sentence_pieces._Codec(model)
    codec._merges._scores[:-1] *= -1
    with pytest.raises(ValueError, match="encodes .* differently"):
        codec.encode(pa.array(["unquestionably international"]))


def test_empty_input_returns_no_rows(spark, model):
    assert (
        make_documents(spark, [])
        .select(sentence_pieces.round_trip("text", model))
        .isEmpty()
    )


def test_sample_corpus_digests_match_sentencepiece(spark, small_tables, library):
    encoded_docs = [
        (doc_id, library.encode(text))
        for doc_id, text in load_sample_documents(small_tables)
    ]
    assert values(queries.compute_sentence_piece_digests(spark, small_tables)) == [
        (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, "<u4").tobytes()),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, ids in encoded_docs
    ]
