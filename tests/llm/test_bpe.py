"""Test that segment-tree BPE encoding matches a naive best-pair search and round-trips through decoding."""

import hashlib
import random
import struct

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from assaylake.llm import bpe, queries
from assaylake.llm.chunks import unpack_token_ids
from tests.comparison import assert_same_rows, collect_sorted_values
from tests.frames import stored_rows
from tests.llm.corpus import corpus, documents_from_texts, tiktoken_encoding

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_document_encoding_matches_tiktoken_and_round_trips(spark, corpus_dir):
    def build_expected_row(doc_id: int, text: str) -> dict:
        ids = tiktoken_encoding().encode_ordinary(text)
        hash_inputs = {"ids_sha256": packed(ids), "decoded_sha256": text.encode()}
        digests = {
            name: hashlib.sha256(value).hexdigest()
            for name, value in hash_inputs.items()
        }
        return {"doc_id": doc_id, "n_tokens": len(ids)} | digests

    expected = [
        build_expected_row(row["doc_id"], row["text"] or "")
        for row in stored_rows(corpus_dir, "documents")
    ]
    assert_same_rows(queries.bpe_round_trip(spark, corpus_dir), expected)


def test_chunking_preserves_token_ids(vocabulary):
    rng = random.Random(0)
    alphabet = [
        *"ast'lrve19 .,-\n\t\r\x1c\x00é語",
        "  ",
        " ",
        " ",
        " ",
        "　",
        "\u0085",
        "’",
        "²",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(20_000)]
    encoded = vocabulary.value.encode_texts(pa.array(texts)[1:]).to_pylist()
    assert encoded == [
        packed(tiktoken_encoding().encode_ordinary(text)) for text in texts[1:]
    ]


@pytest.mark.parametrize("seed", range(20))
def test_merges_lowest_rank_first_and_leftmost_on_ties(seed):
    rng = random.Random(seed)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(25)})
    ranks = SINGLE_BYTE_RANKS | dict(
        zip(rng.sample(tokens, len(tokens)), range(256, 1000))
    )
    text = bytes(rng.choices(b"ab", k=rng.randint(6, 200)))
    parts = [bytes([byte]) for byte in text]
    while pairs := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, pos = min(pairs)
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    encoded = bpe.Vocabulary(ranks).encode_pre_tokens([text, *tokens]).to_pylist()
    assert encoded == [
        packed([ranks[part] for part in parts]),
        *(packed([ranks[token]]) for token in tokens),
    ]


def test_ids_unpack_to_arrays_and_unknown_ids_decode_to_replacement_character(
    spark, vocabulary
):
    docs = corpus(spark, documents_from_texts(["Hello world", None])).withColumns(
        {
            "ids": unpack_token_ids(bpe.encode(col("text"), vocabulary)),
            "decoded": bpe.decode(lit(packed([15496, 2**31])), vocabulary).cast(
                "string"
            ),
        }
    )
    assert collect_sorted_values(docs, "ids", "decoded") == [
        ([], "Hello�"),
        ([15496, 995], "Hello�"),
    ]


def test_rejects_vocabulary_with_missing_byte_tokens():
    with pytest.raises(ValueError):
        bpe.Vocabulary({b"a": 0})
