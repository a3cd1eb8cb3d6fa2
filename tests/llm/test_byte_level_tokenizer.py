"""Test that batch-encoding distinct chunks produces the same ids as tokenizing whole texts."""

import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from assaylake.llm.chunks import ID_TYPE, vocabulary_path
from assaylake.llm.packing import ByteLevelTokenizer
from assaylake.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="module")
def definition() -> str:
    return Path(vocabulary_path(TOKENIZER_FILE)).read_text(encoding="utf-8")


def test_edge_case_texts_match_reference_with_cold_and_warm_cache(definition):
    rng = random.Random(0)
    alphabet = sorted(set("".join(filter(None, EDGE_CASE_TEXTS))))
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(10_000)),
    ]
    reference_tokenizer = Tokenizer.from_str(definition)
    chunked_tokenizer = ByteLevelTokenizer(definition)
    reference_tokenizer.encode_special_tokens = True
    expected = [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    for _ in range(2):
        encoded = chunked_tokenizer.encode_texts(pa.array(texts)).to_pylist()
        assert [np.frombuffer(ids, ID_TYPE).tolist() for ids in encoded] == expected
    assert chunked_tokenizer.encode_unseen([]) == []


def test_rejects_non_special_added_token(definition):
    config = json.loads(definition)
    config["added_tokens"][0]["special"] = False
    with pytest.raises(ValueError, match="added tokens"):
        ByteLevelTokenizer(json.dumps(config))


def test_raises_on_out_of_vocabulary_byte(definition):
    config = json.loads(definition)
    config["model"] |= {"vocab": {"a": 0}, "merges": []}
    with pytest.raises(ValueError, match="byte for byte"):
        ByteLevelTokenizer(json.dumps(config | {"added_tokens": []})).encode_unseen(
            [b"ab"]
        )
