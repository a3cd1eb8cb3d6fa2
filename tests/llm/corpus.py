"""Small test corpora. All prose is synthetic, generated from syllables."""

import base64
import random
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from assaylake.llm.chunks import SPLIT_PATTERN, vocabulary_path
from assaylake.llm.queries import RANK_FILE

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two WORDS",
    "12345 678",
    "it's they're I'M 'll ''s a's9'd",
    "tabs\tand\x0bfeeds\x0c\r\n  and  gaps \n\n x ",
    "wide   \n\nblanks　\n\n\u0085\n\nand\x1c\n\x1f separators   \n\n.",
    "ÉCOLE ſtraße İstanbul 日本語のテキスト 🙂🙂 é ٣٤ \x00",
    "<|endoftext|> is text here",
    "a b c a b c a b c\na b c a b c a b c\n#*$%&|<>",
    "z" * 20_000,
]

_SYLLABLES = {
    "aa": ("ka lo mi ta ren so vi nu pel dor".split(), "ka lo mi ta".split()),
    "bb": ("sch ür ein zwo pf ach tz äu gli ost".split(), "ein ür ach ost".split()),
}


def prose(
    seed: int, words: int = 120, lang: str = "aa", words_per_line: int = 20
) -> str:
    """Generate sentences in one of two synthetic languages, each with a few high-frequency words."""
    rng, (syllables, common_words) = random.Random(seed), _SYLLABLES[lang]
    sampled_words = [
        (
            rng.choice(common_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=4))
        )
        for _ in range(words)
    ]
    lines = (
        sampled_words[start : start + words_per_line]
        for start in range(0, words, words_per_line)
    )
    return "\n".join(" ".join(line).capitalize() + "." for line in lines)


def document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


def documents_from_texts(texts: Iterable[str | None]) -> list[dict]:
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def make_edge_case_documents() -> list[dict]:
    """Build documents with edge-case and very long texts, nulls in every column, duplicates and an id conflict."""
    return [
        *documents_from_texts([*EDGE_CASE_TEXTS, prose(1, words=30_000)]),
        *[document(100, prose(2))] * 3,
        document(101, prose(3), lang=None, source=None),
        document(101, prose(4, lang="bb"), lang="bb"),
        document(-7, prose(5)),
        document(None, prose(6)),
        document(None, None, None, None),
    ]


def corpus(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(list(rows), DOCUMENT_SCHEMA))


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' intermediate columns."""
    names = "row result line order count first _document _text_hash _key_hash _fields _Lines _range _piece a.b".split()
    return docs.select("*", *(lit(name).alias(name) for name in names))


@cache
def tiktoken_encoding() -> tiktoken.Encoding:
    lines = Path(vocabulary_path(RANK_FILE)).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
