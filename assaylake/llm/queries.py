"""Queries that run each operator with production settings, as `query(spark, data_dir)` over Parquet tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
)

from assaylake.llm import (
    bpe,
    language_id,
    line_dedup,
    packing,
    quality,
    search,
    secret_scan,
    sharding,
    simhash,
)
from assaylake.llm.chunks import ID_TYPE, vocabulary_path
from assaylake.llm.documents import repartition_if_needed, text_or_empty, expand_struct
from assaylake.workspace import materialize

RANK_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# Every plain-text token contributes to the loss, so a lower loss limit would only add padding for documents.
DOCUMENT_LIMITS = packing.SequenceLimits(tokens=1024, segments=8, loss_tokens=1024)
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=1024, segments=8, loss_tokens=768)

SHARDS = 8


def read_raw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus without repartitioning: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, repartitioning if needed to use all cores."""
    return repartition_if_needed(read_raw_documents(spark, data_dir))


def document_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit a sequence, each with an `ids_crc32` checksum."""
    tokenizer = packing.load_tokenizer(
        docs.sparkSession, vocabulary_path(TOKENIZER_FILE)
    )
    pieces = packing.tokenize_and_split(
        docs,
        ["doc_id"],
        [packing.ExamplePart(col("text"))],
        tokenizer,
        DOCUMENT_LIMITS,
        END_ID,
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "loss_tokens", "token_ids"
    )


def place_document_pieces(pieces: DataFrame) -> DataFrame:
    """Pack the output of `document_pieces` into sequences, with the placement columns first."""
    placement_columns = [
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    ]
    packed = packing.pack_pieces(pieces, ["doc_id"], DOCUMENT_LIMITS)
    return packed.select(
        *placement_columns,
        *(name for name in packed.columns if name not in placement_columns),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece within 1,024-token training sequences."""
    return place_document_pieces(
        document_pieces(read_documents(spark, data_dir)).drop("token_ids")
    )


def packed_instructions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack assistant replies and their preceding turns into padded training sequences, with loss on replies only.

    Duplicate turns are deduplicated by keeping the minimum (`role`, `text`).
    """
    keys = ["conv_id", "turn"]
    conversations = spark.read.parquet(f"{data_dir}/conversations.parquet")
    turns = (
        conversations.groupBy(*keys)
        .agg(F.min(struct("role", "text")).alias("own"))
        .select(*keys, "own.*")
    )
    prompts = turns.select(
        "conv_id", (col("turn") + 1).alias("turn"), col("text").alias("prompt")
    )
    examples = turns.filter(col("role") == "assistant").join(prompts, keys, "left")
    parts = [
        packing.ExamplePart(concat("prompt", lit("\n")), bears_loss=False),
        packing.ExamplePart(col("text")),
    ]
    tokenizer = packing.load_tokenizer(spark, vocabulary_path(TOKENIZER_FILE))
    pieces = packing.tokenize_and_split(
        examples, keys, parts, tokenizer, INSTRUCTION_LIMITS, END_ID
    )
    return packing.assemble_sequences(
        packing.pack_pieces(pieces, keys, INSTRUCTION_LIMITS),
        INSTRUCTION_LIMITS,
        END_ID,
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the 80% that are not `held_out`."""
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions = language_id.identify_language(
        docs, language_id.fit(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its shard after a ninth is added in a new region."""
    size = octet_length(text_or_empty()).cast("bigint") + 1
    checksum = crc32(text_or_empty())
    manifest = materialize(
        read_raw_documents(spark, data_dir).select(
            "doc_id", size.alias("size"), checksum.alias("text_crc32")
        )
    )
    key = col("doc_id")
    sharded_docs = sharding.place(manifest, key, sharding.build_uniform_layout(SHARDS))
    shard_after_scale_out = sharding.assign_shard(
        key, sharding.build_uniform_layout(SHARDS + 1)
    )["shard"].alias("grown_shard")
    return sharding.assign_slots(
        sharded_docs, [key, col("text_crc32"), col("size")]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        shard_after_scale_out,
        "region",
        "rack",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(spark, vocabulary_path(RANK_FILE))
    return expand_struct(
        read_documents(spark, data_dir), bpe.round_trip(col("text"), vocabulary)
    ).select(
        "doc_id",
        expr(f"octet_length(ids) div {ID_TYPE.itemsize}").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets, treating each document as a repository and its source as the owner.

    `spans` lists the full matches of the base patterns as `kind:start:end`, plus a `live` or
    `shared` span for every value whose ownership suggests a real credential.
    """
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]
    kinds = [*base_kinds, "live", "shared"]

    def select_spans(field: str, labels: list[str]) -> Column:
        def build_span(finding: Column) -> Column:
            order = array_position(lit(kinds), finding[field])
            start = finding["match_start" if field == "kind" else "start"]
            text = concat_ws(":", finding[field], start, finding["end"])
            return struct(
                start.alias("start"), order.alias("order"), text.alias("text")
            )

        return array_distinct(
            transform(
                F.filter("secrets", lambda finding: finding[field].isin(labels)),
                build_span,
            )
        )

    def format_spans(spans: Column) -> Column:
        return array_join(sort_array(spans)["text"], ",")

    def count_spans(field: str, label: str) -> Column:
        return F.size(select_spans(field, [label])).cast("bigint").alias(f"n_{label}")

    base_spans = select_spans("kind", base_kinds)
    return secret_scan.scan_secrets(
        read_documents(spark, data_dir), col("doc_id"), col("source")
    ).select(
        "doc_id",
        *(count_spans("kind", kind) for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(
            concat(base_spans, select_spans("verdict", ["live", "shared"]))
        ).alias("spans"),
        *(count_spans("verdict", verdict) for verdict in ("live", "shared", "example")),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 other vectors by inner product for every 50th vector, quantizing in steps of 1/256."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors = embeddings.select(
        "vec_id", search.quantize(col("embedding"), 256).alias("vector")
    )
    return search.top_k(
        vectors,
        vectors.filter("vec_id % 50 = 0").withColumnRenamed("vec_id", "query_id"),
        5,
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines from each document that duplicate an earlier line or differ from one by a single word."""
    return line_dedup.dedup_lines(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using profiles fitted on the corpus itself."""
    docs = read_raw_documents(spark, data_dir)
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.evaluate_quality(
        docs, quality.fit_language_profiles(repartition_if_needed(docs))
    ).select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "nearest_lang",
        "class_distance",
        "word_distance",
    )
