"""Category prediction for products with a missing category."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_append,
    concat,
    count_distinct,
    explode,
    lit,
    md5,
    regexp_extract_all,
    when,
)

from assaylake import schemas
from assaylake.functions.text import trim_and_lower, is_blank, null_if_blank
from assaylake.models.evaluation import (
    TEST,
    TRAIN,
    UNLABELLED,
    EvaluationResult,
    fit_and_evaluate_classifier,
)
from assaylake.operators.ranking import keep_first
from assaylake.operators.rules import ARRIVAL_ORDER

# Limits the model size, which is one weight per category and hash bucket.
MAX_HASH_WIDTH = 2**20

_HASH_BUCKETS_PER_WORD = 8
_SMOOTHING_PER_WORD = 1.0


def predict_categories(
    products: DataFrame, max_hash_width: int = MAX_HASH_WIDTH
) -> EvaluationResult:
    """Train a naive Bayes classifier on product name words and brands, and predict each product's category.

    The test set is 3/16 of the labelled products, selected by a hash of the id.
    All words are hashed, with the bucket count scaled to the vocabulary and capped at `max_hash_width`.
    """
    valid_products = products.filter(
        ~(is_blank("product_id") | is_blank("product_name") | is_blank("brand"))
    )
    deduped = keep_first(
        valid_products.select(*schemas.LATEST_PRODUCTS), ["product_id"], ARRIVAL_ORDER
    )
    split = (
        when(is_blank("category"), UNLABELLED)
        .when(md5("product_id") < "3", TEST)
        .otherwise(TRAIN)
    )
    # Exclude words with digits: they are model numbers and do not generalise to other products.
    words = regexp_extract_all(
        trim_and_lower("product_name"), lit(r"(?U)(?<![\w-])(\p{L}+)(?![\w-]*\d)")
    )
    examples = deduped.select(
        "product_id",
        split.alias("split"),
        null_if_blank("category").alias("category"),
        array_append(words, concat(lit("brand:"), trim_and_lower("brand"))).alias(
            "words"
        ),
    )
    vocab_size = max(
        examples.select(explode("words")).agg(count_distinct("col")).first()[0], 1
    )
    num_features = min(
        1 << (_HASH_BUCKETS_PER_WORD * vocab_size).bit_length(), max_hash_width
    )
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=num_features,
            binary=True,
        ),
        # Smoothing also applies to empty buckets, so spread the per-word amount across all buckets.
        NaiveBayes(smoothing=_SMOOTHING_PER_WORD * min(vocab_size / num_features, 1)),
    ]
    result = fit_and_evaluate_classifier(examples, "category", stages)
    return result._replace(rows=result.rows.drop("words"))
