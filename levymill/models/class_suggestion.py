"""Suggest a product class from a SKU's description and label terms using naive Bayes."""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from levymill.functions.labels import first_matching_label
from levymill.functions.money import safe_divide
from levymill.functions.text import normalize_key, trimmed_or_null
from levymill.operators.catalog import get_current_catalog
from levymill.storage import materialize

TRAINING = "training"
HOLDOUT = "holdout"
UNLABELLED = "unlabelled"

HOLDOUT_MODULUS = 5
# Feature hashing fixes the number of weights per class, regardless of vocabulary size.
NUM_FEATURES = 2**15
SMOOTHING = 0.01


def _tokens() -> Column:
    """Return the distinct description words and label terms. Each label term is a single token."""
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"\p{L}{2,}"), 0)
    terms = F.transform(
        "label_terms", lambda term: F.concat(F.lit("label:"), normalize_key(term))
    )
    tokens = F.flatten(F.array_compact(F.array(words, terms)))
    return F.array_distinct(F.array_compact(tokens))


def _build_examples(catalog_entries: DataFrame) -> DataFrame:
    first_entries = catalog_entries.groupBy("sku").agg(
        F.min("entry_id").alias("first_entry")
    )
    actual_class = F.upper(trimmed_or_null("product_class"))
    sku_group = first_matching_label(
        {
            UNLABELLED: actual_class.isNull(),
            HOLDOUT: F.col("first_entry") % HOLDOUT_MODULUS == 0,
        },
        otherwise=TRAINING,
    )
    return (
        get_current_catalog(catalog_entries)
        .join(first_entries, "sku")
        .select(
            "sku",
            sku_group.alias("sku_group"),
            actual_class.alias("actual_class"),
            _tokens().alias("tokens"),
        )
    )


def suggest_classes(catalog_entries: DataFrame) -> DataFrame:
    """Predict a class and confidence score for each unlabelled or holdout SKU.

    One fifth of the labelled SKUs is held out for evaluation with ``holdout_accuracy``. The
    suggested class and confidence are both null if the training set is empty.
    """
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    examples = hashing_tf.transform(materialize(_build_examples(catalog_entries)))
    training_df = examples.filter(F.col("sku_group") == TRAINING)
    inference_df = examples.filter(F.col("sku_group") != TRAINING)

    if training_df.isEmpty():
        predictions = inference_df.withColumn(
            "suggested_class", F.lit(None).cast("string")
        )
        confidence = F.lit(None).cast("double")
    else:
        label_indexer = StringIndexer(inputCol="actual_class", outputCol="label").fit(
            training_df
        )
        model = NaiveBayes(smoothing=SMOOTHING).fit(
            label_indexer.transform(training_df)
        )
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="suggested_class",
            labels=label_indexer.labels,
        )
        predictions = label_decoder.transform(model.transform(inference_df))
        confidence = F.round(F.array_max(vector_to_array("probability")), 6)
    return predictions.select(
        "sku",
        "sku_group",
        "actual_class",
        "suggested_class",
        confidence.alias("confidence"),
    )


def holdout_accuracy(suggestions: DataFrame) -> DataFrame:
    """Return one row with the holdout SKU count, correct prediction count and accuracy."""
    correct_count = F.count_if(F.col("suggested_class") == F.col("actual_class"))
    return suggestions.filter(F.col("sku_group") == HOLDOUT).agg(
        F.count("*").alias("holdout_skus"),
        correct_count.alias("correct_skus"),
        safe_divide(correct_count, F.count("*")).alias("accuracy"),
    )
