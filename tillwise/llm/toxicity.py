"""Score documents for toxicity with gradient-boosted trees and isotonic calibration.

The classifier uses a few dense features: the density of lexicon words, their proximity to a
second-person pronoun, and the rates of uppercase letters, punctuation and obfuscated spellings. The
lexicon is learned from the labels, so it adapts to whatever languages and slang they cover.

Examples are split into folds, and their features use an out-of-fold lexicon. Target leakage would
otherwise make the classifier rely on the lexicon more than is justified on unseen texts. One fold
is held out from classifier training and is the main input to probability calibration.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.llm.columns import coalesce_empty, unique_column_name, text_digest
from tillwise.llm.toxicity_features import (
    FEATURES,
    STEM_LENGTHS,
    STRENGTH_THRESHOLDS,
    WORD_END,
    distinct_words,
    extract_text_features,
)
from tillwise.llm.words import iter_text_slices
from tillwise.runtime.scratch import materialize

THRESHOLD = 0.7
FOLDS = 5
CALIBRATION_FOLD = 0
# During calibration, the training examples together weigh at most this many held-out examples.
# This stabilizes the fit when labels are scarce and has little effect when they are plentiful.
PRIOR_EXAMPLES = 500
# Non-toxic pseudocount added to every term, so a few chance occurrences cannot inflate its strength.
PRIOR_USES = 3

Lexicon = Mapping[str, float]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity scorer. Without training data, ``trees`` is None and every score is 0."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a toxicity probability computed from the full ``text`` and no other column.

        Null texts are scored as empty strings. Rows are scored independently, without a shuffle.
        """
        if self.trees is None:
            return docs_df.withColumn(output_col, F.lit(0.0))
        raw_col = unique_column_name(docs_df, "raw")
        calibrated_col = unique_column_name(docs_df, "calibrated")
        features_df = docs_df.withColumn(
            raw_col, _build_feature_vector([self.lexicon], F.lit(0))
        )
        calibration = (
            self.calibration.copy()
            .setFeaturesCol(raw_col)
            .setPredictionCol(calibrated_col)
        )
        scored_df = calibration.transform(
            _predict_toxicity(self.trees, features_df, raw_col)
        )
        return scored_df.withColumn(output_col, F.col(calibrated_col)).drop(
            raw_col, calibrated_col
        )

    def harmless(self, docs_df: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows of ``docs_df`` that score below ``threshold``."""
        score_col = unique_column_name(docs_df, "score")
        return (
            self.score(docs_df, score_col)
            .filter(F.col(score_col) < threshold)
            .drop(score_col)
        )


def fit_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int = 10_000,
    max_terms: int = 20_000,
    n_trees: int = 15,
) -> ToxicityModel:
    """Fit a model on the documents that ``labels_df`` marks as ``toxic`` (1) or non-toxic (0).

    At most ``max_examples`` labelled ids are sampled by hash, and the lexicon is capped at
    ``max_terms``. These two limits bound all data that is broadcast or collected.

    Other label values, null ids and ids without a document are ignored. Examples are deduplicated
    by id and by text; if duplicates have conflicting labels, the example is labelled toxic.
    """
    examples_df = materialize(
        _sample_training_examples(docs_df, labels_df, max_examples)
    )
    *out_of_fold_lexicons, lexicon = _fit_lexicons(examples_df, max_terms)
    features = _build_feature_vector(out_of_fold_lexicons, F.col("fold")).alias(
        "features"
    )
    features_df = materialize(examples_df.select("digest", "fold", "label", features))
    # The feature table is small enough for one partition, and sorting makes training reproducible.
    features_df = features_df.coalesce(1).sortWithinPartitions("digest")
    is_training = F.col("fold") != CALIBRATION_FOLD
    n_training = features_df.filter(is_training).count()
    if not n_training:
        return ToxicityModel(lexicon)
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=3, stepSize=0.2, seed=0)
    gbt_model = classifier.setFeatureSubsetStrategy("onethird").fit(
        features_df.filter(is_training)
    )

    weight = F.when(
        is_training, PRIOR_EXAMPLES / (PRIOR_EXAMPLES + n_training)
    ).otherwise(1.0)
    scored_df = _predict_toxicity(gbt_model, features_df, "features")
    calibration_df = scored_df.select("features", "label", weight.alias("weight"))
    # Anchor both endpoints to preserve the ranking in ranges with no examples, as with few labels.
    endpoints_df = docs_df.sparkSession.sql("VALUES (0D, 0D, 1D), (1D, 1D, 1D)")
    calibration = IsotonicRegression(weightCol="weight").fit(
        calibration_df.union(endpoints_df)
    )
    return ToxicityModel(lexicon, gbt_model, calibration)


def _sample_training_examples(
    docs_df: DataFrame, labels_df: DataFrame, limit: int
) -> DataFrame:
    labelled_df = materialize(
        labels_df.filter(F.col("toxic").isin(0, 1) & F.isnotnull("doc_id"))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
    )
    # Pre-filter so each task does not emit its own top-k. The lowest keys pass by a wide margin.
    sample_key = F.xxhash64("doc_id") / 2.0**64 + 0.5
    candidates_df = labelled_df.filter(
        sample_key * labelled_df.count() < 2 * limit + 100
    )
    sample_df = candidates_df.orderBy(sample_key, "doc_id").limit(limit)
    return (
        docs_df.select("doc_id", coalesce_empty("text").alias("text"))
        .join(F.broadcast(sample_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy(text_digest("text").alias("digest"))
        .agg(F.max("label").alias("label"), F.first("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("digest"), F.lit(FOLDS)).cast("int"))
    )


def _fit_lexicons(examples_df: DataFrame, max_terms: int) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""

    @F.arrow_udf("array<string>")
    def distinct_words_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(distinct_words, iter_text_slices(batches))

    def count_occurrences(label: int, fold: int) -> Column:
        return F.count_if((F.col("label") == label) & (F.col("fold") == fold))

    def compute_strength(folds: list[int]) -> Column:
        n_toxic, n_non_toxic = (
            sum(count_occurrences(label, fold) for fold in folds) for label in (1, 0)
        )
        # One long text can repeat a stem many times, so require toxic texts in at least two folds.
        n_toxic_folds = sum(F.sign(count_occurrences(1, fold)) for fold in folds)
        return F.when(
            n_toxic_folds >= 2, n_toxic / (n_toxic + n_non_toxic + PRIOR_USES)
        ).otherwise(0.0)

    terminated_word = F.concat("word", F.lit(WORD_END))
    stems = (
        F.when(F.length(terminated_word) > n, F.substring(terminated_word, 1, n))
        for n in STEM_LENGTHS
    )
    fold_subsets = [
        [f for f in range(FOLDS) if f != held_out] for held_out in range(FOLDS + 1)
    ]
    min_strength = min(STRENGTH_THRESHOLDS.values())
    terms = (
        examples_df.select(
            "fold", "label", F.explode(distinct_words_udf("text")).alias("word")
        )
        .select(
            "fold", "label", F.explode(F.array(terminated_word, *stems)).alias("term")
        )
        .filter(F.col("term") != WORD_END)
        .groupBy("term")
        .agg(F.array(*map(compute_strength, fold_subsets)).alias("strengths"))
        .filter(F.array_max("strengths") >= min_strength)
        .orderBy(F.array_max("strengths").desc(), "term")
        .limit(max_terms)
        .collect()
    )
    return [
        {
            term: strengths[index]
            for term, strengths in terms
            if strengths[index] >= min_strength
        }
        for index in range(len(fold_subsets))
    ]


def _build_feature_vector(lexicons: Sequence[Lexicon], lexicon_index: Column) -> Column:
    """Build the feature vector for ``text``, using the lexicon at ``lexicon_index``."""

    @F.arrow_udf("array<double>")
    def features_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, lexicon_indices in batches:
            feature_matrix = np.zeros((len(texts), len(FEATURES)))
            lexicon_indices = lexicon_indices.to_numpy()
            for index in np.unique(lexicon_indices):
                text_slices = iter_text_slices([texts.filter(lexicon_indices == index)])
                slice_features = [
                    extract_text_features(text_slice, lexicons[index])
                    for text_slice in text_slices
                ]
                feature_matrix[lexicon_indices == index] = np.vstack(slice_features)
            offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
            yield pa.ListArray.from_arrays(offsets, feature_matrix.ravel())

    return array_to_vector(features_udf("text", lexicon_index))


def _predict_toxicity(
    gbt_model: GBTClassificationModel, df: DataFrame, features_col: str
) -> DataFrame:
    """Replace the feature vector in ``features_col`` with the uncalibrated toxicity probability."""
    probability_col = unique_column_name(df, "classes")
    model = (
        gbt_model.copy().setFeaturesCol(features_col).setProbabilityCol(probability_col)
    )
    scored_df = model.setRawPredictionCol("").setPredictionCol("").transform(df)
    return scored_df.withColumn(
        features_col, vector_to_array(F.col(probability_col))[1]
    ).drop(probability_col)
