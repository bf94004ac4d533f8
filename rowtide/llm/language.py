"""Language identification by selecting the character model with the lowest cross-entropy.

The best match can still be a poor fit, e.g. for junk or a language missing from the training data.
A tenth of the training texts is therefore also scored by models trained without it. This holdout
set calibrates the rejection thresholds per language and text length, and the confidence scores.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowtide.llm.batches import Ragged, make_struct_array, make_text_udf
from rowtide.llm.kneser_ney import (
    ORDER,
    CharacterModel,
    surprisal_bits,
    character_ngrams,
    count_ngrams,
    estimate_models,
)
from rowtide.scratch import materialize

UNDETERMINED = "und"

_CHUNK_BYTES = 2 << 20
_CALIBRATION_FOLDS = 10
# Text length buckets start at 1, 4, 16, ... characters.
_LENGTH_BUCKET_STARTS = 4 ** np.arange(6)
_MIN_CALIBRATION_TEXTS = 20
# Candidate factors for temperature scaling of the log-likelihoods.
_INVERSE_TEMPERATURE_GRID = (1 / 16, 1 / 8, 1 / 4, 1 / 2, 1.0)
_MIN_PROBABILITY = 1e-3


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier with one character model per language.

    ``limits`` holds the maximum accepted bits per character for each language and length bucket.
    ``sharpness`` is the inverse temperature used to calibrate scores.
    """

    languages: list[str]
    models: list[CharacterModel]
    limits: np.ndarray
    sharpness: float = 0.25

    def identify_texts(self, texts: Ragged) -> pa.StructArray:
        ngrams = character_ngrams(texts)
        encoded = pa.array(ngrams.values).dictionary_encode()
        indices = encoded.indices.to_numpy().astype(np.intp)
        # The last column is a sentinel for "undetermined"; it is the minimum only with no models.
        bits = np.full(
            (texts.n_rows, len(self.models) + 1), np.finfo(np.float32).max, np.float64
        )
        for i, surprisal in enumerate(
            surprisal_bits(encoded.dictionary.to_numpy(), self.models)
        ):
            bits[:, i] = Ragged(surprisal.take(indices), ngrams.offsets).sums()

        strings = texts.to_binary().view(pa.large_string())
        has_letter = pc.match_substring_regex(strings, r"\pL").to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, bits.argmin(axis=1), len(self.models))
        is_identified = best_idx < len(self.models)
        extra_bits = bits - bits.min(axis=1, keepdims=True)
        cross_entropy = bits.min(axis=1) / np.maximum(ngrams.lengths, 1)
        length_bucket = np.searchsorted(
            _LENGTH_BUCKET_STARTS[1:], ngrams.lengths, "right"
        )
        thresholds = np.vstack(
            [self.limits, np.full(len(_LENGTH_BUCKET_STARTS), -np.inf)]
        )
        offsets = len(self.models) * np.arange(texts.n_rows + 1)
        return make_struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(best_idx),
            score=is_identified / np.exp2(-self.sharpness * extra_bits).sum(axis=1),
            cross_entropy=pa.array(cross_entropy, mask=~is_identified),
            rejected=cross_entropy > thresholds[best_idx, length_bucket],
            length_band=length_bucket,
            extra_bits=Ragged(extra_bits[:, :-1].ravel(), offsets).to_lists(),
        )

    def identify(self, spark: SparkSession, text: Column | str) -> Column:
        """Return a prediction struct for each full text, independent of other rows and columns.

        - ``language``: the best match, with ties broken by name. It is ``und`` if the text is null
          or has no letters, or if no languages were trained.
        - ``score``: the calibrated probability that the prediction is correct, assuming the text
          is in a trained language; 0 for ``und``.
        - ``cross_entropy``: bits per character under the best model; null for ``und``.
        - ``rejected``: whether that exceeds the threshold for the language and ``length_band``.
        - ``extra_bits``: the text's surprisal under each of ``languages``, minus the minimum.
        """
        broadcast_identifier = spark.sparkContext.broadcast(self)

        def identify_languages(texts: Ragged) -> pa.Array:
            return broadcast_identifier.value.identify_texts(texts)

        schema = """language string, score double, cross_entropy double, rejected boolean,
            length_band bigint, extra_bits array<double>"""
        return make_text_udf(identify_languages, schema, _CHUNK_BYTES)(text)


def fit_languages(
    examples: DataFrame,
    text_column: str = "text",
    language_column: str = "lang",
    false_rejection_rate: float = 0.01,
    max_ngrams: int = 4_000_000,
    max_languages: int = 256,
) -> LanguageIdentifier:
    """Train one model per language on all rows with a language label and non-empty text.

    Rows are not deduplicated. About ``false_rejection_rate`` of each language's texts will be
    rejected, or none if it has too few texts to calibrate. ``max_ngrams`` caps the total n-grams
    across all models, which bounds the broadcast size. Raises ``ValueError`` if there are more
    than ``max_languages`` languages.
    """
    examples = examples.select(
        F.col(text_column).alias("text"),
        F.col(language_column).cast("string").alias("lang"),
    )
    examples = examples.where(F.isnotnull("lang"))
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"the examples have more than {max_languages} languages")

    # Hash the text so duplicates share a fold. Models with even ids exclude the holdout fold.
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    language_idx = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    model_id = (2 * language_idx + is_holdout.cast("int")).cast("int").alias("model")
    counts = count_ngrams(examples.select(model_id, "text"))
    target_model_ids = F.explode(F.sequence("model", F.col("model").bitwiseOR(1)))
    counts = counts.withColumn("model", target_model_ids).groupBy("model", "gram")
    ngrams_per_table = max_ngrams // (ORDER * max(len(languages), 1))
    models = estimate_models(
        counts.agg(F.sum("count").alias("count")), ngrams_per_table
    )

    def build_identifier(parity: int) -> LanguageIdentifier:
        model_ids = sorted(i for i in models if i % 2 == parity)
        default_thresholds = np.full(
            (len(model_ids), len(_LENGTH_BUCKET_STARTS)), np.inf
        )
        selected = [languages[i // 2] for i in model_ids], [
            models[i] for i in model_ids
        ]
        return LanguageIdentifier(*selected, default_thresholds)

    return _calibrate(
        build_identifier(1),
        build_identifier(0),
        examples.where(is_holdout),
        false_rejection_rate,
    )


def _calibrate(
    full: LanguageIdentifier,
    partial: LanguageIdentifier,
    holdout: DataFrame,
    false_rejection_rate: float,
) -> LanguageIdentifier:
    """Return ``full`` with thresholds and temperature fitted to ``partial``'s holdout scores."""
    holdout = holdout.where(F.col("lang").isin(partial.languages))
    predictions = holdout.select(
        "lang", partial.identify(holdout.sparkSession, "text").alias("verdict")
    )
    predictions = materialize(
        predictions.select("lang", "verdict.*").where(F.isnotnull("cross_entropy"))
    )

    thresholds = full.limits.copy()
    quantiles = (
        predictions.where(F.col("lang") == F.col("language"))
        .rollup("lang", "length_band")
        .agg(
            F.percentile_approx("cross_entropy", 1 - false_rejection_rate),
            F.count("*").alias("texts"),
        )
        .where(F.isnotnull("lang") & (F.col("texts") >= _MIN_CALIBRATION_TEXTS))
    )
    # Apply each language's overall threshold first, as the fallback for buckets with too few texts.
    for language, bucket, threshold, _ in sorted(
        quantiles.collect(), key=lambda row: row[1] is not None
    ):
        thresholds[
            full.languages.index(language), slice(None) if bucket is None else bucket
        ] = threshold

    def log_loss(inverse_temperature: float) -> Column:
        odds = F.transform(
            "extra_bits", lambda bits: F.pow(F.lit(2.0), -inverse_temperature * bits)
        )
        label_idx = F.array_position(
            F.lit(partial.languages).cast("array<string>"), F.col("lang")
        )
        total = F.aggregate(odds, F.lit(0.0), lambda acc, x: acc + x)
        return F.avg(
            -F.log(F.element_at(odds, label_idx.cast("int")) / total + _MIN_PROBABILITY)
        )

    n_texts, *losses = predictions.agg(
        F.count("*"), *map(log_loss, _INVERSE_TEMPERATURE_GRID)
    ).first()
    if n_texts < _MIN_CALIBRATION_TEXTS:
        return full
    return replace(
        full, limits=thresholds, sharpness=_INVERSE_TEMPERATURE_GRID[np.argmin(losses)]
    )
