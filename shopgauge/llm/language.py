"""Language identification by selecting the character n-gram model with the lowest cross-entropy."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopgauge.llm import kneser_ney
from shopgauge.llm.batches import (
    map_texts,
    split_batches,
    to_utf8_bytes,
    with_struct_fields,
)
from shopgauge.session import materialized

UNDETERMINED = "und"
# Every Nth sampled text is held out to calibrate the rejection threshold.
CALIBRATION_INTERVAL = 5
# Text length in characters at which sampling noise affects cross-entropy as much as topic does.
SHORT_TEXT_LENGTH = 64
# In bits per character. A small or uniform calibration sample must not make rejection stricter.
MIN_TOLERANCE = 1.0
# The models are shipped with every task. An n-gram takes at most two 12-byte entries per level.
MAX_NGRAMS = 10_000_000


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one model for each of the sorted ``languages`` and calibrated rejection.

    ``typical`` is each model's median cross-entropy on its own language. A long text is rejected if
    it exceeds that median by more than ``tolerance``; shorter texts get a wider margin.
    """

    languages: list[str]
    models: list[list[kneser_ney.Level]]
    typical: np.ndarray
    tolerance: float = math.inf

    def classify(self, encoded_texts: list[bytes]) -> list[tuple]:
        """Return the language, score, cross-entropy, length and rejection flag for each text."""
        texts = [text.decode(errors="replace") for text in encoded_texts]
        has_letter_flags = [any(map(str.isalpha, text)) for text in texts]
        if not self.languages:
            return [
                (UNDETERMINED, 0.0, None, 0, not has_letter)
                for has_letter in has_letter_flags
            ]

        entropies, lengths = kneser_ney.cross_entropies(self.models, texts)
        best_indices = entropies.argmin(axis=1)
        min_entropies = entropies.min(axis=1)
        thresholds = self.typical[best_indices] + self.tolerance * _tolerance_factors(
            lengths
        )
        # Include an unknown-language class whose cross-entropy equals the rejection threshold.
        log_odds = (
            min_entropies[:, None] - np.column_stack([entropies, thresholds])
        ) * lengths.clip(1)[:, None]
        scores = np.exp2(-np.logaddexp2.reduce(log_odds, axis=1))
        rejected = min_entropies > thresholds
        labels = [self.languages[index] for index in best_indices]
        predictions = zip(
            labels,
            scores.tolist(),
            min_entropies.tolist(),
            lengths.tolist(),
            rejected.tolist(),
        )
        return [
            prediction if has_letter else (UNDETERMINED, 0.0, None, 0, True)
            for prediction, has_letter in zip(predictions, has_letter_flags)
        ]


def train_language_identifier(
    labelled_docs: DataFrame,
    *,
    order: int = 4,
    texts_per_language: int = 2500,
    false_rejections: float = 0.001,
) -> LanguageIdentifier:
    """Train on rows with a non-null ``lang`` and at least one letter in ``text``.

    Up to ``texts_per_language`` distinct, untruncated texts are sampled by hash for each language.
    A fifth of them are held out for calibration: the tolerance is set so that their rejection rate
    is at most ``false_rejections``. If there are too few texts to hold any out, no text containing
    a letter is rejected.
    """
    sample = materialized(
        _sample_per_language(labelled_docs, texts_per_language), "language-sample"
    )
    is_held_out = F.col("draw") % CALIBRATION_INTERVAL == 0
    counts = materialized(
        _count_ngrams(sample.filter(~is_held_out), order), "character-grams"
    )
    if counts.count() > MAX_NGRAMS:
        raise ValueError(
            "The models would be too large; lower order or texts_per_language."
        )

    table = counts.toArrow()
    languages = sorted(pc.unique(table["lang"]).to_pylist())
    models = []
    for language in languages:
        language_counts = table.filter(pc.field("lang") == language)
        grams = (
            pc.list_flatten(language_counts["gram"])
            .to_numpy()
            .astype(np.uint32)
            .reshape(-1, order)
        )
        models.append(
            kneser_ney.estimate_levels(grams, language_counts["count"].to_numpy())
        )
    identifier = LanguageIdentifier(languages, models, np.zeros(len(languages)))
    return _calibrate(identifier, sample.filter(is_held_out), false_rejections)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier) -> DataFrame:
    """Classify the full ``text`` of each row and add or replace these columns:

    - ``lang_pred``: the language with the lowest ``cross_entropy``, in bits per character over the
      text's ``scored_chars``. Ties are broken by language name, ascending.
    - ``rejected``: whether the cross-entropy exceeds that language's rejection threshold.
    - ``score``: the prediction's probability, normalized over the trained languages and an
      unknown-language class. It is below 0.5 for a rejected text.

    Null texts and texts without letters are labelled ``und`` with score 0 and rejected. If no
    language was trained, all other texts are also ``und``, but not rejected. Rows are classified
    independently.
    """
    schema = "lang_pred string, score double, cross_entropy double, scored_chars long, rejected boolean"
    return with_struct_fields(docs, map_texts("text", identifier.classify, schema))


def _sample_per_language(labelled_docs: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct texts per language, numbered from 1 in ``draw``."""
    valid_docs = labelled_docs.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = valid_docs.select(
        "lang", to_utf8_bytes("text").alias("text"), F.xxhash64("text").alias("hash")
    )
    text_counts = texts.groupBy("lang").agg(
        F.approx_count_distinct("hash").alias("texts")
    )
    # Prefilter by hash so that only about twice the sample size is shuffled.
    quantile = F.col("hash") / 2.0**64 + 0.5
    candidates = texts.join(materialized(text_counts, "language-sizes"), "lang").filter(
        quantile * F.col("texts") <= 2 * limit + 20
    )
    row_number = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    ranked = candidates.dropDuplicates(["lang", "hash"]).withColumn("draw", row_number)
    return ranked.filter(F.col("draw") <= limit).select("lang", "text", "draw")


def _count_ngrams(sample: DataFrame, order: int) -> DataFrame:
    def count_partition(batches):
        for batch in split_batches(batches, "text"):
            for language in pc.unique(batch["lang"]):
                encoded_texts = (
                    batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
                )
                texts = [text.decode(errors="replace") for text in encoded_texts]
                for distinct, gram_ids, _ in kneser_ney.character_grams(texts, order):
                    offsets = np.arange(len(distinct) + 1, dtype=np.int32) * order
                    grams = pa.ListArray.from_arrays(
                        offsets, distinct.ravel().astype(np.int32)
                    )
                    labels = pa.repeat(language, len(distinct))
                    counts = np.bincount(gram_ids)
                    yield pa.record_batch(
                        {"lang": labels, "gram": grams, "count": counts}
                    )

    partial_counts = sample.mapInArrow(
        count_partition, "lang string, gram array<int>, count bigint"
    )
    return partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))


def _calibrate(
    identifier: LanguageIdentifier, sample: DataFrame, false_rejections: float
) -> LanguageIdentifier:
    predictions = identify_languages(sample, identifier).filter(
        F.col("cross_entropy").isNotNull()
    )
    table = predictions.select("lang_pred", "cross_entropy", "scored_chars").toArrow()
    if not len(table):
        return identifier
    language_ids = pc.index_in(
        table["lang_pred"], pa.array(identifier.languages)
    ).to_numpy()
    entropies = table["cross_entropy"].to_numpy()
    lengths = table["scored_chars"].to_numpy()

    median_entropies = np.full(len(identifier.languages), math.inf)
    for index in np.unique(language_ids):
        median_entropies[index] = np.median(entropies[language_ids == index])
    excess = (entropies - median_entropies[language_ids]) / _tolerance_factors(lengths)
    tolerance = float(np.quantile(excess, 1 - false_rejections, method="higher"))
    return replace(
        identifier, typical=median_entropies, tolerance=max(MIN_TOLERANCE, tolerance)
    )


def _tolerance_factors(lengths: np.ndarray) -> np.ndarray:
    """Return the tolerance multiplier for each text length."""
    return 1 + np.sqrt(SHORT_TEXT_LENGTH / lengths.clip(1))
