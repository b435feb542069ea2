"""Toxic passage detection using maximum-scoring segment search.

Each word is scored by its log-odds of coming from a toxic document, and a linear scan finds every maximal-scoring
passage, so a few abusive lines are not diluted by a long harmless text. Longer texts are also more likely to score high
by chance, which the extreme value distribution of segment scores corrects for (Karlin and Altschul, 1990): a clean text
of ``n`` words has a passage scoring ``s`` or more with probability ``1 - exp(-K n exp(-lambda s))``.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.calibration import LabelHistogram, Sigmoid
from tablewright.llm.corpus import deduplicate_labels
from tablewright.llm.lexicon import SEGMENTS_TYPE, LexiconParams, Lexicon, fit_lexicons
from tablewright.llm.texts import map_texts, text_bytes
from tablewright.runtime import checkpoint

MAX_TRAINING_ROWS = 50_000
SIGNIFICANCE_LEVEL = 0.01
THRESHOLD = 0.5
NUM_FOLDS = 5

# A document strength too high to occur by chance; see ``ExtremeValues.strength``.
_SATURATION_LIMIT = 4.0


@dataclass(frozen=True)
class ExtremeValues:
    """Null distribution of the maximum passage score in clean text: ``decay`` is lambda and ``log_k`` is ln K."""

    decay: float
    log_k: float
    significance: float

    @classmethod
    def fit(
        cls, clean_df: DataFrame, threshold: float, significance: float
    ) -> "ExtremeValues":
        """Fit from the rate and size of threshold exceedances in clean text, with add-one smoothing for both."""
        excess = F.aggregate(
            "segments.log_odds", F.lit(0.0), lambda acc, score: acc + score - threshold
        )
        smoothed_sums = (
            F.zeroifnull(F.sum(column)) + 1
            for column in ("tokens", F.size("segments"), excess)
        )
        num_tokens, num_passages, total_excess = clean_df.agg(*smoothed_sums).first()
        decay = num_passages / total_excess
        return cls(
            decay, math.log(num_passages / num_tokens) + decay * threshold, significance
        )

    def surprise(self, log_odds: Column, num_tokens: Column) -> Column:
        """Return a passage's surprisal: the negative log of its p-value."""
        normalized = log_odds * self.decay - self.log_k - F.log(num_tokens)
        # In the far tail the surprisal converges to the normalized score, and the exact formula would underflow.
        return F.when(normalized > 30, normalized).otherwise(
            -F.log(-F.expm1(-F.exp(-normalized)))
        )

    def strength(self, scan_result: Column) -> Column:
        """Return log1p of the total surprisal of significant passages, or of the highest surprisal if there are none."""
        surprisals = F.transform(
            scan_result.segments.log_odds,
            lambda score: self.surprise(score, scan_result.tokens),
        )
        significant = F.filter(
            surprisals, lambda surprisal: surprisal >= -math.log(self.significance)
        )
        return F.log1p(
            F.greatest(
                F.aggregate(significant, F.lit(0.0), lambda acc, x: acc + x),
                F.array_max(surprisals),
            )
        )

    def passages(self, scan_result: Column) -> Column:
        """Return the significant passages, each with its ``p_value``."""
        with_p_values = F.transform(
            scan_result.segments,
            lambda segment: segment.withField(
                "p_value", F.exp(-self.surprise(segment.log_odds, scan_result.tokens))
            ),
        )
        return F.filter(
            with_p_values, lambda segment: segment.p_value <= self.significance
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Scores texts for toxicity map-side, without a shuffle."""

    lexicon: Lexicon
    chance: ExtremeValues
    probability: Sigmoid

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with ``doc_id``, a ``score`` from 0 to 1, and all significant ``passages``.

        A passage has ``start`` and ``end`` in code points, ``log_odds`` and ``p_value``. The score depends only on the
        full text, so identical texts score the same and ids may be null or duplicated. A null or empty text scores like
        any other text with no informative words. Other columns are ignored. An empty input returns no rows.
        """
        scanned = docs.select("doc_id", self._segments(docs).alias("found"))
        score = self.probability(self.chance.strength(F.col("found")))
        return scanned.select(
            "doc_id",
            score.alias("score"),
            self.chance.passages(F.col("found")).alias("passages"),
        )

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below the threshold, preserving all input columns regardless of their names."""
        scanned = docs.select(
            F.struct("*").alias("row"), self._segments(docs).alias("found")
        )
        return scanned.filter(
            self.probability(self.chance.strength(F.col("found"))) < threshold
        ).select("row.*")

    def _segments(self, docs: DataFrame) -> Column:
        broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(vars(self.lexicon))
        return map_texts(
            lambda texts: Lexicon(**broadcast_lexicon.value).segments(texts),
            SEGMENTS_TYPE,
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_training_rows: int = MAX_TRAINING_ROWS,
    lexicon_params: LexiconParams = LexiconParams(),
    significance: float = SIGNIFICANCE_LEVEL,
) -> ToxicityModel:
    """Fit a model on up to ``max_training_rows`` documents with a 0/1 ``label`` in ``labels``, sampled by hash.

    Texts are deduplicated, and conflicting labels resolve to 1. The null distribution and the sigmoid are both fitted
    on out-of-fold scores. Without toxic examples no word is informative, and every score is below 0.5.
    """
    examples = _examples(docs, labels, max_training_rows)
    training_filters = [
        F.lit(True),
        *(F.col("fold") != fold for fold in range(NUM_FOLDS)),
    ]
    lexicon, *out_of_fold_lexicons = fit_lexicons(
        examples, training_filters, lexicon_params
    )

    out_of_fold_segments = map_texts(
        lambda texts: _find_segments_by_fold(texts, out_of_fold_lexicons), SEGMENTS_TYPE
    )
    scanned = checkpoint(examples.select("label", out_of_fold_segments.alias("found")))
    null_distribution = ExtremeValues.fit(
        scanned.filter("label = 0").select("found.*"),
        lexicon_params.min_log_odds,
        significance,
    )
    raw_scores = scanned.select(
        null_distribution.strength(F.col("found")).alias("score"), "label"
    )
    histogram = (
        LabelHistogram.of(raw_scores, 0, 2 * _SATURATION_LIMIT)
        .with_row(0, 0)
        .with_row(_SATURATION_LIMIT, 1)
    )
    return ToxicityModel(lexicon, null_distribution, Sigmoid.fit(histogram))


def _examples(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """Return the distinct texts of up to ``max_rows`` labelled ids, with ``label`` and ``fold``.

    The row limit makes the sampled labels safe to broadcast.
    """
    texts = docs.select(F.col("doc_id").cast("long"), text_bytes().alias("text"))
    selected_labels = checkpoint(
        deduplicate_labels(labels).join(
            texts.select("doc_id").distinct(), "doc_id", "semi"
        )
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**40)) / 2**40
    # The filter is only an optimization, so that the final sort and limit do not process every label.
    selected_labels = (
        selected_labels.filter(
            sample_key * selected_labels.count() < 2 * max_rows + 100
        )
        .orderBy(sample_key, "doc_id")
        .limit(max_rows)
    )

    grouped_by_text = texts.join(F.broadcast(selected_labels), "doc_id").groupBy(
        F.crc32("text").alias("checksum"), "text"
    )
    examples = grouped_by_text.agg(F.max("label").alias("label")).withColumn(
        "fold", F.col("checksum") % NUM_FOLDS
    )
    return checkpoint(examples)


def _find_segments_by_fold(
    texts: Sequence[bytes], lexicons: Sequence[Lexicon]
) -> list[tuple]:
    folds = [crc32(text) % NUM_FOLDS for text in texts]
    results_by_fold = [
        iter(
            lexicon.segments(
                [text for text, text_fold in zip(texts, folds) if text_fold == fold]
            )
        )
        for fold, lexicon in enumerate(lexicons)
    ]
    return [next(results_by_fold[fold]) for fold in folds]
