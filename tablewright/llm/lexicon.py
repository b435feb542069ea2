"""Estimate word log-odds under a Dirichlet prior and use them to find high-scoring passages."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tablewright.llm.segments import find_maximal_segments
from tablewright.llm.texts import decode_utf8, map_texts
from tablewright.llm.words import WORD_PATTERN, index_words
from tablewright.operators.reshape import to_struct_array
from tablewright.runtime import checkpoint

# Words with a common prefix pool their counts, which covers inflections unseen in the labelled data.
STEM_LENGTHS = (4, 5, 6, 7)
SEGMENTS_TYPE = (
    "tokens long, segments array<struct<start long, end long, log_odds double>>"
)


@dataclass(frozen=True)
class LexiconParams:
    """Smoothing and significance thresholds for including a word or stem in the lexicon.

    ``prior`` is the Dirichlet pseudo-count per word, split between the classes by size so that it shrinks log-odds
    towards zero. ``min_g`` is the minimum G statistic; one word in 100,000 exceeds 20 by chance.
    """

    prior: float = 2.0
    min_log_odds: float = 2.0
    min_g: float = 20.0


@dataclass(frozen=True)
class Lexicon:
    """Log-odds of significant words and stems. All other words get the slightly negative ``background`` score."""

    words: Mapping[str, float]
    stems: Mapping[str, float]
    background: float

    def log_odds(self, word: str) -> float:
        """Return the highest log-odds among the word and its stems."""
        max_score = self.words.get(word, self.background)
        for length in STEM_LENGTHS:
            max_score = max(max_score, self.stems.get(word[:length], max_score))
        return max_score

    def segments(self, texts: Sequence[bytes]) -> list[tuple]:
        """Return a ``SEGMENTS_TYPE`` value per text, with all maximal-scoring segments as code point offsets."""
        vocabulary, encoded_texts = index_words(texts)
        log_odds = self._log_odds_of_all(vocabulary)
        results = []
        for text, token_ids in zip(texts, encoded_texts):
            segments = find_maximal_segments(log_odds[token_ids])
            spans = (
                [match.span() for match in WORD_PATTERN.finditer(decode_utf8(text))]
                if segments
                else []
            )
            results.append(
                (
                    len(token_ids),
                    [
                        (spans[start][0], spans[end - 1][1], score)
                        for start, end, score in segments
                    ],
                )
            )
        return results

    def _log_odds_of_all(self, words: pa.StringArray) -> np.ndarray:
        """Score all words, looking up only those that share a prefix with an entry; the rest must be background."""
        prefix_length = min(STEM_LENGTHS)
        prefixes = pa.array(
            {term[:prefix_length] for term in (*self.words, *self.stems)}, pa.string()
        )
        candidate_indices = np.flatnonzero(
            pc.is_in(pc.utf8_slice_codeunits(words, 0, prefix_length), prefixes)
        )
        log_odds = np.full(len(words), self.background, float)
        log_odds[candidate_indices] = [
            self.log_odds(word) for word in words.take(candidate_indices).to_pylist()
        ]
        return log_odds


def fit_lexicons(
    examples: DataFrame, subset_filters: Sequence[Column], params: LexiconParams
) -> list[Lexicon]:
    """Fit one lexicon for each subset of ``examples`` (``text``, ``label``) in a single pass.

    A word is counted once per document, so no single text can make it significant by repeating it. For the same reason
    a stem's positive count excludes its most frequent word. Only significant entries are collected to the driver.
    """
    distinct_words = map_texts(
        lambda texts: [
            list(
                {word.lower() for word in set(WORD_PATTERN.findall(decode_utf8(text)))}
            )
            for text in texts
        ],
        "array<string>",
    )
    count_cols = [
        (f"positive{index}", f"negative{index}") for index in range(len(subset_filters))
    ]
    count_exprs = {
        name: F.count_if(subset_filter & (F.col("label") == label))
        for subset_filter, pair in zip(subset_filters, count_cols)
        for name, label in zip(pair, (1, 0))
    }
    words = (
        examples.withColumn("form", F.explode_outer(distinct_words))
        .dropna(subset="form")
        .groupBy("form")
    )
    words = checkpoint(
        words.agg(*(count.alias(name) for name, count in count_exprs.items()))
    )
    totals = words.agg(
        *((F.zeroifnull(F.sum(name)) + 1).alias(name) for name in count_exprs)
    ).first()

    prefixes = F.array(
        *(
            F.when(F.length("form") >= length, F.substring("form", 1, length))
            for length in STEM_LENGTHS
        )
    )
    stems = words.withColumn("form", F.explode(F.array_compact(prefixes))).groupBy(
        "form"
    )
    stems = stems.agg(
        *(
            (F.sum(positive) - F.max(positive)).alias(positive)
            for positive, _ in count_cols
        ),
        *(F.sum(negative).alias(negative) for _, negative in count_cols),
    )
    terms = words.withColumn("is_stem", F.lit(False)).unionByName(
        stems.withColumn("is_stem", F.lit(True))
    )

    stat_exprs = (
        {"subset": F.lit(index), **_build_term_statistics(*pair, totals, params)}
        for index, pair in enumerate(count_cols)
    )
    term_stats = terms.select("form", "is_stem", F.inline(to_struct_array(stat_exprs)))
    significant_entries = term_stats.filter(
        (F.col("log_odds") >= params.min_log_odds) & (F.col("g") >= params.min_g)
    ).collect()
    return [
        _build_lexicon(
            [entry for entry in significant_entries if entry.subset == index],
            totals[positive],
            totals[negative],
        )
        for index, (positive, negative) in enumerate(count_cols)
    ]


def _build_term_statistics(
    positive_col: str, negative_col: str, totals: Row, params: LexiconParams
) -> dict[str, Column]:
    positive = F.col(positive_col)
    negative = F.col(negative_col)
    positive_rate = totals[positive_col] / (totals[positive_col] + totals[negative_col])

    def deviance(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, 2 * count * F.log(count / (positive + negative) / expected_rate)
        ).otherwise(0.0)

    return {
        "positive": positive,
        "negative": negative,
        "log_odds": F.log(
            (positive / positive_rate + params.prior)
            / (negative / (1 - positive_rate) + params.prior)
        ),
        "g": deviance(positive, positive_rate) + deviance(negative, 1 - positive_rate),
    }


def _build_lexicon(
    entries: Sequence[Row], positive_total: int, negative_total: int
) -> Lexicon:
    words = {entry.form: entry.log_odds for entry in entries if not entry.is_stem}
    stems = {entry.form: entry.log_odds for entry in entries if entry.is_stem}

    def is_covered_by_stem(entry: Row) -> bool:
        max_stem_length = len(entry.form) - entry.is_stem
        return any(
            entry.form[:length] in stems
            for length in STEM_LENGTHS
            if length <= max_stem_length
        )

    # The background is the log-odds of "any other word", so overlapping words and stems must not be double-counted.
    disjoint_entries = [entry for entry in entries if not is_covered_by_stem(entry)]
    p_other_given_positive = (
        1 - sum(entry.positive for entry in disjoint_entries) / positive_total
    )
    p_other_given_negative = (
        1 - sum(entry.negative for entry in disjoint_entries) / negative_total
    )
    return Lexicon(
        words, stems, math.log(p_other_given_positive / p_other_given_negative)
    )
