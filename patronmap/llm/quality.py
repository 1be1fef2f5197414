"""A quality classifier: gradient-boosted trees over vocabulary-free text features."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronmap.functions.arrays import matrix_to_list_array
from patronmap.llm.batches import (
    Columns,
    with_computed_columns,
    classify_code_points,
    to_code_points,
)
from patronmap.llm.boosting import BoostedTrees, BoostingSettings, fit_trees
from patronmap.llm.rows import quoted_col, valid_utf8_col

FEATURE_NAMES = (
    "characters",
    "letter_share",
    "capital_share",
    "digit_share",
    "space_share",
    "punctuation_share",
    "symbol_share",
    "sentence_ends_per_word",
    "mean_word_length",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_triple_share",
    "mean_line_length",
    "distinct_line_share",
    "finished_line_share",
)
SHORT_WORD, LONG_WORD = 3, 20

SMALL, CAPITAL, DIGIT, SPACE, SENTENCE_END, PUNCTUATION, SYMBOL = KINDS = range(7)
SENTENCE_ENDS = ".!?…。！？"
PROSE_PUNCTUATION = ",;:'\"()-–—‘’“”«»¿¡、，"

SAMPLE_ROWS = 50_000


def with_text_statistics(documents: DataFrame, text_column: str = "text") -> DataFrame:
    """Add `statistics`, the features of the full text in `FEATURE_NAMES` order. All are 0 for null or empty text."""

    def compute_features(texts: pa.Array) -> Columns:
        features = {
            **_character_statistics(texts),
            **_word_statistics(texts),
            **_line_statistics(texts),
        }
        features["sentence_ends_per_word"] = _safe_ratio(
            features["sentence_ends"], features["words"]
        )
        return {
            "statistics": matrix_to_list_array(
                np.column_stack([features[name] for name in FEATURE_NAMES]).astype(
                    np.float32
                )
            )
        }

    return with_computed_columns(
        documents,
        compute_features,
        [valid_utf8_col(text_column)],
        "statistics array<float>",
    )


def fit_quality_model(
    examples: DataFrame,
    label_column: str = "quality",
    sample_rows: int = SAMPLE_ROWS,
    settings: BoostingSettings = BoostingSettings(),
) -> BoostedTrees:
    """Train the classifier on the `statistics` of at most `sample_rows` examples, sampled by a hash of that column.

    Rows whose label is neither 0 nor 1 are dropped, and examples are deduplicated so that a heavily duplicated text
    cannot dominate the sample. The result does not depend on row order or partitioning.
    """
    labelled = examples.select(
        "statistics", quoted_col(label_column).cast("double").alias("label")
    ).filter("label IN (0, 1)")
    sample = (
        labelled.distinct()
        .orderBy(F.xxhash64("statistics"), "label")
        .limit(sample_rows)
        .toArrow()
    )
    return fit_trees(
        _to_feature_matrix(sample["statistics"].combine_chunks()),
        sample["label"].to_numpy(),
        settings,
    )


def with_quality_score(features_df: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score`, the predicted probability of label 1 given the row's `statistics`.

    Rows are scored independently. A model fitted on an empty training set predicts 0.5.
    """

    def compute_scores(statistics: pa.Array) -> Columns:
        return {"score": model.probabilities(_to_feature_matrix(statistics))}

    return with_computed_columns(
        features_df, compute_scores, [F.col("statistics")], "score double"
    )


def _character_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    code_points, row_indices = to_code_points(texts)
    bin_indices = row_indices * len(KINDS) + classify_code_points(
        code_points, _classify_character
    )
    counts = (
        np.bincount(bin_indices, minlength=len(texts) * len(KINDS))
        .reshape(-1, len(KINDS))
        .T
    )
    counts[SPACE] -= 1
    char_counts = counts.sum(axis=0)
    letter_counts = counts[SMALL] + counts[CAPITAL]
    return {
        "characters": char_counts,
        "sentence_ends": counts[SENTENCE_END],
        "letter_share": _safe_ratio(letter_counts, char_counts),
        "capital_share": _safe_ratio(counts[CAPITAL], letter_counts),
        "digit_share": _safe_ratio(counts[DIGIT], char_counts),
        "space_share": _safe_ratio(counts[SPACE], char_counts),
        "punctuation_share": _safe_ratio(counts[PUNCTUATION], char_counts),
        "symbol_share": _safe_ratio(counts[SYMBOL], char_counts),
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = _TextSegments(pc.ascii_split_whitespace(texts))
    row_indices, codes = words.owners, words.codes
    distinct_word_rows, frequencies = _count_distinct_pairs(row_indices, codes)
    max_frequencies = np.zeros(len(texts), np.int64)
    np.maximum.at(max_frequencies, distinct_word_rows, frequencies)
    repeats_previous = (codes[1:] == codes[:-1]) & (row_indices[1:] == row_indices[:-1])
    trigram_starts = np.flatnonzero(row_indices[2:] == row_indices[:-2])
    bigram_codes = _numbered(codes[trigram_starts] << 32 | codes[trigram_starts + 1])
    distinct_trigram_rows, _ = _count_distinct_pairs(
        row_indices[trigram_starts],
        _numbered(bigram_codes << 32 | codes[trigram_starts + 2]),
    )
    return {
        "words": words.counts,
        "mean_word_length": words.mean(words.lengths),
        "short_word_share": words.mean(words.lengths <= SHORT_WORD),
        "long_word_share": words.mean(words.lengths >= LONG_WORD),
        "distinct_word_share": _safe_ratio(
            words.count(distinct_word_rows), words.counts
        ),
        "top_word_share": _safe_ratio(max_frequencies, words.counts),
        "doubled_word_share": _safe_ratio(
            words.count(row_indices[1:][repeats_previous]), words.counts
        ),
        "distinct_triple_share": _safe_ratio(
            words.count(distinct_trigram_rows) + np.minimum(words.counts, 2),
            words.counts,
        ),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = _TextSegments(pc.split_pattern(texts, "\n"))
    last_chars = pc.utf8_slice_codeunits(pc.ascii_rtrim_whitespace(lines.values), -1)
    return {
        "mean_line_length": lines.mean(lines.lengths),
        "distinct_line_share": _safe_ratio(
            lines.count(_count_distinct_pairs(lines.owners, lines.codes)[0]),
            lines.counts,
        ),
        "finished_line_share": lines.mean(
            np.asarray(
                pc.is_in(last_chars, pa.array(list(SENTENCE_ENDS), last_chars.type))
            )
        ),
    }


class _TextSegments:
    """The non-empty words or lines of a batch of texts, with their parent row indices, lengths and dictionary codes."""

    def __init__(self, segment_lists: pa.ListArray):
        segments = segment_lists.flatten()
        lengths = np.asarray(pc.utf8_length(segments))
        non_empty = lengths > 0
        self.texts = len(segment_lists)
        self.values = segments.filter(non_empty)
        self.lengths = lengths[non_empty]
        self.owners = np.asarray(segment_lists.value_parent_indices())[non_empty]
        self.codes, self.counts = _numbered(self.values), self.count(self.owners)

    def count(self, row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=self.texts)

    def mean(self, values: np.ndarray) -> np.ndarray:
        return _safe_ratio(np.bincount(self.owners, values, self.texts), self.counts)


def _numbered(values: pa.Array | np.ndarray) -> np.ndarray:
    return np.asarray(pc.dictionary_encode(values).indices).astype(np.int64)


def _count_distinct_pairs(
    row_indices: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and frequency of each distinct (row index, code) pair."""
    pairs, frequencies = np.unique(row_indices << 32 | codes, return_counts=True)
    return pairs >> 32, frequencies


def _classify_character(character: str) -> int:
    if character.isalpha():
        return CAPITAL if character.isupper() else SMALL
    if character.isdigit():
        return DIGIT
    if character.isspace():
        return SPACE
    if character in SENTENCE_ENDS:
        return SENTENCE_END
    return PUNCTUATION if character in PROSE_PUNCTUATION else SYMBOL


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _to_feature_matrix(statistics: pa.ListArray) -> np.ndarray:
    return np.asarray(statistics.flatten(), np.float64).reshape(-1, len(FEATURE_NAMES))
