"""Nearest-centroid language identification, with several TF-IDF centroids per language and outlier rejection."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronmap.llm.batches import (
    Columns,
    with_computed_columns,
    classify_code_points,
    to_code_points,
    map_batches,
    lengths_to_offsets,
    broadcast_model,
    slice_batches,
)
from patronmap.llm.rows import quoted_col, valid_utf8_col, wrap_rows_in_struct
from patronmap.operators.relational import create_literal_table

UNDETERMINED = "und"

# Character n-grams of length 1 to 3 are hashed into this many dimensions.
DIMENSION_BITS = 16
DIMENSIONS = 2**DIMENSION_BITS

# Each centroid takes 256 KB, so this caps the broadcast model at 256 MB.
MAX_CENTROIDS = 1024
MIN_CLUSTER_SIZE = 25
KMEANS_ITERATIONS = 10
LENGTH_BUCKETS = 8


@dataclass(frozen=True)
class LanguageSettings:
    """Training parameters and rejection threshold for language identification.

    Centroids are fitted to at most `sample_per_language` distinct texts per language, sampled by hash.
    Short texts are far from every centroid, so the threshold depends on length: a text is rejected if its cosine
    similarity is below `least_similarity` times the lower quartile for sample texts of the same length.
    """

    centroids_per_language: int = 4
    sample_per_language: int = 2000
    least_similarity: float = 0.55


class Vectors(NamedTuple):
    """Sparse vectors in coordinate (COO) format, plus the letter count of each row's text."""

    rows: np.ndarray
    dimensions: np.ndarray
    values: np.ndarray
    letters: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalized TF-IDF vectors with logarithmic term frequencies."""
        weights = (1 + np.log(self.values)) * idf[self.dimensions]
        return self._replace(
            values=weights / np.sqrt(np.bincount(self.rows, weights**2))[self.rows]
        )

    def cosines(self, centroids: Iterable[np.ndarray]) -> np.ndarray:
        """Return the cosine similarity matrix, with one row per centroid and one column per vector."""
        products = (self.values * centroid[self.dimensions] for centroid in centroids)
        return np.array(
            [
                np.bincount(self.rows, product, len(self.letters))
                for product in products
            ],
            np.float64,
        )


class LanguageProfile(NamedTuple):
    """A language's centroids and its minimum accepted cosine similarity at several letter counts."""

    name: str
    centroids: np.ndarray
    letters: np.ndarray
    least_cosines: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights per dimension and language profiles sorted by name."""

    idf: np.ndarray
    languages: tuple[LanguageProfile, ...]

    def predict(self, texts: pa.Array) -> Columns:
        """Predict the language of each text and return the columns added by `with_language`."""
        vectors = count_ngrams(texts).weighted(self.idf)
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.full(len(texts), -1.0)
        rejected = np.ones(len(texts), bool)
        for language in self.languages:
            cosines = vectors.cosines(language.centroids).max(axis=0)
            is_outlier = cosines < np.interp(
                np.sqrt(vectors.letters),
                np.sqrt(language.letters),
                language.least_cosines,
            )
            is_closer = (cosines > scores) & (vectors.letters > 0)
            labels[is_closer], scores[is_closer], rejected[is_closer] = (
                language.name,
                cosines[is_closer],
                is_outlier[is_closer],
            )
        return {"lang_pred": labels, "score": scores.clip(0, 1), "rejected": rejected}


def fit_language_model(
    examples: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageModel:
    """Fit a model on labelled examples that contain a letter. IDF is computed on all of them, not just the sample."""
    valid_examples = examples.filter(
        quoted_col(label_column).isNotNull() & quoted_col(text_column).rlike(r"\p{L}")
    )
    labelled = valid_examples.select(
        quoted_col(label_column).cast("string").alias("lang"),
        valid_utf8_col(text_column).alias("text"),
    )
    sample = _sample_per_language(labelled, settings)
    idf = _compute_idf(labelled)

    def fit_group(texts: pa.Table) -> pa.Table:
        language = _fit_language(
            texts["lang"][0].as_py(),
            texts.sort_by("place").select(["text"]),
            idf,
            settings,
        )
        return pa.Table.from_pylist(
            [language._replace(centroids=language.centroids.ravel())._asdict()]
        )

    schema = "name string, centroids array<float>, letters array<double>, least_cosines array<double>"
    fitted = (
        sample.groupBy("lang").applyInArrow(fit_group, schema).toArrow().sort_by("name")
    )
    languages = (
        LanguageProfile(
            name.as_py(),
            np.array(centroids.values).reshape(-1, DIMENSIONS),
            *(np.array(k.values) for k in knots),
        )
        for name, centroids, *knots in zip(*fitted.columns)
    )
    return LanguageModel(idf, tuple(languages))


def with_language(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add `lang_pred` (the nearest centroid's language), `score` (its cosine similarity) and a `rejected` flag.

    Each row is classified independently on its full text. Ties resolve to the first language by name. Null texts and
    texts without letters are labelled `und`, scored 0 and rejected, as is every text if the model has no languages.
    """
    model_broadcast = broadcast_model(documents.sparkSession, model)
    schema = "lang_pred string, score double, rejected boolean"
    return with_computed_columns(
        documents,
        lambda texts: model_broadcast.value.predict(texts),
        [valid_utf8_col(text_column)],
        schema,
    )


def drop_rejected(
    documents: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Filter out documents rejected by `with_language`."""
    return (
        with_language(
            wrap_rows_in_struct(documents, text=quoted_col(text_column)), model
        )
        .filter("NOT rejected")
        .select("row.*")
    )


def count_ngrams(texts: pa.Array) -> Vectors:
    """Count hashed n-grams per text, treating non-letters as word boundaries. Requires fewer than 65,536 texts."""
    code_points, text_indices = to_code_points(pc.utf8_lower(texts))
    is_letter = classify_code_points(code_points, str.isalpha).view(bool)
    masked_chars = code_points * is_letter
    prev_chars = np.roll(masked_chars, 1)[is_letter]
    letters = masked_chars[is_letter]
    next_chars = np.roll(masked_chars, -1)[is_letter]
    text_indices = text_indices[is_letter].view(np.uint32)
    hashes, keys = np.zeros_like(letters), []
    for chars in (letters, prev_chars, next_chars):
        hashes = ((hashes ^ hashes >> 15) + chars + 1) * np.uint32(2654435761)
        keys.append(text_indices << DIMENSION_BITS | hashes >> (32 - DIMENSION_BITS))
    unique_keys, counts = np.unique(np.concatenate(keys), return_counts=True)
    rows, dimensions = np.divmod(unique_keys.astype(np.intp), DIMENSIONS)
    return Vectors(
        rows, dimensions, counts, np.bincount(rows, counts, len(texts)) / len(keys)
    )


def _compute_idf(labelled: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # The extra trailing element holds the total document count.
        doc_freqs = np.zeros(DIMENSIONS + 1, np.int64)
        for batch in slice_batches(batches):
            doc_freqs[:-1] += np.bincount(
                count_ngrams(batch["text"]).dimensions, minlength=DIMENSIONS
            )
            doc_freqs[-1] += batch.num_rows
        yield {
            "dimension": np.flatnonzero(doc_freqs),
            "texts": doc_freqs[doc_freqs > 0],
        }

    partial_counts = map_batches(
        labelled.select("text"), count_doc_freqs, "dimension bigint, texts bigint"
    )
    total_counts = (
        partial_counts.groupBy("dimension").agg(F.sum("texts").alias("texts")).toArrow()
    )
    doc_freqs = np.zeros(DIMENSIONS + 1)
    doc_freqs[total_counts["dimension"].to_numpy()] = total_counts["texts"].to_numpy()
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _sample_per_language(labelled: DataFrame, settings: LanguageSettings) -> DataFrame:
    """Sample the distinct texts with the smallest hashes per language, shuffling only about twice the sample size."""
    max_languages = MAX_CENTROIDS // settings.centroids_per_language
    hashed = labelled.withColumn("draw", F.expr(f"(xxhash64(text) >>> 11) / {2**53}"))
    language_counts = (
        hashed.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(language_counts) > max_languages:
        raise ValueError(
            f"At {settings.centroids_per_language} centroids each, a model holds at most {max_languages} languages"
        )
    fractions = [
        (lang, (2 * settings.sample_per_language + 100) / max(count, 1))
        for lang, count in language_counts
    ]
    fraction_lookup = F.broadcast(
        create_literal_table(
            labelled.sparkSession, fractions, "lang string, share double"
        )
    )
    candidates = (
        hashed.join(fraction_lookup, "lang")
        .filter("draw <= share")
        .select("lang", "draw", "text")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    return candidates.withColumn("place", rank).filter(
        F.col("place") <= settings.sample_per_language
    )


def _fit_language(
    name: str, texts: pa.Table, idf: np.ndarray, settings: LanguageSettings
) -> LanguageProfile:
    """Run spherical k-means on one language's sample and calibrate similarity thresholds by text length."""
    chunks = [
        count_ngrams(batch["text"]) for batch in slice_batches(texts.to_batches())
    ]
    row_offsets = lengths_to_offsets([len(chunk.letters) for chunk in chunks])
    chunks = [
        chunk._replace(rows=chunk.rows + offset)
        for chunk, offset in zip(chunks, row_offsets)
    ]
    vectors = Vectors(*map(np.concatenate, zip(*chunks))).weighted(idf)
    max_groups = max(texts.num_rows // MIN_CLUSTER_SIZE, 1)

    cluster_ids = np.arange(texts.num_rows) % min(
        max_groups, settings.centroids_per_language
    )
    for _ in range(KMEANS_ITERATIONS):
        cluster_sizes = np.bincount(cluster_ids)
        flat_indices = cluster_ids[vectors.rows] * DIMENSIONS + vectors.dimensions
        sums = np.bincount(
            flat_indices, vectors.values, len(cluster_sizes) * DIMENSIONS
        ).reshape(-1, DIMENSIONS)
        # Drop small clusters so that a few mislabelled texts cannot form their own centroid.
        sums = sums[cluster_sizes >= min(MIN_CLUSTER_SIZE, cluster_sizes.max())]
        centroids = (
            sums / np.linalg.norm(sums, axis=1, keepdims=True).clip(1e-12)
        ).astype(np.float32)
        cosines = vectors.cosines(centroids)
        cluster_ids = cosines.argmax(axis=0)

    max_cosines = cosines.max(axis=0)
    length_buckets = np.array_split(
        np.argsort(vectors.letters, kind="stable"), min(max_groups, LENGTH_BUCKETS)
    )
    median_lengths = [
        0,
        *(np.median(vectors.letters[bucket]) for bucket in length_buckets),
    ]
    quartiles = [
        0,
        *(np.quantile(max_cosines[bucket], 0.25) for bucket in length_buckets),
    ]
    return LanguageProfile(
        name,
        centroids,
        np.array(median_lengths),
        settings.least_similarity * np.array(quartiles),
    )
