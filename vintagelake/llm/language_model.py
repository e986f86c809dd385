"""Per-language text likelihoods from a naive Bayes model of hashed byte trigrams."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vintagelake.errors import DataError
from vintagelake.llm.arrays import flatten_strings, to_list_array, slice_batches

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_HASH_BANDS_PER_DOUBLING = 64
_BUCKET_BITS = 16
_NUM_BUCKETS = 1 << _BUCKET_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Each byte appears in three trigrams, which naive Bayes would count as independent observations.
_OVERLAP = 3
# Lowercases ASCII letters, preserves non-ASCII bytes, and maps all other bytes to a space.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 0x20 for b in range(256)
).lower()


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against uniform noise, per language and trigram bucket."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        label_col: str = "lang",
        *,
        rows_per_language: int = 999,
    ) -> "LanguageModel":
        """Fit the model on the full ``text`` of up to ``rows_per_language`` examples per language.

        Examples are sampled by smallest hash magnitude, so the sample does not depend on row order
        or partitioning. Duplicate texts count once. Rows with a null or blank label, or no text,
        are ignored.
        """
        labelled = examples.select(
            language_code(F.col(label_col)).alias("language"), "text"
        )
        labelled = labelled.filter(
            (F.col("language") != UNDETERMINED) & (F.col("text") != "")
        )
        sample = _sample_per_language(
            labelled.withColumn("lot", F.xxhash64("text")), rows_per_language
        )
        partial_counts = sample.mapInArrow(
            _count_trigrams, "language string, bucket long, count long"
        )
        table = partial_counts.groupBy("language", "bucket").sum("count").toArrow()
        languages, row_indices = np.unique(
            table["language"].to_numpy(), return_inverse=True
        )
        counts = np.zeros((len(languages), _NUM_BUCKETS))
        counts[row_indices, table["bucket"].to_numpy()] = table["sum(count)"].to_numpy()

        # Witten-Bell smoothing: weight the uniform distribution by the number of distinct buckets.
        total = counts.sum(axis=1, keepdims=True)
        n_distinct = (counts > 0).sum(axis=1, keepdims=True)
        weights = (
            np.log((counts * _NUM_BUCKETS + n_distinct) / (total + n_distinct))
            / _OVERLAP
        )
        return cls(
            tuple(languages), np.pad(weights, [(0, 0), (0, 1)]).astype(np.float32)
        )

    def likelihoods(self, text: Column) -> Column:
        """Return the full text's log-likelihood in each language, relative to uniform noise.

        All values are zero if the text is null or has no letters.
        """
        weights = self.weights

        @F.arrow_udf("array<double>")
        def log_likelihoods(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in slice_batches(batches):
                buckets, offsets = _hash_trigrams(texts)
                scores = np.zeros((len(texts), len(weights)))
                for index, language_weights in enumerate(weights):
                    scores[:, index] = np.add.reduceat(
                        language_weights.take(buckets), offsets[:-1]
                    )
                yield to_list_array(
                    scores.ravel(), np.arange(len(texts) + 1) * len(weights)
                )

        return log_likelihoods(text.cast("string"))


def language_code(tag: Column) -> Column:
    """Extract the lowercase primary subtag (``de`` from ``DE-at``), or null if there is none."""
    return F.nullif(
        F.lower(F.regexp_extract(tag.cast("string"), r"^\s*([A-Za-z]+)", 1)), F.lit("")
    )


def _sample_per_language(labelled: DataFrame, rows_per_language: int) -> DataFrame:
    """Sample up to ``rows_per_language`` distinct texts per language.

    Hashes are grouped into narrow bands (the ``grade`` column), and the lowest bands that fit
    within the limit are selected. Bands widen geometrically, so a histogram of a few thousand
    counts gets close to the limit at any scale, without shuffling a whole language to one task.
    """
    band = F.floor(
        F.log2(F.abs(F.col("lot").cast("double")) + 1) * _HASH_BANDS_PER_DOUBLING
    )
    banded = labelled.withColumn("grade", band)
    distinct_hashes = banded.select("language", "grade", "lot").distinct()
    band_counts = distinct_hashes.groupBy("language", "grade").count()
    sorted_counts = F.sort_array(F.collect_list(F.struct("grade", "count")))
    histograms = (
        band_counts.groupBy("language")
        .agg(sorted_counts)
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(histograms) > MAX_LANGUAGES:
        raise DataError(f"the examples have more than {MAX_LANGUAGES} languages")
    cutoff_entries = []
    for language, histogram in histograms:
        bands, counts = np.transpose(histogram)
        max_band = bands[counts.cumsum() <= rows_per_language].max(initial=-1)
        cutoff_entries += [F.lit(language), F.lit(int(max_band))]
    cutoffs = F.create_map(*cutoff_entries).cast("map<string, long>")
    sample = banded.filter(
        F.col("grade") <= F.try_element_at(cutoffs, F.col("language"))
    )
    return sample.select("language", "text").distinct()


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in slice_batches(batches, "text"):
        languages = batch["language"].dictionary_encode()
        for index, language in enumerate(languages.dictionary.to_pylist()):
            buckets, _ = _hash_trigrams(
                batch["text"].filter(languages.indices.to_numpy() == index)
            )
            bucket_counts = np.bincount(buckets, minlength=_NUM_BUCKETS)[:_NUM_BUCKETS]
            counts[language] = counts.get(language, 0) + bucket_counts
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"language": labels, "bucket": buckets, "count": bucket_counts[buckets]}
        )


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket of the trigram centred on each byte, and the text offsets.

    Non-letter bytes map to the sentinel bucket ``_NUM_BUCKETS``.
    """
    data, offsets = flatten_strings(texts, b" ")
    letters = np.frombuffer(
        (b" " + data.tobytes() + b" ").translate(_CASE_FOLD_TABLE), np.uint8
    )
    codes = letters.astype(np.uint32)
    buckets = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * _HASH_MULTIPLIER >> (
        32 - _BUCKET_BITS
    )
    return np.where(letters[1:-1] == 0x20, np.intp(_NUM_BUCKETS), buckets), offsets
