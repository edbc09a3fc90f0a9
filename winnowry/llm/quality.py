"""A quality classifier that uses gradient-boosted trees on document-level text features."""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.llm.batches import to_list_array
from winnowry.llm.boosting import GradientBoostedTrees, fit_boosted_trees
from winnowry.llm.sampling import sample_by_hash

MAX_TRAINING_ROWS = 50_000

# Each byte class yields one feature: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "spaces": b" \t",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "outcries": b"!?",
    "brackets": b"()<>[]{}",
    "symbols": b"#$%&*+=@\\^_`|~",
    "beyond_ascii": bytes(range(0x80, 0x100)),
}
_BYTE_CLASS_MATRIX = np.array(
    [[byte in members for byte in range(256)] for members in _BYTE_CLASSES.values()],
    float,
)

FEATURE_NAMES = (
    *_BYTE_CLASSES,
    "byte_entropy",
    "words",
    "mean_word_length",
    "longest_word",
    "short_words",
    "distinct_words",
    "commonest_word",
    "stuttered_words",
    "distinct_trigrams",
    "words_per_line",
    "distinct_lines",
    "finished_lines",
)


def train(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> GradientBoostedTrees:
    """Fit the classifier on at most ``max_rows`` labelled documents, sampled by a hash of their ids.

    Features are computed on the executors, so no text is collected to the driver. Labels other than 0 and 1,
    labels without a document and null ids are ignored. Conflicting labels for an id are averaged, and duplicate
    rows count once. With no labelled documents, the classifier scores every text 0.5.
    """
    doc_id = F.col(id_column).alias("id")
    texts = docs.select(doc_id, F.col(text_column).alias("text"))
    valid_labels = labels.select(
        doc_id, F.col(label_column).try_cast("double").alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = (
        valid_labels.groupBy("id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("id").distinct(), "id", "semi")
    )
    sampled_labels = sample_by_hash(
        matched_labels, "id", max_rows, matched_labels.count()
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").select(
        "id", "label", extract_features(F.col("text")).alias("row")
    )
    sample = (
        examples.distinct().orderBy(F.xxhash64("id"), "row").limit(max_rows).toArrow()
    )
    features = (
        sample["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURE_NAMES))
    )
    return fit_boosted_trees(features, sample["label"].to_numpy())


def score(model: GradientBoostedTrees, text: Column) -> Column:
    """Predict the probability of label 1, using the full text as the only input.

    The score is never null: null and blank texts are scored on an all-zero feature vector. Identical texts
    get identical scores.
    """

    @F.arrow_udf("double")
    def quality_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.predict(_compute_feature_matrix(texts)))

    return quality_score(text.cast("binary"))


def extract_features(text: Column) -> Column:
    """Return an array column of the text's features, in :data:`FEATURE_NAMES` order."""

    @F.arrow_udf("array<double>")
    def text_statistics(texts: pa.Array) -> pa.Array:
        return to_list_array(
            _compute_feature_matrix(texts).ravel(),
            len(FEATURE_NAMES) * np.arange(len(texts) + 1),
        )

    return text_statistics(text.cast("binary"))


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.array([_compute_features(text.as_py() or b"") for text in texts]).reshape(
        -1, len(FEATURE_NAMES)
    )


def _compute_features(text: bytes) -> list[float]:
    words = text.lower().split()
    if not words:
        return [0.0] * len(FEATURE_NAMES)
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))
    _, word_counts = np.unique(hashes, return_counts=True)
    trigrams = np.sort(hashes[:-2] << 30 ^ hashes[1:-1] << 15 ^ hashes[2:])
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    return [
        *_BYTE_CLASS_MATRIX @ byte_freqs,
        -nonzero_freqs @ np.log2(nonzero_freqs),
        len(words),
        lengths.sum() / len(words),
        lengths.max(),
        np.count_nonzero(lengths <= 3) / len(words),
        len(word_counts) / len(words),
        word_counts.max() / len(words),
        np.count_nonzero(hashes[1:] == hashes[:-1]) / len(words),
        1 - np.count_nonzero(trigrams[1:] == trigrams[:-1]) / len(words),
        len(words) / len(lines),
        len(set(lines)) / len(lines),
        sum(line[-1] in b".!?\"'" for line in lines) / len(lines),
    ]
