"""Extract the main text of web pages by classifying each block with a recurrent sequence labeller.

A bidirectional LSTM reads each page's leaf blocks as vectors of their tag path and hashed words, so every block
is classified in the context of the whole page. See Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural
Sequence Labeling Model" (2020).
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnowry.llm.batches import lengths_to_offsets, rebatch_by_size
from winnowry.llm.documents import sanitize_text
from winnowry.llm.html_blocks import Block, extract_blocks, extract_path_features
from winnowry.llm.lstm import SequenceLabeller
from winnowry.llm.page_labels import (
    LABELLING_FEATURES,
    LabelledPage,
    generate_pages,
    label_by_markup,
)
from winnowry.llm.sampling import sample_by_hash

SAMPLE_PAGES = 300
SAMPLE_PAGE_BYTES = 2**17
GENERATED_PAGES = 2000

_MAX_PATH_FEATURES = 256
_WORD_BUCKETS = 256
_NUM_TEXT_FEATURES = 4
_TRAINING_STEPS = 500
_TRAINING_BLOCKS = 96
_PAGES_PER_STEP = 24
_BLOCKS_PER_BATCH = 4096
_HTML_BYTES_PER_BATCH = 2**21


@dataclass(frozen=True)
class BlockLabeller:
    """A trained ``network`` and its vocabulary, ``marks``, which maps each path feature to an input index."""

    marks: Mapping[str, int]
    network: SequenceLabeller

    def find_main(self, pages: Sequence[Sequence[Block]]) -> list[np.ndarray]:
        """Return a boolean mask of the main-text blocks for each page."""
        blocks = list(chain.from_iterable(pages))
        lengths = _get_lengths(pages)
        batches = (
            blocks[i : i + _BLOCKS_PER_BATCH]
            for i in range(0, len(blocks) + 1, _BLOCKS_PER_BATCH)
        )
        embeddings = np.concatenate(
            [
                self.network.embed(_vectorize_blocks(batch, self.marks))
                for batch in batches
            ]
        )
        return np.split(
            self.network.predict(embeddings, lengths) >= 0.5,
            lengths_to_offsets(lengths)[1:-1],
        )

    def main_texts(self, pages: Sequence[str]) -> list[str]:
        parsed_pages = [extract_blocks(page, self.marks) for page in pages]
        main_blocks = map(compress, parsed_pages, self.find_main(parsed_pages))
        return [" ".join(block.text for block in blocks) for blocks in main_blocks]


def train(
    pages_df: DataFrame,
    html_column: str = "html",
    sample_pages: int = SAMPLE_PAGES,
    labelled_pages: Sequence[LabelledPage] = (),
    seed: int = 0,
) -> BlockLabeller:
    """Fit a labeller on a bounded sample of the pages, synthetic pages and any manually annotated ``labelled_pages``.

    The hash-based sample has at most ``sample_pages`` pages of up to ``SAMPLE_PAGE_BYTES`` each. If there are no
    input pages, the labeller is trained on the synthetic pages alone.
    """
    eligible_df = pages_df.select(F.col(html_column).alias("html")).filter(
        F.octet_length("html") <= SAMPLE_PAGE_BYTES
    )
    sample = sample_by_hash(
        eligible_df, "html", sample_pages, pages_df.count()
    ).collect()
    words = [
        word
        for page in sample
        for block in extract_blocks(page.html, known=())
        for word in block.text.split()
    ]
    extra_pages = [*labelled_pages, *generate_pages(words, GENERATED_PAGES, seed)]
    top_features = _most_common_features(
        chain(
            (extract_path_features(page.html) for page in sample),
            map(_get_page_features, extra_pages),
        )
    )
    known_features = LABELLING_FEATURES.union(top_features)
    examples = [
        label_by_markup(extract_blocks(page.html, known_features)) for page in sample
    ]
    return fit_labeller([*examples, *extra_pages], seed)


def main_text(labeller: BlockLabeller, html: Column) -> Column:
    """Return all blocks of the page that the labeller classifies as main text, joined by single spaces.

    Character references are decoded and whitespace is collapsed. Scripts, styles and hidden elements are always
    excluded. The result is never null: a null, empty or textless page yields an empty string. Malformed markup is
    parsed leniently, page length and nesting depth are unlimited, and identical pages yield identical text.
    """

    @F.arrow_udf("string")
    def extract_main_text(pages: pa.Array) -> pa.Array:
        batches = rebatch_by_size(
            [pa.record_batch({"html": pages})], "html", _HTML_BYTES_PER_BATCH
        )
        text_batches = (
            labeller.main_texts(batch["html"].to_pylist()) for batch in batches
        )
        return pa.concat_arrays(
            [pa.array(texts, pa.string()) for texts in text_batches]
        )

    return extract_main_text(sanitize_text(html))


def fit_labeller(pages: Sequence[LabelledPage], seed: int = 0) -> BlockLabeller:
    """Fit a labeller on labelled pages. Long pages are split into chunks for training."""
    vocabulary = {
        feature: index
        for index, feature in enumerate(
            _most_common_features(map(_get_page_features, pages))
        )
    }
    chunks = [
        (
            _vectorize_blocks(blocks[i : i + _TRAINING_BLOCKS], vocabulary).astype(
                np.float16
            ),
            labels[i : i + _TRAINING_BLOCKS],
        )
        for blocks, labels in pages
        for i in range(0, len(blocks), _TRAINING_BLOCKS)
    ]
    rng = np.random.default_rng(seed)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        while True:
            vectors, labels = zip(
                *(chunks[i] for i in rng.integers(len(chunks), size=_PAGES_PER_STEP))
            )
            features = np.concatenate(vectors, dtype=np.float32)
            # Mask the word features of some blocks so the network does not rely on them when markup is sufficient.
            features[
                rng.random(len(features)) < 0.3, _MAX_PATH_FEATURES:-_NUM_TEXT_FEATURES
            ] = 0
            yield features, _get_lengths(labels), np.concatenate(
                labels, dtype=np.float32
            )

    network = SequenceLabeller(
        _MAX_PATH_FEATURES + _WORD_BUCKETS + _NUM_TEXT_FEATURES, seed=seed
    )
    network.fit(generate_batches(), _TRAINING_STEPS)
    return BlockLabeller(vocabulary, network)


def _get_page_features(page: LabelledPage) -> set[str]:
    return set().union(*(block.path for block in page.blocks))


def _most_common_features(page_features: Iterable[Set[str]]) -> list[str]:
    counts = Counter(chain.from_iterable(page_features))
    return sorted(counts, key=lambda feature: (-counts[feature], feature))[
        :_MAX_PATH_FEATURES
    ]


def _vectorize_blocks(
    blocks: Sequence[Block], vocabulary: Mapping[str, int]
) -> np.ndarray:
    """Encode each block as multi-hot path features, hashed term frequencies and a few text statistics."""
    vectors = np.zeros(
        (len(blocks), _MAX_PATH_FEATURES + _WORD_BUCKETS + _NUM_TEXT_FEATURES),
        np.float32,
    )
    rows = np.arange(len(blocks))
    path_indices = [
        [vocabulary[feature] for feature in block.path if feature in vocabulary]
        for block in blocks
    ]
    vectors[
        np.repeat(rows, _get_lengths(path_indices)),
        np.fromiter(chain.from_iterable(path_indices), np.intp),
    ] = 1

    words = [block.text.encode().lower().split() for block in blocks]
    num_words = _get_lengths(words)
    buckets = (
        np.fromiter(map(zlib.crc32, chain.from_iterable(words)), np.int64)
        % _WORD_BUCKETS
    )
    term_counts = np.bincount(
        np.repeat(rows, num_words) * _WORD_BUCKETS + buckets,
        minlength=len(blocks) * _WORD_BUCKETS,
    )
    vectors[:, _MAX_PATH_FEATURES:-_NUM_TEXT_FEATURES] = term_counts.reshape(
        -1, _WORD_BUCKETS
    ) / (num_words[:, None] + 2)

    vectors[:, -4] = [block.family_share for block in blocks]
    vectors[:, -3] = np.log1p(np.minimum(num_words, 150)) / 3
    vectors[:, -2] = [block.link_share for block in blocks]
    vectors[:, -1] = [block.text.endswith((".", "!", "?")) for block in blocks]
    return vectors


def _get_lengths(sequences: Sequence[Sequence]) -> np.ndarray:
    return np.fromiter(map(len, sequences), np.intp)
