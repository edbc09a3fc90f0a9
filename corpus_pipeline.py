"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes a Spark session, the previous stage's output, and the corpus directory. All stages except the last
preserve the input schema. Null ids, sources and texts, duplicate rows and empty tables are handled as documented
by the operators in :mod:`winnowry.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.llm import bpe, mixing, quality, queries, repeats, simhash
from winnowry.llm.words import get_tokenizer_path
from winnowry.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. If there are no labels, all documents are kept."""
    score = quality.score(queries.train_quality_classifier(docs, sf_dir), F.col("text"))
    return docs.filter(score >= queries.MIN_QUALITY_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=3)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate substrings, recompute ``n_chars``, and drop documents that become empty as a result."""
    deduped_df = repeats.deduplicate_substrings(docs).filter(
        "removed_words = 0 OR text <> ''"
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_df.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Each document appears zero to three times with its original id."""
    return mixing.apply_mix(docs, mixing.mix_sources(docs, queries.SOURCE_WEIGHTS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ``ids``, token count, and decoded ``text`` (empty for null input)."""
    ranks = bpe.read_ranks(get_tokenizer_path(queries.RANKS_FILE))
    return bpe.encode(docs, ranks, keep=("doc_id", "source")).withColumns(
        {
            "n_tokens": F.size("ids").cast("bigint"),
            "text": bpe.decode("ids", ranks).cast("string"),
        }
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeats),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
