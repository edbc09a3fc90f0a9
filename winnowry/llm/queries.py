"""Queries that run each operator with production settings on a full table in a corpus directory.

The directory holds Parquet tables: ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality),
``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding). See each operator's docstring for how it
handles null, empty and duplicate rows.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnowry.llm import (
    bpe,
    embedding_dedup,
    extraction,
    hamming_search,
    mixing,
    quality,
    repeats,
    simhash,
    token_files,
    warc,
)
from winnowry.llm.boosting import GradientBoostedTrees
from winnowry.llm.words import get_tokenizer_path
from winnowry.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = mixing.cyclic_weights(5, 2, 1)
MIN_QUALITY_SCORE = 0.3
NUM_FOLDS = 5
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 10
EOS_TOKEN_ID = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
CAPTURED_AT = datetime(2025, 1, 1, tzinfo=timezone.utc)

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a limit.

    Spark's default suits short rows. With full documents, the JVM and every worker would hold hundreds of megabytes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, 2**22)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the holdout fold, which is excluded from training. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(0)


def train_quality_classifier(docs: DataFrame, data_dir: str) -> GradientBoostedTrees:
    """Train the classifier on the rows of ``docs`` that have a label in ``data_dir`` and are not held out."""
    return quality.train(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word usage in a corpus-sized source mix, capped at three epochs."""
    return mixing.mix_sources(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).usage.drop("text_hash")


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "warc")
    warc.write_archive(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)
    records = warc.read_archive(spark, archive_dir)
    return records.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label and ``held_out`` flag."""
    docs = read_table(spark, data_dir, "documents")
    score = quality.score(train_quality_classifier(docs, data_dir), F.col("text"))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def hamming_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every twentieth embedding by Hamming distance on sign bits."""
    code = hamming_search.binary_quantize(F.col("embedding"))
    codes = read_table(spark, data_dir, "embeddings").select(
        F.col("vec_id").alias("id"), code.alias("code")
    )
    return hamming_search.find_nearest_neighbours(
        codes.filter(F.col("id") % QUERY_STRIDE == 0), codes, NUM_NEIGHBOURS
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    ranks = bpe.read_ranks(get_tokenizer_path(RANKS_FILE, tokenizer_dir))
    return bpe.encode(read_table(spark, data_dir, "documents"), ranks).select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", ranks), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.group_near_duplicates(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id", "kept"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, returning each document's remaining text and removed spans."""
    return repeats.deduplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).drop("row")


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return each one's position, length and checksum."""
    token_files_dir = output_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = get_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    token_files.write_token_files(
        read_table(spark, data_dir, "documents"),
        token_files_dir,
        tokenizer_path,
        EOS_TOKEN_ID,
    )
    return token_files.read_documents(spark, token_files_dir, with_ids=False)


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings at a cosine similarity threshold of 0.95.

    Return each embedding's edges, the smallest id in its connected component, and whether that id is its own.
    """
    return embedding_dedup.group_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of every page and its length in code points."""
    pages = read_table(spark, data_dir, "pages")
    text = extraction.main_text(extraction.train(pages), F.col("html"))
    return pages.select("page_id", "url", text.alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )
