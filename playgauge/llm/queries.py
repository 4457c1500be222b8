"""Named queries that run each operator with production settings on the tables in a data directory.

Texts, spans and token ids are reported as digests so that two runs can be compared row by row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    sha2,
    size,
)

from playgauge.llm.decontamination import find_contamination
from playgauge.llm.embeddings import find_embedding_groups
from playgauge.llm.main_text import extract_main_text
from playgauge.llm.packing import chunk_documents, pack_chunks
from playgauge.llm.quality import KEEP_THRESHOLD, score_documents
from playgauge.llm.settings import (
    is_held_out,
    read_table,
    get_surrogate_key,
    read_training_labels,
)
from playgauge.llm.sharding import assign_shards
from playgauge.llm.simhash import find_near_duplicate_groups
from playgauge.llm.surrogates import replace_personal_data
from playgauge.llm.token_files import read_token_files, write_token_files
from playgauge.llm.tokens import TOKEN_ID_DTYPE
from playgauge.plans.scratch import new_scratch_path

_SHARD_COUNT = 40
_ROW_OVERHEAD_BYTES = 16


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a quality model trained without the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    return score_documents(docs, read_training_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= KEEP_THRESHOLD).cast("int").alias("predicted"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return their positions."""
    chunks = chunk_documents(read_table(spark, data_dir, "documents"))
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 byte-balanced shards, clustered by language, source and length."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    cluster_cols = ["lang", "source", "n_chars"]
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + _ROW_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        *cluster_cols,
    )
    return assign_shards(
        docs, cluster_cols, _SHARD_COUNT, "size", ["doc_id", "text_crc32"]
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its near-duplicate group.

    Groups are connected components of fingerprints linked by a Hamming distance of at most 2.
    """
    groups_df = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link same-label vectors at cosine similarity 0.98 and flag each group's representative."""
    groups_df = find_embedding_groups(read_table(spark, data_dir, "embeddings"))
    return groups_df.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to seekable token files, then read back and summarise each document."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, end_id=2)
    return read_token_files(spark, output_dir).select(
        "doc_id",
        "start",
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def surrogate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the personal data in all documents with keyed surrogates."""
    return replace_personal_data(
        read_table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    contamination_df = find_contamination(
        docs, read_table(spark, data_dir, "benchmark")
    )
    item_ids = array_distinct(array_compact("matches.item_id"))
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
    )
