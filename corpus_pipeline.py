"""Pipeline that turns raw documents into packed training sequences.

    python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage consumes the previous stage's output. All but the last preserve the document schema.
Extra columns do not affect processing, and empty input produces empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from playgauge.files import FileSystem, escape_glob
from playgauge.llm.decontamination import drop_contaminated
from playgauge.llm.packing import chunk_documents, pack_chunks
from playgauge.llm.quality import filter_by_quality, train_quality_model
from playgauge.llm.settings import read_table, get_surrogate_key, read_training_labels
from playgauge.llm.simhash import drop_near_duplicates
from playgauge.llm.surrogates import replace_personal_data
from playgauge.plans.scratch import new_scratch_path, passing_results
from playgauge.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality model and drop the documents it rejects, including null and blank ones."""
    return filter_by_quality(
        docs, train_quality_model(docs, read_training_labels(spark, data_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping a single copy of the row with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a 10-gram from a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"), window=10)


def pseudonymise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates, preserving all rows and null texts."""
    return replace_personal_data(docs, get_surrogate_key(spark))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Split all documents into chunks with token ids, a checksum and sequence positions."""
    return pack_chunks(chunk_documents(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", pseudonymise),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the packed chunks.

    Each stage is written to ``<output>/<name>/`` and read from there by the next. ``output``
    defaults to a new directory under ``spark.checkpoint.dir``. A stage's directory is committed
    only once complete, so a rerun with the same output resumes after the last completed stage.
    """
    output = output or new_scratch_path(spark, "corpus")
    fs = FileSystem(spark, output)
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{output}/{name}"
        if not fs.exists(stage_dir):
            temp_dir = f"{output}/_{name}-{uuid.uuid4().hex}"
            with passing_results(spark):
                stage(spark, docs, data_dir).write.parquet(temp_dir)
            fs.move(temp_dir, stage_dir)
        docs = spark.read.parquet(escape_glob(stage_dir))
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="a folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="the folder to write the stages to")
    arguments = parser.parse_args()
    run(build_session(), arguments.data, arguments.output)
