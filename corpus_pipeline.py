"""From raw documents to packed training sequences: quality, near copies, privacy, mix, packing.

Each stage takes the session, the documents its predecessor kept and the folder of the input
tables. Every result is written as Parquet under the shared checkpoint folder and read again, so a
lost executor costs at most its part of one stage. Stages lower the session's number of rows in a batch
for Python, because a batch of whole texts is held several times by each task.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import mixing, packing, pii, quality, simhash
from repolens.sources.tables import checkpoint_root, load

#: Session setting, and the most documents that go to Python at once.
BATCH, BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch", 1_000


def in_small_batches(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """``stage``, with small batches from then on: its result is computed only when it is written."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if not 0 < int(spark.conf.get(BATCH)) <= BATCH_ROWS:
            spark.conf.set(BATCH, BATCH_ROWS)
        return stage(spark, docs, data_dir)

    return run_stage


@in_small_batches
def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Only the documents that the quality rules keep."""
    return quality.keep_good_documents(docs, load(spark, data_dir, "labels"))


@in_small_batches
def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group of near copies."""
    return simhash.keep_one_of_each_group(docs, shingle_words=3, distance=3)


@in_small_batches
def personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind and ``n_chars`` set to the new length."""
    return pii.redact_documents(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


@in_small_batches
def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A sample in which small sources, languages and topics have a larger share; their documents can come several times."""
    return mixing.mix_documents(docs, keep=1.0, repeats=8)


@in_small_batches
def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents, in sequences of at most 2048 tokens, with their ids."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("personal data", personal_data),
    ("source mix", source_mix),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed pieces."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = load(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
