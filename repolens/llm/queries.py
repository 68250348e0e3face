"""Ready-made runs of the operators over a folder of ``<table>.parquet`` files.

Each function takes a session and the folder, applies one operator to the whole table with
production parameters, and returns a digest of the result that can be compared between runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from repolens.llm import cover_tree, fill_middle, mixing, packing, pii, quality, secrets, simhash, suffix_tree
from repolens.sources.tables import load


def _joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, as hex digits, and the smallest id among its near copies."""
    found = simhash.near_duplicates(load(spark, data_dir, "documents"), shingle_words=3, distance=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def run_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts of strict matches, their digest and all spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.with_personal_spans(docs, pii.fit_span_classifier(docs))
    return found.select(
        "doc_id",
        *[_count(F.col("personal.strict"), kind) for kind in pii.KINDS],
        F.sha2(_joined(F.col("personal.strict")), 256).alias("base_sha256"),
        _joined(F.col("personal.spans")).alias("spans"),
    )


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's cell and weight in a mix that lifts small sources, and how often it is in the sample."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text", "lang", "source")
    drawn = mixing.sampled(mixing.with_mix(docs, mixing.fit_mix(docs, keep=1.0, repeats=8)))
    mixed = [F.col(f"mix.{c}").alias(name) for c, name in (("topic", "topic"), ("tokens", "tokens"), ("weight", "weight"), ("copies", "expected"))]
    return drawn.select("doc_id", "source", "lang", *mixed, "copies", (F.col("copies") > 0).alias("kept"))


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The measures and the verdict of the quality rules for each document."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    ratio = quality.fit_ratio(docs, quality.trusted_documents(load(spark, data_dir, "labels")))
    return quality.judge_documents(docs, ratio).select("doc_id", "quality.*")


def run_language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents by a suffix tree that has seen six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    docs = load(spark, data_dir, "documents").select("doc_id", "text", held_out.alias("held_out"))
    words = suffix_tree.fit_vocabulary(docs.where("NOT held_out"))
    encoded = suffix_tree.encode(docs, words)
    tree = suffix_tree.fit_tree(encoded.where("NOT row.held_out"), words)
    scored = suffix_tree.score(encoded, words, tree)
    return scored.select("row.*", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def run_packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = packing.pack_documents(load(spark, data_dir, "documents"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def run_secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets: counts of strict matches, their digest and all spans."""
    docs = load(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.with_secret_spans(docs, secrets.fit_formats(docs))
    return found.select(
        "doc_id",
        *[_count(F.col("secrets.strict"), kind) for kind in secrets.KINDS],
        F.sha2(_joined(F.col("secrets.strict")), 256).alias("base_sha256"),
        _joined(F.col("secrets.spans")).alias("spans"),
    )


def run_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    docs = fill_middle.with_fill_in_middle(load(spark, data_dir, "documents").select("doc_id", "text"))
    docs = docs.select("doc_id", "fim", fill_middle.digests("fim").alias("sha256"))
    return docs.select(
        "doc_id", F.col("fim.n_units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.col("sha256.output").alias("output_sha256"), F.col("sha256.restored").alias("restored_sha256"),
    )


def run_similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each vector, how many others of its label have a cosine of 0.93 or more, and the group they form."""
    vectors = load(spark, data_dir, "embeddings").select("vec_id", "embedding", "label")
    found = cover_tree.similar_vectors(vectors, key="vec_id", vector="embedding", within="label", cosine=0.93)
    return found.select("vec_id", "n_links", "component_id", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
