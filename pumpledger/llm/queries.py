"""Built-in reports on a corpus directory, each a function of ``(spark, data_dir)``.

The directory contains the Parquet tables ``documents`` (doc_id, text, lang, source) and ``labels``
(doc_id, toxic). Every report returns one row per document.
"""

import os
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_sort,
    col,
    concat,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from pumpledger.llm.batches import utf8_bytes
from pumpledger.llm.bpe import BytePairCodec
from pumpledger.llm.exact_dedup import index_files
from pumpledger.llm.frames import read_table
from pumpledger.llm.language_id import fit_language_model
from pumpledger.llm.license_signatures import SIGNATURES, Signature
from pumpledger.llm.licenses import scan_licenses
from pumpledger.llm.mixing import plan_mix, cyclic_weights
from pumpledger.llm.sharding import assign_shards, shard_for_key
from pumpledger.llm.simhash import near_duplicate_groups
from pumpledger.llm.toxicity import ToxicityModel, fit_toxicity_model, labelled_sample

SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE = "word_bpe_49k.json"

# Grade the lowest-scoring 60% of flagged documents as mild, the next 30% strong and the rest severe.
SEVERITY_QUANTILES = (0.6, 0.9)

# Signatures that the license report always includes, even when nested in a longer detection.
BASE_LICENSE_SIGNATURES = (
    Signature("mit", "license", "under the mit license", 90),
    Signature("apache-2", "apache", "apache license version 2", 80),
    Signature("cc-by-nc", "cc", "cc by nc", 60),
)


def read_reference_sql(name: str) -> str:
    """Read a DuckDB reference query from ``sql/``. Tests use these to validate the reports."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and language spans, holding out 20% from training."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = crc32(utf8_bytes(col("doc_id"))) % 5 == 0
    predictions = fit_language_model(docs.where(~is_held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("lang").alias("lang_pred"),
        "score",
        "spans",
    )


def load_standard_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the corpus tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return BytePairCodec(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def round_trip(docs: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's token ``ids``, token count, and digests of the IDs and decoded text."""
    token_ids = col("trip.ids")
    return docs.select("doc_id", codec.round_trip(col("text")).alias("trip")).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", token_ids.cast("array<string>")), 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        token_ids,
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests for auditing encoding and decoding."""
    return round_trip(
        read_table(spark, data_dir, "documents"), load_standard_codec()
    ).drop("ids")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard assignment with 16 shards and after resharding to 17."""
    text_bytes = utf8_bytes(col("text"))
    metadata_df = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    new_shard = shard_for_key(col("doc_id"), SHARDS + 1)
    return assign_shards(metadata_df, SHARDS).withColumn("grown_shard", new_shard)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, using round-robin source weights 1, 2, 3."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), cyclic_weights(SOURCE_WEIGHTS)
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among those with identical text."""
    decisions = index_files(spark, f"{data_dir}/documents.parquet").decisions()
    return decisions.withColumnRenamed("digest", "text_sha256")


def standard_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit a model with grades 0 (non-toxic) to 3 (severe) on the corpus's toxicity labels."""
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", col("toxic").alias("grade")
    )
    examples = labelled_sample(read_table(spark, data_dir, "documents"), labels)
    return fit_toxicity_model(examples, split_at=SEVERITY_QUANTILES)


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity flag and expected severity."""
    model = standard_toxicity_model(spark, data_dir)
    return model.score_documents(read_table(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses and the word offsets of base signature matches."""
    scans = scan_licenses(
        read_table(spark, data_dir, "documents"), BASE_LICENSE_SIGNATURES + SIGNATURES
    )
    base_patterns = [signature.pattern for signature in BASE_LICENSE_SIGNATURES]
    base_detections = F.filter(
        "detections", lambda detection: detection["pattern"].isin(base_patterns)
    )

    def format_labels(labels: Column) -> Column:
        return array_join(array_sort(array_distinct(labels)), ",")

    return scans.withColumn("base", base_detections).select(
        "doc_id",
        "n_words",
        size("base").cast("long").alias("n_base"),
        array_min("base.start").alias("first_word"),
        array_max("base.start").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        "score",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and its component's minimum ID (Hamming distance <= 4)."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")
