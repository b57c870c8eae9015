"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns the documents that the next one works on,
in the columns of the ``documents`` table; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkpatterns.llm import mixing, near_duplicates, packing, quality, secrets
from sparkpatterns.llm.scratch import written
from sparkpatterns.sources.tables import read_table


def reject_poor_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on the rated ones, finds toxic or badly written."""
    model = quality.fit_quality(docs, quality.corpus_ratings(read_table(spark, data_dir, "labels")))
    scored = quality.score_quality(docs, model)
    return scored.where(F.col("top_probability") >= quality.KEEP_PROBABILITY).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, and one of equal rows."""
    kept = near_duplicates.near_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    return docs.join(kept, docs["doc_id"].eqNullSafe(kept["_kept"]), "left_semi").dropDuplicates(["doc_id", "text"])


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark."""
    return secrets.redact_secrets(docs, secrets.train_randomness(secrets.labelled_samples(docs)))


def mix_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of scarce languages until the token shares meet the target weights."""
    mixture = mixing.fit_mixture(docs, mixing.language_samples(docs), mixing.LANGUAGE_WEIGHTS)
    # an outer explode keeps every document at least once; it also adds no filter on the copies, which
    # would be pushed below the classifier and repeat its work for every use of a posterior
    used = mixture.apply(docs).withColumn("copy", F.explode_outer(F.array_repeat(F.lit(1), F.col("copies"))))
    return used.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1024 tokens."""
    return packing.packed_documents(docs, packing.tokenizer_definition())


STAGES = [
    ("quality classifier", reject_poor_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("secret scan", remove_secrets),
    ("mixing to target weights", mix_languages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written and read by the next stage."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
