"""A training corpus from raw documents: cleaned, freed of copies, anonymised, mixed and packed.

Each stage takes the documents that the one before kept, as written to Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import queries
from streamlens.llm.mixing import mix
from streamlens.llm.near_texts import near_duplicates
from streamlens.llm.packing import pack
from streamlens.llm.surrogates import replace_entities
from streamlens.llm.toxicity import toxicity
from streamlens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject; null and empty texts stay."""
    model = queries.toxicity_model(spark, sf_dir)
    return docs.where(toxicity(F.col("text"), model)["score"] < queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group that shares 80 % of its five-word shingles.

    Texts without words, nulls among them, stay. Of rows that repeat an id and a text, one stays.
    """
    rows = near_duplicates(docs, width=5, percent=80).where("kept").groupBy(F.col("doc_id").alias("_kept")).agg(F.count("*").alias("_rows"))
    kept = docs.join(rows.select("_kept"), F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    return kept if rows.where("_rows > 1").isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def anonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets, and their new length; null texts stay null."""
    docs = replace_entities(docs, queries.SURROGATE_KEY)
    return docs.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sample with evened-out sources, languages and topics; a null source or language is a value like any other."""
    return mix(docs, queries.MIX_TARGETS, share=queries.MIX_SHARE).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 2048; a null text is an empty document."""
    return pack(docs, queries.tokenizer_file("word_bpe_49k.json"), room=2048, end_id=0)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates), ("personal data", anonymise), ("mixing", mix_sources), ("packing", pack_sequences)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written to the shared scratch folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
