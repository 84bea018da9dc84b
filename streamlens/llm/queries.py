"""The operators applied to the tables in a folder, with the parameters used in production."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.languages import fit_languages, language
from streamlens.llm.mixing import mix
from streamlens.llm.near_texts import near_duplicates
from streamlens.llm.near_vectors import near_vectors
from streamlens.llm.packing import pack
from streamlens.llm.resampling import resample
from streamlens.llm.surrogates import replace_entities
from streamlens.llm.toxicity import ToxicityModel, fit_toxicity, labelled_sample, toxicity
from streamlens.llm.unigram_counts import with_piece_count
from streamlens.llm.url_rules import judge_urls, prefix_rule

URL_RULES = [prefix_rule("org", "/", "allow"), prefix_rule("example.org", "/es/", "block"), prefix_rule("example.org", "/en/1", "block"),
             prefix_rule("com", "/fr/", "allow"), prefix_rule("com", "/de/", "block")]
#: Exponents that even out the shares of tokens: sources most, topics least.
MIX_TARGETS = {"source": 0.8, "lang": 0.9, "topic": 0.95}
#: The mixture's token budget, as a share of all tokens.
MIX_SHARE = 0.5
#: A document at or above this probability counts as toxic.
TOXIC_FROM = 0.3
#: Keys the surrogates. Without a key of one's own, each process draws a new one, and surrogates differ between runs.
SURROGATE_KEY = os.environ.get("SURROGATE_KEY") or secrets.token_hex(16)


def tokenizer_file(file: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], file)


def _read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host and path with the rule that allows or blocks it."""
    return judge_urls(_read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sample of the documents with evened-out sources, languages and topics."""
    return mix(_read(spark, data_dir, "documents"), MIX_TARGETS, share=MIX_SHARE)


def held_out() -> Column:
    """The quarter of documents that no toxicity model learns from, by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """A model learnt from labelled documents that aren't held out."""
    labels = _read(spark, data_dir, "labels").select("doc_id", "toxic").where(~held_out())
    return fit_toxicity(labelled_sample(_read(spark, data_dir, "documents").select("doc_id", "text"), labels))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, its verdict and its toxic passages."""
    scored = _read(spark, data_dir, "documents").select("doc_id", toxicity(F.col("text"), toxicity_model(spark, data_dir)).alias("t"))
    return scored.select("doc_id", held_out().alias("held_out"), "t.score", (F.col("t.score") >= TOXIC_FROM).cast("int").alias("predicted"), "t.passages")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 80 % of their word pairs."""
    return near_duplicates(_read(spark, data_dir, "documents"), width=2, percent=80)


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.95 or more."""
    return near_vectors(_read(spark, data_dir, "embeddings"), least=0.95)


def piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of unigram pieces."""
    return with_piece_count(_read(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_file("piece_bpe_32k.model")).drop("text")


def anonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents with personal data and secrets replaced by surrogates."""
    return replace_entities(_read(spark, data_dir, "documents"), SURROGATE_KEY)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents' tokens placed in sequences of 2048."""
    return pack(_read(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), room=2048, end_id=0)


def resembling_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quarter of the documents, drawn so that their words resemble the benchmark's."""
    return resample(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language by a model learnt from two thirds of them."""
    docs = _read(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_languages(docs.where(~held_out).select("text", "lang"))
    found = docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")
