"""Training corpus pipeline: from raw documents to tokens.

Each stage takes the documents that the stage before it kept. ``run`` writes every
stage's result to the shared work folder and reads it back, so a stage that fails
or loses an executor starts from a written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from clinigrid.llm.exact_dedup import drop_exact_duplicates
from clinigrid.llm.ngram_join import keep_one_of_similar
from clinigrid.llm.quality_classifier import keep_good_documents
from clinigrid.llm.sentencepiece_viterbi import encode_corpus
from clinigrid.llm.source_mixing import mix_documents
from clinigrid.llm.staging import stage


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier fitted on the quality labels does not reject."""
    return keep_good_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each distinct text."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by 0.75 or more."""
    return keep_one_of_similar(docs)


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents drawn so that smaller languages have a somewhat larger share of all tokens."""
    return mix_documents(docs, domain="lang")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The tokens of every document, by the model in the folder that TOKENIZER_DIR names."""
    return encode_corpus(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("mixing to target weights", mix_languages),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, function in STAGES:
        docs = stage(function(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
