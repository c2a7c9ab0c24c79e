"""Record retrieval jobs: render stored patients, embed, persist vectors, search and answer.

Each function taking ``(spark, tables_dir)`` reads the named Parquet tables
from ``tables_dir``; jobs that persist a vector table write it below a new
folder of the session's shared work folder.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinigrid.functions import vectors as V
from clinigrid.functions.text import export_block
from clinigrid.operators import answering, clinical, evaluation, neighbours, records, vector_table
from clinigrid.session import run_folder
from clinigrid.sources.tables import read_table

# Encoder the delivered vector tables were built with.
TEXT_ENCODER_ID = "enc-text-384-v1"

# Neighbours retrieved per question.
K = 2


def stored_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored Patient envelopes ``(id, tenant_id, resource)``."""
    return (
        read_table(spark, tables_dir, "stored_resources")
        .filter(F.col("resource_type") == "patient")
        .select("id", "tenant_id", "resource")
    )


def record_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "record_vectors").select(
        "tenant_id", "id", "text", "embedding", "encoder_id"
    )


def question_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "question_vectors").select(
        "question_id", "tenant_id", "embedding", "encoder_id"
    )


def questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "questions").select("question_id", "tenant_id", "question", "asked_at")


def patient_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name, gender and birth date of every stored Patient, with the reject reason."""
    return records.patient_fields(stored_patients(spark, tables_dir)).select(
        "id", "tenant_id", "name", "gender", "birth_date", "reject_reason"
    )


def render_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(id, tenant_id, text)`` of every readable stored Patient."""
    docs, _ = records.render_patient_records(stored_patients(spark, tables_dir))
    return docs


def document_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of stored Patients that render to a document."""
    return records.document_count(render_patient_records(spark, tables_dir)).select(
        F.col("n").cast("bigint").alias("n")
    )


def export_patient_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every record block to a text folder; returns ``(tenant_id, id, block)``.

    Records that cannot be rendered (a name that cannot be read, or a
    resource that is not a JSON object) are left out.
    """
    docs, _ = records.render_patient_records(stored_patients(spark, tables_dir))
    blocks = docs.select("tenant_id", "id", export_block(F.col("text")).alias("block"))
    out = run_folder(spark, "patient-text")
    staged = f"{out}/blocks"
    blocks.write.parquet(staged)
    written = spark.read.parquet(staged)
    records.write_patient_text(written, f"{out}/text")
    return written


def index_patient_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render, embed with the hashing encoder and persist every stored Patient; returns the table.

    Rejected resources are written beside the table with their reason.
    """
    out = run_folder(spark, "patient-index")
    docs, rejects = records.render_patient_records(stored_patients(spark, tables_dir))
    rejects.write.parquet(f"{out}/rejects")
    return vector_table.build_vector_table(docs, vector_table.HashingEncoder(), f"{out}/vectors")


def link_records_to_patients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whose patient each stored visit and lab result names: its own hospital's, another's, or nobody's."""
    store = read_table(spark, tables_dir, "stored_resources").select("resource_type", "id", "tenant_id", "resource")
    return clinical.link_records_to_patients(store).drop("resource")


def index_clinical_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render, embed and persist every stored visit and lab result with its patient's name; returns the table.

    Rejected resources are written beside the table with their reason.
    """
    out = run_folder(spark, "clinical-index")
    store = read_table(spark, tables_dir, "stored_resources").select("resource_type", "id", "tenant_id", "resource")
    docs, rejects = clinical.render_clinical_records(store)
    rejects.write.parquet(f"{out}/rejects")
    key = ["resource_type", *vector_table.DOCUMENT_KEY]
    return vector_table.build_vector_table(docs, vector_table.HashingEncoder(), f"{out}/vectors", key)


def build_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the delivered records' vectors with the hashing encoder into a new table."""
    docs = record_vectors(spark, tables_dir).select("tenant_id", "id", "text").distinct()
    out = run_folder(spark, "vector-table")
    return vector_table.build_vector_table(docs, vector_table.HashingEncoder(), f"{out}/vectors")


def load_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered record vectors, refused unless every row was built by the text encoder."""
    return vector_table.require_encoder(record_vectors(spark, tables_dir), TEXT_ENCODER_ID)


def check_vector_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_table.check_vector_table(record_vectors(spark, tables_dir), TEXT_ENCODER_ID, V.HASH_DIM)


def dedupe_record_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vector_table.dedupe_vectors(record_vectors(spark, tables_dir))


def embed_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(question_id, embedding)`` of every question with the hashing encoder."""
    return vector_table.embed_texts(
        questions(spark, tables_dir), "question", vector_table.HashingEncoder()
    ).select("question_id", "embedding")


def similarity_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records nearest to the question with the smallest id."""
    first = question_vectors(spark, tables_dir).orderBy("question_id").limit(1)
    return neighbours.similarity_search(first, record_vectors(spark, tables_dir), K)


def similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.similarity_join(
        question_vectors(spark, tables_dir), record_vectors(spark, tables_dir), K, payload=None
    )


def similarity_join_by_tenant(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.similarity_join(
        question_vectors(spark, tables_dir), record_vectors(spark, tables_dir), K, by="tenant_id", payload=None
    )


def approx_similarity_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return neighbours.approx_similarity_join(
        question_vectors(spark, tables_dir), record_vectors(spark, tables_dir), K, payload=None
    )


def retrieval_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-k hits with text for every delivered question vector."""
    return neighbours.similarity_join(question_vectors(spark, tables_dir), record_vectors(spark, tables_dir), K)


def assemble_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answering.assemble_context(question_vectors(spark, tables_dir), retrieval_hits(spark, tables_dir))


def build_prompts(spark: SparkSession, tables_dir: str) -> DataFrame:
    contexts = assemble_context(spark, tables_dir)
    return answering.build_prompts(contexts, questions(spark, tables_dir))


def extractive_answers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(question_id, answer)``: the first line retrieved for every question, or the fallback phrase."""
    return answering.extractive_answers(assemble_context(spark, tables_dir))


def answer_questions(spark: SparkSession, tables_dir: str, generator_factory=answering.extractive_generator) -> DataFrame:
    """``(question_id, question, context, prompt, answer)``: retrieval, prompt and generation in one plan."""
    prompts = build_prompts(spark, tables_dir).join(
        questions(spark, tables_dir).select("question_id", "question"), "question_id", "left"
    )
    return answering.generate_answers(prompts, generator_factory).select(
        "question_id", "question", "context", "prompt", "answer"
    )


def generate_answers(spark: SparkSession, tables_dir: str, generator_factory=answering.extractive_generator) -> DataFrame:
    """``(question_id, prompt, answer)``: the generator's text for every grounded prompt."""
    return answering.generate_answers(build_prompts(spark, tables_dir), generator_factory).select(
        "question_id", "prompt", "answer"
    )


def retrieve_for_questions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashing-encoder retrieval from question text to stored patient records, all tenants.

    Both sides are embedded once and persisted below a new run folder (the
    documents as a vector table), and the search runs over what was
    written: the search reads each side more than once, and re-reading
    written vectors is far cheaper than rendering and embedding again.
    """
    encoder = vector_table.HashingEncoder()
    out = run_folder(spark, "question-retrieval")
    docs = vector_table.build_vector_table(render_patient_records(spark, tables_dir), encoder, f"{out}/documents")
    asked = vector_table.embed_texts(
        questions(spark, tables_dir).filter(F.col("question").isNotNull()).select("question_id", "question"),
        "question", encoder,
    ).select("question_id", "embedding", F.lit(encoder.encoder_id).alias("encoder_id"))
    asked.write.parquet(f"{out}/questions")
    qs = spark.read.parquet(f"{out}/questions")
    return neighbours.similarity_join(qs, docs, K, payload=None)


def evaluate_retrieval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hospital, how often asking for a stored patient's date of birth finds that patient's own record."""
    fields = records.patient_fields(stored_patients(spark, tables_dir)).filter(F.col("reject_reason").isNull())
    question = F.concat(F.lit("What is the date of birth of "), F.col("name"), F.lit("?"))
    return evaluation.evaluate_retrieval(
        fields.select("tenant_id", "id", question.alias("question")),
        index_patient_records(spark, tables_dir), vector_table.HashingEncoder(), K,
    )


def trigram_encoder(dim: int = V.HASH_DIM):
    """Stand-in for a learned sentence encoder: hashed character trigrams, unit length.

    It runs through the same batched model path a real encoder would; it
    has no knowledge of meaning.
    """
    def build():
        def encode(texts: np.ndarray) -> np.ndarray:
            out = np.zeros((len(texts), dim), dtype=np.float64)
            for row, text in enumerate(texts):
                padded = f"  {str(text).lower()} "
                for i in range(len(padded) - 2):
                    out[row, hash_trigram(padded[i:i + 3]) % dim] += 1.0
            norms = np.linalg.norm(out, axis=1, keepdims=True)
            return np.divide(out, norms, out=np.zeros_like(out), where=norms > 0)
        return encode
    return build


def hash_trigram(gram: str) -> int:
    value = 2166136261
    for byte in gram.encode("utf-8"):
        value = ((value ^ byte) * 16777619) & 0xFFFFFFFF
    return value


def embed_texts_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(kind, key, embedding)`` for every question and record text, one model encoder for both."""
    encoder = vector_table.ModelEncoder(trigram_encoder(), V.HASH_DIM, "trigram-384")
    qs = questions(spark, tables_dir).select(
        F.lit("question").alias("kind"), F.col("question_id").cast("string").alias("key"), F.col("question").alias("text")
    )
    docs = record_vectors(spark, tables_dir).select("tenant_id", "id", "text").distinct().select(
        F.lit("record").alias("kind"), F.concat_ws("/", "tenant_id", "id").alias("key"), "text"
    )
    return vector_table.embed_texts(qs.unionByName(docs), "text", encoder).select("kind", "key", "embedding")

