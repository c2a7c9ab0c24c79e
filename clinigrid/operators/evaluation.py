"""How often retrieval finds the record that a question is about."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinigrid.operators.neighbours import similarity_join
from clinigrid.operators.vector_table import embed_texts
from clinigrid.session import written


def evaluate_retrieval(documents: DataFrame, vectors: DataFrame, encoder, k: int = 2) -> DataFrame:
    """Per tenant, how many documents are found by their own question.

    ``documents``: ``(tenant_id, id, question)``, one row each; ``vectors``: the
    vector table built from them by ``encoder``.  Returns ``(tenant_id, n_questions,
    found_first, found, ambiguous)``: found at rank 1, among the ``k`` nearest, and
    questions that another document has too.  Each distinct question is asked once.
    """
    documents = written(documents, "evaluated-documents")
    asked = written(
        documents.groupBy("question").agg(F.count(F.lit(1)).alias("n"))
        .withColumn("question_id", F.monotonically_increasing_id()),
        "evaluation-questions",
    )
    embedded = written(
        embed_texts(asked, "question", encoder).select(
            "question_id", "embedding", F.lit(encoder.encoder_id).alias("encoder_id")),
        "evaluation-vectors",
    )
    hits = similarity_join(embedded, vectors, k, payload=None).select(
        "question_id", "rank", F.col("tenant_id").alias("hit_tenant"), F.col("id").alias("hit_id")
    ).join(asked.select("question_id", F.col("question").alias("asked")), "question_id")
    own = (
        F.col("id").eqNullSafe(F.col("hit_id")) & F.col("tenant_id").eqNullSafe(F.col("hit_tenant"))
        & (F.col("question") == F.col("asked"))
    )
    found = documents.join(hits, own).groupBy(F.col("tenant_id").alias("of_tenant")).agg(
        F.count_if(F.col("rank") == 1).alias("found_first"), F.count(F.lit(1)).alias("found")
    )
    totals = documents.join(asked, "question").groupBy("tenant_id").agg(
        F.count(F.lit(1)).alias("n_questions"), F.count_if(F.col("n") > 1).alias("ambiguous")
    )
    none = F.lit(0).cast("bigint")
    return totals.join(found, F.col("tenant_id").eqNullSafe(F.col("of_tenant")), "left").select(
        "tenant_id", "n_questions", F.coalesce("found_first", none).alias("found_first"),
        F.coalesce("found", none).alias("found"), "ambiguous",
    )
