"""Continuous question answering: question vectors read as a stream, prompts and answers per micro-batch.

Each micro-batch is answered on its own against the static vector table:
exact nearest records, context, grounded prompt and, when a generator is
given, its answer.  Output is written to a new folder per micro-batch
attempt and committed in the batch log, so a retried batch replaces a
half-written attempt and a restart from the checkpoint repeats no question.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from clinigrid import schemas
from clinigrid.operators import answering, neighbours
from clinigrid.streaming import batch_log

PROMPTS_DDL = "question_id bigint, context string, prompt string"
ANSWERS_DDL = "question_id bigint, context string, prompt string, answer string"


def prompts_for(batch: DataFrame, vectors: DataFrame, questions: DataFrame, k: int = 2) -> DataFrame:
    """``(question_id, context, prompt)`` for the question vectors of ``batch``."""
    hits = neighbours.similarity_join(batch, vectors, k)
    contexts = answering.assemble_context(batch, hits)
    return answering.build_prompts(contexts, questions)


def start_question_stream(question_vectors: DataFrame, vectors: DataFrame, questions: DataFrame,
                          out: str, checkpoint: str, k: int = 2,
                          generator_factory: Callable | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start answering the streaming ``question_vectors`` into ``out``.

    ``vectors`` is the static vector table, ``questions`` the question texts.
    Without ``generator_factory`` the output is ``(question_id, context,
    prompt)``; with it, ``answer`` is added by the generator.
    """
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_log.committed_attempt(spark, out, batch_id) is not None:
            return
        rows = prompts_for(batch, vectors, questions, k)
        if generator_factory is not None:
            rows = answering.generate_answers(rows, generator_factory)
        attempt, folder = batch_log.new_attempt(out, batch_id)
        rows.write.parquet(folder)
        batch_log.commit(spark, out, batch_id, attempt)

    writer = question_vectors.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_question_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Question vectors landing as Parquet files in ``landing``, read as a stream.

    Without ``files_per_batch`` a micro-batch takes all files that have landed.
    """
    stream = spark.readStream.schema(schemas.QUESTION_VECTORS_DDL)
    if files_per_batch is not None:
        stream = stream.option("maxFilesPerTrigger", files_per_batch)
    return stream.parquet(landing)


def read_outputs(spark: SparkSession, out: str, with_answers: bool = False) -> DataFrame:
    """Every committed micro-batch output of the stream written to ``out``."""
    return batch_log.read_committed(spark, out, ANSWERS_DDL if with_answers else PROMPTS_DDL)
