"""Grounded answers: context from the retrieved records, the prompt, and a generator.

``generate_answers`` runs a caller-supplied text generator with
``mapInPandas``: the generator is built once per Python worker and handed
whole Arrow batches of prompts.  :func:`extractive_generator` is the offline
stand-in: it answers with the first line of the retrieved context, or the
fallback phrase when nothing was retrieved.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from clinigrid.functions.text import DEFAULT_INSTRUCTIONS, FALLBACK_ANSWER, first_line, prompt_text

# Generation limit passed to the generator, in tokens.
MAX_LENGTH = 256


def assemble_context(questions: DataFrame, hits: DataFrame, text: str = "text") -> DataFrame:
    """``(question_id, context)`` for every question: hit texts joined by a newline, rank 1 first.

    A question without hits gets the empty string.  ``hits`` holds at most
    ``k`` rows per question, so the list gathered per question is bounded.
    """
    per_question = hits.groupBy("question_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("rank", F.col(text).alias("t")))), lambda h: h["t"]),
            "\n",
        ).alias("context")
    )
    return questions.select("question_id").join(per_question, "question_id", "left").select(
        "question_id", F.coalesce(F.col("context"), F.lit("")).alias("context")
    )


def build_prompts(contexts: DataFrame, question_texts: DataFrame,
                  instructions: str = DEFAULT_INSTRUCTIONS) -> DataFrame:
    """``(question_id, context, prompt)``; a missing or null question text lays out as empty."""
    return contexts.join(question_texts.select("question_id", "question"), "question_id", "left").select(
        "question_id", "context",
        prompt_text(F.col("context"), F.col("question"), instructions).alias("prompt"),
    )


def extractive_answers(contexts: DataFrame) -> DataFrame:
    """``(question_id, answer)``: the first line of each ``context``, or the fallback phrase when it is empty."""
    answer = F.when(F.col("context") == "", F.lit(FALLBACK_ANSWER)).otherwise(first_line(F.col("context")))
    return contexts.select("question_id", answer.alias("answer"))


def extractive_generator() -> Callable[[list[str], int], list[str]]:
    """Offline stand-in generator: the first context line of each prompt, or the fallback phrase."""
    marker, end = "\nContext:\n", "\n\nQuestion:\n"

    def generate(prompts: list[str], max_length: int) -> list[str]:
        rests = [prompt.partition(marker)[2] for prompt in prompts]
        return [FALLBACK_ANSWER if not rest or rest.startswith(end) else rest.split("\n", 1)[0] for rest in rests]

    return generate


_loaded: dict[str, Callable] = {}


def load_once(run: str, factory: Callable[[], Callable]) -> Callable:
    """The model of ``factory``, built by the first task of ``run`` in this Python worker and kept for later ones."""
    if run not in _loaded:
        _loaded.clear()
        _loaded[run] = factory()
    return _loaded[run]


def generate_answers(prompts: DataFrame, generator_factory: Callable[[], Callable[[list[str], int], list[str]]],
                     max_length: int = MAX_LENGTH, prompt: str = "prompt") -> DataFrame:
    """Add ``answer``: the generator's first text for each prompt.

    ``generator_factory()`` is called once per Python worker; the generator
    takes a list of prompts and the token limit and returns one text each.
    """
    run_id = uuid.uuid4().hex
    schema = StructType([*prompts.schema.fields, StructField("answer", StringType())])
    position = prompts.columns.index(prompt)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = load_once(run_id, generator_factory)
        for batch in batches:
            texts = batch.iloc[:, position].fillna("").tolist()
            batch["answer"] = model(texts, max_length) if texts else []
            yield batch

    return prompts.mapInPandas(run, schema)


def answer_questions(questions: DataFrame, vectors: DataFrame, encoder,
                     generator_factory: Callable[[], Callable[[list[str], int], list[str]]],
                     k: int = 2, max_length: int = MAX_LENGTH, by: str | None = None) -> DataFrame:
    """Answer question texts end to end: ``(question_id, question, context, prompt, answer)``.

    ``questions`` holds ``question_id`` and ``question`` (and ``by`` when
    given); ``vectors`` is a vector table built by the same ``encoder``.  The
    questions are embedded, matched to their ``k`` nearest vectors, given a
    context and a grounded prompt, and answered by the generator, all as one
    lazy plan.  A question without text gets an empty context.
    """
    from clinigrid.operators import neighbours, vector_table

    extra = [by] if by else []
    asked = vector_table.embed_texts(
        questions.select("question_id", "question", *extra), "question", encoder
    ).withColumn("encoder_id", F.lit(encoder.encoder_id))
    hits = neighbours.similarity_join(asked.filter(F.col("embedding").isNotNull()), vectors, k, by=by)
    prompts = build_prompts(assemble_context(asked, hits), questions)
    return generate_answers(
        prompts.join(questions.select("question_id", "question"), "question_id", "left"),
        generator_factory, max_length,
    ).select("question_id", "question", "context", "prompt", "answer")
