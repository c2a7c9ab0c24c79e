"""Reference SQL (DuckDB dialect) for the retrieval jobs of :mod:`clinigrid.plans.retrieval`.

Each constant states what the job of the same purpose returns, over the
tables registered as views under their own names.  ``chr(10)`` is a newline.
"""

from __future__ import annotations

_NL = "chr(10)"

# A field of a stored resource as text: absent 'Unknown', JSON null 'None',
# a string as it is, any other value as compact JSON.
def _render(path: str) -> str:
    return (
        f"CASE WHEN json_type(resource, '{path}') IS NULL THEN 'Unknown' "
        f"WHEN json_type(resource, '{path}') = 'NULL' THEN 'None' "
        f"WHEN json_type(resource, '{path}') = 'VARCHAR' THEN json_extract_string(resource, '{path}') "
        f"ELSE CAST(json_extract(resource, '{path}') AS VARCHAR) END"
    )


# Stored Patients with name, gender, birth date and the reject reason.  A
# resource that is not JSON, repeats a key in any object, or is not an object
# is bad_resource; a name that is present but null, not a list, empty, or
# whose first element is not an object is bad_name.
PATIENT_FIELDS_CTE = f"""
stored_patients AS (
    SELECT p.id, p.tenant_id, p.resource,
           COALESCE(json_valid(p.resource), FALSE) AND NOT EXISTS (
               SELECT 1 FROM json_tree(CASE WHEN json_valid(p.resource) THEN p.resource ELSE '{{}}' END) t
               WHERE t.parent IS NOT NULL
               GROUP BY t.parent, t.key HAVING count(*) > 1
           ) AS parses
    FROM stored_resources p
    WHERE p.resource_type = 'patient'
),
patient_checks AS (
    SELECT id, tenant_id, resource,
           CASE WHEN NOT parses OR json_type(resource) <> 'OBJECT' THEN 'bad_resource'
                WHEN json_type(resource, '$.name') IS NOT NULL AND (
                     json_type(resource, '$.name') <> 'ARRAY'
                     OR json_array_length(resource, '$.name') = 0
                     OR json_type(resource, '$.name[0]') <> 'OBJECT') THEN 'bad_name'
           END AS reject_reason
    FROM stored_patients
),
patient_fields AS (
    SELECT id, tenant_id,
           CASE WHEN reject_reason IS NULL THEN {_render('$.name[0].text')} END AS name,
           CASE WHEN reject_reason IS NULL THEN {_render('$.gender')} END AS gender,
           CASE WHEN reject_reason IS NULL THEN {_render('$.birthDate')} END AS birth_date,
           reject_reason
    FROM patient_checks
),
patient_documents AS (
    SELECT id, tenant_id,
           'Patient Name: ' || name || {_NL} || 'Gender: ' || gender || {_NL}
           || 'Date of Birth: ' || birth_date || {_NL} AS text
    FROM patient_fields WHERE reject_reason IS NULL
)
"""

PATIENT_FIELDS_SQL = (
    "WITH" + PATIENT_FIELDS_CTE
    + "SELECT id, tenant_id, name, gender, birth_date, reject_reason FROM patient_fields"
)

PATIENT_DOCUMENTS_SQL = "WITH" + PATIENT_FIELDS_CTE + "SELECT id, tenant_id, text FROM patient_documents"

PATIENT_DOCUMENT_COUNT_SQL = "WITH" + PATIENT_FIELDS_CTE + "SELECT count(*) AS n FROM patient_documents"

PATIENT_EXPORT_BLOCKS_SQL = (
    "WITH" + PATIENT_FIELDS_CTE
    + f"SELECT tenant_id, id, text || {_NL} || repeat('-', 40) || {_NL} AS block FROM patient_documents"
)


def hashing_embedding(text: str) -> str:
    """Expression: the feature-hashing vector of ``text`` (384 buckets by MD5, unit length, floats)."""
    buckets = (
        f"list_transform(regexp_extract_all(lower({text}), '[a-z0-9]+'), "
        f"lambda tok: CAST(('0x' || substr(md5(tok), 1, 8)) AS UBIGINT) % 384)"
    )
    counts = f"list_transform(range(384), lambda i: CAST(len(list_filter({buckets}, lambda b: b = i)) AS DOUBLE))"
    return (
        f"CASE WHEN {text} IS NULL THEN NULL ELSE (SELECT CASE WHEN norm > 0 "
        f"THEN list_transform(counts, lambda x: CAST(x / norm AS FLOAT)) "
        f"ELSE list_transform(counts, lambda x: CAST(x AS FLOAT)) END "
        f"FROM (SELECT counts, sqrt(list_sum(list_transform(counts, lambda x: x * x))) AS norm "
        f"FROM (SELECT {counts} AS counts))) END"
    )


QUESTION_EMBEDDINGS_SQL = f"SELECT question_id, {hashing_embedding('question')} AS embedding FROM questions"

RECORD_VECTOR_TABLE_SQL = f"""
SELECT tenant_id, id, text, {hashing_embedding('text')} AS embedding, 'hash-384' AS encoder_id
FROM (SELECT tenant_id, id, min(text) AS text FROM record_vectors GROUP BY tenant_id, id)
"""

PATIENT_VECTOR_TABLE_SQL = (
    "WITH" + PATIENT_FIELDS_CTE
    + f"SELECT tenant_id, id, text, {hashing_embedding('text')} AS embedding, 'hash-384' AS encoder_id "
    "FROM patient_documents"
)

# Stored visits and lab results with the patient they name and whose patient that is.
_LINKED_RECORDS_CTE = """
records AS (
    SELECT *, COALESCE(json_valid(resource), FALSE) AND NOT EXISTS (
               SELECT 1 FROM json_tree(CASE WHEN json_valid(resource) THEN resource ELSE '{}' END) t
               WHERE t.parent IS NOT NULL GROUP BY t.parent, t.key HAVING count(*) > 1
           ) AND json_type(CASE WHEN json_valid(resource) THEN resource END) = 'OBJECT' AS readable
    FROM stored_resources WHERE resource_type IN ('encounter', 'observation')
),
named AS (
    SELECT *, CASE WHEN readable AND json_type(resource, '$.subject.reference') = 'VARCHAR'
                   THEN json_extract_string(resource, '$.subject.reference') END AS reference
    FROM records
),
linked AS (
    SELECT n.*, CASE WHEN starts_with(reference, 'Patient/') AND reference <> 'Patient/None'
                     THEN substr(reference, 9) END AS patient_id,
           CASE WHEN NOT COALESCE(starts_with(reference, 'Patient/') AND reference <> 'Patient/None', FALSE) THEN 'no_patient'
                WHEN p.id IS NULL THEN 'unknown_patient'
                WHEN p.tenant_id = n.tenant_id THEN 'own_patient'
                ELSE 'other_tenant' END AS status
    FROM named n LEFT JOIN stored_resources p ON p.resource_type = 'patient' AND 'Patient/' || p.id = reference
)
"""

LINKED_RECORDS_SQL = "WITH" + _LINKED_RECORDS_CTE + "SELECT resource_type, id, tenant_id, patient_id, status FROM linked"


def _lines(*fields: tuple[str, str]) -> str:
    return " || ".join(f"'{label}: ' || {_render(path)} || {_NL}" for label, path in fields)


CLINICAL_VECTOR_TABLE_SQL = (
    "WITH" + PATIENT_FIELDS_CTE + "," + _LINKED_RECORDS_CTE + f"""
SELECT resource_type, tenant_id, id, text, {hashing_embedding('text')} AS embedding, 'hash-384' AS encoder_id
FROM (
    SELECT r.resource_type, r.tenant_id, r.id,
           'Patient Name: ' || COALESCE(f.name, 'Unknown') || {_NL} || CASE r.resource_type WHEN 'encounter'
           THEN {_lines(("Visit Date", "$.period.start"), ("Diagnosis", "$.reasonCode[0].text"),
                        ("Doctor", "$.serviceProvider.display"))}
           ELSE {_lines(("Test Date", "$.effectiveDateTime"), ("Test", "$.code.text"), ("Result", "$.valueString"))} END AS text
    FROM linked r LEFT JOIN patient_fields f ON r.status = 'own_patient' AND f.id = r.patient_id
    WHERE readable
)
"""
)

# Squared Euclidean distance in double, rounded to 6 places.
_DISTANCE = (
    "round(list_sum(list_transform(generate_series(1, len(q.embedding)), "
    "lambda i: (CAST(q.embedding[i] AS DOUBLE) - CAST(r.embedding[i] AS DOUBLE)) "
    "* (CAST(q.embedding[i] AS DOUBLE) - CAST(r.embedding[i] AS DOUBLE)))), 6)"
)


def _hits(questions: str, vectors: str, extra: str = "") -> str:
    """CTE ``hits``: the 2 nearest vectors of every question, candidates sharing the encoder."""
    return f"""
hits AS (
    SELECT question_id, CAST(rank AS INTEGER) AS rank, tenant_id, id, text, distance FROM (
        SELECT q.question_id, r.tenant_id, r.id, r.text, {_DISTANCE} AS distance,
               row_number() OVER (
                   PARTITION BY q.question_id ORDER BY {_DISTANCE}, r.tenant_id NULLS FIRST, r.id NULLS FIRST) AS rank
        FROM {questions} q JOIN {vectors} r
          ON r.encoder_id = q.encoder_id AND len(r.embedding) = len(q.embedding) {extra}
    ) WHERE rank <= 2
)
"""


NEAREST_RECORDS_SQL = (
    "WITH" + _hits("question_vectors", "record_vectors")
    + "SELECT question_id, rank, tenant_id, id, distance FROM hits"
)

NEAREST_RECORDS_BY_TENANT_SQL = (
    "WITH" + _hits("question_vectors", "record_vectors", "AND r.tenant_id = q.tenant_id")
    + "SELECT question_id, rank, tenant_id, id, distance FROM hits"
)

NEAREST_RECORDS_FIRST_QUESTION_SQL = (
    "WITH first_question AS (SELECT * FROM question_vectors "
    "WHERE question_id = (SELECT min(question_id) FROM question_vectors)),"
    + _hits("first_question", "record_vectors")
    + "SELECT rank, tenant_id, id, text, distance FROM hits"
)

_CONTEXTS = f"""
contexts AS (
    SELECT q.question_id,
           COALESCE((SELECT string_agg(h.text, {_NL} ORDER BY h.rank) FROM hits h
                     WHERE h.question_id = q.question_id), '') AS context
    FROM question_vectors q
)
"""

# Instructions of the grounded prompt.
_INSTRUCTIONS = (
    "'You are a hospital records assistant.' || chr(10) || 'Answer only from the context.' || chr(10) "
    "|| 'If the answer is not there, reply: Not available in hospital data'"
)

_PROMPT = (
    f"{_NL} || {_INSTRUCTIONS} || {_NL} || {_NL} || 'Context:' || {_NL} || c.context || {_NL} || {_NL} "
    f"|| 'Question:' || {_NL} || COALESCE(t.question, '') || {_NL} || {_NL} || 'Answer:' || {_NL}"
)

RECORD_CONTEXTS_SQL = (
    "WITH" + _hits("question_vectors", "record_vectors") + "," + _CONTEXTS
    + "SELECT question_id, context FROM contexts"
)

GROUNDED_PROMPTS_SQL = (
    "WITH" + _hits("question_vectors", "record_vectors") + "," + _CONTEXTS
    + f"SELECT c.question_id, c.context, {_PROMPT} AS prompt "
    "FROM contexts c LEFT JOIN questions t ON t.question_id = c.question_id"
)

STREAMED_PROMPTS_SQL = (
    "WITH" + _hits("question_vectors", "record_vectors") + "," + _CONTEXTS
    + f"SELECT c.question_id, {_PROMPT} AS prompt "
    "FROM contexts c LEFT JOIN questions t ON t.question_id = c.question_id"
)

EXTRACTIVE_ANSWERS_SQL = (
    "WITH" + _hits("question_vectors", "record_vectors") + "," + _CONTEXTS
    + "SELECT question_id, CASE WHEN context = '' THEN 'Not available in hospital data' "
    f"ELSE split_part(context, {_NL}, 1) END AS answer FROM contexts"
)

HASHED_RETRIEVAL_SQL = (
    "WITH" + PATIENT_FIELDS_CTE + f""",
documents AS (
    SELECT tenant_id, id, text, {hashing_embedding('text')} AS embedding, 'hash-384' AS encoder_id
    FROM patient_documents
),
asked AS (
    SELECT question_id, {hashing_embedding('question')} AS embedding, 'hash-384' AS encoder_id
    FROM questions WHERE question IS NOT NULL
),""" + _hits("asked", "documents")
    + "SELECT question_id, rank, tenant_id, id, distance FROM hits"
)

RETRIEVAL_EVALUATION_SQL = (
    "WITH" + PATIENT_FIELDS_CTE + f""",
documents AS (
    SELECT tenant_id, id, text, {hashing_embedding('text')} AS embedding, 'hash-384' AS encoder_id
    FROM patient_documents
),
own_questions AS (
    SELECT tenant_id, id, 'What is the date of birth of ' || name || '?' AS question,
           dense_rank() OVER (ORDER BY name) AS question_id, count(*) OVER (PARTITION BY name) AS n
    FROM patient_fields WHERE reject_reason IS NULL
),
asked AS (
    SELECT question_id, {hashing_embedding('question')} AS embedding, 'hash-384' AS encoder_id
    FROM (SELECT DISTINCT question_id, question FROM own_questions)
),""" + _hits("asked", "documents")
    + """
SELECT q.tenant_id, count(*) AS n_questions, count(*) FILTER (h.rank = 1) AS found_first, count(h.rank) AS found,
       count(*) FILTER (q.n > 1) AS ambiguous
FROM own_questions q LEFT JOIN hits h
  ON h.question_id = q.question_id AND h.id = q.id AND h.tenant_id IS NOT DISTINCT FROM q.tenant_id
GROUP BY q.tenant_id
"""
)

DISTINCT_RECORD_VECTORS_SQL = "SELECT DISTINCT tenant_id, id, text, embedding, encoder_id FROM record_vectors"

VECTOR_PROBLEMS_SQL = """
WITH checked AS (
    SELECT tenant_id, id,
           embedding IS NULL OR len(embedding) <> 384 AS wrong_dimension,
           COALESCE(list_bool_or(list_transform(embedding, lambda x: isnan(x) OR isinf(x))), FALSE) AS non_finite,
           embedding IS NOT NULL AND NOT isnan(COALESCE(sqrt(list_sum(list_transform(
               embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))), 0))
               AND abs(COALESCE(sqrt(list_sum(list_transform(
               embedding, lambda x: CAST(x AS DOUBLE) * CAST(x AS DOUBLE)))), 0) - 1) > 0.001 AS not_unit,
           encoder_id IS DISTINCT FROM 'enc-text-384-v1' AS encoder_mismatch
    FROM record_vectors
),
counted AS (
    SELECT tenant_id, id,
           count(*) FILTER (WHERE wrong_dimension) AS wrong_dimension,
           count(*) FILTER (WHERE non_finite) AS non_finite,
           count(*) FILTER (WHERE not_unit) AS not_unit,
           count(*) FILTER (WHERE encoder_mismatch) AS encoder_mismatch,
           CASE WHEN count(*) > 1 THEN count(*) ELSE 0 END AS repeated
    FROM checked GROUP BY tenant_id, id
)
SELECT tenant_id, id, problem, CAST(n AS BIGINT) AS n
FROM counted UNPIVOT (n FOR problem IN (wrong_dimension, non_finite, not_unit, encoder_mismatch, repeated))
WHERE n > 0
"""
