"""Vector expressions: squared Euclidean distance, norms and the hashing encoder.

All are higher-order array functions evaluated in the JVM, so no row leaves
the executor for Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Dimension of the hashing encoder and its identifier in vector tables.
HASH_DIM = 384
HASH_ENCODER_ID = "hash-384"

# Decimal places distances are rounded to before ranking, so that equal
# vectors tie exactly and ties are decided by (tenant_id, id).
DISTANCE_DECIMALS = 6


def squared_l2(a: Column, b: Column) -> Column:
    """Sum of squared element differences, in double; NULL when lengths differ or an input is NULL."""
    diffs = F.zip_with(a, b, lambda x, y: (x.cast("double") - y.cast("double")) * (x.cast("double") - y.cast("double")))
    return F.aggregate(diffs, F.lit(0.0).cast("double"), lambda acc, d: acc + d)


def l2_norm(v: Column) -> Column:
    squares = F.aggregate(v, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double"))
    return F.sqrt(squares)


def hash_tokens(text: Column) -> Column:
    """Lower-cased text split into maximal runs of ASCII letters and digits."""
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda t: t != "")


def token_bucket(token: Column, dim: int = HASH_DIM) -> Column:
    """Bucket of a token: the first 8 hex digits of its MD5, as an unsigned integer, modulo ``dim``."""
    return F.pmod(F.conv(F.substring(F.md5(token), 1, 8), 16, 10).cast("bigint"), F.lit(dim))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once.

    Higher-order functions re-evaluate an outer expression for every element
    they visit; binding it as a lambda variable through a one-element array
    computes it once per row.
    """
    return F.transform(F.array(value), body)[0]


def bucket_counts(text: Column, dim: int = HASH_DIM) -> Column:
    """Count vector of the text's token buckets (feature hashing), as doubles; NULL for NULL text.

    The buckets are sorted together with one end mark for each possible bucket,
    so a bucket's count is the distance between two marks.  Time grows with the
    text and not with the text times ``dim``.
    """
    buckets = F.transform(hash_tokens(text), lambda t: token_bucket(t, dim) * 2)
    marks = F.transform(F.sequence(F.lit(0).cast("bigint"), F.lit(dim - 1).cast("bigint")), lambda i: i * 2 + 1)
    places = let(
        F.sort_array(F.concat(buckets, marks)),
        lambda xs: F.filter(F.transform(xs, lambda x, i: F.when(x % 2 == 1, i)), lambda i: i.isNotNull()),
    )
    counts = let(
        places,
        lambda ps: F.transform(ps, lambda p, i: (p - F.coalesce(F.get(ps, i - 1), F.lit(-1)) - 1).cast("double")),
    )
    return F.when(text.isNotNull(), counts)


def normalise(counts: Column) -> Column:
    """Divide by the Euclidean norm, as floats; a zero vector stays zero."""
    return let(
        counts,
        lambda c: let(
            l2_norm(c),
            lambda norm: F.when(norm > 0, F.transform(c, lambda x: (x / norm).cast("float")))
            .otherwise(F.transform(c, lambda x: x.cast("float"))),
        ),
    )
