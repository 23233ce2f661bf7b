"""Vector expressions: distances, norms and the hashed text embedding.

Distances are unrolled over the fixed width (``v[0]``, ``v[1]``, ...), so they
are plain arithmetic that whole-stage codegen compiles, instead of
higher-order lambdas evaluated per element. Sums run left to right in 64-bit
floats, the same order as a fold starting from 0.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..params import EMBED_DIM
from .text import ascii_tokens, col_


def _elem(v: Column, i: int) -> Column:
    return v.getItem(i).cast("double")


def _sum(terms: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, terms)


def squared_l2(v: str | Column, q: str | Column, dim: int = EMBED_DIM) -> Column:
    """Sum over positions of (v[i] - q[i])^2 in doubles."""
    v, q = col_(v), col_(q)
    terms = []
    for i in range(dim):
        d = _elem(v, i) - _elem(q, i)
        terms.append(d * d)
    return _sum(terms)


def dot(v: str | Column, q: str | Column, dim: int = EMBED_DIM) -> Column:
    v, q = col_(v), col_(q)
    return _sum([_elem(v, i) * _elem(q, i) for i in range(dim)])


def norm(v: str | Column, dim: int = EMBED_DIM) -> Column:
    v = col_(v)
    return F.sqrt(_sum([_elem(v, i) * _elem(v, i) for i in range(dim)]))


def cosine_distance(v: str | Column, q: str | Column, dim: int = EMBED_DIM) -> Column:
    """1 - dot / (|v| |q|); null when either norm is 0."""
    nv, nq = norm(v, dim), norm(q, dim)
    return F.when((nv > 0) & (nq > 0), F.lit(1.0) - dot(v, q, dim) / (nv * nq))


def _fold_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)


def squared_l2_to(v: str | Column, q: Column) -> Column:
    """Squared L2 to a constant vector ``q``, as one array fold.

    Same sum, same order as :func:`squared_l2`; the compact form keeps the
    plan small when ``q`` is a literal that would otherwise be folded into
    64 separate constants.
    """
    v = col_(v)
    return _fold_sum(F.zip_with(v, q, lambda a, b: (a.cast("double") - b.cast("double")) * (a.cast("double") - b.cast("double"))))


def cosine_distance_to(v: str | Column, q: Column) -> Column:
    """Cosine distance to a constant vector ``q``, same arithmetic as :func:`cosine_distance`."""
    v = col_(v)
    dot_q = _fold_sum(F.zip_with(v, q, lambda a, b: a.cast("double") * b.cast("double")))
    nv = F.sqrt(_fold_sum(F.transform(v, lambda a: a.cast("double") * a.cast("double"))))
    nq = F.sqrt(_fold_sum(F.transform(q, lambda a: a.cast("double") * a.cast("double"))))
    return F.when((nv > 0) & (nq > 0), F.lit(1.0) - dot_q / (nv * nq))


def valid_vector(v: str | Column, dim: int = EMBED_DIM) -> Column:
    """True for a non-null vector of the expected length."""
    return F.coalesce(F.size(col_(v)) == dim, F.lit(False))


def token_bucket(token: Column, dim: int = EMBED_DIM) -> Column:
    """First 6 hex digits of the token's MD5, as an integer, modulo ``dim``."""
    return F.conv(F.substring(F.md5(token), 1, 6), 16, 10).cast("long") % dim


def hashed_counts(text: str | Column, dim: int = EMBED_DIM) -> Column:
    """Token counts per hash bucket as an array of ``dim`` longs; null for null text.

    Each token is hashed once and its bucket written as one character; the
    count of bucket b is then the number of its characters in that string,
    found with native string functions. The string enters the per-bucket
    lambda as an array argument, so it is built once per row.
    """
    text = col_(text)
    codes = F.concat_ws("", F.transform(ascii_tokens(text), lambda t: F.chr(token_bucket(t, dim) + 48)))
    counts = F.zip_with(
        F.sequence(F.lit(0), F.lit(dim - 1)),
        F.array_repeat(codes, dim),
        lambda b, s: (F.length(s) - F.length(F.replace(s, F.chr(b + 48), F.lit("")))).cast("long"),
    )
    return F.when(text.isNotNull(), counts)


def l2_normalise(counts: str | Column, dim: int = EMBED_DIM) -> Column:
    """Counts divided by their Euclidean norm (64-bit floats); null when all are 0 or null.

    The norm enters the element-wise division as an array argument rather
    than as an outer reference inside the lambda, so it is computed once per
    row instead of once per element.
    """
    counts = col_(counts)
    total = F.aggregate(counts, F.lit(0.0), lambda acc, c: acc + c * c)
    norms = F.array_repeat(F.sqrt(total), dim)
    return F.when(total > 0, F.zip_with(counts, norms, lambda c, z: c / z))
