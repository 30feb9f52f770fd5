"""Evaluate expensive column expressions exactly once per row.

Catalyst pushes a filter below the projection that defines its columns by
substituting the defining expressions into the condition.  For cheap
columns that is what you want; for a regular-expression extraction that a
filter references five times it means five evaluations per row, and filter
code generation does not eliminate the common subexpressions.

``evaluate_once`` computes the expressions inside a one-row ``inline``
generator.  Predicates on generated columns cannot move below the
generator, so every expression runs once per row and later filters and
projections read plain columns.  The generator stays inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def evaluate_once(df: DataFrame, keep: Sequence[str], exprs: Mapping[str, Column]) -> DataFrame:
    """``df`` projected to ``keep`` plus one column per entry of ``exprs``, each computed once."""
    computed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select(*keep, F.inline(F.array(computed)))
