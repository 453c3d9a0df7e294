"""Prompt templates rendered as Spark expressions.

A template such as ``'L{level} Q: {question}'`` is split once, on the Spark
driver, into literal parts and column references and becomes one ``concat``.
Values are inserted once and never re-expanded, so braces, ``%s`` and ``%``
inside a question stay literal.  ``concat`` yields null when a value is null;
callers drop such rows instead of sending a broken prompt.
"""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def template_fields(template: str) -> list[str]:
    return [name for _, name, _, _ in Formatter().parse(template) if name is not None]


def render_prompt(template: str, **columns: Column | str) -> Column:
    """Fill the named placeholders of ``template`` from columns in one pass."""
    parts: list[Column] = []
    for literal, name, spec, conv in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name is None:
            continue
        if spec or conv:
            raise ValueError(f"placeholder {{{name}}} may not carry a format spec")
        if name not in columns:
            raise KeyError(f"no column given for placeholder {{{name}}}")
        value = columns[name]
        col = F.col(value) if isinstance(value, str) else value
        parts.append(col.cast("string"))
    if not parts:
        return F.lit("")
    return F.concat(*parts)
