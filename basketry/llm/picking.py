"""Pick documents by id and text, where ids can be missing or repeated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def free_name(taken: Sequence[str], name: str) -> str:
    """``name``, with as many underscores before it as keep it apart from the columns ``taken``."""
    lower = {c.lower() for c in taken}
    while name.lower() in lower:
        name = "_" + name
    return name


def pick_documents(documents: DataFrame, chosen: DataFrame, by: Sequence[str], text_col: str = "text") -> DataFrame:
    """One document for each row of ``chosen``, with the further columns of ``chosen``.

    ``chosen`` has the columns ``by`` and ``text_key``, the hash of the text. Documents
    that agree in ``by`` and text are one document; nulls agree with nulls.
    """
    by_name, text_name = (free_name([*documents.columns, *chosen.columns], c) for c in ("_by", "_text"))
    same = F.xxhash64(*(x for c in by for x in (F.col(c).cast("string"), F.isnull(c)))).alias(by_name)
    once = documents.select("*", same, F.xxhash64(F.col(text_col).cast("string")).alias(text_name)).dropDuplicates([by_name, text_name])
    further = [c for c in chosen.columns if c not in (*by, "text_key")]
    return once.join(chosen.select(same, F.col("text_key").alias(text_name), *further), [by_name, text_name]).drop(by_name, text_name)
