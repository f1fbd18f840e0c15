"""Labelled documents as rows of text statistics, the training input of the quality models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracewise.session import stored
from tracewise.llm.text import statistics

# The bound of every training sample. It keeps the cost of fitting the same at any corpus size.
MAX_LABELLED = 10_000


def ratios(s: Column) -> dict[str, Column]:
    """Measures that a text's length alone doesn't move, from its ``statistics``; all are 0 for an empty text."""
    n = F.greatest(s["n_words"], F.lit(1))
    return {
        "symbols_per_word": s["n_symbols"] / n,
        "repeated_line_share": s["n_dup_lines"] / F.greatest(s["n_lines"], F.lit(1)),
        "repeated_word_share": s["n_repeat_words"] / n,
        "capitals_per_word": s["n_upper"] / n,
        "letters_per_word": s["word_chars"] / n,
    }


def labelled_statistics(docs: DataFrame, labels: DataFrame, label: str = "quality",
                        max_labelled: int = MAX_LABELLED) -> DataFrame:
    """Measures and label of at most ``max_labelled`` labelled documents.

    The sample is the labelled ids with the smallest hashes, so it does not
    depend on file order. Ids that are null or carry two different labels are
    left out. Returns ``doc_id``, ``label`` (0 or 1) and the ``ratios``.
    """
    sample = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
              .where("label = _most").drop("_most")
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    # The limit above bounds what is broadcast.
    chosen = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    measured = chosen.select("doc_id", F.col("label").cast("int").alias("label"), statistics(F.col("text")).alias("s"))
    return stored(measured.select("doc_id", "label", "s"), "labelled_statistics").select(
        "doc_id", "label", *[c.alias(k) for k, c in ratios(F.col("s")).items()])
