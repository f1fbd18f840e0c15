"""Quality rules: a decision list of threshold conditions, learned from labelled documents.

Sequential covering: grow a conjunction of thresholds that covers mostly
rejected documents, prune it on documents held back from growing, take what
it covers out, and go on with the rest. Every count is a Spark aggregate over
the labelled statistics; only counts per feature and threshold reach the
driver. The list is emitted as one ordered conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracewise.llm.labelled import labelled_statistics, ratios
from tracewise.llm.text import let, statistics


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def test(self, value: Column) -> Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """Documents that meet all ``conditions`` are rejected."""

    conditions: tuple[Condition, ...]

    def test(self, values: dict[str, Column]) -> Column:
        met = F.lit(True)
        for c in self.conditions:
            met = met & c.test(values[c.feature])
        return met

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def base_failed(s: Column) -> Column:
    """Too short to judge, or mostly made of repeated three-word windows."""
    return (s["n_words"] < 50) | (100 * s["n_repeat_words"] > 50 * s["n_words"])


def _thresholds(rows: DataFrame, features: list[str], steps: int) -> dict[str, list[float]]:
    """Cut points per feature: midway between neighbouring quantiles, taken for each label so that the rare one has its own."""
    at = [i / steps for i in range(steps + 1)]
    cuts = rows.groupBy("label").agg(*[F.percentile_approx(f, at, 10_000).alias(f) for f in features]).collect()
    seen = {f: sorted({v for r in cuts for v in r[f]}) for f in features}
    return {f: [(a + b) / 2 for a, b in zip(v, v[1:])] for f, v in seen.items()}


def _counts(rows: DataFrame, cuts: dict[str, list[float]]) -> dict[tuple[str, int], tuple[int, int]]:
    """Kept and rejected documents per feature and interval between cut points."""
    def interval(feature: str) -> Column:
        return F.size(F.filter(F.array(*[F.lit(c) for c in cuts[feature]]), lambda c: c < F.col(feature)))

    cells = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), interval(f).alias("interval")) for f in cuts])).alias("cell")
    counted = rows.select("label", cells).groupBy("cell.feature", "cell.interval").agg(
        F.sum("label").alias("kept"), F.sum(1 - F.col("label")).alias("rejected"))
    return {(r.feature, r.interval): (r.kept, r.rejected) for r in counted.collect()}


def _best_condition(counts: dict[tuple[str, int], tuple[int, int]], cuts: dict[str, list[float]]) -> Condition | None:
    """The condition with the largest information gain for rejected documents."""
    best, best_gain = None, 1e-9
    for f, t in cuts.items():
        cells = [counts.get((f, i), (0, 0)) for i in range(len(t) + 1)]
        kept, rejected = sum(c[0] for c in cells), sum(c[1] for c in cells)
        if not rejected:
            return None
        before = math.log2(rejected / (kept + rejected))
        low_kept = low_rejected = 0
        for i, cut in enumerate(t):
            low_kept += cells[i][0]
            low_rejected += cells[i][1]
            for above, p, n in ((True, rejected - low_rejected, kept - low_kept), (False, low_rejected, low_kept)):
                gain = p * (math.log2(p / (p + n)) - before) if p else 0.0
                if gain > best_gain:
                    best, best_gain = Condition(f, above, cut), gain
    return best


def learn_rules(rows: DataFrame, max_rules: int = 6, max_conditions: int = 3, min_precision: float = 0.95,
                min_covered: int = 10, steps: int = 24) -> list[Rule]:
    """The decision list for ``rows`` of ``doc_id``, ``label`` and features.

    A rule is taken only if at least ``min_precision`` of the documents that it
    covers are labelled 0, and stops the search if it covers fewer than
    ``min_covered`` of them. Without rows of both labels there are no rules.
    """
    features = [c for c in rows.columns if c not in ("doc_id", "label")]
    cuts = _thresholds(rows, features, steps)
    if not any(cuts.values()):
        return []
    rows = rows.withColumn("held_back", F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0)
    values = {f: F.col(f) for f in features}
    rules: list[Rule] = []
    while len(rules) < max_rules:
        left = rows
        for r in rules:
            left = left.where(~r.test(values))
        grown: list[Condition] = []
        covered = left.where("not held_back")
        while len(grown) < max_conditions:
            counts = _counts(covered, cuts)
            first = [n for (f, _), n in counts.items() if f == features[0]]
            if not sum(n[1] for n in first) or grown and not sum(n[0] for n in first):
                break
            best = _best_condition(counts, cuts)
            if best is None:
                break
            grown.append(best)
            covered = covered.where(best.test(values[best.feature]))
        if not grown:
            break
        prefixes = [Rule(tuple(grown[:k])) for k in range(1, len(grown) + 1)]
        worth = left.agg(*[F.sum(F.when(r.test(values) & part, F.col("label") == want).cast("int"))
                           for r in prefixes for want in (0, 1) for part in (F.col("held_back"), F.lit(True))]).first()
        pruned, most = None, -1.0
        for k, r in enumerate(prefixes):
            held_p, p, held_n, n = (x or 0 for x in worth[4 * k:4 * k + 4])
            value = (held_p - held_n) / max(held_p + held_n, 1)
            if p >= min_covered and p >= min_precision * (p + n) and value > most:
                pruned, most = r, value
        if pruned is None:
            break
        rules.append(pruned)
    return rules


def verdict(s: Column, rules: list[Rule]) -> Column:
    """The first rule that rejects a text, as words; null if none does."""
    values, found = ratios(s), None
    for r in rules:
        found = F.when(r.test(values), F.lit(str(r))) if found is None else found.when(r.test(values), F.lit(str(r)))
    return F.lit(None).cast("string") if found is None else found


def judgement(text: Column, rules: list[Rule]) -> Column:
    """A struct of the statistics with ``base_failed``, ``rejected_by`` and ``kept``, from one pass over the text."""
    return let(let(statistics(text), lambda s: s.withField("base_failed", base_failed(s)).withField("rejected_by", verdict(s, rules))),
               lambda s: s.withField("kept", ~s["base_failed"] & s["rejected_by"].isNull()))


def learned_rules(docs: DataFrame, labels: DataFrame) -> list[Rule]:
    return learn_rules(labelled_statistics(docs, labels))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict for every document, by base rules and a learned decision list.

    A null or empty text has no words and fails the base rules. Repeated rows
    each get their own, equal verdict.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    rules = learned_rules(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.select("doc_id", judgement(F.col("text"), rules).alias("quality")).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed", "kept", "rejected_by")])


def reject_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass."""
    return docs.where(judgement(F.col("text"), learned_rules(docs, labels))["kept"])
