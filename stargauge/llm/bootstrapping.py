"""Mutual bootstrapping of patterns and instances, as in Snowball (Agichtein and Gravano, 2000).

A pattern's confidence is its precision times its support. Precision is the fraction of all its
occurrences, including those around ordinary words, that match a trusted instance. Support is
``k / (k + doubt)``, where ``k`` counts distinct trusted instances and ``doubt`` is a smoothing
term, so a single address is weak evidence no matter how often it occurs.

An instance is trusted only if at least half of its occurrences are seeds or match trusted patterns.
This prevents a common value from becoming a seed because one document misuses it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stargauge.llm.text_joins import fits_broadcast, lookup_for_texts
from stargauge.operators.joins import lookup
from stargauge.sources.scratch import materialize, release

# Mentions that match on these columns form one *usage* and are accepted or rejected together.
USAGE_COLUMNS = ("instance", "patterns", "is_certain", "is_hinted")


def usage_key() -> Column:
    """Return the hash key that identifies a mention's usage."""
    return F.xxhash64(*USAGE_COLUMNS).alias("use")


@dataclass(frozen=True)
class PatternBootstrapper:
    """Runs ``passes`` iterations, each trusting patterns that score at least ``min_confidence``."""

    passes: int
    min_confidence: float
    doubt: float

    def run(self, mentions: DataFrame, plain: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the accepted ``use`` keys and trusted ``pattern, confidence``, both materialized.

        ``plain`` has one row per occurrence of a pattern around an ordinary word. A usage is
        accepted if it is certain or matches a trusted pattern. All usages of an instance are
        accepted if that holds for most of its occurrences, or for half when one of them is certain.
        """
        usages = materialize(
            mentions.groupBy(usage_key(), *USAGE_COLUMNS)
            .agg(F.sum("copies").alias("n"))
            .withColumn("trust", F.col("is_certain").cast("double"))
        )
        graph = materialize(_build_cooccurrence_graph(usages))
        totals = materialize(
            self._totals(graph if self.passes else graph.limit(0), plain)
        )
        patterns = totals.select("pattern", F.lit(0.0).alias("confidence"))
        for _ in range(self.passes):
            instances = materialize(_score_instances(usages))
            stale_dfs = usages, patterns, instances
            patterns = materialize(self._trusted(graph, instances, totals))
            usages = materialize(_with_confidence(usages, patterns))
            release(*stale_dfs)
        is_trusted = F.col("trust") > 0
        votes = 2 * F.sum(F.when(is_trusted, F.col("n"))) + F.max("is_certain").cast(
            "int"
        )
        pii_flags = usages.groupBy("instance").agg(
            (votes > F.sum("n")).alias("is_private")
        )
        flagged = lookup(usages, materialize(pii_flags.where("is_private")), "instance")
        accepted = materialize(
            flagged.where(is_trusted | F.col("is_private")).select("use")
        )
        release(usages, graph)
        return accepted, patterns

    def _totals(self, graph: DataFrame, plain: DataFrame) -> DataFrame:
        """Return ``pattern, total, doubt`` for patterns with enough instances to become trusted.

        Patterns that contain a hinted field name need no further support, so their ``doubt`` is 0.
        """
        smoothing = F.when(F.bool_or("is_named"), 0.0).otherwise(self.doubt)
        candidates = materialize(
            graph.groupBy("pattern")
            .agg(
                F.sum("n").alias("n"), F.count("*").alias("k"), smoothing.alias("doubt")
            )
            .where(F.round(F.expr("k / (k + doubt)"), 9) >= self.min_confidence)
        )
        if candidates.isEmpty():
            plain = plain.limit(0)
        elif fits_broadcast(candidates):
            plain = lookup_for_texts(plain, candidates, "pattern", "semi")
        pattern_counts = candidates.join(
            plain.groupBy("pattern").count(), "pattern", "left"
        )
        return pattern_counts.selectExpr(
            "pattern", "n + coalesce(count, 0) AS total", "doubt"
        )

    def _trusted(
        self, graph: DataFrame, instances: DataFrame, totals: DataFrame
    ) -> DataFrame:
        weight = F.when(F.col("is_seed"), 1.0).otherwise(F.col("belief"))
        confidence = F.round(F.expr("hits / total * k / (k + doubt)"), 9)
        return (
            lookup(graph, instances, "instance")
            .where(weight > 0)
            .groupBy("pattern")
            .agg(F.sum(weight * F.col("n")).alias("hits"), F.sum(weight).alias("k"))
            .join(totals, "pattern")
            .select("pattern", confidence.alias("confidence"))
            .where(F.col("confidence") >= self.min_confidence)
        )


def _build_cooccurrence_graph(usages: DataFrame) -> DataFrame:
    """Build one edge per instance-pattern pair, with its co-occurrence count ``n``.

    A usage's first pattern is the preceding word. For hinted usages that word is the field name, so
    the edge is flagged ``is_named``.
    """
    return (
        usages.select("*", F.posexplode("patterns").alias("place", "pattern"))
        .groupBy("instance", "pattern")
        .agg(
            F.sum("n").alias("n"),
            F.bool_or(_is_seed()).alias("is_seed"),
            F.bool_or(F.col("is_hinted") & (F.col("place") == 0)).alias("is_named"),
        )
    )


def _score_instances(usages: DataFrame) -> DataFrame:
    """Return ``instance, belief`` for instances with at least half of their occurrences trusted.

    ``belief`` is the highest confidence among the instance's usages.
    """
    confidence = F.when(_is_seed(), 1.0).otherwise(F.col("trust"))
    is_trusted = 2 * F.sum(F.when(confidence > 0, F.col("n"))) >= F.sum("n")
    scored = usages.groupBy("instance").agg(
        F.when(is_trusted, F.max(confidence)).alias("belief")
    )
    return scored.where(F.isnotnull("belief"))


def _with_confidence(usages: DataFrame, patterns: DataFrame) -> DataFrame:
    """Set each usage's ``trust`` to the noisy-OR of its trusted patterns, or 1 if it is certain."""
    usage_patterns = usages.select("use", F.explode("patterns").alias("pattern"))
    error_probs = (
        lookup(usage_patterns, patterns, "pattern", "inner")
        .groupBy("use")
        .agg(F.product(1 - F.col("confidence")).alias("risk"))
    )
    confidence = F.when(F.col("is_certain"), 1.0).otherwise(
        1 - F.coalesce("risk", F.lit(1.0))
    )
    return (
        usages.join(error_probs, "use", "left")
        .withColumn("trust", confidence)
        .drop("risk")
    )


def _is_seed() -> Column:
    return F.col("is_certain") | F.col("is_hinted")
