"""PII detection: four base kinds are matched by regex, and other identifiers by their context.

Matches of the base kinds act as seeds, as do values that the text itself labels as sensitive. The
surrounding words induce lexical patterns such as ``contact: {}``. Patterns and instances are then
scored iteratively on their co-occurrence graph, and a new identifier matched by a trusted pattern
also becomes a span. Implemented entirely with DataFrame operations.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.bootstrapping import PatternBootstrapper, usage_key
from stargauge.llm.mentions import (
    BASE_REGEXES,
    IDENTIFIER,
    find_mentions,
    plain_word_patterns,
    text_digest,
)
from stargauge.llm.text import let_bind
from stargauge.llm.text_joins import lookup_for_texts
from stargauge.operators.joins import lookup
from stargauge.sources.scratch import materialize, release, eager_shuffle_cleanup

BASE_KINDS = list(BASE_REGEXES)
KINDS = [*BASE_KINDS, IDENTIFIER]
# Regexes for field names that always indicate a credential or an identity number.
SENSITIVE_FIELDS = (
    "(?:access|api|auth|private|secret)[ _-]?(?:key|token)",
    "iban",
    "passport",
    "passw(?:or)?d",
    "ssn",
)
# Field names that often indicate a credential but also have non-sensitive meanings.
HINTS = ("secret", "token")

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, covered: bigint>>"
)
_BLOCK_CHARS = 256


@dataclass(frozen=True)
class PiiFindings:
    """Result of :func:`extract_pii`: the ``spans`` per distinct text and the trusted patterns."""

    spans: DataFrame
    patterns: DataFrame

    def spans_of(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id, spans`` for every row.

        Spans are ``kind, start, end`` structs sorted by start, then in ``KINDS`` order. Offsets are
        zero-based code point positions, and ``end`` is exclusive.
        """
        spans = F.transform("spans", lambda span: span.dropFields("covered")).alias(
            "spans"
        )
        return self._attach(docs.select("doc_id", "text")).select("row.doc_id", spans)

    def redact(self, docs: DataFrame) -> DataFrame:
        """Replace each span in the text with a tag like ``[EMAIL]``, keeping all rows and columns.

        Overlapping spans are merged and use the first span's tag. Null text stays null.
        """
        text = F.col("row.text").cast("string")
        blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
        redacted = F.when(
            F.size("spans") > 0, let_bind(blocks, _redact_spans)
        ).otherwise(text)
        rows = self._attach(docs).select(
            F.col("row").withField("text", redacted).alias("row")
        )
        return rows.select("row.*")

    def _attach(self, docs: DataFrame) -> DataFrame:
        keyed_docs = docs.select(F.struct("*").alias("row"), text_digest())
        spans = F.coalesce("spans", F.array().cast(_SPANS_SCHEMA))
        return lookup_for_texts(keyed_docs, self.spans, "digest").withColumn(
            "spans", spans
        )


def extract_pii(
    docs: DataFrame,
    seeds: Sequence[str] = (),
    passes: int = 3,
    min_confidence: float = 0.6,
    smoothing: float = 2.0,
    fields: Sequence[str] = SENSITIVE_FIELDS,
    hints: Sequence[str] = HINTS,
) -> PiiFindings:
    """Detect PII in the full ``text`` of every document.

    Matches of a base kind are leftmost and non-overlapping within that kind. Matches that fail
    validation (octets, Luhn checksum, digit count) are dropped. The rest always become spans.

    A candidate identifier is a character run containing a digit, or the value after ``:`` or ``=``
    up to its closing quote or whitespace, with no length limit. It always becomes a span if it is
    in ``seeds`` or is assigned to one of ``fields``. Values assigned to ``hints`` only induce
    patterns. Like all other candidates, they become spans via :mod:`~stargauge.llm.bootstrapping`
    if they match a trusted pattern, or if most occurrences of the same value do.

    Null and empty texts have no spans, and runtime is linear in text length. Duplicate texts get
    the same spans; each duplicate counts towards a pattern's precision but not its support. No
    other column is read, and empty input produces no findings.
    """
    bootstrapper = PatternBootstrapper(passes, min_confidence, smoothing)
    is_certain = F.col("is_certain") | F.col("instance").isin(*seeds)
    with eager_shuffle_cleanup(docs.sparkSession):
        raw_mentions = find_mentions(docs, fields, hints)
        mentions = materialize(raw_mentions.withColumn("is_certain", is_certain))
        accepted, patterns = bootstrapper.run(mentions, plain_word_patterns(docs))
        pii_mentions = lookup(
            mentions.select("*", usage_key()), accepted, "use", "semi"
        )
        spans = materialize(_spans_by_text(pii_mentions))
        release(mentions, accepted)
    return PiiFindings(spans, patterns)


def _spans_by_text(mentions: DataFrame) -> DataFrame:
    """Collect sorted ``spans`` per text. ``covered`` is the maximum end offset of earlier spans."""
    sort_keys = "start", F.array_position(F.lit(KINDS), F.col("kind"))
    text_window = Window.partitionBy("digest").orderBy(*sort_keys)
    preceding_window = text_window.rowsBetween(Window.unboundedPreceding, -1)
    span = F.struct("kind", "start", "end", "covered").alias("span")
    return (
        mentions.withColumn(
            "covered", F.coalesce(F.max("end").over(preceding_window), F.lit(0))
        )
        .groupBy("digest")
        .agg(
            F.sort_array(F.collect_list(F.struct(*sort_keys, span)))["span"].alias(
                "spans"
            )
        )
    )


def _redact_spans(blocks: Column) -> Column:
    """Replace ``spans`` with tags. Splitting the text into blocks avoids rescans from its start."""

    def slice_text(start: Column, end: Column) -> Column:
        first_block, last_block = (
            (offset / _BLOCK_CHARS).cast("int") for offset in (start, end)
        )
        segment = F.concat_ws(
            "", F.slice(blocks, first_block + 1, last_block - first_block + 1)
        )
        return F.substr(segment, start % _BLOCK_CHARS + 1, end - start)

    def redact_span(span: Column) -> Column:
        tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        preceding_text = slice_text(span["covered"], span["start"])
        return F.when(span["start"] >= span["covered"], F.concat(preceding_text, tag))

    trailing_text = slice_text(F.array_max("spans.end"), F.size(blocks) * _BLOCK_CHARS)
    return F.concat_ws("", F.transform("spans", redact_span), trailing_text)
