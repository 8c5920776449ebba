"""Extract potential PII mentions from texts, along with their lexical context patterns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stargauge.llm.text import let_bind, sanitized_text

IDENTIFIER = "identifier"
# One regex per base entity kind. The possessive quantifiers and lookbehinds do not affect what
# matches: they keep the search linear on long alphanumeric runs and avoid stack overflows.
BASE_REGEXES = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_ASSIGNMENT_OPERATOR = r"[:=](?<![0-9].)>?+"
_QUOTED = r'''"(?:[^"\\\n]|\\.)++"''' + r"|'(?:[^'\\\n]|\\.)++'"
# Candidate identifiers end only at a delimiter. They are assigned values (quoted or after a space),
# URL-style query parameter values, and any token containing a digit.
CANDIDATE_REGEXES = {
    "value": rf"""{_ASSIGNMENT_OPERATOR}(?:\h*+(?:{_QUOTED})|\h++(?:(?!:\h|[:=]["'])\S)++)""",
    "parameter": rf"""{_ASSIGNMENT_OPERATOR}(?!//|["':=])(?:(?![&;,?][\w-]++[:=])\S)++""",
    "code": r"(?<![\w./+-])(?=[A-Za-z_./+-]*+[0-9])[\w./+-]++(?:=++(?!\S))?",
}
MENTION_REGEXES = BASE_REGEXES | CANDIDATE_REGEXES
# Number of characters on each side of a mention used to extract its context patterns.
CONTEXT_CHARS = 64
PLACEHOLDER = "{}"

# Punctuation that a candidate match includes before and after the mention itself.
_LEADING_PUNCTUATION = r"""\A(?:[:=]>?\h*["']?|\.*)"""
_TRAILING_PUNCTUATION = r"""(?<![.,;:)\]}"'])[.,;:)\]}"']*+\z"""
_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_SEPARATOR = r"[^\p{L}\p{N}\n]{1,8}+"
_NON_ASSIGNMENT_SEPARATOR = r"[^\p{L}\p{N}\n:=]{1,8}+"
_PLAIN_WORD = r"\p{L}++(?![\p{N}@_]|[./+%-][\p{L}\p{N}])"
# Each entry holds the side of the mention, the regex that extracts the pattern from that side's
# context, and the regex that finds the pattern next to plain words in a full text.
_CONTEXT_PATTERNS = (
    (
        "before",
        rf"(?<!\p{{L}})\p{{L}}++{_SEPARATOR}\z",
        rf"(?<!\p{{L}})(\p{{L}}++{_NON_ASSIGNMENT_SEPARATOR})(?={_PLAIN_WORD})",
    ),
    (
        "before",
        rf"(?<!\p{{L}})(?:\p{{L}}++{_SEPARATOR}){{2}}\z",
        rf"(?<!\p{{L}})(?=(\p{{L}}++{_SEPARATOR}\p{{L}}++{_NON_ASSIGNMENT_SEPARATOR}){_PLAIN_WORD})\p{{L}}++",
    ),
    (
        "after",
        rf"\A{_SEPARATOR}\p{{L}}+",
        rf"(?<![\p{{L}}\p{{N}}@_./+-])\p{{L}}++(?=({_SEPARATOR}\p{{L}}++))",
    ),
)
# A plain word, a number or a multi-word phrase, none of which looks like a generated secret.
_NON_IDENTIFIER = r"\A(?:\p{L}\p{Ll}*+|\p{Lu}++|[0-9.,]++)\z|\s"


def text_digest() -> Column:
    """Return the MD5 digest that is shuffled in place of the text. Exact duplicates share it."""
    return F.unhex(F.md5(sanitized_text())).alias("digest")


def find_mentions(
    docs: DataFrame, fields: Sequence[str], hints: Sequence[str]
) -> DataFrame:
    """Extract the entities and candidate identifiers from each distinct text.

    Each row has the text's ``digest`` and ``copies``, and ``kind, start, end, instance, patterns``.
    ``is_certain`` flags base entities and values assigned to one of the ``fields``. ``is_hinted``
    flags values assigned to one of the ``hints``, excluding ordinary words and numbers.
    """
    text = sanitized_text()
    # Compute the digest in its own select. Next to the generator it would be evaluated per match.
    matches = (
        docs.where(text.rlike("[0-9@:=]"))
        .select("text", text_digest())
        .select(
            "digest",
            F.inline(
                F.concat(
                    *(
                        _extract_matches(text, regex_name)
                        for regex_name in MENTION_REGEXES
                    )
                )
            ),
        )
    )
    # A match's offset is the running total of the match and gap lengths for the same regex.
    running_window = Window.partitionBy("digest", "form").orderBy("number")
    is_base = F.col("form").isin(*BASE_REGEXES)
    mentions = (
        matches.groupBy(*matches.columns)
        .agg(F.count("*").alias("copies"))
        .repartition("digest")
        .withColumn("end", F.sum(F.col("gap") + F.length("match")).over(running_window))
        .transform(_trim_candidates, is_base)
        .where(_passes_validation(F.col("form"), F.col("instance")))
        .transform(_drop_nested_mentions, is_base)
    )
    return mentions.select(
        "digest",
        "copies",
        F.when(is_base, F.col("form")).otherwise(IDENTIFIER).alias("kind"),
        "start",
        "end",
        "instance",
        _context_patterns().alias("patterns"),
        (is_base | _is_assigned_to(fields)).alias("is_certain"),
        (_is_assigned_to(hints) & ~F.col("instance").rlike(_NON_IDENTIFIER)).alias(
            "is_hinted"
        ),
    )


def plain_word_patterns(docs: DataFrame) -> DataFrame:
    """Return one row per occurrence of a ``pattern`` next to a plain word rather than a mention."""
    matches = (
        F.regexp_extract_all("text", F.lit(text_regex), 1)
        for _, _, text_regex in _CONTEXT_PATTERNS
    )
    is_before = F.lit([side == "before" for side, _, _ in _CONTEXT_PATTERNS])[
        F.col("pos")
    ]
    pattern = F.when(is_before, _add_placeholder("before", "words")).otherwise(
        _add_placeholder("after", "words")
    )
    return (
        docs.select(F.lower(sanitized_text()).alias("text"))
        .select(F.posexplode(F.array(*matches)))
        .select("pos", F.explode("col").alias("words"))
        .select(pattern.alias("pattern"))
    )


def _extract_matches(text: Column, regex_name: str) -> Column:
    def get_suffix(segments: Column, index: Column) -> Column:
        return F.right(F.get(segments, index), F.lit(CONTEXT_CHARS))

    def build_structs(matches: Column, gaps: Column) -> Column:
        return F.transform(
            matches,
            lambda match, index: F.struct(
                F.lit(regex_name).alias("form"),
                index.alias("number"),
                match.alias("match"),
                F.length(gaps[index]).alias("gap"),
                F.concat_ws(
                    "", get_suffix(matches, index - 1), get_suffix(gaps, index)
                ).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(matches: Column) -> Column:
        gaps = F.when(F.size(matches) > 0, F.split(text, MENTION_REGEXES[regex_name]))
        return let_bind(gaps, lambda gaps: build_structs(matches, gaps))

    return let_bind(
        F.regexp_extract_all(text, F.lit(MENTION_REGEXES[regex_name]), 0), with_gaps
    )


def _trim_candidates(matches: DataFrame, is_base: Column) -> DataFrame:
    """Move operators, quotes and trailing punctuation from a candidate match into its context."""
    match = F.col("match")
    leading = F.col("lead")
    trailing = F.col("trail")
    is_quoted = match.rlike(rf"\A{_ASSIGNMENT_OPERATOR}\h*+(?:{_QUOTED})\z")
    punctuation_columns = {
        "lead": F.when(is_base, "").otherwise(
            F.regexp_extract(match, _LEADING_PUNCTUATION, 0)
        ),
        "trail": F.when(is_base, "")
        .when(is_quoted, F.right(match, F.lit(1)))
        .otherwise(F.regexp_extract(match, _TRAILING_PUNCTUATION, 0)),
    }
    trimmed_length = F.length(match) - F.length(leading) - F.length(trailing)
    return matches.withColumns(punctuation_columns).withColumns(
        {
            "instance": F.substr(match, F.length(leading) + 1, trimmed_length),
            "start": F.col("end") - F.length(match) + F.length(leading),
            "end": F.col("end") - F.length(trailing),
            "before": F.right(F.concat("before", leading), F.lit(CONTEXT_CHARS)),
            "after": F.concat(trailing, "after"),
        }
    )


def _drop_nested_mentions(mentions: DataFrame, is_base: Column) -> DataFrame:
    """Drop codes that overlap an entity or are nested in a value, and values nested in an entity."""
    start = F.col("start")
    end = F.col("end")
    is_code = F.col("form") == "code"
    text_window = Window.partitionBy("digest")
    base_end = F.max(F.when(is_base, end)).over(text_window.orderBy(start))
    value_end = F.max(F.when(~is_code, end)).over(text_window.orderBy(start))
    next_base_start = F.min(F.when(is_base, start)).over(
        text_window.orderBy(start.desc())
    )
    is_covered = (base_end > start) | (next_base_start < end) | (value_end >= end)
    is_redundant = F.when(is_code, is_covered).when(~is_base, base_end >= end)
    return mentions.withColumn("is_spare", is_redundant).where("is_spare IS NOT TRUE")


def _is_assigned_to(names: Sequence[str]) -> Column:
    """Check if a mention is assigned to one of ``names``, as in ``token = "`` or ``"myPassword": ``."""
    if not names:
        return F.lit(False)
    boundary = r"(?:(?<!\p{L})|(?<=\p{Ll})(?=\p{Lu}))"
    return F.col("before").rlike(
        rf"""{boundary}(?i:{"|".join(names)})["']?\h*[:=]+>?\h*["']?\z"""
    )


def _context_patterns() -> Column:
    """Extract a mention's context patterns: the previous word, previous two words and next word."""
    patterns = (
        _add_placeholder(side, F.regexp_substr(F.lower(side), F.lit(context_regex)))
        for side, context_regex, _ in _CONTEXT_PATTERNS
    )
    return F.array_compact(F.array(*patterns))


def _add_placeholder(side: str, words: Column | str) -> Column:
    return (
        F.concat(words, F.lit(PLACEHOLDER))
        if side == "before"
        else F.concat(F.lit(PLACEHOLDER), words)
    )


def _passes_validation(regex_name: Column, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    return (
        F.when(regex_name == "ip", match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"))
        .when(
            regex_name == "card",
            F.when(F.length(digits).between(14, 19), let_bind(digits, _passes_luhn)),
        )
        .when(regex_name == "phone", F.length(digits).between(10, 15))
        .otherwise(match.rlike(r"[\p{L}\p{N}]"))
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0).cast(
        "array<int>"
    )
    terms = F.transform(reversed_digits, lambda digit, index: digit * (1 + index % 2))
    digit_sums = F.transform(
        terms, lambda term: F.when(term > 9, term - 9).otherwise(term)
    )
    return F.aggregate(digit_sums, F.lit(0), lambda acc, term: acc + term) % 10 == 0
