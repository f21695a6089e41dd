"""Detect licenses by canonicalizing text and joining its SHA-256 digest to a lookup table of known licenses.

Canonicalization follows the SPDX matching guidelines, so formatting differences such as line wrapping do not affect
the digest. A text must match in full: neither a license with an added or missing clause nor a sentence that merely
mentions the license matches the original.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tilewise.llm.batches import TEXT_SQL
from tilewise.llm.license_texts import LONG_TEXT_DIGESTS, known_texts
from tilewise.llm.rows import ROW_KEY
from tilewise.operators.balanced_join import left_join_lookup
from tilewise.runtime import aggregate, create_small_dataframe, spread

# Substring replacements that normalize spelling variants, applied in this order within each word. They also alter
# some unrelated words, which is harmless because both sides of the join are normalized the same way.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "https": "http",
    "owner": "holder",
    "whilst": "while",
    "artefact": "artifact",
    "programme": "program",
    "practis": "practic",
    "centre": "center",
    "dgement": "dgment",
    "ence": "ense",
    "ogue": "og",
    "our": "or",
    "ll": "l",
    "z": "s",
}

# Matches spaces, or a single line break followed by any comment markers.
_LINE_WRAP = r"[ \t]*+(?:\n[ \t#*/;%>-]*+)?+"
_WORD_SEPARATOR = rf"(?:\.?,)?+(?=\s){_LINE_WRAP}"

# A copyright statement ends after the holder's name, regardless of line breaks. A name consists of capitalized words
# and _CONNECTORS, and may end in one of _NAME_SUFFIXES. A word in _SENTENCE_STARTS begins the next sentence.
_CONNECTORS = "of|the|and|&|by|for|de|van|von"
_NAME_SUFFIXES = "authors|contributors|developers|others|et al"
_SENTENCE_STARTS = "all|distributed|do|everyone|licen[cs]ed?|no|not|only|permission|released|spdx|these|this|use"

_COPYRIGHT_SYMBOL = r"(?:\([cC]\)|©)"
_YEARS = rf"\d{{4}}(?:{_LINE_WRAP}[-–]{_LINE_WRAP}(?:\d{{2,4}}|present))?+"
_PLACEHOLDER = r"[<\[{](?=[^>\]}]{0,60}(?i:year|yyyy|name|owner|holder|author|@|//))[^>\]}]{1,90}+[>\]}]"
_NOT_SENTENCE_START = rf"(?!(?i:{_SENTENCE_STARTS})\b)"
_NAME_SEPARATOR = rf"{_WORD_SEPARATOR}(?:(?:{_CONNECTORS}){_WORD_SEPARATOR})*+"
_HOLDER_NAME_PART = (
    rf"{_NAME_SEPARATOR}(?:{_PLACEHOLDER}|{_YEARS}|(?:{_NAME_SUFFIXES})\b|\p{{Lu}}\."
    rf"|{_NOT_SENTENCE_START}\p{{Lu}}(?:\.?[\p{{L}}\p{{M}}\d\x27’&-])*+(?!{_NAME_SEPARATOR}(?!{_NAME_SUFFIXES}|all\b)\p{{Ll}}))"
)
_DATED_COPYRIGHT = (
    rf"(?:(?i:copyright):?|(?=©|\([cC]\){_LINE_WRAP}\d{{4}}))(?:,?{_LINE_WRAP}(?:{_COPYRIGHT_SYMBOL}|{_YEARS}|{_PLACEHOLDER}))++"
    rf"(?:(?<=[\d©]){_NAME_SEPARATOR}{_NOT_SENTENCE_START}\p{{L}}(?:\.?[\p{{L}}\p{{M}}\d\x27’&-])++)?+"
)
# Require a symbol, year, placeholder or name after "Copyright", because the word also appears in license clauses.
_UNDATED_COPYRIGHT = (
    rf"Copyright(?={_WORD_SEPARATOR}(?!(?i:holder|owner|notice|licen|law))\p{{Lu}})"
)
_COPYRIGHT_STATEMENT = rf"(?=[cC©(])(?<!\p{{L}})(?:{_DATED_COPYRIGHT}|{_UNDATED_COPYRIGHT})(?:{_HOLDER_NAME_PART})*+"

# Wrapping can move any "7." to the start of a line, so treat it as a list marker everywhere except in a version.
_VERSION_OR_LIST_MARKER = (
    r"(version[^\p{L}\p{N}]++\d)|(?<!\S)\(?(?:\d{1,2}|[a-z])[.)](?!\S)"
)
_RIGHTS_RESERVED = r"all[^\p{L}\p{N}]++rights[^\p{L}\p{N}]++reserved"


def known_digests(spark: SparkSession) -> DataFrame:
    """Return the built-in ``(digest, license)`` lookup for common licenses, standard headers and one-line notices."""
    digests_df = license_digests(
        create_small_dataframe(spark, known_texts(), "license string, text string")
    )
    return digests_df.union(
        create_small_dataframe(
            spark, LONG_TEXT_DIGESTS, "digest string, license string"
        )
    )


def license_digests(licenses: DataFrame) -> DataFrame:
    """Build a ``(digest, license)`` lookup table from ``(license, text)`` rows.

    Rows with a null license or empty canonical text are dropped. Duplicate digests keep the name that sorts first.
    """
    canonical_df = _canonicalize_lines(licenses, "license").selectExpr(
        "license", r"replace(lines, '\n') AS wording"
    )
    valid_df = canonical_df.filter("license IS NOT NULL AND wording != ''").selectExpr(
        "sha2(wording, 256) AS digest", "*"
    )
    return aggregate(valid_df.groupBy("digest"), "min(license) AS license")


def scan_licenses(docs: DataFrame, licenses: DataFrame | None = None) -> DataFrame:
    """Detect licenses and return ``(doc_id, digest, license, notices, rights_reserved)`` for each document.

    ``digest`` is the hash of the full canonical text, and ``license`` is the known license that matches it, if any.
    Each paragraph and line is looked up the same way, and ``notices`` holds the sorted, distinct licenses they
    match. ``rights_reserved`` indicates whether the text contains "all rights reserved".

    ``licenses`` is an optional ``(license, text)`` table, such as the full SPDX list, that replaces
    :func:`known_digests`. Null or empty text matches nothing, and long text is not truncated. Null IDs are preserved,
    rows are deduplicated by ID and text, and other columns are ignored. Empty input returns no rows.
    """
    digests_df = (
        known_digests(docs.sparkSession)
        if licenses is None
        else license_digests(licenses)
    )
    canonical_df = _canonicalize_lines(
        spread(docs.select("doc_id", "text")), f"{ROW_KEY} AS row_key"
    )
    paragraphs_expr = r"IF(contains(lines, '\n\n'), split(lines, '\n\n+'), array())"
    explode_expr = rf"posexplode(concat(array(lines), {paragraphs_expr}, split(lines, '\n'))) AS (n, part)"
    parts_df = canonical_df.selectExpr(
        "row_key", "rights_reserved", explode_expr
    ).selectExpr(
        "row_key",
        "rights_reserved",
        "n = 0 AS is_entire",
        r"sha2(replace(part, '\n'), 256) AS digest",
    )
    matches_df = left_join_lookup(parts_df, digests_df, ["digest"]).filter(
        "is_entire OR license IS NOT NULL"
    )
    return aggregate(
        matches_df.groupBy("row_key", "rights_reserved"),
        "max(digest) FILTER (WHERE is_entire) AS digest",
        "max(license) FILTER (WHERE is_entire) AS license",
        "sort_array(collect_set(license) FILTER (WHERE NOT is_entire)) AS notices",
    ).select("row_key.doc_id", "digest", "license", "notices", "rights_reserved")


def _canonicalize_lines(df: DataFrame, key_expr: str) -> DataFrame:
    """Return the key, ``rights_reserved`` and ``lines``, the canonical text with line breaks preserved."""
    unix_text = rf"replace({TEXT_SQL}, '\r\n', '\n')"
    without_copyright = (
        f"lower(regexp_replace({unix_text}, r'{_COPYRIGHT_STATEMENT}', ''))"
    )
    without_markers = f"regexp_replace({without_copyright}, r'{_VERSION_OR_LIST_MARKER}|{_RIGHTS_RESERVED}', '$1')"
    normalized_text = reduce(
        lambda expr, pair: f"replace({expr}, '{pair[0]}', '{pair[1]}')",
        EQUIVALENT_SPELLINGS.items(),
        without_markers,
    )
    lines_expr = rf"regexp_replace(replace({normalized_text}, ' '), r'[^\p{{L}}\p{{N}}\n]++', '')"
    return df.selectExpr(
        key_expr,
        f"{TEXT_SQL} RLIKE r'(?i){_RIGHTS_RESERVED}' AS rights_reserved",
        f"{lines_expr} AS lines",
    )
