"""Format-preserving PII pseudonymization using only built-in Spark functions.

Each value that passes validation for its PII type is mapped to another valid value of the same format by a keyed
permutation. For a given key, equal values get the same pseudonym across documents and runs, regardless of
punctuation. This preserves record linkage without a lookup table or a shuffle.
"""

from __future__ import annotations

import calendar
import string
import unicodedata
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from tilewise.llm.feistel import let, permute, with_key
from tilewise.llm.rows import DOCUMENT_STRUCT, unpack_document
from tilewise.runtime import spread

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NORTH_AMERICAN = r"(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
_MAILBOX = r"[\p{L}\p{M}\p{N}._%+-]"
# Secrets are detected by a config key name or by the fixed prefix of a cloud access key or GitHub token.
_SECRET_NAME = (
    r"""(?i:password|passwd|secret|token|api[_-]?key)["\x27]? ?[=:] ?["\x27]?"""
)
_SECRET_PREFIX = "(?:AKIA|ASIA|gh[opsu]_)"
_SECRET_CHAR_CLASS = r"[A-Za-z0-9/+_-]"

# A date is parsed with the first matching format, and its pseudonym uses the same format.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
    "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
    "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
    "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
    "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
}
# Days of the year encoded as month * 100 + day. Dates are permuted within their class, which depends on whether
# swapping day and month gives the same date, another valid date or an invalid date. The leap day has its own class.
_DAY_CLASSES = [
    [month * 101 for month in range(1, 13)],
    [month * 100 + day for month in range(1, 13) for day in range(month + 1, 13)],
    [
        month * 100 + day
        for month in range(1, 13)
        for day in range(13, calendar.monthrange(2001, month)[1] + 1)
    ],
    [229],
]

# Country codes by IBAN length.
_IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

# Calling codes by (min, max) national number length. Lengths for other codes vary too much to list.
_PHONE_LENGTHS = {
    (8, 8): "45 47 65 852",
    (8, 9): "32 36 971 972",
    (9, 9): "27 31 33 34 40 41 48 61 351 380 420",
    (9, 10): "20 39 81 82",
    (10, 10): "7 30 44 52 90 91",
    (10, 11): "55 86",
}

# Characters are permuted within their alphabet, or within their code point range for caseless scripts.
_COMMON_ALPHABETS = [
    string.digits,
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
]
_CASED_SCRIPTS = ("LATIN", "GREEK", "CYRILLIC", "ARMENIAN")
_SECRET_ALPHABETS = [string.digits, "abcdef", "ghijklmnopqrstuvwxyz"]

# Pin the Unicode database version so that pseudonyms are stable across Python versions.
_UNICODE = unicodedata.ucd_3_2_0

_EMAIL = rf"(?<!{_MAILBOX}){_MAILBOX}++@(?:[\p{{L}}\p{{N}}-]++\.){{1,8}}\p{{L}}{{2,}}+"
_UNSPACED_CARD = r"(?:\d{13,19}+|\d{4}(?:-\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}+)(?!\d)"
_SSN = r"(?<!\d-)\d{3}-\d\d-\d{4}(?!-?\d)"
_IP_ADDRESS = rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?\d)"
_DATE = rf"(?=[\dA-Z])(?:{'|'.join(dict.fromkeys(_DATE_FORMATS.values()))})(?!\d)"
_DOMESTIC_PHONE = rf"(?:1[.-])?{_NORTH_AMERICAN}(?!\d)"
# Prevent a value written in digit groups from consuming the leading digits of the next PII value.
_NO_ADJACENT_PII = (
    f"(?! (?:{_EMAIL}|{_UNSPACED_CARD}|{_SSN}|{_IP_ADDRESS}|{_DATE}|{_DOMESTIC_PHONE}))"
)


class PiiKind(NamedTuple):
    """A PII type's detection regex and the SQL expression that pseudonymizes ``value`` (null if invalid)."""

    pattern: str
    pseudonym: str


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: tuple[str, ...] | None = None
) -> DataFrame:
    """Pseudonymize PII in ``text`` and add a ``pii`` column listing each replacement's ``kind`` and ``pseudonym``.

    ``kinds`` selects from ``PII_TYPES``. Matches that fail validation and all other text are left unchanged. The rare
    value that maps to itself is omitted from ``pii``. Null and empty text are preserved and get an empty ``pii``
    array; long text is not truncated. All rows, including duplicates, and all other columns are preserved, but an
    existing ``pii`` column is overwritten. Empty input returns no rows.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    selected_types = {name: PII_TYPES[name] for name in kinds or PII_TYPES}
    pattern = (
        "(?<![A-Za-z0-9])(?:"
        + "|".join(pii_type.pattern for pii_type in selected_types.values())
        + ")"
    )
    when_clauses = " ".join(
        rf"WHEN value RLIKE r'\A(?:{pii_type.pattern})\z' THEN struct('{name}' AS kind, {pii_type.pseudonym} AS pseudonym)"
        for name, pii_type in selected_types.items()
    )
    classified_values = f"transform({_split_match('match')}, value -> struct(value, CASE {when_clauses} END AS outcome))"
    replacement = "array_join(transform(parts, part -> coalesce(part.outcome.pseudonym, part.value)), ' ')"
    pseudonymized_text = _interleave(
        f"split(source, r'{pattern}', -1)", f"transform(judged, parts -> {replacement})"
    )
    classified_df = (
        with_key(
            spread(docs).selectExpr(DOCUMENT_STRUCT, "string(text) AS source"), key
        )
        .selectExpr(
            "*", f"regexp_extract_all(coalesce(source, ''), r'{pattern}', 0) AS found"
        )
        .selectExpr("*", f"transform(found, match -> {classified_values}) AS judged")
    )
    return unpack_document(
        classified_df,
        text=f"IF(size(found) = 0, source, {pseudonymized_text})",
        pii="filter(flatten(judged), part -> part.outcome.pseudonym != part.value).outcome",
    )


def _split_match(match: str) -> str:
    """Return SQL that splits a match into candidate values, to be rejoined with spaces.

    Only runs of more than four 4-digit groups are split. Any four consecutive groups may be a card number, so valid
    cards are selected greedily from the left. Candidates that start like a year (19 or 20) are skipped.
    """
    candidate_digits = _extract_digits("array_join(slice(groups, first, 4), '')")
    is_card = f"left(groups[first - 1], 2) NOT IN ('19', '20') AND {let('digits', candidate_digits, _PASSES_LUHN)}"
    append_boundaries = "(cuts, first) -> IF(first < element_at(cuts, -1), cuts, concat(cuts, array(first, first + 4)))"
    boundaries = f"aggregate(filter(sequence(1, size(groups) - 3), first -> {is_card}), array(1), {append_boundaries})"
    slices = "transform(cuts, (cut, i) -> slice(groups, cut, coalesce(get(cuts, i + 1) - cut, size(groups))))"
    parts = f"transform(filter({slices}, part -> size(part) > 0), part -> array_join(part, ' '))"
    split_expr = let("groups", f"split({match}, ' ')", let("cuts", boundaries, parts))
    return rf"IF({match} RLIKE r'\A(?:\d{{4}} ){{4}}', {split_expr}, array({match}))"


def _luhn_check_digit(payload: str) -> str:
    weighted_digits = f"transform(reverse({payload}), (d, i) -> IF(i % 2 = 1, d, 2 * d - IF(d > 4, 9, 0)))"
    return f"pmod(-aggregate({weighted_digits}, 0, (total, d) -> total + d), 10)"


_PASSES_LUHN = f"element_at(digits, -1) = {_luhn_check_digit('slice(digits, 1, size(digits) - 1)')}"


def _pseudonymize_card() -> str:
    """Return SQL that pseudonymizes a Luhn-valid card, keeping the network digit and recomputing the check digit."""
    permuted_digits = _permute_digits(
        "concat('card', digits[0])", "slice(digits, 2, size(digits) - 2)"
    )
    new_digits = let(
        "body",
        f"concat(array(digits[0]), {permuted_digits})",
        f"concat(body, array({_luhn_check_digit('body')}))",
    )
    is_valid = f"size(digits) < 20 AND {_PASSES_LUHN}"
    return let(
        "digits",
        _extract_digits("value"),
        f"IF({is_valid}, {_replace_digits('value', new_digits)}, NULL)",
    )


def _iban_pattern() -> str:
    patterns = []
    for length, countries in _IBAN_LENGTHS.items():
        num_groups, remainder = divmod(length - 4, 4)
        spaced_pattern = f"(?: [A-Z0-9]{{4}}){{{num_groups}}}" + (
            f" [A-Z0-9]{{{remainder}}}" if remainder else ""
        )
        patterns.append(
            rf"(?:{countries.replace(' ', '|')})\d\d(?:[A-Z0-9]{{{length - 4}}}|{spaced_pattern})"
        )
    return rf"(?=[A-Z]{{2}}\d\d)(?:{'|'.join(patterns)})(?![A-Za-z0-9])"


def _pseudonymize_iban() -> str:
    """Return SQL that pseudonymizes a mod-97-valid IBAN, keeping all letters and recomputing the check digits."""

    def mod97(text: str) -> str:
        char_values = f"transform(regexp_extract_all({text}, '[A-Z0-9]', 0), c -> int(conv(c, 36, 10)))"
        return f"aggregate({char_values}, 0, (rest, n) -> (rest * IF(n > 9, 100, 10) + n) % 97)"

    country = "left(value, 2)"
    account = "substring(value, 5)"
    new_account = _replace_digits(
        account, _permute_digits(f"concat('iban', {country})", _extract_digits(account))
    )
    check_digits = f"lpad(98 - {mod97(f"concat(account, {country}, '00')")}, 2, '0')"
    pseudonym = let(
        "account", new_account, f"concat({country}, {check_digits}, account)"
    )
    return f"IF({mod97(f'concat({account}, left(value, 4))')} = 1, {pseudonym}, NULL)"


def _pseudonymize_ssn() -> str:
    """Return SQL that pseudonymizes a valid SSN: area 1 to 899 except 666, with a nonzero group and serial."""
    is_valid = "part[0] < 900 AND part[0] != 666 AND array_min(part) > 0"
    symbols = "array(part[0] - IF(part[0] > 666, 2, 1), part[1] - 1, part[2] - 1)"
    formatted = "format_string('%03d-%02d-%04d', new[0] + IF(new[0] > 664, 2, 1), new[1] + 1, new[2] + 1)"
    pseudonym = let("new", permute("'ssn'", symbols, "array(898, 99, 9999)"), formatted)
    return let(
        "part",
        "CAST(split(value, '-') AS array<int>)",
        f"IF({is_valid}, {pseudonym}, NULL)",
    )


def _phone_pattern() -> str:
    digit = r"\)?[ .-]?\(?\d"
    extra_digit = rf"(?!(?: \d{{4}}){{4}}(?! ?\d)){_NO_ADJACENT_PII}{digit}"
    country_patterns = [
        rf"(?:{codes.replace(' ', '|')})(?: ?\(0\))?(?:{digit}){{{min_digits}}}\d{{0,{max_digits - min_digits}}}"
        for (min_digits, max_digits), codes in _PHONE_LENGTHS.items()
    ]
    international_patterns = [
        rf"1[ .-]?{_NORTH_AMERICAN}",
        r"1 ?\d{10}",
        *country_patterns,
        rf"[2-9](?:{digit}){{7}}(?:{extra_digit}){{0,7}}",
    ]
    return rf"{_DOMESTIC_PHONE}|\+(?:{'|'.join(international_patterns)})(?!\d)"


def _pseudonymize_phone() -> str:
    """Return SQL that pseudonymizes a phone number with 8 to 15 digits.

    North American numbers keep their leading 1. Others keep the first three digits, which contain the country code.
    """
    prefix_length = r"IF(value RLIKE r'^\+[2-9]', 3, size(digits) - 10)"
    country_prefix = "slice(digits, 1, kept)"
    tweak = f"concat('phone', IF(kept = 0, '1', array_join({country_prefix}, '')))"
    permuted_digits = _permute_digits(tweak, "slice(digits, kept + 1, 15)")
    pseudonym = let(
        "kept",
        prefix_length,
        _replace_digits("value", f"concat({country_prefix}, {permuted_digits})"),
    )
    return let(
        "digits",
        _extract_digits("value"),
        f"IF(size(digits) >= 8 AND size(digits) <= 15, {pseudonym}, NULL)",
    )


def _pseudonymize_ip_address() -> str:
    """Return SQL that pseudonymizes an IPv4 address, preserving the number of digits in each octet.

    No validation is needed because the regex only matches octets up to 255.
    """
    lower_bound = "IF(octet < 10, 0, IF(octet < 100, 10, 100))"
    radices = "transform(octets, octet -> IF(octet < 10, 10, IF(octet < 100, 90, 156)))"
    permuted_offsets = permute(
        "'ip_address'", f"transform(octets, octet -> octet - {lower_bound})", radices
    )
    pseudonym = f"array_join(zip_with(octets, {permuted_offsets}, (octet, rise) -> {lower_bound} + rise), '.')"
    return let("octets", "CAST(split(value, '[.]') AS array<int>)", pseudonym)


def _pseudonymize_date() -> str:
    """Return SQL that maps a valid date in the years 1900 to 2099 to a pseudonym in the same range.

    Swapping day and month in the input also swaps them in the pseudonym. An ambiguous date such as 01/02/1988 thus
    stays linked to its other formats under either interpretation, and distinct dates never collide.
    """
    parse_attempts = ", ".join(
        rf"struct('{fmt}' AS layout, try_to_date(IF(value RLIKE r'\A{pattern}\z', value, NULL), '{fmt}') AS day)"
        for fmt, pattern in _DATE_FORMATS.items()
    )
    year, month, day = (f"{part}(reading.day)" for part in ("year", "month", "day"))
    day_classes = ", ".join(
        f"array({', '.join(map(str, days))})" for days in _DAY_CLASSES
    )
    indices = (
        f"array(array_position(years, {year}) - 1, array_position(days, code) - 1)"
    )
    month_day = ["days[new[1]] DIV 100", "days[new[1]] % 100"]
    unswapped, swapped = (
        f"make_date(years[new[0]], int({m}), int({d}))"
        for m, d in (month_day, month_day[::-1])
    )
    formatted = (
        f"date_format(IF({day} < {month}, {swapped}, {unswapped}), reading.layout)"
    )
    pseudonym = let(
        "new", permute("'date'", indices, "array(size(years), size(days))"), formatted
    )
    pseudonym = let(
        "years",
        "IF(code = 229, sequence(1904, 2096, 4), sequence(1900, 2099))",
        pseudonym,
    )
    pseudonym = let(
        "days",
        f"filter(array({day_classes}), days -> array_contains(days, code))[0]",
        pseudonym,
    )
    pseudonym = let(
        "code", f"least({month}, {day}) * 100 + greatest({month}, {day})", pseudonym
    )
    validated = f"IF({year} >= 1900 AND {year} <= 2099, {pseudonym}, NULL)"
    return let(
        "reading",
        f"get(filter(array({parse_attempts}), attempt -> attempt.day IS NOT NULL), 0)",
        validated,
    )


def _pseudonymize_email() -> str:
    """Return SQL that permutes an email's local part, using the unchanged domain as the tweak."""
    domain = "substring_index(value, '@', -1)"
    tweak = f"concat('email', lower({domain}))"
    alphabets = [*_COMMON_ALPHABETS, *map(_extended_lowercase_letters, _CASED_SCRIPTS)]
    local_part = _permute_characters(
        tweak, "substring_index(value, '@', 1)", alphabets, _caseless_ranges()
    )
    return f"concat({local_part}, '@', {domain})"


def _extended_lowercase_letters(script: str) -> str:
    """Return the script's lowercase letters outside ``_COMMON_ALPHABETS`` that have a one-to-one uppercase mapping."""
    lowercase_letters = (
        c
        for c in map(chr, range(0x2000))
        if _UNICODE.name(c, "").startswith(f"{script} SMALL LETTER")
    )
    with_uppercase = (
        c
        for c in lowercase_letters
        if len(c.upper()) == 1 and _UNICODE.category(c.upper()) == "Lu"
    )
    return "".join(
        c
        for c in with_uppercase
        if c.upper().lower() == c and c not in "".join(_COMMON_ALPHABETS)
    )


def _caseless_ranges() -> list[range]:
    """Return contiguous code point ranges of non-ASCII digits or caseless letters, such as Hebrew, Hangul or Han."""
    category_runs = groupby(
        range(0x100, 0x30000), key=lambda code_point: _UNICODE.category(chr(code_point))
    )
    caseless_runs = (
        list(code_points)
        for category, code_points in category_runs
        if category in ("Lo", "Nd")
    )
    return [
        range(code_points[0], code_points[-1] + 1)
        for code_points in caseless_runs
        if len(code_points) > 1
    ]


def _pseudonymize_secret() -> str:
    """Return SQL that pseudonymizes a secret, keeping its key name or prefix. Hex secrets remain hexadecimal."""
    permuted_secret = _permute_characters(
        "'secret'", "substring(value, length(opening) + 1)", _SECRET_ALPHABETS, []
    )
    prefix = f"regexp_extract(value, r'^(?:{_SECRET_NAME}|{_SECRET_PREFIX})', 0)"
    return let("opening", prefix, f"concat(opening, {permuted_secret})")


def _extract_digits(text: str) -> str:
    return f"CAST(regexp_extract_all({text}, '[0-9]', 0) AS array<int>)"


def _replace_digits(text: str, digits: str) -> str:
    """Return SQL that replaces the digits in ``text`` with ``digits``, preserving all other characters."""
    return _interleave(f"split({text}, '[0-9]', -1)", digits)


def _interleave(separators: str, values: str) -> str:
    """Return SQL that interleaves two arrays into one string, placing each value between two separators."""
    return f"array_join(zip_with({separators}, {values}, (gap, piece) -> concat(gap, coalesce(string(piece), ''))), '')"


def _permute_digits(tweak: str, digits: str) -> str:
    return let(
        "plain", digits, permute(tweak, "plain", "array_repeat(10, size(plain))")
    )


def _permute_characters(
    tweak: str, text: str, alphabets: list[str], ranges: list[range]
) -> str:
    """Return SQL that permutes each character within its alphabet or code point range.

    Case is preserved and does not affect the permutation. Characters outside all alphabets and ranges are unchanged.
    """
    when_clauses = " ".join(
        f"WHEN contains('{alphabet}', lower(c)) THEN '{alphabet}'"
        for alphabet in alphabets
    )
    spans = f"from_json('{[[code_points.start, len(code_points)] for code_points in ranges]}', 'array<array<int>>')"
    matching_span = f"get(filter({spans}, span -> ascii(c) >= span[0] AND ascii(c) < span[0] + span[1]), 0)"
    span = f"coalesce(IF(ascii(c) > 255, {matching_span}, NULL), array(ascii(c), 1))"
    char_structs = f"transform(split({text}, ''), c -> struct(c AS original, CASE {when_clauses} END AS alphabet, {span} AS span))"
    symbol = "coalesce(instr(slot.alphabet, lower(slot.original)) - 1, ascii(slot.original) - slot.span[0])"
    permuted_symbols = permute(
        tweak,
        f"transform(slots, slot -> {symbol})",
        "transform(slots, slot -> coalesce(length(slot.alphabet), slot.span[1]))",
    )
    letter = "substring(slot.alphabet, number + 1, 1)"
    cased_letter = (
        f"IF(slot.original = lower(slot.original), {letter}, upper({letter}))"
    )
    new_char = f"coalesce({cased_letter}, decode(unhex(lpad(hex(slot.span[0] + number), 8, '0')), 'UTF-32'))"
    return let(
        "slots",
        char_structs,
        f"array_join(zip_with(slots, {permuted_symbols}, (slot, number) -> {new_char}), '')",
    )


# Order sets precedence: if several PII types match at the same position, the first is used.
PII_TYPES = {
    "email": PiiKind(_EMAIL, _pseudonymize_email()),
    "card": PiiKind(
        rf"(?<!\d\.)(?:{_UNSPACED_CARD}|\d{{4}}(?:{_NO_ADJACENT_PII} \d{{4}}(?!\d)){{3,}}+)",
        _pseudonymize_card(),
    ),
    "ssn": PiiKind(_SSN, _pseudonymize_ssn()),
    "ip_address": PiiKind(_IP_ADDRESS, _pseudonymize_ip_address()),
    "date": PiiKind(_DATE, _pseudonymize_date()),
    "phone": PiiKind(_phone_pattern(), _pseudonymize_phone()),
    "iban": PiiKind(_iban_pattern(), _pseudonymize_iban()),
    "secret": PiiKind(
        rf"{_SECRET_NAME}(?=[A-Za-z/+_-]*+\d){_SECRET_CHAR_CLASS}{{8,}}+|{_SECRET_PREFIX}[A-Za-z0-9]{{16,}}+",
        _pseudonymize_secret(),
    ),
}
