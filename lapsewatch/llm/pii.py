"""Detect and mask personally identifiable information (PII) using only column expressions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words raise or lower their score. The patterns are possessive or anchored at the start of a
character run, so they match in linear time and stack usage doesn't grow with the length of a run.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    encode,
    forall,
    get,
    greatest,
    least,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
    zeroifnull,
)

from lapsewatch.llm.columns import (
    array_sum,
    let,
    running,
    text_or_empty,
    with_struct_fields,
)

MIN_SCORE = 0.5

# Score boost for a positive context word and penalty for a negative one, in percentage points.
_SUPPORT, _DOUBT = 35, 20
# Size of the context window before and after a span, in characters.
_BEFORE, _AFTER = 40, 20
# Words that suggest a nearby number is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "version",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "example",
)
# Every PII span contains one of these characters, and most texts contain none.
_PREFILTER_PATTERN = "[0-9@]"
_SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"


def passes_luhn(number: Column) -> Column:
    """Return whether the digits in a string pass the Luhn check."""
    weighted = transform(
        _extract_digits(reverse(number)), lambda digit, i: digit * (i % 2 + 1)
    )
    digit_sum = array_sum(
        weighted, lambda value: when(value > 9, value - 9).otherwise(value)
    )
    return digit_sum % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Return whether an IBAN of uppercase letters and digits has valid check digits."""
    rotated = regexp_replace(replace(iban, lit(" ")), "^(.{4})(.*)", "$2$1")
    values = transform(split(rotated, ""), lambda char: conv(char, 36, 10).cast("int"))

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    return aggregate(values, lit(0), update_remainder) == 1


def _extract_digits(text: Column) -> Column:
    return regexp_extract_all(text, lit("[0-9]"), 0).cast("array<int>")


def _has_digit_count_between(text: Column, min_digits: int, max_digits: int) -> Column:
    return length(regexp_replace(text, "[^0-9]+", "")).between(min_digits, max_digits)


def _is_valid_ipv4(address: Column) -> Column:
    octet_pattern = "^0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"
    return forall(split(address, r"\."), lambda octet: octet.rlike(octet_pattern))


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one kind of PII.

    Attributes:
        kind: Name of the PII entity type.
        pattern: Java regular expression. Its leftmost non-overlapping matches are the candidates.
        confirm: Validator for a match. A valid match must contain a digit or an `@`. Substrings of
            an invalid match are not retried.
        percent: Base score of a valid match, before the context adjustment.
        context: Lowercase context words that boost a match's score.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    percent: int
    context: Sequence[str]


_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "teléfono",
    "téléphone",
    "telefon",
)

# Countries whose IBAN ends with a full group of four characters, keyed by IBAN length (ISO 13616).
# Only the length separates such an IBAN from a short word or number that follows it.
_IBAN_COUNTRIES_BY_LENGTH = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    32: "LC",
}


def _build_iban_pattern() -> str:
    group = r"(?:\x20?[A-Z0-9]{4})"
    fixed_length = [
        rf"(?:{codes})..{group}{{{size // 4 - 1}}}"
        for size, codes in _IBAN_COUNTRIES_BY_LENGTH.items()
    ]
    fallback = rf"....{group}{{2,7}}(?:\x20?[A-Z0-9]{{1,3}})?"
    return rf"\b(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*fixed_length, fallback])})\b"


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda _: lit(True),
        90,
        ("email", "mail", "contact", "correo", "courriel"),
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_valid_ipv4,
        70,
        ("ip", "address", "host", "server", "client"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        lambda match: _has_digit_count_between(match, 13, 19) & passes_luhn(match),
        80,
        (
            "card",
            "credit",
            "debit",
            "visa",
            "mastercard",
            "tarjeta",
            "carte",
            "kreditkarte",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: _has_digit_count_between(match, 9, 15),
        70,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        lambda match: (length(replace(match, lit(" "))) >= 15) & passes_mod_97(match),
        90,
        ("iban", "account", "bank", "cuenta", "compte", "konto"),
    ),
    Recognizer(
        "local_phone",
        r"(?<![0-9+-])(?<![0-9]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b",
        lambda match: match.rlike(r"^\(?[2-9]"),
        30,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000"),
        40,
        ("ssn", "social security", "taxpayer"),
    ),
    Recognizer(
        "credential",
        r"[A-Za-z0-9_]{16,}+",
        lambda match: match.rlike("[0-9]") & match.rlike("[A-Za-z]"),
        30,
        ("password", "passwd", "token", "secret", "key", "contraseña", "passwort"),
    ),
)


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace `spans`, with the `kind`, `start`, `end` and `score` of each PII match.

    Offsets are in code points and `end` is exclusive. Spans are ordered by recognizer and then by
    start, and spans of different kinds may overlap. A null or empty text has no spans. Rows are
    processed independently, and empty input returns no rows. Texts are searched in full regardless
    of length, using a few times their size in memory.
    """
    return with_struct_fields(
        docs,
        struct(_detect_spans(text_or_empty(), recognizers, min_score).alias("spans")),
    )


def mask_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged and take the first span's kind. A null text stays null, and all
    rows and columns are preserved.
    """
    text = col("text")
    masked = let(
        _detect_spans(text_or_empty(), recognizers, min_score),
        lambda spans: when(F.size(spans) > 0, _mask_spans(text, spans)).otherwise(text),
    )
    return docs.withColumn("text", masked)


def _detect_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    candidates = concat(
        *[_find_scored_matches(text, recognizer) for recognizer in recognizers]
    )
    accepted = F.filter(candidates, lambda span: span["score"] >= min_score)
    return when(text.rlike(_PREFILTER_PATTERN), accepted).otherwise(
        array().cast(_SPANS_TYPE)
    )


def _find_scored_matches(text: Column, recognizer: Recognizer) -> Column:
    """Return all matches as spans, with a null score for those that fail validation.

    Both offsets and context are derived from the gaps between matches.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            before = right(gaps[i], lit(_BEFORE))
            after = left(gaps[i + 1], lit(_AFTER))
            score = _score_context(lower(concat_ws(" ", before, after)), recognizer)
            return struct(
                lit(recognizer.kind).alias("kind"),
                (end - length(matches[i])).alias("start"),
                end.alias("end"),
                when(recognizer.confirm(matches[i]), score).alias("score"),
            )

        offset_deltas = transform(
            matches, lambda match, i: length(gaps[i]) + length(match)
        )
        return transform(
            running(offset_deltas.cast("array<bigint>"), operator.add), build_span
        )

    def locate_matches(matches: Column) -> Column:
        spans = let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(F.size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(recognizer.pattern), 0), locate_matches)


def _score_context(context: Column, recognizer: Recognizer) -> Column:
    def contains_any(words: Sequence[str]) -> Column:
        return context.rlike(rf"(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast(
            "int"
        )

    adjustment = _SUPPORT * contains_any(recognizer.context) - _DOUBT * contains_any(
        _NEGATIVE_CONTEXT_WORDS
    )
    return least(recognizer.percent + adjustment, lit(100)) / 100


def _mask_spans(text: Column, spans: Column) -> Column:
    # UTF-32 is fixed-width, so slicing out a gap doesn't scan all the preceding text.
    def slice_text(utf32: Column, start: Column, end: Column) -> Column:
        slice_bytes = substring(
            utf32, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
        )
        return decode(concat(lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")

    def build_masked_text(
        sorted_spans: Column, max_ends: Column, utf32: Column
    ) -> Column:
        def render_gap_and_mask(span: Column, i: Column) -> Column:
            previous_end = zeroifnull(get(max_ends, i - 1))
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(
                span["start"] >= previous_end,
                concat(slice_text(utf32, previous_end, span["start"]), mask),
            )

        suffix = slice_text(utf32, array_max(max_ends), length(text))
        return concat(
            array_join(transform(sorted_spans, render_gap_and_mask), ""), suffix
        )

    def mask_sorted_spans(sorted_spans: Column) -> Column:
        return let(
            running(sorted_spans["end"], greatest),
            lambda max_ends: let(
                encode(text, "UTF-32"),
                lambda utf32: build_masked_text(sorted_spans, max_ends, utf32),
            ),
        )

    sortable_spans = transform(
        spans,
        lambda span: struct(
            *[span[name].alias(name) for name in ("start", "end", "kind")]
        ),
    )
    return let(sort_array(sortable_spans), mask_sorted_spans)
