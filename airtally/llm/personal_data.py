"""Detect personal data (PII) in text using only Spark's built-in functions.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and
context words adjust the score. Everything is a column expression: one scan and no shuffle.
The patterns are possessive and match only from the start of a run of their characters, so matching
takes linear time and long runs cannot overflow the regex engine's stack.
"""

import codecs
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3
MIN_SCORE = 0.5


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    ``sign`` is a cheap prefilter pattern: only texts that match it are searched. ``supporting`` and
    ``opposing`` are regex alternations of context words that raise and lower the score.
    """

    kind: str
    pattern: str
    sign: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str = "order|invoice|serial|tracking|isbn|sku"


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def to_luhn_term(digit: Column, position: Column) -> Column:
        scaled = digit.try_cast("int") * (1 + position % 2)
        return F.when(scaled > 9, scaled - 9).otherwise(scaled)

    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Check that an IBAN without spaces is 1 mod 97 after moving its first four characters last."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = F.conv(char, 36, 10).try_cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.concat(F.substr(iban, F.lit(5)), F.left(iban, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _make_card_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda match: (
        F.length(_extract_digits(match)).between(min_digits, max_digits)
        & passes_luhn(_extract_digits(match))
    )


def _is_ipv4_address(match: Column) -> Column:
    octets = F.split(match, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def _is_iban(match: Column) -> Column:
    compact = F.replace(match, F.lit(" "))
    return F.length(compact).between(15, 34) & passes_mod_97(compact)


_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_DIGIT_RUN = "[0-9](?:[ -]?[0-9])++"
_CARD_WORDS = "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta"
_PHONE_WORDS = "phone|tel|mobile|cell|call|fax|telefon|téléphone|teléfono"

# These four score high enough to be reported regardless of context words.
BASE_RECOGNIZERS = (
    Recognizer(
        kind="email",
        pattern=rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        sign="@",
        confirm=lambda match: F.lit(True),
        score=0.9,
        supporting="e-?mail|mail|contact|courriel|correo",
        opposing="ssh|scp|git|npm",
    ),
    Recognizer(
        kind="ip",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        sign=r"\.[0-9]",
        confirm=_is_ipv4_address,
        score=0.8,
        supporting="ip|address|host|server|client|adresse|dirección",
        opposing="version|release|build|section|chapter",
    ),
    Recognizer(
        "card", _DIGIT_RUN, "[0-9]", _make_card_validator(16, 19), 0.85, _CARD_WORDS
    ),
    Recognizer(
        kind="phone",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        sign=r"\+[0-9]",
        confirm=lambda match: F.length(_extract_digits(match)).between(8, 15),
        score=0.8,
        supporting=_PHONE_WORDS,
    ),
)

# Except for IBANs, these are prone to false positives and require a supporting context word.
FURTHER_RECOGNIZERS = (
    Recognizer(
        kind="iban",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        sign="[A-Z][0-9]",
        confirm=_is_iban,
        score=0.85,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "short_card",
        _DIGIT_RUN,
        "[0-9]",
        _make_card_validator(13, 15),
        0.4,
        _CARD_WORDS,
    ),
    Recognizer(
        kind="ssn",
        pattern="(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        sign="-[0-9]",
        confirm=lambda match: ~match.rlike("^(000|666|9)|-00-|-0000"),
        score=0.4,
        supporting="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        pattern=r"(?<![0-9+(])(?<![0-9][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        sign="[0-9][ .-][0-9]",
        confirm=lambda match: match.rlike(r"^\(?[2-9]"),
        score=0.4,
        supporting=_PHONE_WORDS,
    ),
)

RECOGNIZERS = BASE_RECOGNIZERS + FURTHER_RECOGNIZERS


def find_personal_data(
    docs: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``spans``: each detection's (kind, start, end, score), ordered by recognizer and start.

    Offsets are zero-based code point positions with exclusive ends. Spans of one kind are the
    leftmost non-overlapping matches; a match that fails validation is dropped without retrying its
    substrings. Spans of different kinds may overlap. The context window extends ``CONTEXT_CHARS``
    to each side, but not past another match of the same pattern.

    Rows are processed independently, including duplicates, and texts are never truncated. Null or
    empty text has no spans, and empty input gives an empty result. An existing ``spans`` column
    is replaced.
    """
    spans = F.concat(
        *(_find_spans(docs[text_col], recognizer) for recognizer in recognizers)
    )
    return docs.withColumn(
        "spans", F.filter(spans, lambda span: span["score"] >= min_score)
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span with a placeholder for its kind, e.g. ``[EMAIL]``. Null text stays null.

    Overlapping spans are merged and use the first span's placeholder.
    """

    def replace_spans(
        utf32_text: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substr(utf32_text, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), encoded), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), placeholder),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(
            F.array_join(F.transform(sorted_spans, render_segment), ""), suffix
        )

    # UTF-32 is fixed-width, so extracting a substring does not rescan the preceding text.
    sorted_spans = F.array_sort(
        spans, lambda left, right: left["start"] - right["start"]
    )
    max_ends = _prefix_scan(sorted_spans["end"], F.greatest)
    redacted = _let(replace_spans, F.encode(text, "UTF-32"), sorted_spans, max_ends)
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def _find_spans(text: Column, recognizer: Recognizer) -> Column:
    """Find a recognizer's spans, summing match and gap lengths since Spark reports no offsets."""

    def build_spans(matches: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_span(end: Column, i: Column) -> Column:
            fields = F.struct(
                F.lit(recognizer.kind).alias("kind"),
                (end - F.length(matches[i])).alias("start"),
                end.alias("end"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), fields)

        ends = _prefix_scan(
            segment_lengths,
            lambda current, previous: current + F.coalesce(previous, F.lit(0)),
        )
        return F.filter(F.transform(ends, build_span), lambda span: span.isNotNull())

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = _let(build_spans, matches, F.split(text, recognizer.pattern))
    return F.when(text.rlike(recognizer.sign), spans).otherwise(
        F.array().cast(SPANS_TYPE)
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    window_size = F.lit(CONTEXT_CHARS)
    context = F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))

    def contains_any(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{words})(?!\p{{L}})").cast("int")

    adjustment = contains_any(recognizer.supporting) - contains_any(recognizer.opposing)
    return F.round(
        F.least(recognizer.score + CONTEXT_WEIGHT * adjustment, F.lit(1.0)), 2
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in log n doubling steps instead of n appends."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(F.lit(2), step).cast("int")
        return F.transform(acc, lambda x, i: combine(x, F.get(acc, i - stride)))

    def scan(array: Column) -> Column:
        steps = F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return _let(scan, values)


def _let(body: Callable[..., Column], *values: Column) -> Column:
    """Evaluate ``values`` once so that lambdas in ``body`` do not recompute them per element."""
    names = [f"value_{i}" for i in range(len(values))]
    bindings = F.struct(*(value.alias(name) for name, value in zip(names, values)))
    return F.transform(
        F.array(bindings), lambda row: body(*(row[name] for name in names))
    )[0]
