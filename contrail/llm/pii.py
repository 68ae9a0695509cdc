"""PII detection and redaction using only built-in Spark functions.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words raise or lower their
score. The patterns are possessive and match only from the start of a character run, which prevents catastrophic
backtracking and unbounded recursion. A text with very many spans takes O(n log n).
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.expressions import let, prefix_sums, sanitized_text

THRESHOLD = 0.5

# Context window size in characters on each side of a match, truncated at the next candidate of the same kind.
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.2

# Words suggesting that a number is not PII.
NEGATIVE_CONTEXT_WORDS = "version|isbn|sku|serial|invoice|order|tracking|sample|dummy"

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _codes(text: Column) -> Column:
    """Return the base-36 value of each digit and uppercase letter (A is 10, Z is 35)."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("[0-9A-Z]"), 0),
        lambda char: F.conv(char, 36, 10).cast("int"),
    )


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def is_card_number(text: Column) -> Column:
    """Check for 13 to 19 digits with a valid Luhn checksum."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    checksum = _sum(F.transform(F.reverse(_codes(text)), luhn_value))
    return F.length(_digits(text)).between(13, 19) & (checksum % 10 == 0)


def is_iban(text: Column) -> Column:
    """Check for 15 to 34 characters whose value is 1 modulo 97 after moving the first four to the end."""
    codes = _codes(F.concat(F.substr(text, F.lit(5)), F.left(text, F.lit(4))))
    remainder = F.aggregate(
        codes,
        F.lit(0),
        lambda acc, code: (acc * F.when(code < 10, 10).otherwise(100) + code) % 97,
    )
    return F.size(codes).between(15, 34) & (remainder == 1)


def is_routing_number(text: Column) -> Column:
    """Validate the ABA checksum: the digit sum with repeating weights 3, 7 and 1 must be divisible by 10."""
    return (
        _sum(
            F.transform(
                _codes(text), lambda digit, index: digit * F.lit([3, 7, 1])[index % 3]
            )
        )
        % 10
        == 0
    )


def is_ip_address(text: Column) -> Column:
    """Check that every octet is at most 255."""
    return F.forall(
        F.split(text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def is_phone_number(text: Column) -> Column:
    """Check for 9 to 15 digits."""
    return F.length(_digits(text)).between(9, 15)


def is_social_security_number(text: Column) -> Column:
    """Check that no group is all zeros and the area number is valid."""
    return ~text.rlike("^(000|666|9)|-00-|-0000")


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. ``score`` is the base score of a validated match, before context adjustments.

    ``needs`` is a cheap prefilter regex that any text with a match must satisfy. ``supporting_words`` is a regex
    alternation of positive context words.
    """

    kind: str
    needs: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    supporting_words: str

    def spans(self, text: Column, threshold: float) -> Column:
        """Return leftmost non-overlapping matches, dropping those that fail validation or score below ``threshold``."""

        def build_spans(matches: Column, gaps: Column) -> Column:
            def build_span(end: Column, index: Column) -> Column:
                match = matches[index]
                context_chars = F.lit(CONTEXT_CHARS)
                context = F.concat_ws(
                    " ",
                    F.right(gaps[index], context_chars),
                    F.left(gaps[index + 1], context_chars),
                )
                score = F.when(
                    self.confirm(match) if self.confirm else F.lit(True),
                    let(context, self._score),
                )
                fields = {
                    "kind": F.lit(self.kind),
                    "start": end - F.length(match),
                    "end": end,
                    "score": score,
                }
                return F.struct(*[value.alias(name) for name, value in fields.items()])

            ends = prefix_sums(
                F.transform(
                    matches,
                    lambda match, index: F.length(gaps[index]) + F.length(match),
                )
            )
            return F.filter(
                F.transform(ends, build_span), lambda span: span["score"] >= threshold
            )

        def build_spans_if_matched(matches: Column) -> Column:
            return F.when(
                F.size(matches) > 0,
                let(
                    F.split(text, self.pattern), lambda gaps: build_spans(matches, gaps)
                ),
            )

        detected_spans = F.when(
            text.rlike(self.needs),
            let(
                F.regexp_extract_all(text, F.lit(self.pattern), 0),
                build_spans_if_matched,
            ),
        )
        return F.coalesce(detected_spans, F.array().cast(_SPANS_TYPE))

    def _score(self, context: Column) -> Column:
        def contains_any(words: str) -> Column:
            return context.rlike(rf"(?iU)\b(?:{words})\b").cast("int")

        adjustment = POSITIVE_CONTEXT_BONUS * contains_any(
            self.supporting_words
        ) - NEGATIVE_CONTEXT_PENALTY * contains_any(NEGATIVE_CONTEXT_WORDS)
        return F.round(F.least(self.score + adjustment, F.lit(1.0)), 2)


_MAILBOX = "[A-Za-z0-9._%+-]"
_EMAIL = rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
_IBAN = r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b(?<!\x20[A-Z]{2,4})"
_SSN = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
_ROUTING = r"(?<![\w-])[0-9]{9}(?![\w-])"
_LOCAL_PHONE = (
    r"(?<![\w+(.-])(?<![0-9)]\x20)\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4}(?![\w-])"
)
_PHONE_WORDS = "phone|telephone|tel|call|mobile|fax|telefon|téléphone|teléfono"

# The first four kinds score high enough to pass in any context. The last three require a positive context word.
RECOGNIZERS = (
    Recognizer("email", "@", _EMAIL, None, 0.9, "e-?mail|contact|courriel|correo"),
    Recognizer(
        "ip", r"[0-9]\.[0-9]", _IP, is_ip_address, 0.7, "ip|address|host|client|login"
    ),
    Recognizer(
        "card",
        "[0-9]",
        _CARD,
        is_card_number,
        0.8,
        "card|credit|debit|visa|mastercard|karte|carte|tarjeta",
    ),
    Recognizer("phone", r"\+", _PHONE, is_phone_number, 0.7, _PHONE_WORDS),
    Recognizer(
        "iban",
        "[A-Z][0-9]",
        _IBAN,
        is_iban,
        0.8,
        "iban|account|bank|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn", "-[0-9]", _SSN, is_social_security_number, 0.4, "ssn|social security"
    ),
    Recognizer("routing", "[0-9]{9}", _ROUTING, is_routing_number, 0.3, "routing|aba"),
    Recognizer(
        "local_phone", "[0-9]{2}", _LOCAL_PHONE, is_phone_number, 0.3, _PHONE_WORDS
    ),
)


def find_spans(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start``, ``end`` and ``score`` of every PII match in the full text.

    Offsets are zero-based code point positions, and the end is exclusive. Spans are ordered by recognizer and then by
    start; spans of different kinds may overlap. An empty or null text has no spans. Rows are processed independently,
    without a shuffle.
    """
    return docs.withColumn(
        "spans",
        let(sanitized_text(), lambda text: _spans(text, recognizers, threshold)),
    )


def redact(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Replace each span that ``find_spans`` detects in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest. A null text
    stays null, and other columns are unchanged.
    """

    def redact_text(text: Column) -> Column:
        def replace_if_matched(spans: Column) -> Column:
            return F.when(F.size(spans) > 0, _replace_spans(text, spans)).otherwise(
                F.col("text")
            )

        return let(_spans(text, recognizers, threshold), replace_if_matched)

    return docs.withColumn("text", let(sanitized_text(), redact_text))


def _spans(text: Column, recognizers: Sequence[Recognizer], threshold: float) -> Column:
    return F.concat(*[recognizer.spans(text, threshold) for recognizer in recognizers])


def _replace_spans(text: Column, spans: Column) -> Column:
    """Replace ``spans`` with placeholders, merging overlaps.

    Starts and ends are sorted separately, so any text between an end and the next start is outside all spans.
    """

    def to_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("rank"),
            span["kind"].alias("kind"),
        )

    def rebuild_text(utf32_bytes: Column, ends: Column) -> Column:
        def slice_text(start: Column, stop: Column) -> Column:
            # Prepend a byte order mark so the decoder does not strip one that is part of the text.
            with_bom = F.concat(
                F.lit(b"\0\0\xfe\xff"),
                F.substring(utf32_bytes, 4 * start + 1, 4 * (stop - start)),
            )
            return F.decode(with_bom, "UTF-32")

        def build_segment(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(ends, index - 1), F.lit(0))
            segment = F.concat(
                slice_text(previous_end, span["start"]),
                F.lit("["),
                F.upper(span["kind"]),
                F.lit("]"),
            )
            return F.when(previous_end <= span["start"], segment)

        segments = F.transform(
            F.sort_array(F.transform(spans, to_sort_key)), build_segment
        )
        return F.concat(
            F.array_join(segments, ""), slice_text(F.array_max(ends), F.length(text))
        )

    # UTF-32 uses four bytes per code point, so a segment can be sliced without scanning from the start of the text.
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            F.sort_array(spans["end"]), lambda ends: rebuild_text(utf32_bytes, ends)
        ),
    )
