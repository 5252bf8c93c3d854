"""Detect and redact personally identifiable information (PII).

Candidate spans are matched by regex, checked by a validator, and scored up or down based on context words.
Every pattern runs in time linear in the text length, and the operator is a single pass with no shuffle.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from redtag.llm import checksums
from redtag.llm.workers import map_text_chunks

CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 0.3
NEGATIVE_CONTEXT_PENALTY = 0.25

# Words that suggest a number is a non-personal identifier or dummy data.
_NEGATIVE_CONTEXT_WORDS = frozenset(
    "dummy example invoice isbn order sample serial sku test tracking version".split()
)
_CARD_WORDS = (
    "amex card carte credit debit karte kreditkarte mastercard payment tarjeta visa"
)
_PHONE_WORDS = "call cell fax mobile móvil phone portable tel telefon telephone teléfono téléphone whatsapp"
_EMAIL_WORDS = "contact correo courriel email mail mailto write"
_ADDRESS_WORDS = "address client host ip ipv login server"
_WORD = regex.compile(r"\p{L}+")


class Span(NamedTuple):
    """A PII match from ``start`` (inclusive) to ``end`` (exclusive), as zero-based character offsets."""

    kind: str
    start: int
    end: int
    score: float


@dataclass(frozen=True)
class Recognizer:
    """Detects one kind of PII. Skips texts that contain none of the ASCII characters in ``needs``."""

    kind: str
    pattern: regex.Pattern
    needs: str
    validator: Callable[[str], bool] | None
    score: float
    supporting_words: str

    def spans(self, text: str) -> Iterator[Span]:
        """Yield the leftmost non-overlapping matches that pass validation.

        Substrings of a rejected match are not retried.
        """
        if not any(character in text for character in self.needs):
            return
        for match in self.pattern.finditer(text):
            if self.validator is None or self.validator(match[0]):
                yield Span(
                    self.kind,
                    *match.span(),
                    self._score_in_context(text, *match.span()),
                )

    def _score_in_context(self, text: str, start: int, end: int) -> float:
        context = f"{text[max(0, start - CONTEXT_CHARS) : start]} {text[end : end + CONTEXT_CHARS]}"
        context_words = set(_WORD.findall(context.lower()))
        has_positive = not context_words.isdisjoint(self.supporting_words.split())
        has_negative = not context_words.isdisjoint(_NEGATIVE_CONTEXT_WORDS)
        return round(
            min(
                1.0,
                self.score
                + POSITIVE_CONTEXT_BONUS * has_positive
                - NEGATIVE_CONTEXT_PENALTY * has_negative,
            ),
            4,
        )


# These patterns score high enough that negative context cannot push them below the default threshold. The
# lookbehinds and \G (end of the previous match) only avoid retrying a long non-matching run at every character.
HIGH_CONFIDENCE_RECOGNIZERS = (
    Recognizer(
        "email",
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
        ),
        needs="@",
        validator=None,
        score=0.9,
        supporting_words=_EMAIL_WORDS,
    ),
    Recognizer(
        "ip",
        regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
        needs=string.digits,
        validator=checksums.is_ipv4,
        score=0.75,
        supporting_words=_ADDRESS_WORDS,
    ),
    Recognizer(
        "card",
        regex.compile(r"[0-9](?:[ -]?[0-9]++)+"),
        needs=string.digits,
        validator=checksums.is_card,
        score=0.8,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        "phone",
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        needs="+",
        validator=checksums.is_phone,
        score=0.75,
        supporting_words=_PHONE_WORDS,
    ),
)

# Patterns for which context words may decide whether a match meets the threshold.
CONTEXTUAL_RECOGNIZERS = (
    Recognizer(
        "disguised_email",
        regex.compile(
            r"(?i)(?<![\w.%+-])[\w.%+-]++ ?[(\[]at[)\]] ?[\w-]++(?:(?:\.| ?[(\[]dot[)\]] ?)[\w-]++)+"
        ),
        needs="([",
        validator=None,
        score=0.7,
        supporting_words=_EMAIL_WORDS,
    ),
    Recognizer(
        "iban",
        regex.compile(
            r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [0-9][A-Z0-9]{0,2})?)\b"
        ),
        needs=string.digits,
        validator=checksums.is_iban,
        score=0.85,
        supporting_words="account bank iban konto",
    ),
    Recognizer(
        "card_among_digits",
        regex.compile(
            r"(?<![0-9])[2-6][0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
        ),
        needs=string.digits,
        validator=checksums.is_card,
        score=0.6,
        supporting_words=_CARD_WORDS,
    ),
    Recognizer(
        "ipv6",
        regex.compile(
            r"(?<![\w:])[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){2,7}(?![\w:])"
        ),
        needs=":",
        validator=checksums.is_ipv6,
        score=0.6,
        supporting_words=_ADDRESS_WORDS,
    ),
    Recognizer(
        "ssn",
        regex.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
        needs=string.digits,
        validator=checksums.is_social_security_number,
        score=0.35,
        supporting_words="security social ssn taxpayer",
    ),
    Recognizer(
        "local_phone",
        regex.compile(r"(?<![\w+])\(?[0-9]{2,5}\)?(?:[ ./-]?[0-9]){6,12}(?![0-9])"),
        needs=string.digits,
        validator=checksums.is_phone,
        score=0.3,
        supporting_words=_PHONE_WORDS,
    ),
)


@dataclass(frozen=True)
class PiiDetector:
    """Detects spans scoring at least ``min_score``, dropping ``contextual`` spans fully covered by ``certain`` ones."""

    certain: Sequence[Recognizer] = HIGH_CONFIDENCE_RECOGNIZERS
    contextual: Sequence[Recognizer] = CONTEXTUAL_RECOGNIZERS
    min_score: float = 0.5

    def _found(self, recognizers: Sequence[Recognizer], text: str) -> list[Span]:
        return [
            span
            for recognizer in recognizers
            for span in recognizer.spans(text)
            if span.score >= self.min_score
        ]

    def spans(self, text: str) -> list[Span]:
        """Return the PII spans sorted by start offset, then recognizer order. Spans of different kinds may overlap."""
        spans = self._found(self.certain, text)
        covered = bytearray(len(text))
        for span in spans:
            covered[span.start : span.end] = b"\1" * (span.end - span.start)
        spans += [
            span
            for span in self._found(self.contextual, text)
            if not all(covered[span.start : span.end])
        ]
        return sorted(spans, key=lambda span: span.start)

    def redacted(self, text: str) -> str:
        """Replace each group of overlapping spans with the ``<kind>`` placeholder of its first span."""
        parts, position = [], 0
        for span in self.spans(text):
            if span.start >= position:
                parts.append(f"{text[position : span.start]}<{span.kind}>")
            position = max(position, span.end)
        return "".join(parts) + text[position:]


def find_pii(docs: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Add a ``spans`` array of every ``Span`` detected in ``text``. It is empty for null or empty text."""

    def detect_spans(texts: list[bytes]) -> list:
        return [detector.spans(text.decode(errors="replace")) for text in texts]

    spans_schema = "array<struct<kind: string, start: int, end: int, score: double>>"
    return docs.withColumn(
        "spans", map_text_chunks(docs.sparkSession, detect_spans, spans_schema)
    )


def redact(docs: DataFrame, detector: PiiDetector = PiiDetector()) -> DataFrame:
    """Replace each PII span in ``text`` with ``<kind>``. Overlapping spans are merged and nulls are preserved."""

    def redact_texts(texts: list[bytes]) -> list[str]:
        return [detector.redacted(text.decode(errors="replace")) for text in texts]

    return docs.withColumn(
        "text",
        F.when(
            F.col("text").isNotNull(),
            map_text_chunks(docs.sparkSession, redact_texts, "string"),
        ),
    )
