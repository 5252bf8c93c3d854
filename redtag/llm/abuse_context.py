"""Context scoring that distinguishes targeted insults from quoted, reported or negated mentions."""

import re
from bisect import bisect_right
from functools import cached_property

WINDOW_WORDS = 5

# Multipliers applied to a term's base score of 1 for each type of context cue.
QUOTED = 0.15
REPORTED = 0.3
DENIED = 0.3
ADDRESSED = 1.5

# Cue words in English, German, French and Spanish.
_REPORTING_WORDS = frozenset(
    "called calling insult labelled means phrase quote quoted said says slur term word wrote "
    "begriff beleidigung nannte sagte wort zitat citation dit insulte mot terme traité "
    "dijo insulto llamó palabra término".split()
)
_NEGATION_WORDS = frozenset("never not t kein keine nicht jamais pas nunca".split())
_SECOND_PERSON_WORDS = frozenset(
    "u you your yourself dich dir du euch toi tu vous eres tú usted".split()
)

_QUOTATION = re.compile(
    r"""(?<!\w)"[^"\n]{1,400}"|(?<!\w)'[^'\n]{1,400}'(?!\w)"""
    r"|“[^“”\n]{1,400}”|„[^„“\n]{1,400}“|«[^«»\n]{1,400}»|^>.*",
    re.MULTILINE,
)
_SENTENCE_END = re.compile(r"[.!?\n]")
_WORD = re.compile(r"\w+")
_WINDOW_CHARS = 16 * WINDOW_WORDS


class ContextScorer:
    """Scores spans in a document using quotation marks and nearby words in the same sentence."""

    def __init__(self, text: str):
        self._text = text

    @cached_property
    def _quotation_borders(self) -> list[int]:
        if not any(mark in self._text for mark in "\"'“«>"):
            return []
        return [
            offset
            for match in _QUOTATION.finditer(self._text)
            for offset in match.span()
        ]

    def score(self, start: int, end: int) -> float:
        """Score a span: 1 by default, higher if it addresses someone, much lower if quoted, reported or negated."""
        left_text = self._text[max(0, start - _WINDOW_CHARS) : start]
        right_text = self._text[end : end + _WINDOW_CHARS]
        left_words = _WORD.findall(_SENTENCE_END.split(left_text)[-1].lower())[
            -WINDOW_WORDS:
        ]
        window = (
            left_words
            + _WORD.findall(_SENTENCE_END.split(right_text)[0].lower())[:WINDOW_WORDS]
        )
        score = 1.0
        if bisect_right(self._quotation_borders, start) % 2:
            score *= QUOTED
        if not _REPORTING_WORDS.isdisjoint(window):
            score *= REPORTED
        if not _NEGATION_WORDS.isdisjoint(left_words[-2:]):
            score *= DENIED
        return (
            ADDRESSED
            if score == 1 and not _SECOND_PERSON_WORDS.isdisjoint(window)
            else score
        )
