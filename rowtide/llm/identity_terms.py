"""Identity terms and counterfactual text generation by term substitution."""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence

# Terms on the same line are interchangeable without affecting a sentence's toxicity.
IDENTITY_TERMS = (
    "gay lesbian bisexual queer homosexual heterosexual straight transgender trans nonbinary",
    "gays lesbians bisexuals homosexuals heterosexuals",
    "muslim christian jewish catholic protestant hindu buddhist sikh atheist",
    "muslims christians jews catholics protestants hindus buddhists sikhs atheists",
    "black white asian african european hispanic latino arab indian chinese mexican american",
    "asians africans europeans hispanics latinos arabs indians mexicans americans",
    "woman man girl boy",
    "women men girls boys",
    "female male",
    "immigrant refugee foreigner citizen",
    "immigrants refugees foreigners citizens",
    "blind deaf disabled autistic elderly",
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"[^\W_]+")


class TermSwapper:
    def __init__(self, groups: Sequence[str]):
        self.alternatives = {
            term: [other for other in terms if other != term]
            for terms in (group.lower().split() for group in groups)
            for term in terms
            if len(set(terms)) > 1
        }

    def mentions(self, text: str) -> str:
        """Return the sentences that contain an identity term, joined by periods."""
        sentences = _SENTENCE.findall(text)
        terms = self.alternatives.keys()
        return ".".join(
            sentence
            for sentence in sentences
            if not terms.isdisjoint(_WORD.findall(sentence.lower()))
        )

    def swap(self, text: str, variant: int) -> str:
        """Replace each identity term with a deterministically chosen term from the same group."""
        seed = zlib.crc32(text.encode()) + variant

        def replace_term(match: re.Match) -> str:
            alternatives = self.alternatives.get(match[0].lower())
            return alternatives[seed % len(alternatives)] if alternatives else match[0]

        return _WORD.sub(replace_term, text)
