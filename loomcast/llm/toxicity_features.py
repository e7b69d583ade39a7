"""Dense text features for the toxicity classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loomcast.llm.arrays import to_binary_array, to_byte_buffer

# A lexicon contains whole words plus prefix stems of these lengths, which also match inflections and compounds.
STEM_LENGTHS = (6, 4)
PROXIMITY_WORDS = 3

# Forms of "you" and "your" in English, French, German and Spanish.
SECOND_PERSON_WORDS = (
    "you your youre yours yourself u ur tu toi ton ta tes vous votre du dich dir dein deine euch te usted ustedes"
).split()

# Leetspeak digits and symbols used to evade filters, and the letters they map to.
STAND_INS, LETTERS = b"013457@$!", b"oieastasi"

# Patterns that detect capitals, exclamation or question marks, punctuation and obfuscation in a word.
STYLE_PATTERNS = {
    "capitals": r"\p{Lu}\p{Lu}",
    "exclamation": r"[!?]",
    "punctuation": r"[[:punct:]]",
    "obfuscation": r"\pL[0-9@$!*#%_.]+\pL",
}

TERM_KINDS = ("word", *(f"stem{length}" for length in STEM_LENGTHS))
FEATURES = (
    *(
        f"{kind}_{metric}"
        for kind in TERM_KINDS
        for metric in ("hits", "density", "strongest")
    ),
    "second_person_rate",
    "second_person_proximity",
    *(f"{style}_rate" for style in STYLE_PATTERNS),
)


class TokenizedTexts:
    """Texts split into words and dictionary-encoded, so string operations run once per distinct spelling.

    For each word, `spelling` holds its index in `spellings` and `text` holds the index of its source text.
    """

    def __init__(self, texts: pa.Array) -> None:
        word_lists = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(word_lists.flatten(), "")
        encoded = word_lists.flatten().filter(is_word).dictionary_encode()
        self.texts = len(texts)
        self.text = np.repeat(np.arange(len(texts)), word_lists.value_lengths())[
            is_word.to_numpy(zero_copy_only=False)
        ]
        self.spelling = encoded.indices.to_numpy()
        self.spellings = encoded.dictionary
        self.plain = _normalize_spellings(self.spellings)

    def terms(self) -> list[pa.Array]:
        """Return each spelling's term for each of the `TERM_KINDS`, or an empty string if the spelling is too short."""
        lengths = pc.utf8_length(self.plain)
        stems = (
            pc.utf8_replace_slice(self.plain, length, 2**31, "-")
            for length in STEM_LENGTHS
        )
        return [
            self.plain,
            *(
                pc.if_else(pc.less(lengths, n), "", stem)
                for n, stem in zip(STEM_LENGTHS, stems)
            ),
        ]

    def marked(self, spelling_mask: pa.Array) -> np.ndarray:
        """Return the positions of the words whose spelling is selected by `spelling_mask`."""
        return np.flatnonzero(
            spelling_mask.to_numpy(zero_copy_only=False)[self.spelling]
        )

    def count(
        self, positions: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(self.text[positions], weights, self.texts)


def _normalize_spellings(spellings: pa.Array) -> pa.Array:
    """Lowercase, decode leetspeak and strip non-letters, so that `Tw3rp!` and `t.w.e.r.p` both become `twerp`."""
    data, offsets = to_byte_buffer(pc.ascii_trim(pc.utf8_lower(spellings), "!"))
    translation = np.frombuffer(bytes.maketrans(STAND_INS, LETTERS), np.uint8)
    return pc.replace_substring_regex(
        to_binary_array(translation[data], offsets).view(pa.string()), r"\PL+", ""
    )


@dataclass(frozen=True)
class Lexicon:
    """Words and stems (ending in `-`), each with a strength from 0 to 1 for how reliably it indicates toxicity."""

    terms: pa.Array
    strengths: np.ndarray

    def hits(self, words: TokenizedTexts) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the positions of matching words and their lexicon indices, for each of the `TERM_KINDS`."""
        matches = []
        for terms in words.terms():
            term_indices = pc.index_in(terms, self.terms)
            positions = words.marked(term_indices.is_valid())
            matches.append(
                (
                    positions,
                    term_indices.fill_null(0).to_numpy()[words.spelling[positions]],
                )
            )
        return matches


def features(texts: pa.Array, lexicon: Lexicon) -> np.ndarray:
    """Compute one row of `FEATURES` per text. Rates are per word, and a text with no words gets all zeros."""
    words = TokenizedTexts(texts)
    word_counts = np.bincount(words.text, minlength=len(texts)).clip(1)
    columns, hits = [], lexicon.hits(words)
    for positions, term_indices in hits:
        max_strength = np.zeros(len(texts))
        np.maximum.at(
            max_strength, words.text[positions], lexicon.strengths[term_indices]
        )
        weighted_hits = words.count(positions, lexicon.strengths[term_indices])
        columns += [weighted_hits, weighted_hits / word_counts, max_strength]

    pronoun_idx = words.marked(pc.is_in(words.plain, pa.array(SECOND_PERSON_WORDS)))
    hit_idx = np.unique(np.concatenate([positions for positions, _ in hits]))
    # Pad the positions between texts so that proximity matches never cross a text boundary.
    pronoun_pos, hit_pos = (
        positions + words.text[positions] * PROXIMITY_WORDS
        for positions in (pronoun_idx, hit_idx)
    )
    is_near_pronoun = np.searchsorted(
        pronoun_pos, hit_pos - PROXIMITY_WORDS
    ) < np.searchsorted(pronoun_pos, hit_pos + PROXIMITY_WORDS, "right")
    columns += [
        words.count(pronoun_idx) / word_counts,
        words.count(hit_idx[is_near_pronoun]) / words.count(hit_idx).clip(1),
    ]
    for pattern in STYLE_PATTERNS.values():
        columns.append(
            words.count(
                words.marked(pc.match_substring_regex(words.spellings, pattern))
            )
            / word_counts
        )
    return np.column_stack(columns)
