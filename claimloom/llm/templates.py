"""Canonical templates: tokenized texts with numbers, names and units replaced by typed placeholders."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from claimloom.llm.arrays import GOLDEN_GAMMA, mix64, concat_ranges, find_runs
from claimloom.llm.texts import SPACE, TextBatch, hash_words, normalize_alphanumeric

WORD, NUMBER, NAME, UNIT = range(4)

# English number words, which map to the same placeholder as digits.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()

# Units of length, mass, volume, time, money and proportion. Their plurals in "s" are also recognized.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee degree
""".split()

# Abbreviated units, and those without a regular plural.
UNIT_FORMS = """
    mm cm m km ft mph mg g kg oz lb lbs ml l sec min h hr hrs usd eur inch inches foot feet yen percent
""".split()

# Words that often start an English sentence, and are not treated as names when capitalized.
SENTENCE_OPENERS = """
    a an the this that these those each every some all there i you he she it we they his her its their
    what which who when where why how if then and but so after before at by for from in of on to with
    is are was were do does did can calculate compute find suppose given let
""".split()

_TABLE_BITS = 16


class Tokens(NamedTuple):
    """The hash and kind of each lowercased token. The tokens of text ``i`` start at ``offsets[i]``.

    ``places`` is each token's word index in the original text, so it is consistent between a text and its template.
    """

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    def template(self) -> np.ndarray:
        """Return the token hashes, replacing every token except plain words with the placeholder for its kind."""
        return np.where(
            self.kinds == WORD,
            self.values,
            mix64(np.arange(UNIT + 1, dtype=np.uint64))[self.kinds],
        )

    def numbered(self) -> Tokens:
        """Return a copy with each slot value replaced by the 1-based position of the text's first slot holding it."""
        slots = np.flatnonzero(self.kinds != WORD)
        slots = slots[np.argsort(self.values[slots], kind="stable")]
        rows = np.searchsorted(self.offsets, slots, "right") - 1
        run_starts, counts = find_runs(self.values[slots], rows)
        values = self.values.copy()
        values[slots] = np.repeat(
            slots[run_starts] - self.offsets[rows[run_starts]] + 1, counts
        )
        return self._replace(values=values)


class Canonicalizer:
    """Tokenizes texts, ignoring case, whitespace and punctuation.

    A number may contain decimal or thousands separators and be directly followed by its unit. Any other capitalized
    word outside the word lists is a name. Names or numbers separated by one space or hyphen merge into a single slot.
    """

    def __init__(self) -> None:
        units = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]
        lexicon = dict.fromkeys(SENTENCE_OPENERS, WORD) | dict.fromkeys(
            NUMBER_WORDS, NUMBER
        )
        lexicon |= dict.fromkeys(units, UNIT)
        words = TextBatch.of(pa.array(list(lexicon)))
        hashes = hash_words(words.data, words.runs(words.data != SPACE))
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._kinds = np.array(list(lexicon.values()), np.int8)[order]
        self._sieve = np.zeros(1 << _TABLE_BITS, bool)
        self._sieve[hashes >> 64 - _TABLE_BITS] = True

    def tokens(self, texts: TextBatch) -> tuple[Tokens, Tokens]:
        """Return two tokenizations of the texts: one with plain words only, and one with typed slots."""
        raw = texts.data
        normalized = normalize_alphanumeric(texts.data)
        is_numeric = (raw >= ord("0")) & (raw <= ord("9"))
        separators = 1 + np.flatnonzero(is_numeric[:-2] & is_numeric[2:])
        separators = separators[np.isin(raw[separators], list(b".,"))]
        separators = separators[
            ~np.isin(separators, texts.offsets)
            & ~np.isin(separators + 1, texts.offsets)
        ]
        normalized[separators], is_numeric[separators] = raw[separators], True
        words = texts.runs(
            normalized != SPACE,
            cuts=1 + np.flatnonzero(is_numeric[:-1] & ~is_numeric[1:]),
        )
        hashes = hash_words(normalized, words)

        second_byte_pos = np.minimum(words.starts + 1, words.ends - 1)
        is_multibyte = raw[words.starts] >= 0xC0
        is_capitalized = (raw[words.starts] != normalized[words.starts]) | (
            is_multibyte & (raw[second_byte_pos] != normalized[second_byte_pos])
        )
        kinds = np.where(
            is_numeric[words.starts], np.int8(NUMBER), is_capitalized * np.int8(NAME)
        )
        candidates = np.flatnonzero(
            self._sieve[(hashes >> 64 - _TABLE_BITS).view(np.int64)]
        )
        lexicon_indices = np.minimum(
            np.searchsorted(self._hashes, hashes[candidates]), len(self._hashes) - 1
        )
        in_lexicon = self._hashes[lexicon_indices] == hashes[candidates]
        kinds[candidates[in_lexicon]] = self._kinds[lexicon_indices[in_lexicon]]

        merge_candidates = 1 + np.flatnonzero(
            (kinds[1:] == kinds[:-1]) & ((kinds[1:] == NAME) | (kinds[1:] == NUMBER))
        )
        previous_ends = words.ends[merge_candidates - 1]
        is_adjacent = (words.starts[merge_candidates] == previous_ends + 1) & np.isin(
            raw[previous_ends], list(b" -")
        )
        merge_indices = np.setdiff1d(merge_candidates[is_adjacent], words.offsets)
        positions = concat_ranges(0, np.diff(words.offsets))
        # Invert the hashes so that plain and template windows do not collide.
        plain_tokens = Tokens(
            ~hashes, np.full_like(kinds, WORD), words.offsets, positions
        )
        return plain_tokens, _merge_into_previous(
            Tokens(hashes, kinds, words.offsets, positions), merge_indices
        )


def hash_slot_patterns(slots: np.ndarray) -> np.ndarray:
    """Hash the equality pattern of each window's slots. Each row is a window, with 0 at non-slot positions."""
    first_occurrences = (
        (slots[:, :, None] == slots[:, None, :]).argmax(axis=2).astype(np.uint64)
    )
    return mix64(
        first_occurrences + GOLDEN_GAMMA * np.arange(slots.shape[1], dtype=np.uint64)
    ).sum(axis=1, dtype=np.uint64)


def _merge_into_previous(tokens: Tokens, merge_indices: np.ndarray) -> Tokens:
    target_indices = merge_indices - np.arange(len(merge_indices)) - 1
    _, lengths = np.unique(target_indices, return_counts=True)
    values = np.delete(tokens.values, merge_indices)
    np.add.at(
        values,
        target_indices,
        mix64(
            tokens.values[merge_indices] + concat_ranges(1, lengths).astype(np.uint64)
        ),
    )
    offsets = tokens.offsets - np.searchsorted(merge_indices, tokens.offsets)
    return Tokens(
        values,
        np.delete(tokens.kinds, merge_indices),
        offsets,
        np.delete(tokens.places, merge_indices),
    )
