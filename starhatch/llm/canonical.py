"""Normalise text into templates: fold case, drop punctuation, and use typed placeholders for numbers, units and names."""

import unicodedata
from typing import NamedTuple

import numpy as np

from starhatch.llm.arrays import (
    changes,
    lookup_sorted,
    lengths_to_offsets,
    owners,
    random_keys,
    span_hashes,
    window_hashes,
)
from starhatch.llm.blocks import CharacterTable, flatten_code_points

LITERAL, NUMBER, UNIT, NAME, _FUNCTION_WORD = range(5)
WORDED, BARE, VERBATIM = range(3)

# English number words, units that may follow a number, and words never treated as names even when capitalised.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
    billion"""
UNITS = """mm cm m km meter metre kilometer kilometre centimeter centimetre inch inches foot feet ft yard mile mg g kg
    gram kilogram ounce oz pound lb ton tonne ml l liter litre gallon cup second sec minute min hour hr h day week month
    year cent dollar euro yen usd eur gbp percent degree mph kph kb mb gb"""
FUNCTION_WORDS = """a after all an and are as at be before but by calculate can did do does each every find for from he
    her his how i if in is it its of on or she so suppose that the their then there these they this to was we what when
    where which who why with you"""

_OTHER, _LETTER, _DIGIT, _IDEOGRAPH = range(4)
_CODE_POINT_BITS = 21
_CAPITAL_FLAG = 1 << 23
_PLACEHOLDERS = random_keys(4, seed=3)


class Tokens(NamedTuple):
    """Tokens of a block of texts as parallel arrays: source row, token kind, and hash of the case-folded token."""

    row: np.ndarray
    kind: np.ndarray
    value: np.ndarray

    def window_keys(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start index, key and key form of each window of ``size`` tokens within a single text.

        A ``WORDED`` window is keyed by its template. A window of mostly placeholders is emitted twice: as ``VERBATIM``,
        keyed by its values, and as ``BARE``, keyed by its template. A ``BARE`` match is not sufficient on its own
        because it would match any numeric table.
        """
        is_placeholder = self.kind != LITERAL
        keys = window_hashes(
            np.where(is_placeholder, _PLACEHOLDERS[self.kind], self.value), size
        )
        starts = np.flatnonzero(self.row[: len(keys)] == self.row[size - 1 :])
        placeholder_cumsum = lengths_to_offsets(is_placeholder)
        is_bare = (
            2 * (placeholder_cumsum[size:] - placeholder_cumsum[: len(keys)]) > size + 2
        )[starts]
        keys = keys[starts]
        forms = np.where(is_bare, BARE, WORDED)
        bare_starts = starts[is_bare]
        if len(bare_starts):
            starts = np.append(starts, bare_starts)
            keys = np.append(keys, window_hashes(self.value, size)[bare_starts])
            forms = np.append(forms, np.full(len(bare_starts), VERBATIM))
        return starts, keys, forms

    def slot_values(self, starts: np.ndarray, size: int) -> np.ndarray:
        """Return one row per window, containing the value of each placeholder and 0 for each literal token."""
        positions = starts[:, None] + np.arange(size)
        return self.value[positions] * (self.kind[positions] != LITERAL)


class Canonicaliser:
    """Tokenizer that produces two tokenizations ("readings") of each text.

    The first ignores capitalisation, so a passage matches regardless of case. The second treats capitalised words
    as names, so a passage still matches when its people and places have been replaced.
    """

    def __init__(self):
        self._describe = CharacterTable(_describe)
        units_with_plurals = " ".join(f"{unit} {unit}s" for unit in UNITS.split())
        words_by_kind = {
            NUMBER: NUMBER_WORDS,
            UNIT: units_with_plurals,
            _FUNCTION_WORD: FUNCTION_WORDS,
        }
        lexicon = {
            word: kind
            for kind, words in words_by_kind.items()
            for word in words.split()
        }
        code_points, offsets = flatten_code_points(list(lexicon))
        hashes = span_hashes(code_points, offsets[:-1], offsets[1:])
        self._known_words = np.sort(hashes)
        self._known_kinds = np.array(list(lexicon.values()))[np.argsort(hashes)]

    def readings(self, texts: list[str]) -> tuple[Tokens, Tokens]:
        """Tokenize the texts without and with name detection. A multi-word number or name becomes one token."""
        code_points, offsets = flatten_code_points(
            [text.replace("ß", "ss") + "  " for text in texts]
        )
        char_info = self._describe(code_points)
        char_class = (char_info >> _CODE_POINT_BITS).astype(np.uint8) & 3
        infixes = (
            np.flatnonzero((char_class[:-2] == _DIGIT) & (char_class[2:] == _DIGIT)) + 1
        )
        char_class[
            infixes[
                (code_points[infixes] == ord(".")) | (code_points[infixes] == ord(","))
            ]
        ] = _DIGIT
        boundaries = np.flatnonzero(changes(char_class) | (char_class == _IDEOGRAPH))
        word_indices = np.flatnonzero(char_class[boundaries] != _OTHER)
        starts = boundaries[word_indices]
        ends = boundaries[word_indices + 1]
        row = owners(np.searchsorted(starts, offsets))
        value = span_hashes(char_info & ((1 << _CODE_POINT_BITS) - 1), starts, ends)

        lexicon_kind = np.zeros(len(value), np.uint8)
        in_lexicon, lexicon_indices = lookup_sorted(self._known_words, value)
        lexicon_kind[in_lexicon] = self._known_kinds[lexicon_indices]
        gap = starts - np.roll(ends, 1)
        prev_char = code_points[starts - 1]
        is_adjacent = (gap == 0) | (
            (gap == 1) & ((prev_char == ord(" ")) | (prev_char == ord("-")))
        )
        is_number = (char_class[starts] == _DIGIT) | (lexicon_kind == NUMBER)
        follows_number = is_adjacent & np.roll(is_number, 1)
        kind = np.select(
            [is_number, follows_number & (lexicon_kind == UNIT)],
            [NUMBER, UNIT],
            LITERAL,
        )
        is_name = (char_info[starts] >= _CAPITAL_FLAG) & (
            char_info[ends - 1] < _CAPITAL_FLAG
        )
        is_name &= (kind == LITERAL) & (lexicon_kind != _FUNCTION_WORD)
        continues_number = follows_number & (lexicon_kind == NUMBER)
        continues_name = is_adjacent & is_name & np.roll(is_name, 1)
        return (
            _merge_tokens(Tokens(row, kind, value), continues_number),
            _merge_tokens(
                Tokens(row, np.where(is_name, NAME, kind), value),
                continues_number | continues_name,
            ),
        )


def _merge_tokens(tokens: Tokens, is_continuation: np.ndarray) -> Tokens:
    starts = np.flatnonzero(~is_continuation)
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens.value))
    return Tokens(
        tokens.row[starts],
        tokens.kind[starts],
        np.diff(prefix_sums[np.append(starts, len(is_continuation))]),
    )


def _describe(character: str) -> int:
    """Pack a character's case-folded code point, character class and uppercase flag into one integer."""
    if character.isdigit():
        char_class = _DIGIT
    elif unicodedata.category(character)[0] in "LM":
        char_class = (
            _IDEOGRAPH if unicodedata.east_asian_width(character) == "W" else _LETTER
        )
    else:
        char_class = _OTHER
    return (
        ord(character.casefold()[0])
        | char_class << _CODE_POINT_BITS
        | _CAPITAL_FLAG * character.isupper()
    )
