"""Convert texts to token templates, with typed placeholders for numbers, names and units."""

from enum import IntEnum
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from visitweave.llm.arrays import (
    WordSpans,
    between,
    combine,
    hash_strings,
    utf8_bytes,
    words_from_mask,
)

# Numbers written as English words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, currency and more. Regular -s plurals are generated below.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile
    milligram gram kilogram kilo ton tonne ounce pound
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso yen
    degree percent watt volt joule calorie acre hectare byte
""".split()
# Irregular plurals and abbreviations of those units.
UNIT_FORMS = """
    inches feet mm cm km ft yd mi mg kg oz lb lbs ml gal sec min hr hrs usd eur gbp mph kph kw kwh
    kb mb gb
""".split()

# Words that often start an English sentence, so capitalisation does not mark them as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let of on or she so suppose that the their then
    there these they this to was we what when where which while who why with you
""".split()

# English number words that can be followed by "and" within a single number.
LARGE_NUMBERS = "hundred thousand million billion".split()

# English titles whose trailing period doesn't end a name.
TITLES = "mr mrs ms dr prof st".split()

# Separators allowed inside a name, number or unit, and sentence delimiters. The non-ASCII entries
# are the UTF-8 lead bytes of typographic apostrophes, quotes and ideographic full stops.
_JOINER_BYTES = list(b" -'/\xe2")
_SENTENCE_BOUNDARY_BYTES = list(b'.!?:"\r\n\xe2\xe3')

_UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_FORMS]


class SlotType(IntEnum):
    """The type of placeholder that replaces a token, if any."""

    NONE = 0
    NUMBER = 1
    UNIT = 2
    NAME = 3


class Template(NamedTuple):
    """The token spans of a batch, with each token's lowercase hash and slot type."""

    tokens: WordSpans
    values: np.ndarray
    slots: np.ndarray

    def canonical(self) -> np.ndarray:
        """Return the token hashes, with each slot replaced by its type's placeholder hash."""
        placeholders = hash_strings(pa.array([f"<{slot.name}>" for slot in SlotType]))
        return np.where(
            self.slots == SlotType.NONE, self.values, placeholders[self.slots]
        )

    def folded(self) -> tuple["Template", np.ndarray]:
        """Merge each multi-token name, number or unit into a single slot with a single hash.

        Returns the merged template and its offsets: the index of the first original token in each
        merged token, followed by the original token count.
        """
        data, starts, ends, bounds = self.tokens
        slots = self.slots
        pairs = np.flatnonzero((slots[1:] == slots[:-1]) & (slots[1:] != SlotType.NONE))
        gap = starts[pairs + 1] - ends[pairs]
        separator = data[ends[pairs]]
        single_joiner = np.isin(separator, _JOINER_BYTES) & (
            gap == np.where(separator < 128, 1, 3)
        )
        after_title = _matches_any_word(self.values[pairs], TITLES) & (gap <= 2)
        is_continuation = np.zeros(len(slots) + 1, bool)
        is_continuation[pairs[single_joiner | after_title] + 1] = True
        is_continuation[bounds] = False

        offsets = np.flatnonzero(~is_continuation)
        heads = offsets[:-1]
        continuations = np.flatnonzero(is_continuation)
        values = self.values[heads]
        merged_idx = np.searchsorted(offsets, continuations) - 1
        positions = (continuations - offsets[merged_idx]).astype(np.uint64)
        np.add.at(values, merged_idx, combine(self.values[continuations], positions))
        tokens = WordSpans(
            data, starts[heads], ends[offsets[1:] - 1], np.searchsorted(offsets, bounds)
        )
        return Template(tokens, values, slots[heads]), offsets

    def is_sentence(self, window_starts: np.ndarray, width: int) -> np.ndarray:
        """Flag windows that start at a capital or sentence boundary, and end at a boundary."""
        data, starts, ends, bounds = self.tokens
        boundary_before = np.append(
            True, np.isin(data.take(ends, mode="clip"), _SENTENCE_BOUNDARY_BYTES)
        )
        boundary_before[bounds] = True
        starts_sentence = boundary_before[window_starts] | between(
            data[starts[window_starts]], "A", "Z"
        )
        return starts_sentence & boundary_before[window_starts + width]


def extract_templates(texts: pa.Array) -> Template:
    """Tokenize texts and assign a slot type to each token.

    A name is any capitalised word, such as `Ana` or `McKay`, except common sentence openers and
    all-caps words of more than one letter.
    """
    tokens = split_tokens(texts)
    distinct_tokens, codes = tokens.distinct()
    lowercased = pc.utf8_lower(distinct_tokens)

    def is_in(words: list[str]) -> np.ndarray:
        return _to_numpy_mask(pc.is_in(lowercased, pa.array(words, lowercased.type)))

    data, bounds = utf8_bytes(lowercased)
    is_number = between(data[bounds[:-1]], "0", "9") | is_in(NUMBER_WORDS)
    first_is_upper = _to_numpy_mask(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(distinct_tokens, 0, 1))
    )
    rest_is_upper = _to_numpy_mask(
        pc.utf8_is_upper(pc.utf8_slice_codeunits(distinct_tokens, 1))
    )
    is_name = first_is_upper & ~rest_is_upper & ~is_in(SENTENCE_OPENERS)
    slots = np.select(
        [is_number, is_in(_UNITS), is_name],
        [SlotType.NUMBER, SlotType.UNIT, SlotType.NAME],
    )
    values = hash_strings(lowercased)[codes]
    slots = slots.astype(np.uint8)[codes]
    large_idx = np.flatnonzero(is_in(LARGE_NUMBERS)[codes[:-2]])
    large_idx = large_idx[tokens.text_of(large_idx) == tokens.text_of(large_idx + 2)]
    and_idx = (
        large_idx[
            _matches_any_word(values[large_idx + 1], ["and"])
            & (slots[large_idx + 2] == SlotType.NUMBER)
        ]
        + 1
    )
    slots[and_idx] = SlotType.NUMBER
    return Template(tokens, values, slots)


def split_tokens(texts: pa.Array) -> WordSpans:
    """Split into letter runs, numbers like `1,200.50` and single ideographs; drop punctuation."""
    data, bounds = utf8_bytes(texts)
    is_digit = between(data, "0", "9")
    in_number = is_digit.copy()
    in_number[1:-1] |= (
        is_digit[:-2] & is_digit[2:] & (data[1:-1] | np.uint8(2) == ord("."))
    )
    text_edges = np.concatenate([bounds[bounds < len(data)], bounds[bounds > 0] - 1])
    in_number[text_edges] = is_digit[text_edges]
    in_token = in_number | between(data | np.uint8(32), "a", "z") | (data >= 128)

    # In UTF-8, Latin-1 symbols start with C2, general punctuation and symbols with E2, ideographic
    # punctuation with E3 80, and ideographs with E4 to E9.
    lead_idx = np.flatnonzero(data >= 0xC2)
    first_byte = data[lead_idx]
    second_byte = data[lead_idx + 1]
    two_byte_symbols = lead_idx[first_byte == 0xC2]
    three_byte_symbols = lead_idx[
        (first_byte == 0xE2) | (first_byte == 0xE3) & (second_byte == 0x80)
    ]
    in_token[np.add.outer(two_byte_symbols, np.arange(2))] = False
    in_token[np.add.outer(three_byte_symbols, np.arange(3))] = False
    ideographs = lead_idx[between(first_byte, "\xe4", "\xe9")]
    number_edges = np.flatnonzero(in_number[1:] != in_number[:-1]) + 1
    split_points = np.concatenate([number_edges, ideographs, ideographs + 3])
    return words_from_mask(data, bounds, in_token, split_points)


def _matches_any_word(hashes: np.ndarray, words: list[str]) -> np.ndarray:
    return np.isin(hashes, hash_strings(pa.array(words)))


def _to_numpy_mask(flags: pa.Array) -> np.ndarray:
    return flags.to_numpy(zero_copy_only=False)
