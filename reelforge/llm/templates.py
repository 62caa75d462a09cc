"""Convert texts to templates of literal words and typed slots for numbers, units and names."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelforge.llm import arrays, words

WORD, NUMBER, UNIT, NAME = range(4)

# English words for numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, currency, etc. Each may also end in "s".
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches foot feet ft yard mile acre hectare mg g kg gram kilogram ton tonne ounce oz pound
    lb ml l liter litre gallon pint cup second sec minute min hour hr day week month year mph kph
    cent dollar euro yen rupee peso percent degree watt volt joule calorie byte kb mb gb
""".split()

# Words that start English sentences and questions, and so are capitalised without being names.
SENTENCE_STARTERS = """
    a an the this that these those there each every all some he she it they we you his her their
    what which who when where why how if in on at for from after before then and but
    is are was were do does did can find calculate compute solve suppose given let
""".split()

_NUMBER_SET = pa.array(NUMBER_WORDS)
_OPENER_SET = pa.array(SENTENCE_STARTERS)
_UNIT_SET = pa.array(unit + ending for unit in UNITS for ending in ("", "s"))


@dataclass(frozen=True)
class Templates:
    """A batch of templates. `symbols` holds a word hash or a slot type for each token.

    `values` holds the hash of each slot's content, or 0 for a literal word. `offsets` delimits the
    tokens of each text.
    """

    symbols: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


def extract_templates(texts: pa.Array) -> list[Templates]:
    """Return three template variants, all ignoring punctuation and the case of literal words.

    The first treats capitalised words as names. The second treats them as literal words, so that
    duplicates still match after a change of case. The third has no slots, so that exact duplicates
    match even if they are mostly numbers.
    """
    tokens = words.split_at_punctuation(texts)
    encoded = tokens.strings().dictionary_encode()
    lowered = pc.utf8_lower(encoded.dictionary)
    codes = encoded.indices.to_numpy()
    # Case-fold sharp s and final sigma, which do not survive uppercasing.
    folded = pc.replace_substring(pc.replace_substring(lowered, "ß", "ss"), "ς", "σ")
    data, bounds = arrays.unpack_binary(folded)
    hashes = arrays.hash_slices(data, bounds[:-1], bounds[1:])

    types = np.full(len(hashes), WORD, np.uint8)
    is_name = pc.and_not(
        pc.utf8_is_title(encoded.dictionary), pc.is_in(lowered, _OPENER_SET)
    )
    types[np.asarray(is_name)] = NAME
    types[np.asarray(pc.is_in(lowered, _UNIT_SET))] = UNIT
    types[np.asarray(pc.is_in(lowered, _NUMBER_SET))] = NUMBER
    types[words.between(data[bounds[:-1]], "0", "9")] = NUMBER

    variants = types, np.where(types == NAME, WORD, types), np.full_like(types, WORD)
    return [
        _build_templates(hashes.take(codes), variant.take(codes), tokens.offsets)
        for variant in variants
    ]


def _build_templates(
    hashes: np.ndarray, types: np.ndarray, offsets: np.ndarray
) -> Templates:
    """Build templates, merging adjacent words of one slot type ("Mary Ann", "twenty five")."""
    is_start = np.ones(len(types) + 1, bool)
    is_start[1:-1] = (types[1:] == WORD) | (types[1:] != types[:-1])
    is_start[offsets] = True
    starts = np.flatnonzero(is_start[:-1])
    hashes = np.add.reduceat(hashes, starts)
    types = types[starts]
    values = hashes * (types != WORD)
    return Templates(hashes - values + types, values, np.searchsorted(starts, offsets))
