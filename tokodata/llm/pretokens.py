"""Splitting texts into the pieces that byte-level vocabularies encode separately.

The pattern, which all such vocabularies here share, is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Every character falls into some piece, and where a piece begins depends on the
kinds of the characters beside it alone. So the beginnings are worked out for
all characters of many texts at once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
from tiktoken import Encoding

OTHER, LETTER, NUMBER, SPACE = range(4)
BYTES = {bytes([b]): b for b in range(256)}
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")  # after an apostrophe


@cache
def character_kinds() -> np.ndarray:
    """The kind of every character, as the encoding library's own patterns see it."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    kinds = np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")):
        found = Encoding(pattern, pat_str=pattern, mergeable_ranks=BYTES, special_tokens={}).encode_ordinary(every)
        kinds[np.frombuffer(bytes(found).decode().encode("utf-32-le"), dtype=np.uint32)] = kind
    return kinds


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes of `data` at which a piece begins; texts lie back to back and begin at `offsets`."""
    if not len(data):
        return np.zeros(0, dtype=np.int64)
    characters = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    place = np.flatnonzero((data & 0xC0) != 0x80)  # first byte of each character
    kinds = character_kinds()[characters]
    n = len(characters)
    first = np.zeros(n + 3, dtype=bool)  # of a text; what follows the last text counts as one more
    first[np.searchsorted(place, offsets)] = True
    first[n:] = True
    start = first.copy()
    start[1:n] |= kinds[1:] != kinds[:-1]
    # of white space before something else, the last character is a piece of its own or, if a blank, begins the next
    last = np.flatnonzero(start[1 : n + 1] & ~first[1 : n + 1] & (kinds == SPACE))
    start[last] = True
    start[last[characters[last] == ord(" ")] + 1] = False
    # an apostrophe that begins a piece takes the ending of a contraction with it
    quotes = np.flatnonzero(start[:n] & (characters == ord("'")))
    for ending in ENDINGS:
        at = quotes
        for k, letter in enumerate(ending, 1):
            at = at[~first[at + k]]
            at = at[characters[at + k] == ord(letter)]
        start[at + 1] = False
        start[at + 1 + len(ending)] = True
    return place[start[:n]]
