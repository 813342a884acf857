"""Vectorized text processing with NumPy, so a task can scan millions of words without a per-word Python loop."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18

# Token forms. All but the last two also serve as character classes.
(
    SPACE,
    LINE_BREAK,
    PUNCTUATION,
    UNIT_SIGN,
    DIGITS,
    IDEOGRAPH,
    LOWER_CASE,
    CAPITALISED,
    UPPER_CASE,
) = range(9)

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """Parallel arrays holding each token's source text index, case-insensitive hash and form."""

    text: np.ndarray
    value: np.ndarray
    form: np.ndarray


def blocks(texts: pa.Array, max_texts: int = 2048) -> Iterator[tuple[slice, list[str]]]:
    """Batch non-null ``texts`` into blocks that fit the CPU cache. An oversized text gets its own block, unsplit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + BLOCK_BYTES,
                "right",
            )
        )
        row_slice = slice(start, min(max(stop, start + 1), start + max_texts))
        yield row_slice, texts[row_slice].to_pylist()
        start = row_slice.stop


def code_points(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """NFKC-normalize each text and wrap it in newlines, then return all code points and their text indices."""
    padded = [
        f"\n{unicodedata.normalize('NFKC', text).replace('ß', 'ss')}\n"
        for text in texts
    ]
    codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.int32)
    return codes, np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )


def map_character_properties(
    codes: np.ndarray, *property_fns: Callable[[str], int]
) -> list[np.ndarray]:
    """Map each of ``property_fns`` over the code points, evaluating it once per distinct character."""
    alphabet = np.flatnonzero(np.bincount(codes))
    lookup_tables = np.zeros((len(property_fns), alphabet[-1] + 1), np.int32)
    lookup_tables[:, alphabet] = [
        [fn(chr(code)) for code in alphabet.tolist()] for fn in property_fns
    ]
    return [
        table.astype(np.min_scalar_type(table.max())).take(codes)
        for table in lookup_tables
    ]


def folded(character: str) -> int:
    """Return the first code point of the case-folded ``character``."""
    return ord(character.casefold()[0])


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split into words, numbers such as 1,250.5, single ideographs, and runs of punctuation or of line breaks."""
    codes, text_ids = code_points(texts)
    classes, folded_codes, is_upper = map_character_properties(
        codes, _classify_character, folded, str.isupper
    )
    between_digits = 1 + np.flatnonzero(
        (classes[:-2] == DIGITS) & (classes[2:] == DIGITS)
    )
    classes[between_digits[np.isin(codes[between_digits], [ord("."), ord(",")])]] = (
        DIGITS
    )

    starts = np.flatnonzero(
        np.r_[
            True,
            (classes[1:] != classes[:-1])
            | (classes[1:] == IDEOGRAPH)
            | (text_ids[1:] != text_ids[:-1]),
        ]
    )
    lengths = np.diff(starts, append=len(codes))
    positional_codes = (
        np.arange(len(codes)) - np.repeat(starts, lengths)
    ) << 21 | folded_codes
    hashes = np.add.reduceat(mix64(positional_codes.view(np.uint64)), starts)

    forms = classes[starts]
    is_capitalised = (forms == LOWER_CASE) & (is_upper[starts] > 0)
    forms[is_capitalised] = CAPITALISED
    forms[is_capitalised & (lengths > 1) & (is_upper[starts + lengths - 1] > 0)] = (
        UPPER_CASE
    )
    non_space = forms != SPACE
    return Tokens(text_ids[starts][non_space], hashes[non_space], forms[non_space])


def hash_windows(
    values: np.ndarray, text_ids: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of each sliding window over ``values`` that lies within a single text."""
    num_windows = max(len(values) - window_size + 1, 0)
    hashes = np.full(num_windows, window_size, np.uint64)
    for offset in range(window_size):
        hashes *= _ODD_MULTIPLIER
        hashes += values[offset : offset + num_windows]
    starts = np.flatnonzero(text_ids[:num_windows] == text_ids[window_size - 1 :])
    return starts, mix64(hashes[starts])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on all input bits."""
    mixed = values * _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    mixed *= _ODD_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return LINE_BREAK if character in "\r\n" else SPACE
    if category == "Lo" and unicodedata.east_asian_width(character) == "W":
        return IDEOGRAPH
    if category == "Sc" or character in "%°":
        return UNIT_SIGN
    return {"L": LOWER_CASE, "M": LOWER_CASE, "N": DIGITS}.get(category[0], PUNCTUATION)
