"""Words of whole texts as NumPy arrays, for operators that scan every word.

A word is a run of bytes other than space and the control characters tab to
carriage return. Texts are cut into blocks of bounded size, so a task holds a
few megabytes of them at a time whatever the length of its partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

BLOCK_BYTES = 1 << 19

_rng = np.random.default_rng(20240607)
_BYTE_VALUES = _rng.integers(0, 1 << 64, 256, dtype=np.uint64)
_BYTE_STEP = np.uint64(0x9E3779B97F4A7C15)
_WORD_STEP = np.uint64(0xC2B2AE3D27D4EB4F)
IS_SPACE = np.isin(np.arange(256), [32, *range(9, 14)])
# In lower-cased texts: all of ASCII but digits and letters.
IS_PUNCTUATION = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over their whole range (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(text: str | None, lower: bool = True) -> bytes:
    """``text`` in UTF-8, A to Z in lower case if ``lower``; null gives none."""
    data = (text or "").encode("utf-8", "surrogatepass")
    return data.lower() if lower else data


def blocks(texts: Iterable[bytes], size: int = BLOCK_BYTES) -> Iterator[list[bytes]]:
    """Consecutive texts in lists of about ``size`` bytes; a longer text comes alone."""
    block, held = [], 0
    for text in texts:
        if block and held + len(text) > size:
            yield block
            block, held = [], 0
        block.append(text)
        held += len(text) + 1
    if block:
        yield block


@dataclass
class Runs:
    """Runs of bytes between separators: 64-bit hashes and places in the block.

    Text ``i`` of the block owns the runs from ``first[i]`` up to ``first[i + 1]``.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def block_data(block: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a block as one array, a line end after each, and the places of those line ends."""
    data = np.frombuffer(b"\n".join(block) + b"\n", np.uint8)
    return data, np.cumsum([len(text) + 1 for text in block]) - 1


def runs(data: np.ndarray, text_ends: np.ndarray, is_end: np.ndarray) -> Runs:
    """Non-empty runs of a block's data, parted where ``is_end`` holds."""
    ends = np.flatnonzero(is_end)
    starts = np.concatenate(([0], ends[:-1] + 1))
    lengths = ends - starts
    steps = np.full(int(lengths.max()) + 1, _BYTE_STEP)
    steps[0] = 1
    values = np.cumprod(steps, dtype=np.uint64)[np.arange(len(data)) - np.repeat(starts, lengths + 1)]
    values *= _BYTE_VALUES[data]
    values[ends] = 0
    hashes = mix(np.add.reduceat(values, starts) + lengths.astype(np.uint64))
    real = lengths > 0
    last = np.cumsum(real)[np.searchsorted(ends, text_ends)]
    return Runs(hashes[real], starts[real], ends[real], np.concatenate(([0], last)))


def word_runs(block: list[bytes]) -> Runs:
    """The words of a block's texts."""
    data, text_ends = block_data(block)
    return runs(data, text_ends, IS_SPACE[data])


def term_runs(block: list[bytes]) -> Runs:
    """The runs of digits, letters and characters beyond ASCII in a block's lower-cased texts."""
    data, text_ends = block_data(block)
    return runs(data, text_ends, IS_PUNCTUATION[data])


def term_hashes(text: str | None) -> list[int]:
    """The hashes of one text's terms, in order."""
    return term_runs([text_bytes(text)]).hashes.tolist()


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` consecutive words."""
    count = len(words) - size + 1
    total = np.full(max(count, 0), size, np.uint64)
    for k in range(size if count > 0 else 0):
        total = total * _WORD_STEP + words[k:k + count]
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; fewer words give one run of all."""
    return np.unique(window_hashes(words, min(size, len(words)))) if len(words) else words
