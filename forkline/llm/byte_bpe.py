"""Byte-level BPE ids by pre-token.

A byte-level BPE tokenizer first cuts a text into pre-tokens (a word with the
space before it, a number, a run of punctuation or of white space) and encodes
each alone. The ids of frequent pre-tokens are therefore kept per task, and the
``tokenizers`` library is asked only for new ones. They go straight to its model, so that
it does not cut them again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

from forkline.llm.common import WordTable

MODEL = "byte_bpe_50k.json"

# The tokenizer's own split pattern, with its letter, number and white-space
# classes written out for code points up to U+024F and for punctuation from
# U+2010 to U+2027, where the classes of all Unicode versions agree.
_LETTERS = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBERS = "0-9²³¹¼½¾"
_SPACES = "\t-\r \x85\xa0"
PRE_TOKENS = re.compile(
    f" ?[{_LETTERS}]+| ?[{_NUMBERS}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[^{_SPACES}{_LETTERS}{_NUMBERS}]+"
    f"|[{_SPACES}]+(?![^{_SPACES}])|[{_SPACES}]+")
_OTHER = re.compile("[^\x00-ɏ‐-‧]")
BLOCK_CHARS = 1 << 19

# The model takes each byte as one character: printing ones as themselves, the others in order from U+0100 on.
_PRINTING = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_OTHERS = [byte for byte in range(256) if byte not in _PRINTING]
BYTE_CHARACTERS = {byte: 0x100 + n for n, byte in enumerate(_OTHERS)}


class ByteCodec:
    """Encoder for a tokenizer file; texts that look like special tokens are plain text."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.model = self.tokenizer.model
        if self._encode([" a", "\n"]) != [np.array(self._library(part), np.uint32).tobytes() for part in (" a", "\n")]:
            raise ValueError(f"{path} does more than byte-level BPE")
        self.table = WordTable(self._encode)

    def pre_tokens(self, text: str) -> list[str]:
        if not _OTHER.search(text):
            return PRE_TOKENS.findall(text)
        return [text[start:end] for _, (start, end) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def pre_tokens_from(self, text: str, start: int) -> Iterator[str]:
        """Pre-tokens of ``text`` from ``start`` on, which must be where one starts."""
        if _OTHER.search(text, start):
            yield from self.pre_tokens(text[start:])
        else:
            yield from (part[0] for part in PRE_TOKENS.finditer(text, start))

    def learn(self, parts: Iterable[list[str]]) -> dict[str, bytes]:
        """Ids, as bytes, of all pre-tokens in ``parts``."""
        return self.table.ids_of(parts)

    def _library(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _encode(self, parts: list[str]) -> list[bytes]:
        """Ids of pre-tokens. All are turned into the model's characters as one text, parted by a byte that UTF-8 has not."""
        joined = b"\xff".join([part.encode() for part in parts]).decode("latin-1").translate(BYTE_CHARACTERS)
        return [np.array([token.id for token in self.model.tokenize(part)], np.uint32).tobytes()
                for part in joined.split("\xff")] if parts else []

    def pre_tokenized(self, texts: Iterable[str]) -> Iterator[tuple[list[str], dict[str, bytes]]]:
        """The pre-tokens of each text, with a table that has the ids of all of them."""
        block: list[list[str]] = []
        held = 0
        for text in texts:
            block.append(self.pre_tokens(text))
            held += len(text)
            if held > BLOCK_CHARS:
                ids = self.learn(block)
                yield from ((parts, ids) for parts in block)
                block, held = [], 0
        ids = self.learn(block)
        yield from ((parts, ids) for parts in block)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """The ids of each text as unsigned 32-bit integers."""
        for parts, ids in self.pre_tokenized(texts):
            yield np.frombuffer(b"".join(map(ids.__getitem__, parts)), np.uint32)


@lru_cache(2)
def codec(path: str) -> ByteCodec:
    """The codec of a tokenizer file, built once in each Python worker."""
    return ByteCodec(path)
