"""Token counts that follow edits without encoding the whole text again.

Each document keeps a segment tree. Its leaves are stretches of about
``LEAF_CHARS`` characters that end where a pre-token ends; every node holds the
characters and tokens below it. An edit re-encodes from the leaf that holds the
two characters before it (no pre-token looks further ahead) until a pre-token
ends where an old leaf ended; from there on the old pre-tokens still hold. Only
the sums above the touched leaves change.

A tree is two arrays in heap order: node 1 is the root, node ``i`` has the
children ``2 * i`` and ``2 * i + 1``, and the last half are the leaves. Null and
empty texts have a tree with no characters and no tokens. An edit without a
place changes nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkline.llm import byte_bpe
from forkline.llm.common import tokenizer_file

LEAF_CHARS = 512
LOOKAHEAD = 2
TREE = "struct<chars: array<int>, tokens: array<int>>"
EDITS = "array<struct<start: int, removed: int, inserted: string>>"


def _sums(leaves: np.ndarray) -> np.ndarray:
    size = 1 << max(0, len(leaves) - 1).bit_length()
    tree = np.zeros(2 * size, np.int64)
    tree[size:size + len(leaves)] = leaves
    while size > 1:
        half = size // 2
        tree[half:size] = tree[size:2 * size].reshape(-1, 2).sum(1)
        size = half
    return tree


class TokenTree:
    """The segment tree of one text."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = np.array(chars, np.int64), np.array(tokens, np.int64)

    @classmethod
    def build(cls, pre_tokens: list[str], ids: dict[str, bytes]) -> TokenTree:
        if not pre_tokens:
            return cls(np.zeros(2), np.zeros(2))
        chars = np.fromiter(map(len, pre_tokens), np.int64, len(pre_tokens))
        tokens = np.fromiter(map(len, map(ids.__getitem__, pre_tokens)), np.int64, len(pre_tokens)) // 4
        leaf = (np.cumsum(chars) - 1) // LEAF_CHARS
        first = np.flatnonzero(np.diff(leaf, prepend=-1))
        return cls(_sums(np.add.reduceat(chars, first)), _sums(np.add.reduceat(tokens, first)))

    def leaf_at(self, place: int) -> tuple[int, int]:
        """The node of the leaf that holds a character, and the leaf's first character."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def set_leaf(self, node: int, chars: int, tokens: int) -> None:
        more_chars, more_tokens = chars - self.chars[node], tokens - self.tokens[node]
        while node:
            self.chars[node] += more_chars
            self.tokens[node] += more_tokens
            node //= 2

    def edit(self, text: str, start: int, removed: int, inserted: str, codec: byte_bpe.ByteCodec) -> tuple[str, int]:
        """The text after one edit, and how many of its characters were encoded for it."""
        start = min(max(start, 0), len(text))
        removed = min(max(removed, 0), len(text) - start)
        shift = len(inserted) - removed
        text = text[:start] + inserted + text[start + removed:]
        node, place = self.leaf_at(max(0, start - LOOKAHEAD))
        first, begin = node, place
        old_end = place + int(self.chars[node])
        parts = []
        for part in codec.pre_tokens_from(text, begin):
            parts.append(part)
            place += len(part)
            while node + 1 < len(self.chars) and (old_end < start + removed or old_end + shift < place):
                node += 1
                old_end += int(self.chars[node])
            if place == old_end + shift and old_end >= start + removed and place < len(text):
                break
        else:
            node = len(self.chars) - 1
        ids = codec.learn([parts])
        self.set_leaf(first, place - begin, sum(len(ids[part]) for part in parts) // 4)
        for other in range(first + 1, node + 1):
            if self.chars[other]:
                self.set_leaf(other, 0, 0)
        return text, place - begin


def with_token_trees(docs: DataFrame, tokenizer: str, text: str = "text", tree: str = "tree") -> DataFrame:
    """``docs`` with the segment tree of each text; ``tree.tokens[1]`` is its token count."""

    @F.pandas_udf(TREE)
    def build(texts: pd.Series) -> pd.DataFrame:
        codec = byte_bpe.codec(tokenizer)
        trees = [TokenTree.build(parts, ids) for parts, ids in codec.pre_tokenized(t or "" for t in texts)]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn(tree, build(F.col(text)))


def apply_edits(docs: DataFrame, tokenizer: str, edits: str = "edits", text: str = "text",
                tree: str = "tree") -> DataFrame:
    """``docs`` after their edits: new texts and trees, and ``encoded_chars``, what had to be encoded.

    An edit removes ``removed`` characters from ``start`` on and puts
    ``inserted`` there. Places refer to the text before all edits, which may not
    overlap; places outside the text mean its nearest end.
    """

    @F.pandas_udf("struct<text: string, chars: array<int>, tokens: array<int>, encoded: bigint>")
    def change(texts: pd.Series, trees: pd.DataFrame, changes: pd.Series) -> pd.DataFrame:
        codec, rows = byte_bpe.codec(tokenizer), []
        for old, chars, tokens, edits_of in zip(texts, trees["chars"], trees["tokens"], changes):
            new, held, encoded = old, TokenTree(chars, tokens), 0
            known = [e for e in (() if edits_of is None else edits_of) if e and not pd.isna(e["start"])]
            for e in sorted(known, key=lambda e: -e["start"]):
                removed = 0 if pd.isna(e["removed"]) else int(e["removed"])
                new, n = held.edit(new or "", int(e["start"]), removed, e["inserted"] or "", codec)
                encoded += n
            rows.append((new, held.chars, held.tokens, encoded))
        return pd.DataFrame(rows, columns=["text", "chars", "tokens", "encoded"])

    changed = docs.withColumn("_changed", change(F.col(text), F.col(tree), F.col(edits)))
    return changed.withColumns({
        text: F.col("_changed.text"), "encoded_chars": F.col("_changed.encoded"),
        tree: F.struct("_changed.chars", "_changed.tokens")}).drop("_changed", edits)


def recount_edited(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of documents before and after their ``edits``, each text encoded whole only once."""
    tokenizer = tokenizer_file(byte_bpe.MODEL, tokenizer_dir)
    before = with_token_trees(docs.select("doc_id", "text", "edits"), tokenizer)
    before = before.withColumn("tokens_before", F.col("tree.tokens")[1].cast("long"))
    after = apply_edits(before, tokenizer)
    return after.select("doc_id", "tokens_before", F.col("tree.tokens")[1].cast("long").alias("n_tokens"),
                        F.length("text").cast("long").alias("n_chars"), "encoded_chars")
