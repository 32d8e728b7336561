"""Exact SentencePiece BPE encoding by backtracking, and decoding.

Byte-pair merging keeps a segmentation only if every two neighbouring tokens,
merged anew from their characters, come out as the same two tokens. The encoder
therefore walks a word from left to right, takes the longest piece that starts
at each place (one Aho-Corasick pass finds them all), checks it against its
neighbour by re-merging the two, and steps back to a shorter piece where none
fits. A bitfield holds the places from which no segmentation succeeds, so each
is tried once and the time stays linear in the length of the word.

No piece holds a space after another character, so words are independent. The
words of a block of texts that a task does not know yet are walked side by side,
one step of all at a time, and the ids of frequent ones are kept.

Null texts are encoded as empty ones. An empty text gives the end id alone and
decodes to an empty text. Repeated rows give repeated results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from forkline.llm.common import WordTable, hex_sha256, read_documents, tokenizer_file

SPACE = "▁"
MODEL = "piece_bpe_32k.model"
BLOCK_CHARS = 1 << 19
PAIR_BITS = 19
_SPREAD = np.uint64(0x9E3779B97F4A7C15)
# The text's name on its way through the encoder, whatever the other columns are called.
_TEXT = "_text_to_encode"


class PieceDecoder:
    """Decoder for a BPE model with byte fallback and no text normalisation."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        size = range(model.vocab_size())
        special = [i for i in size if model.is_byte(i) or model.is_control(i) or model.is_unknown(i)]
        self.normal = sorted(set(size) - set(special))
        in_bytes = {model.id_to_piece(i): i for i in special if model.is_byte(i)}
        self.byte_ids = np.array([in_bytes[f"<0x{b:02X}>"] for b in range(256)], np.int32)
        self.surfaces = np.array([None] * len(size), object)
        self.surfaces[self.normal] = [model.id_to_piece(i).replace(SPACE, " ") for i in self.normal]
        self.surfaces[special] = ""
        self.is_byte = np.zeros(len(size), bool)
        self.is_byte[self.byte_ids] = True
        self.byte_values = np.zeros(len(size), np.uint8)
        self.byte_values[self.byte_ids] = np.arange(256)

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids: pieces joined, runs of byte ids read as UTF-8, the first space dropped."""
        pieces = self.surfaces[ids]
        from_bytes = self.is_byte[ids]
        if from_bytes.any():
            edges = np.flatnonzero(np.diff(np.concatenate(([False], from_bytes, [False])).astype(np.int8)))
            for start, stop in zip(edges[::2], edges[1::2]):
                pieces[start] = bytes(self.byte_values[ids[start:stop]]).decode("utf-8", "replace")
        text = "".join(pieces.tolist())
        return text[1:] if text.startswith(" ") else text


class PieceCodec(PieceDecoder):
    """Encoder and decoder."""

    def __init__(self, model: sentencepiece.SentencePieceProcessor):
        super().__init__(model)
        probe = f"ﬁ  {SPACE}x "
        if model.decode(model.encode(probe)) != probe.replace(SPACE, " "):
            raise ValueError("the model normalises texts, which this encoder does not do")
        size, normal = self.surfaces, self.normal
        self.end = model.eos_id()
        self.ids = {model.id_to_piece(i): i for i in normal}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.ids):
            raise ValueError("the model has pieces that span words")

        # Only pieces that merging gives can be tokens. Each knows the next shorter one that starts alike.
        self.pieces = {i: piece for piece, i in self.ids.items() if self.merged(piece) == [piece]}
        tokens = {piece: i for i, piece in self.pieces.items()}
        self.unknown = model.unk_id()
        self.pieces[self.unknown] = "\n"
        if any("\n" in piece for piece in tokens) or not all(c in tokens for piece in tokens for c in piece):
            raise ValueError("the model has pieces with line ends or with characters that are no pieces")
        self.lengths, self.shorter = np.ones(len(size), np.int32), np.full(len(size), -1, np.int32)
        self.characters = np.full(1 + max(ord(c) for c in tokens if len(c) == 1), self.unknown, np.int32)
        self.automaton = ahocorasick.Automaton()
        for piece, i in tokens.items():
            if len(piece) == 1:
                self.characters[ord(piece)] = i
                continue
            self.automaton.add_word(piece, i)
            self.lengths[i] = len(piece)
            self.shorter[i] = next(tokens[piece[:n]] for n in range(len(piece) - 1, 0, -1) if piece[:n] in tokens)
        self.automaton.make_automaton()
        # Line ends, and other controls that are in no piece, part words as well.
        alone = "".join(c for c in "\n\t\r" if c not in tokens)
        self.words = re.compile(f"{SPACE}+[^{SPACE}{alone}]*|[{alone}]|[^{SPACE}{alone}]+")
        self.pairs = np.full(1 << PAIR_BITS, -1, np.int64)
        self.table = WordTable(self.encode_words)

    def merged(self, text: str) -> list[str]:
        """Tokens of a short text by merging: the best-scored neighbours first, then the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            scored = [(-self.scores[pair], i) for i in range(len(parts) - 1)
                      if (pair := parts[i] + parts[i + 1]) in self.scores]
            if not scored:
                break
            i = min(scored)[1]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Which neighbouring tokens come out again when the characters of both are merged anew.

        Verdicts are kept in a table of fixed size, where a pair may displace another.
        """
        pairs = left.astype(np.int64) << 32 | right
        slots = (pairs.view(np.uint64) * _SPREAD) >> np.uint64(64 - PAIR_BITS)
        kept = self.pairs[slots]
        new = np.flatnonzero(kept >> 1 != pairs)
        if len(new):
            distinct, where = np.unique(pairs[new], return_inverse=True)
            verdicts = []
            for pair in distinct.tolist():
                tokens = [self.pieces[pair >> 32], self.pieces[pair & 0xFFFFFFFF]]
                verdicts.append(pair << 1 | (self.merged("".join(tokens)) == tokens))
            kept[new] = self.pairs[slots[new]] = np.array(verdicts)[where]
        return (kept & 1).astype(bool)

    def longest_matches(self, text: str) -> np.ndarray:
        """The longest piece that starts at each character."""
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        longest = np.where(codes < len(self.characters), self.characters.take(codes, mode="clip"), self.unknown)
        matches = chain.from_iterable(self.automaton.iter(text))  # at each start, longer pieces come later
        while len(part := np.fromiter(islice(matches, 1 << 20), np.int32)):
            ends, found = part[::2], part[1::2]
            longest[ends - self.lengths[found] + 1] = found
        return longest

    def tokens(self, text: str, place: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """The token that starts at each character, or -1, for the words from ``place`` up to ``stop``.

        Each step tries one token in every unfinished word. Where none is left to try, the word steps back.
        """
        longest = self.longest_matches(text)
        chosen = np.full(len(text), -1, np.int32)
        arrived = np.full(len(text), self.unknown, np.int32)  # the token that ends before each place
        failed = np.zeros(len(text), bool)
        token = longest[place]
        while len(place):
            end = place + self.lengths[token]
            fits = self.compatible(arrived[place], token) & ~failed[end]
            chosen[place[fits]] = arrived[end[fits]] = token[fits]
            place, token = np.where(fits, end, place), np.where(fits, longest[end], self.shorter[token])
            while len(stuck := np.flatnonzero(token < 0)):
                failed[place[stuck]] = True
                dropped = arrived[place[stuck]]
                place[stuck] -= self.lengths[dropped]
                chosen[place[stuck]] = -1
                token[stuck] = self.shorter[dropped]
            going = place < stop
            if not going.all():
                place, stop, token = place[going], stop[going], token[going]
        return chosen

    def encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; all are encoded as lines of one text, since no token spans a line end."""
        text = "\n".join([*words, ""])
        line_ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
        line_starts = np.concatenate(([0], line_ends + 1))
        chosen = self.tokens(text, line_starts[:-1], line_ends)
        starts = np.flatnonzero(chosen >= 0)
        ids = chosen[starts]
        unknown = ids == self.unknown
        in_bytes = [text[i].encode("utf-8", "replace") for i in starts[unknown].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = list(map(len, in_bytes))
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.searchsorted(starts, line_starts)] * ids.itemsize
        ids = np.repeat(ids, sizes)
        ids[np.repeat(unknown, sizes)] = self.byte_ids[np.frombuffer(b"".join(in_bytes), np.uint8)]
        packed = ids.tobytes()
        return (packed[a:b] for a, b in pairwise(ends.tolist()))

    def encode(self, texts: Iterable[str | None]) -> Iterator[np.ndarray]:
        """Ids of each text, the end id last."""
        end, block, held = np.int32(self.end).tobytes(), [], 0

        def encoded() -> Iterator[np.ndarray]:
            table = self.table.ids_of(block)
            return (np.frombuffer(b"".join(map(table.__getitem__, words)) + end, np.int32) for words in block)

        for text in texts:
            block.append(self.words.findall(SPACE + text.replace(" ", SPACE)) if text else [])
            held += len(text or "")
            if held > BLOCK_CHARS:
                yield from encoded()
                block, held = [], 0
        yield from encoded()


def _model(path: str) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_file=path)


@lru_cache(1)
def codec(model_file: str) -> PieceCodec:
    """The codec of a model file, built once in each Python worker."""
    return PieceCodec(_model(model_file))


@lru_cache(1)
def decoder(model_file: str) -> PieceDecoder:
    """The decoder alone, which needs much less memory."""
    return PieceDecoder(_model(model_file))


def _in_blocks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose texts have about ``BLOCK_CHARS`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    edges = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_CHARS)) + 1
    yield from (batch.slice(a, b - a) for a, b in pairwise([0, *edges.tolist(), len(sizes)]) if a < b)


def encode_pieces(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
                  decoded: str | None = None) -> DataFrame:
    """``docs`` with one more column: the ids of its texts, an end id last.

    With ``decoded`` another column holds the texts that the ids stand for, made in the same pass. Columns of these
    names are replaced.
    """
    kept = [c for c in docs.columns if c not in (ids, decoded)]
    source = docs.withColumn(_TEXT, F.col(text)).select(*kept, _TEXT)
    fields = [*source.drop(_TEXT).schema.fields, StructField(ids, ArrayType(IntegerType()))]
    fields += [StructField(decoded, StringType())] if decoded else []

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for rows in chain.from_iterable(_in_blocks(batch, _TEXT) for batch in batches):
            found = list(pieces.encode(rows[_TEXT].to_pylist()))
            ends = np.cumsum([0, *map(len, found)])
            columns = [*(rows[c] for c in kept), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))]
            columns += [pa.array(map(pieces.decode, found), pa.string())] if decoded else []
            yield pa.RecordBatch.from_arrays(columns, names=[field.name for field in fields])

    return source.mapInArrow(encode, StructType(fields))


def decoded_text(ids: Column, model_file: str) -> Column:
    """The texts that columns of ids stand for; null ids give an empty text."""

    @F.arrow_udf("string")
    def decode(rows: pa.Array) -> pa.Array:
        values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        return pa.array([decoder(model_file).decode(values[a:b]) for a, b in pairwise(ends)], pa.string())

    return decode(F.coalesce(ids, F.array().cast("array<int>")))


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digest of each document's ids and of the text decoded from them."""
    model_file = tokenizer_file(MODEL, tokenizer_dir)
    encoded = encode_pieces(read_documents(spark, data_dir), model_file, decoded="decoded")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          hex_sha256(F.concat_ws(" ", F.col("ids").cast("array<string>"))).alias("ids_sha256"),
                          hex_sha256("decoded").alias("decoded_sha256"))
