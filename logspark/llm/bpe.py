"""Byte-pair encoding and decoding of whole texts.

Texts are cut into words, and each distinct word is encoded once.  The symbols
of many words lie in one flat array.  A round looks up all neighbouring pairs
at once, by binary search over the sorted pairs that the vocabulary can merge,
and merges the lowest-ranked pair of every word; words without any are done.

Token ids are stored as little-endian unsigned 32-bit integers in a binary
column, the layout that training jobs map into memory.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from logspark.llm.tokens import BATCH_CHARS, batches_by_size, cuts_before_spaces, spaced_pieces

#: Where byte-level vocabularies cut a text into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes that the pieces of text may take whose ids a worker remembers, each counted with its place in the table.
REMEMBERED, PLACE_BYTES = 64_000_000, 160
#: Rows and characters that a worker encodes at once.
STEP_ROWS, STEP_CHARS = 1000, BATCH_CHARS // 2
#: Bytes that are merged in one flat array, and the longest word that takes part.
FLAT_BYTES, FLAT_WORD = 1 << 19, 2_000
_NONE = np.iinfo(np.int32).max


def byte_letters() -> dict[str, int]:
    """The printable character by which vocabulary files write each byte: itself, or the next one from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}


def gather(pool: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``pool[start : start + length]``, one after another."""
    ends = np.cumsum(lengths)
    if not len(ends) or not ends[-1]:
        return pool[:0]
    return pool[np.arange(ends[-1]) + np.repeat(starts - (ends - lengths), lengths)]


def held_bytes(pieces: Iterable[str]) -> int:
    """About how much memory it takes to remember these pieces."""
    return sum(PLACE_BYTES + len(p) for p in pieces)


class Codec:
    """A byte-level vocabulary read from the content of a tokenizers ``.json`` file."""

    def __init__(self, content: bytes):
        spec = json.loads(content)
        if not cuts_before_spaces(spec) or spec["model"]["type"] != "BPE":
            raise ValueError("the file does not describe a plain byte-level BPE tokenizer")
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        letters = byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        strings = {i: bytes(letters[c] for c in t) for t, i in vocab.items()}
        strings |= {i: t.encode() for t, i in self.special.items()}
        self.size = max(strings) + 1
        ordered = [strings.get(i, b"") for i in range(self.size)]
        self.token_lengths = np.array([len(t) for t in ordered], np.int64)
        self.token_starts = np.cumsum(self.token_lengths) - self.token_lengths
        self.token_bytes = np.frombuffer(b"".join(ordered), np.uint8)
        self.of_byte = np.zeros(256, np.int64)
        for c, b in letters.items():
            self.of_byte[b] = vocab[c]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.pair_keys, self.pair_ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.ranks: dict[int, int] | None = None
        self.cut = regex.compile("|".join(map(regex.escape, self.special))) if self.special else None
        self.words = regex.compile(WORDS)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.known_bytes = 0
        self.pool, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, one after another, and how many each has."""
        ids, counts = [np.zeros(0, np.uint32)], [np.zeros(0, np.int64)]
        start = size = 0
        for end, word in enumerate([*words, None]):
            long = word is not None and len(word) > FLAT_WORD
            if start < end and (word is None or long or size + len(word) > FLAT_BYTES):
                found = self.merge_flat(words[start:end])
                ids.append(found[0])
                counts.append(found[1])
                start, size = end, 0
            if long:
                ids.append(self.merge_long(word))
                counts.append(np.array([len(ids[-1])]))
                start = end + 1
            elif word is not None:
                size += len(word)
        return np.concatenate(ids), np.concatenate(counts)

    def merge_long(self, word: bytes) -> np.ndarray:
        """The ids of one long word.  A heap holds its pairs by rank, and a merge adds only the two pairs around it."""
        if self.ranks is None:
            self.ranks = dict(zip(self.pair_keys.tolist(), self.pair_ranks.tolist()))
        ranks, size, merged = self.ranks, self.size, self.merged
        symbols = self.of_byte[np.frombuffer(word, np.uint8)].tolist()
        end = len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        pairs = [(rank, i) for i in range(end - 1) if (rank := ranks.get(symbols[i] * size + symbols[i + 1])) is not None]
        heapify(pairs)
        while pairs:
            rank, i = heappop(pairs)
            j = after[i]
            # Entries whose symbols have changed since are out of date.
            if symbols[i] < 0 or j == end or ranks.get(symbols[i] * size + symbols[j]) != rank:
                continue
            symbols[i], symbols[j] = int(merged[rank]), -1
            after[i] = k = after[j]
            if k < end:
                before[k] = i
                if (rank := ranks.get(symbols[i] * size + symbols[k])) is not None:
                    heappush(pairs, (rank, i))
            if (h := before[i]) >= 0 and (rank := ranks.get(symbols[h] * size + symbols[i])) is not None:
                heappush(pairs, (rank, h))
        return np.array([s for s in symbols if s >= 0], np.uint32)

    def merge_flat(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_words``, in rounds over all words at once."""
        sizes = np.array([len(w) for w in words], np.int64)
        symbols = self.of_byte[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        done_ids, done_owners = [], []
        while len(symbols):
            keys = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
            usable = (self.pair_keys[at] == keys) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(usable, self.pair_ranks[at], _NONE), _NONE)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            widths = np.diff(np.append(first, len(owner)))
            lowest = np.repeat(np.minimum.reduceat(ranks, first), widths)
            over = lowest == _NONE
            done_ids.append(symbols[over])
            done_owners.append(owner[over])
            merge = (ranks == lowest) & ~over
            # In a run such as "aaaa" pairs overlap: from the left, every second one merges.
            places = np.arange(len(merge))
            run_start = np.maximum.accumulate(np.where(merge, 0, places + 1))
            merge &= (places - run_start) % 2 == 0
            symbols[merge] = self.merged[ranks[merge]]
            stay = ~over
            stay[1:] &= ~merge[:-1]
            symbols, owner = symbols[stay], owner[stay]
        if not done_ids:
            return np.zeros(0, np.uint32), sizes
        owners = np.concatenate(done_owners)
        order = np.argsort(owners, kind="stable")
        return np.concatenate(done_ids)[order].astype(np.uint32), np.bincount(owners, minlength=len(words))

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces of text and remember their ids."""
        words: dict[str, int] = {}
        of_pieces: list[list[int]] = []
        for piece in pieces:
            parts = []
            at = 0
            for m in self.cut.finditer(piece) if self.cut and self.cut.search(piece) else ():
                parts += [words.setdefault(w, len(words)) for w in self.words.findall(piece[at : m.start()])]
                parts.append(-1 - self.special[m[0]])
                at = m.end()
            parts += [words.setdefault(w, len(words)) for w in self.words.findall(piece[at:] if at else piece)]
            of_pieces.append(parts)
        ids, counts = self.encode_words([w.encode() for w in words])
        counts = np.append(counts, np.ones(len(self.special), np.int64)).astype(np.int64)
        starts = np.cumsum(counts) - counts
        specials = {-1 - i: len(words) + k for k, i in enumerate(self.special.values())}
        ids = np.append(ids, np.fromiter(self.special.values(), np.uint32, len(self.special)))
        flat = np.array([specials.get(p, p) for parts in of_pieces for p in parts], np.int64)
        sizes = np.array([len(p) for p in of_pieces], np.int64)
        ends = np.append(0, np.cumsum(counts[flat]))[np.cumsum(sizes)] if len(flat) else np.zeros(len(sizes), np.int64)
        lengths = np.diff(np.append(0, ends))
        self.known_bytes += held_bytes(pieces)
        self.known.update(zip(pieces, range(len(self.known), len(self.known) + len(pieces))))
        self.starts = np.append(self.starts, len(self.pool) + ends - lengths)
        self.lengths = np.append(self.lengths, lengths)
        self.pool = np.append(self.pool, gather(ids, starts[flat], counts[flat]))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        pieces: list[str] = []
        ends = []
        for text in texts:
            first, *rest = spaced_pieces(text)
            pieces.append(first)
            pieces += [f" {p}" for p in rest]
            ends.append(len(pieces))
        new = set(pieces) - self.known.keys()
        if self.known_bytes + held_bytes(new) > REMEMBERED:
            self._forget()
            new = set(pieces)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))
        lengths = self.lengths[at]
        data = gather(self.pool, self.starts[at], lengths).astype("<u4").tobytes()
        cuts = (4 * np.append(0, np.cumsum(lengths))[[0, *ends]]).tolist()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def decode(self, ids: bytes) -> str:
        """The text of such ids; bytes that are not valid UTF-8 become U+FFFD."""
        numbers = np.frombuffer(ids, "<u4")
        return gather(self.token_bytes, self.token_starts[numbers], self.token_lengths[numbers]).tobytes().decode(
            "utf-8", "replace")


def _read(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_bpe(text: Column, tokenizer: str) -> Column:
    """The token ids of each text, as binary; empty for a null or empty text.

    ``tokenizer`` is the path of a byte-level BPE vocabulary in the tokenizers
    library's ``.json`` format, read by the calling process.  Ids equal that library's, without any
    added at the ends; strings of special tokens inside texts become these tokens.
    """
    content = _read(tokenizer)

    @F.arrow_udf("binary")
    def encode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(content)
        for column in columns:
            found: list[bytes] = []
            for texts in batches_by_size(column.to_pylist(), BATCH_CHARS):
                found += codec.encode(texts)
            yield pa.array(found, pa.binary())

    return encode(F.coalesce(text, F.lit("")))


def encode_and_decode(text: Column, tokenizer: str) -> Column:
    """The struct ``(ids, decoded)``: token ids as ``encode_bpe`` gives them, and the text that they decode to.

    One worker does both with one vocabulary.
    """
    return F.arrow_udf(_round_trip(_read(tokenizer)), "ids binary, decoded string")(F.coalesce(text, F.lit("")))


def _round_trip(content: bytes) -> Callable[[Iterator[pa.Array]], Iterator[pa.Array]]:
    def run(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(content)
        for column in columns:
            # Each step's rows leave at once, so that a worker never holds the results of a whole batch.
            for start in range(0, len(column), STEP_ROWS):
                for texts in batches_by_size(column.slice(start, STEP_ROWS).to_pylist(), STEP_CHARS):
                    ids = codec.encode(texts)
                    yield pa.StructArray.from_arrays(
                        [pa.array(ids, pa.binary()), pa.array(map(codec.decode, ids), pa.string())], ["ids", "decoded"])
    return run


def decode_bpe(ids: Column, tokenizer: str) -> Column:
    """The texts of columns that ``encode_bpe`` made; null ids give an empty text."""
    content = _read(tokenizer)

    @F.arrow_udf("string")
    def decode(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(content)
        for column in columns:
            yield pa.array([codec.decode(x or b"") for x in column.to_pylist()], pa.string())

    return decode(ids)
