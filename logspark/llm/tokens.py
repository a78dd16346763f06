"""Token counts, as a tokenizer's own library gives them.

Only lengths leave the Python workers.  Byte-level tokenizers never join a
non-space character with a space after it, so texts are cut there: a long text
becomes many short pieces, and a piece that occurs often is encoded once.  The
pieces go to the library in batches of similar byte size.  Texts for any other
tokenizer are encoded whole.
"""

import json
import re
from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_CHARS = 1 << 20
#: Pieces whose lengths a worker remembers.
REMEMBERED = 400_000
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_SAFE = re.compile(r"(?<=\S)(?= )")


def spaced_pieces(text: str) -> list[str]:
    """Cut a text before each space that follows a non-space character, and leave that space out.

    A piece cut at another space would change the tokens, so such a space stays
    inside its piece.
    """
    if _SPACE_AFTER_SPACE.search(text) is None:
        return text.split(" ")
    first, *rest = _SAFE.split(text)
    return [first, *(p[1:] for p in rest)]


def batches_by_size(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive texts in batches of up to ``limit`` characters, or a single longer one."""
    at = 0
    while at < len(texts):
        end, size = at, 0
        while end < len(texts) and (end == at or size + len(texts[end]) <= limit):
            size += len(texts[end])
            end += 1
        yield texts[at:end]
        at = end


def _library(path: str, content: bytes) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function from texts to token counts, and whether texts may be cut before spaces."""
    if path.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=content)
        return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)], False
    import os

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encode = lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    return encode, cuts_before_spaces(json.loads(content))


def cuts_before_spaces(spec: dict) -> bool:
    """Whether a tokenizer file describes one that always cuts between a non-space character and a space."""
    before = spec.get("pre_tokenizer") or {}
    return (before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]
            and spec.get("normalizer") is None
            and not any(t["lstrip"] or t["rstrip"] or " " in t["content"] for t in spec.get("added_tokens", [])))


def token_lengths(count: Callable[[list[str]], list[int]], cut: bool) -> Callable[[list[str]], list[int]]:
    """A function from texts to token counts that asks ``count`` for each distinct piece once."""

    def counted(texts):
        return chain.from_iterable(map(count, batches_by_size(texts)))

    if not cut:
        return lambda texts: list(counted(texts))
    known: dict[str, int] = {}

    def lengths(texts: list[str]) -> list[int]:
        pieces = [spaced_pieces(t) for t in texts]
        new = list(set().union(*(islice(p, 1, None) for p in pieces)) - known.keys())
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(set().union(*(islice(p, 1, None) for p in pieces)))
        known.update(zip(new, counted([f" {p}" for p in new])))
        firsts = counted([p[0] for p in pieces])
        return [n + sum(map(known.__getitem__, islice(p, 1, None))) for n, p in zip(firsts, pieces)]

    return lengths


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", into: str = "n_tokens") -> DataFrame:
    """Add ``into``: the number of tokens of each whole text, without any added at its ends.

    ``tokenizer`` is the path of a ``.json`` file for the tokenizers library or
    a ``.model`` file for sentencepiece; the calling process reads it and Spark sends its content
    to the workers.  Strings of special tokens inside texts are handled as the
    library does by default.  A null text counts as empty and has 0 tokens.
    A column called ``into`` is replaced.
    """
    with open(tokenizer, "rb") as f:
        content = f.read()

    @F.arrow_udf("long")
    def lengths(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        of = token_lengths(*_library(tokenizer, content))
        for column in columns:
            found: list[int] = []
            for texts in batches_by_size(column.to_pylist(), 4 * BATCH_CHARS):
                found += of(texts)
            yield pa.array(found, pa.int64())

    return docs.withColumn(into, lengths(F.coalesce(F.col(text), F.lit(""))))
