"""Tokenize documents and split them into pieces that fit a training sequence."""

from __future__ import annotations

import os
import struct
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import islice
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from gridhouse.llm.batches import Batches, Columns, map_batches, rebatch_by_size
from gridhouse.llm.documents import TEXT

SEQUENCE_LENGTH = 2048
END_ID = 0
# Token ids are stored as little-endian unsigned integers of this size.
ID_BYTES = 4

_REMEMBERED_WORDS = 600_000
_MAX_CACHED_WORD_LENGTH = 32
_PROBE_TEXT = "A  plain Sentence, it's\tcut\r\ninto Wordpieces.\n\n Café 12.50, (x.y)... É ".encode()


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer: str,
    capacity: int = SEQUENCE_LENGTH,
    end_id: int = END_ID,
) -> DataFrame:
    """Return one row per piece: `doc_id`, zero-based `piece`, `start` offset, `length`, `token_ids`.

    Each document's token ids are followed by `end_id`, so an empty document has one token. Only
    documents longer than `capacity` are split, into full pieces and a remainder. `tokenizer` is the
    path of a `tokenizers` file, which is only needed on the driver. See `documents` for edge cases.
    """
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer).read_text("utf-8")
    )
    packed_end_id = _pack_ids([end_id])
    piece_bytes = capacity * ID_BYTES

    def tokenize_batches(batches: Batches) -> Iterator[Columns]:
        encode = encoder(definition.value)
        for batch in rebatch_by_size(batches, "text"):
            encoded = (
                encode(text) + packed_end_id
                for text in batch["text"].cast(pa.binary()).to_pylist()
            )
            pieces = [
                (row_index, offset // piece_bytes, ids[offset : offset + piece_bytes])
                for row_index, ids in enumerate(encoded)
                for offset in range(0, len(ids), piece_bytes)
            ]
            row_indices, piece_indices, token_ids = map(list, zip(*pieces))
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "token_ids": token_ids,
            }

    texts = docs.selectExpr("bigint(doc_id) AS doc_id", f"{TEXT} AS text")
    return map_batches(
        texts, tokenize_batches, "doc_id bigint, piece int, token_ids binary"
    ).selectExpr(
        "doc_id",
        "piece",
        f"bigint(piece) * {capacity} AS start",
        f"length(token_ids) DIV {ID_BYTES} AS length",
        "token_ids",
    )


@lru_cache(maxsize=1)
def encoder(definition: str) -> Callable[[bytes], bytes]:
    """Return a function that encodes UTF-8 text as packed ids, cached per worker across tasks.

    A tokenizer that lowercases and encodes each word independently is many times faster with a word
    cache. Other tokenizers are detected by a mismatch on the probe text and encode whole texts.
    """
    cache = _WordCache(Tokenizer.from_str(definition))
    return (
        cache.by_word
        if cache.by_word(_PROBE_TEXT) == cache.whole(_PROBE_TEXT)
        else cache.whole
    )


class _WordCache(dict):
    """A bounded cache that maps words to their packed token ids."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def whole(self, text: bytes) -> bytes:
        return _pack_ids(
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
        )

    def by_word(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))

    def __missing__(self, word: bytes) -> bytes:
        if word.isalpha():
            ids = _pack_ids(
                [token.id for token in self._model.tokenize(word.lower().decode())]
            )
        elif word[-1] in b".," and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        else:
            ids = self.whole(word)
        if len(self) >= _REMEMBERED_WORDS:
            # Frequent words tend to be cached early, so evict the newer half.
            for evicted_word in list(islice(self, _REMEMBERED_WORDS // 2, None)):
                del self[evicted_word]
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids


def _pack_ids(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
