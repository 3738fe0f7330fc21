"""Encode text as token ids using a pretrained tokenizer from the ``tokenizers`` library."""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from revisory.llm.corpus import slice_by_budget

# Ids are stored as binary values of little-endian unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_SLICE_BYTES = 4 * 1024 * 1024
_REMEMBERED_BYTES = 48 * 1024 * 1024
_WHITESPACE_PROBE_TEXT = " It's one,  two\tThree\n\n4 5\r\n\x0b\x0cé - end. "


def token_ids(text: Column, tokenizer_file: str, end_id: int) -> Column:
    """Return the token ids of the full text, which must not be null, followed by ``end_id``.

    The tokenizer file is read on the driver and broadcast. Python workers reuse broadcast values
    across tasks, so the encoder is cached in the broadcast value and built once per worker.
    """
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    broadcast = SparkContext.getOrCreate().broadcast({"definition": definition})
    suffix = np.array(end_id, TOKEN_ID_DTYPE).tobytes()

    @F.arrow_udf("binary")
    def tokenize(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = TokenEncoder(broadcast.value["definition"])
        encoder = broadcast.value["encoder"]
        for batch in batches:
            for texts in slice_by_budget(batch, pc.binary_length(batch), _SLICE_BYTES):
                yield pa.array(
                    [ids.tobytes() + suffix for ids in encoder.encode(texts)],
                    pa.binary(),
                )

    return tokenize(text)


class TokenEncoder:
    """Encodes text to the tokenizer's ids, without special tokens, padding or truncation.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In
    that case each distinct word is tokenized once and cached, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        per_word_ids = np.concatenate(
            [self._whole(word) for word in _WHITESPACE_PROBE_TEXT.split()]
        )
        self._drops_spacing = np.array_equal(
            self._whole(_WHITESPACE_PROBE_TEXT), per_word_ids
        )
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        if not self._drops_spacing:
            return [self._whole(text.as_py()) for text in texts]
        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            self._forget()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        text_ends = ids.offsets.to_numpy()[words.offsets.to_numpy()[1:-1]]
        return np.split(
            ids.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False), text_ends
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of the given distinct words, tokenizing and caching any misses."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = map(
            self._of_words, slice_by_budget(misses, pc.binary_length(misses), 16_384)
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _forget(self) -> None:
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _whole(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def _of_words(self, words: pa.Array) -> pa.ListArray:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return pa.ListArray.from_arrays(offsets, pa.array(encoding.ids, pa.uint32()))
