"""Tokenization in Spark, with a cache to avoid re-encoding repeated words.

A text's token ids are packed into one binary value of little-endian unsigned 32-bit integers.
Training data loaders memory-map this format, and Spark can move it without processing each id.
"""

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tillhouse.llm.arrays import (
    slice_by_size,
    lengths_to_offsets,
    byte_lengths,
    pack_binary,
    unpack_binary,
)
from tillhouse.llm.characters import LETTER, SPACE, classify_bytes

ID_TYPE, ID_BYTES = "<u4", 4
# Per-task limits on the text encoded in one batch and on the words cached from earlier batches.
BATCH_BYTES = 8 * 2**20
MAX_CACHE_BYTES = 8 * 2**20

Encode = Callable[[pa.Array], pa.Array]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_BYTES).cast("bigint")


def _word_end_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over all ``len(data) + 1`` byte offsets that is true where a word ends."""
    classes = classify_bytes(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    before, after = classes[:-1], classes[1:]
    is_boundary[1:-1] = (before != after) & ((before == LETTER) | (after == SPACE))
    return is_boundary


class CachedWordEncoder:
    """Encodes texts word by word, calling the underlying encoder only on cache misses.

    A word ends where whitespace begins or a run of letters stops. The standard byte-level
    pre-tokenizer regex never matches or looks ahead across such a boundary, so the ids match those
    from encoding the whole text. The cache keeps the first words seen, which tend to include the
    most frequent ones.
    """

    def __init__(self, encode: Encode):
        self._encode = encode
        self._words = self._ids = pa.array([], pa.binary())

    def __call__(self, texts: pa.Array) -> pa.Array:
        words, text_offsets = self._split(texts)
        num_cached = len(self._words)
        dict_array = pa.concat_arrays([self._words, words]).dictionary_encode()
        cache_misses = dict_array.dictionary[num_cached:].cast(pa.string())
        ids = pa.concat_arrays([self._ids, self._encode(cache_misses)])
        cache_size = np.searchsorted(
            np.cumsum(byte_lengths(dict_array.dictionary)), MAX_CACHE_BYTES
        )
        self._words, self._ids = dict_array.dictionary[:cache_size], ids[:cache_size]
        values, id_offsets = unpack_binary(ids.take(dict_array.indices[num_cached:]))
        return pack_binary(values, id_offsets[text_offsets])

    @staticmethod
    def _split(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = unpack_binary(texts)
        is_boundary = _word_end_mask(data)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return pack_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)


class LibraryEncoder:
    """Wraps a Hugging Face ``tokenizers`` file, loaded once and serialized with the job.

    No special tokens are added, and special token strings in the input are encoded as plain text.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._definition = tokenizer.to_str()
        pre_tokenizer = tokenizer.pre_tokenizer
        vocabulary = tokenizer.get_vocab()
        self._token_bytes = None
        if (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and vocabulary.keys() >= set(ByteLevel.alphabet())
            and all(
                token.special for token in tokenizer.get_added_tokens_decoder().values()
            )
        ):
            # Byte-level tokens represent each byte as one character.
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def start(self) -> Encode:
        """Return a per-task function that encodes texts as ids. Nulls are treated as empty."""
        # Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True

        def encode_texts(texts: pa.Array) -> pa.Array:
            encodings = (
                tokenizer.encode(t or "", add_special_tokens=False)
                for t in texts.to_pylist()
            )
            return pa.array(
                [np.array(e.ids, ID_TYPE).tobytes() for e in encodings], pa.binary()
            )

        def encode_words(words: pa.Array) -> pa.Array:
            id_chunks = [np.zeros(0, ID_TYPE)]
            lengths = byte_lengths(words)
            for block in slice_by_size(lengths, 2**13):
                # To cut per-string overhead, keep words joined where the tokenizer will split them.
                data, offsets = unpack_binary(words[block])
                strings = pack_binary(
                    data, offsets[~_word_end_mask(data)[offsets]]
                ).cast(pa.string())
                (encoding,) = tokenizer.encode_batch_fast(
                    [strings.to_pylist()],
                    is_pretokenized=True,
                    add_special_tokens=False,
                )
                id_chunks.append(np.array(encoding.ids, ID_TYPE))
            ids = np.concatenate(id_chunks)
            return pack_binary(
                ids,
                np.searchsorted(
                    lengths_to_offsets(self._token_bytes[ids]),
                    lengths_to_offsets(lengths),
                ),
            )

        return (
            encode_texts
            if self._token_bytes is None
            else CachedWordEncoder(encode_words)
        )
