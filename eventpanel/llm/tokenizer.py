"""Encode text with the ``tokenizers`` library, using a per-task cache to avoid re-encoding repeated words."""

import os
import string
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from eventpanel.llm.arrays import (
    binary_array,
    flatten_lists,
    list_array,
    lengths_to_offsets,
)
from eventpanel.llm.texts import release_memory, iter_text_blocks

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_CACHE_SIZE = 1_000_000
WORDS_PER_STRING = 256
STRINGS_PER_CALL = 32

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
UNICODE_SPACE_BYTES = b"\x80\x81\x9a\xa0\xc2"


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file; by default that of ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    It travels with the tasks, so only the machine that submits the job needs the file.
    """
    return Path(
        path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text(encoding="utf-8")


def encode_blocks(
    batches: Iterable[pa.RecordBatch], tokenizer_json: str, end_id: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield each block of a task's rows, its token ids with ``end_id`` appended to each text, and the text offsets."""
    # Each task has one core, and every extra tokenizer thread would allocate its own memory.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = None
    for block in iter_text_blocks(batches):
        encoder = encoder or TextEncoder(tokenizer_json)
        ids, offsets = encoder.encode(block["text"].to_pylist())
        yield block, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )
    del encoder
    release_memory()


class TextEncoder:
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    A byte-level BPE never merges across words, so a text's ids are the concatenation of its words' ids, which can be
    cached. Other tokenizers fall back to encoding full texts. Truncation and padding are always disabled.
    """

    def __init__(
        self, tokenizer_json: str, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = (
            _token_bytes(self._tokenizer)
            if _supports_per_word_encoding(self._tokenizer)
            else None
        )
        self._remembered_words = remembered_words
        self._known_words = pa.array([], pa.large_binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of the UTF-8 texts, and each text's offset into them."""
        if self._token_bytes is None:
            return self._ask_library(texts)
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        is_boundary = _find_word_boundaries(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(word_offsets, data).dictionary_encode()
        ids, id_offsets = flatten_lists(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words. The cache keeps the first words seen, as they tend to be common."""
        positions = (
            pc.index_in(self._known_words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_words) + np.arange(
            len(new_words)
        )
        all_ids = pa.concat_arrays([self._known_ids, self._encode_words(new_words)])
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            : self._remembered_words
        ]
        self._known_ids = all_ids[: self._remembered_words]
        return all_ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Concatenate words where their boundaries are preserved, encode them, and split the ids by byte length."""
        data = b"".join(words.to_numpy(zero_copy_only=False))
        offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        split_offsets = offsets[
            ~_find_word_boundaries(data)[offsets]
            | (np.arange(len(offsets)) % WORDS_PER_STRING == 0)
        ]
        ids, _ = self._ask_library(
            [data[start:end] for start, end in pairwise(split_offsets.tolist())]
        )
        return list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )

    def _ask_library(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        id_chunks, lengths = [np.empty(0, np.int32)], []
        for start in range(0, len(texts), STRINGS_PER_CALL):
            strings = [
                text.decode() for text in texts[start : start + STRINGS_PER_CALL]
            ]
            ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    strings, add_special_tokens=False
                )
            ]
            id_chunks.append(np.fromiter(chain.from_iterable(ids), np.int32))
            lengths.extend(map(len, ids))
        return np.concatenate(id_chunks), lengths_to_offsets(lengths)


def _find_word_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the offsets where a byte-level BPE is guaranteed to split, regardless of context.

    It always splits before a space or newline that follows non-whitespace, and before punctuation after a letter.
    """

    def is_in(members: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in members for byte in range(256))), bool
        )

    is_non_space = is_in(bytes(range(0x21, 0x100))).copy()
    is_non_space[1:] &= ~(
        is_in(UNICODE_SPACE_BYTES)[:-1] & (np.frombuffer(data, np.uint8)[1:] >= 0x80)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_in(b" \n")[1:] & is_non_space[:-1]
    is_boundary[1:-1] |= (
        is_in(b".,;:!?")[1:] & is_in(string.ascii_letters.encode())[:-1]
    )
    return is_boundary


def _supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
        and not any(
            token.lstrip
            or token.rstrip
            or token.single_word
            or _may_cross_word_boundary(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
    )


def _may_cross_word_boundary(token: str) -> bool:
    return any(character.isspace() or character in ".,;:!?" for character in token)


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    vocabulary = tokenizer.get_vocab()
    byte_lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    byte_lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        byte_lengths[token_id] = len(token.content.encode())
    return byte_lengths
