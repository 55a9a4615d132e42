"""Apply a byte-level BPE tokenizer from the ``tokenizers`` library to batches of texts."""

import string
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tweetlens.llm import chunks
from tweetlens.llm.arrays import to_list_array, list_offsets, offsets

_MAX_CACHED_CHUNKS = 1 << 19
_MAX_CACHED_CHUNK_LENGTH = 64
_CHUNKS_PER_CALL = 1000


def _supports_chunked_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer always splits where :func:`chunks.cut` does and maps each byte to one character."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            token.content.isascii() and token.content.split() == [token.content]
            for token in added_tokens
        )
    )


class BatchEncoder:
    """Encode batches of texts, caching token ids per word when doing so does not change the tokenizer's output."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._word_by_word = _supports_chunked_encoding(self._tokenizer)
        added_token_chars = "".join(
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        self._punctuation = bytes(
            ord(char) for char in string.punctuation if char not in added_token_chars
        )
        self._known: dict[bytes, bytes] = {}

    def _ids(self, *texts: bytes) -> list[int]:
        """Encode each text separately and return the concatenated token ids."""
        decoded = [text.decode() for text in texts]
        return self._tokenizer.encode_batch_fast(
            [decoded], is_pretokenized=True, add_special_tokens=False
        )[0].ids

    def _segment(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Map each word to its packed token ids, using token byte lengths to recover the word boundaries."""
        id_batches = (
            self._ids(*words[i : i + _CHUNKS_PER_CALL])
            for i in range(0, len(words), _CHUNKS_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_batches), np.int32)
        token_offsets = offsets(self._token_bytes[ids]).searchsorted(
            offsets([len(word) for word in words])
        )
        byte_offsets = (ids.itemsize * token_offsets).tolist()
        packed_ids = ids.tobytes()
        return {
            word: packed_ids[start:stop]
            for word, start, stop in zip(words, byte_offsets, byte_offsets[1:])
        }

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens. Texts must be valid UTF-8."""
        if not self._word_by_word:
            return pa.array(
                [self._ids(text) for text in texts.to_pylist()], pa.list_(pa.int32())
            )
        words = chunks.cut(texts, self._punctuation)
        dict_encoded = words.flatten().dictionary_encode()
        unique_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._known.get, unique_words))
        new_entries = self._segment(
            [word for word, ids in zip(unique_words, cached_ids) if ids is None]
        )
        packed_ids = [
            ids or new_entries[word] for word, ids in zip(unique_words, cached_ids)
        ]
        cacheable_entries = (
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= _MAX_CACHED_CHUNK_LENGTH
        )
        self._known.update(
            islice(cacheable_entries, _MAX_CACHED_CHUNKS - len(self._known))
        )
        ids = np.frombuffer(b"".join(packed_ids), np.int32)
        lookup_table = to_list_array(
            offsets(list(map(len, packed_ids))) // ids.itemsize, ids
        )
        return chunks.gather_token_ids(
            to_list_array(list_offsets(words), dict_encoded.indices), lookup_table
        )
