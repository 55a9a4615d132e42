"""Split texts into chunks that no token can span, and reassemble the chunks' token ids."""

import string

import numpy as np
import pyarrow as pa

from tweetlens.llm.arrays import to_list_array, list_offsets

_SPACE, _LINE_FEED = 0x20, 0x0A

# Lead bytes of UTF-8 sequences that may encode whitespace or the SentencePiece marker U+2581, by sequence length.
_TWO_BYTE_LEAD = 0xC2
_THREE_BYTE_LEADS = (0xE1, 0xE2, 0xE3)


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def cut(texts: pa.BinaryArray, punctuation: bytes = b"") -> pa.ListArray:
    """Split each text losslessly into chunks, each a word with its leading whitespace.

    Splits before a space or line feed, but only if the preceding character is guaranteed not to be whitespace.
    Also splits before any ``punctuation`` byte that follows an ASCII letter.
    """
    _, text_offsets, data = texts.buffers()
    text_offsets = np.frombuffer(
        text_offsets, np.int32, len(texts) + 1, 4 * texts.offset
    )
    data = np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]]
    text_offsets = text_offsets - text_offsets[0]

    whitespace_indices = np.flatnonzero((data == _SPACE) | (data == _LINE_FEED))
    prev1, prev2, prev3 = (
        data.take(whitespace_indices - lag, mode="clip") for lag in (1, 2, 3)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[whitespace_indices] = (
        (prev1 > _SPACE)
        & (prev2 != _TWO_BYTE_LEAD)
        & ~np.isin(prev3, _THREE_BYTE_LEADS)
    )
    if punctuation:
        punct_indices = np.flatnonzero(_byte_mask(data, punctuation))
        is_boundary[punct_indices] = _byte_mask(
            data.take(punct_indices - 1, mode="clip"), string.ascii_letters.encode()
        )
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.Array.from_buffers(
        pa.binary(),
        len(chunk_offsets) - 1,
        [None, pa.py_buffer(chunk_offsets), pa.py_buffer(data)],
    )
    return to_list_array(np.searchsorted(chunk_offsets, text_offsets), chunks)


def gather_token_ids(indices: pa.ListArray, lookup_table: pa.ListArray) -> pa.ListArray:
    """For each list of row indices, concatenate the token ids in those rows of ``lookup_table``."""
    ids_per_chunk = lookup_table.take(indices.flatten())
    return to_list_array(
        list_offsets(ids_per_chunk)[list_offsets(indices)], ids_per_chunk.flatten()
    )


def add_special_tokens(
    ids: pa.ListArray, bos_id: int | None, eos_id: int | None
) -> pa.ListArray:
    """Prepend ``bos_id`` and append ``eos_id`` to each list, skipping either if it is None."""
    value_offsets = list_offsets(ids)
    values = ids.flatten().to_numpy()
    for token_id, offset_slice in ((bos_id, slice(None, -1)), (eos_id, slice(1, None))):
        if token_id is not None:
            values = np.insert(values, value_offsets[offset_slice], token_id)
            value_offsets = value_offsets + np.arange(len(value_offsets))
    return to_list_array(value_offsets, values)
