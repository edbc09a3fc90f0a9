"""Byte-level pre-tokenization and dictionary encoding, so each distinct word in a batch is processed only once."""

from __future__ import annotations

import os
import string

import numpy as np
import pyarrow as pa

from winnowry.llm.batches import to_list_array

# Standard byte-level BPE pre-tokenization pattern: contractions, letters, digits, other symbols and whitespace.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"

_IS_LETTER = bytes(chr(byte) in string.ascii_letters for byte in range(256))
_IS_OTHER_ASCII = bytes(byte < 0x80 and not _IS_LETTER[byte] for byte in range(256))
_IS_VISIBLE = bytes(
    byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)
)


def get_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def dictionary_encode_chunks(texts: pa.Array) -> tuple[pa.StringArray, pa.ListArray]:
    """Split non-null texts into chunks and return the distinct chunks and each text's dictionary indices.

    A chunk is usually one word matched by :data:`WORD_PATTERN`, occasionally several. Texts are split only at
    word boundaries that hold in any context: between an ASCII letter and an ASCII non-letter, and before a space
    followed by a visible character. Splitting the chunks therefore yields the same words as splitting the text.
    """
    texts = texts.cast(pa.string())
    _, offsets, values = texts.buffers()
    text_offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    data = values[text_offsets[0] : text_offsets[-1]].to_pybytes()
    text_offsets = text_offsets - text_offsets[0]

    def match_bytes(lookup_table: bytes) -> np.ndarray:
        return np.frombuffer(data.translate(lookup_table), bool)

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (np.frombuffer(data, np.uint8)[:-1] == ord(" ")) & match_bytes(
        _IS_VISIBLE
    )[1:]
    # The lookahead from a text's last byte must not cross into the next text.
    is_boundary[text_offsets - 1] = False
    is_boundary[1:-1] |= match_bytes(_IS_LETTER)[:-1] & match_bytes(_IS_OTHER_ASCII)[1:]
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return chunks.dictionary, to_list_array(
        chunks.indices, np.searchsorted(boundaries, text_offsets)
    )


def expand_indices(indices: pa.ListArray, lists: pa.ListArray) -> pa.ListArray:
    """Replace each index with the corresponding entry of ``lists`` and flatten the result within each row."""
    selected = lists.take(indices.values)
    return to_list_array(
        selected.values, selected.offsets.to_numpy()[indices.offsets.to_numpy()]
    )
