"""Words of many texts as whole arrays of numbers, for work inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def translated(texts: pa.Array, table: np.ndarray) -> pa.Array:
    """``texts`` with every byte replaced by its entry in ``table``."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.array([], np.uint8)
    return pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(table[held]))


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The distinct words, the number of each word in turn, and where texts start.

    Words are separated by ASCII white space. The last start is the end.
    """
    split = pc.ascii_split_whitespace(texts)
    coded = split.flatten().dictionary_encode()
    filled = pc.binary_length(coded.dictionary).to_numpy() > 0
    numbers = coded.indices.to_numpy()
    kept = filled[numbers] if len(filled) else np.zeros(0, bool)
    upto = np.concatenate([[0], np.cumsum(kept)])
    return coded.dictionary, numbers[kept], upto[split.offsets.to_numpy() - split.offsets[0].as_py()]
