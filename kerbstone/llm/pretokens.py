"""Pre-tokenization of Arrow text batches, so each distinct pre-token is tokenized only once."""

import os
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.llm.batches import BATCH_BYTES, limit_arrow_batch_size
from kerbstone.llm.text import text_or_empty

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Takes the previous, current and next byte at each position and returns a mask of pre-token starts.
# The next byte is 0 at the end of a text.
BoundaryRule = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens for a batch of texts.

    `codes[bounds[i]:bounds[i + 1]]` holds the indices into `distinct` for text i.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"name the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def map_texts(
    docs: DataFrame,
    mapper_factory: Callable[[], Callable[[pa.Array], dict]],
    output_schema: str,
) -> DataFrame:
    """Apply a mapper to each batch of texts, returning `doc_id` and the `output_schema` columns.

    `mapper_factory` is called once per task to create the mapper. Invalid UTF-8 bytes are
    converted to the Unicode replacement character before mapping.
    """

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mapper = mapper_factory()
        for batch in batches:
            for chunk in _split_batch(batch):
                yield pa.record_batch(
                    {"doc_id": chunk["doc_id"], **mapper(chunk["text"])}
                )
                # Workers are reused across tasks, and Arrow would otherwise retain freed memory.
                pa.default_memory_pool().release_unused()

    texts = docs.select(
        F.col("doc_id").cast("bigint"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    return limit_arrow_batch_size(texts).mapInArrow(
        map_batches, f"doc_id bigint, {output_schema}"
    )


def pretokenize(texts: pa.Array, boundary_rule: BoundaryRule) -> PreTokens:
    """Split non-null texts into pre-tokens by `boundary_rule`, without copying or dropping bytes."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]

    next_bytes = np.roll(data, -1)
    next_bytes[offsets[offsets > 0] - 1] = 0
    is_start = np.append(boundary_rule(np.roll(data, 1), data, next_bytes), True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)

    encoded = pa.LargeStringArray.from_buffers(
        len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
    ).dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    return PreTokens(encoded.dictionary, encoded.indices.to_numpy(), bounds)


def as_strings(texts: pa.Array) -> list[str]:
    """Convert a string array to a list via NumPy, which is ten times as fast as `to_pylist`."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is True for each byte in `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield chunks of about BATCH_BYTES of text, even if the session uses larger batches."""
    lengths = pc.binary_length(batch["text"]).to_numpy()
    chunk_ids = (np.cumsum(lengths) - lengths) // BATCH_BYTES
    chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1))
    for start, end in pairwise([*chunk_starts, batch.num_rows]):
        yield batch.slice(start, end - start)
