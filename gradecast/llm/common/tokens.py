"""Count tokens with a byte-level BPE vocabulary."""

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from gradecast.llm.common.arrays import (
    split_batches_by_size,
    flat_bytes,
    counts_to_offsets,
)
from gradecast.sources import folders

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
BATCH_BYTES = 4 * 1024 * 1024

# Pre-tokenization regex for these vocabularies. No token spans two pre-tokens.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the tokenizer of a ``.tiktoken`` rank file, by default one in ``TOKENIZER_DIR``."""
    path = (
        path
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{DEFAULT_VOCABULARY}"
    )
    vocab_text = folders.read_marker(spark, path)
    if vocab_text is None:
        raise FileNotFoundError(f"There is no vocabulary at {path}.")
    entries = map(str.split, vocab_text.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    encoding = tiktoken.Encoding(
        path, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return spark.sparkContext.broadcast(encoding)


class PieceSizes(NamedTuple):
    """Piece sizes flattened across all texts, with the offset of each text's first piece."""

    n_chars: np.ndarray
    n_tokens: np.ndarray
    offsets: np.ndarray


def measure_pieces(texts: pa.Array, encoding: tiktoken.Encoding) -> PieceSizes:
    """Split texts into pieces of whole pre-tokens, and encode each distinct piece once.

    A piece ends where a space or line feed follows a visible character. This is always a pre-token
    boundary, and neither side affects how the other is split, so per-piece counts sum exactly.
    """
    data, offsets = flat_bytes(texts)
    # Flag the last byte of each visible ASCII character and each character from U+00C0 to U+07FF.
    is_visible = (data > 0x20) & (data < 0x80)
    is_visible[1:] |= data[:-1] >= 0xC3
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((data[1:] == 0x20) | (data[1:] == 0x0A))
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)

    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(boundaries) - 1, buffers
    ).dictionary_encode()
    encoded = map(encoding.encode_ordinary, pieces.dictionary.to_pylist())
    n_tokens = np.fromiter(map(len, encoded), np.int32)
    n_chars = pc.utf8_length(pieces.dictionary).to_numpy().astype(np.int32)
    indices = pieces.indices.to_numpy()
    return PieceSizes(
        n_chars[indices], n_tokens[indices], np.searchsorted(boundaries, offsets)
    )


def token_count(text: Column, tokenizer: Broadcast) -> Column:
    """Return a text's exact token count, or 0 for null. Special tokens count as ordinary text."""

    @arrow_udf("long")
    def count(text_arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"text": texts}) for texts in text_arrays)
        for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
            piece_sizes = measure_pieces(batch["text"], tokenizer.value)
            yield pa.array(
                np.diff(counts_to_offsets(piece_sizes.n_tokens)[piece_sizes.offsets])
            )

    return count(coalesce(text, lit("")))
