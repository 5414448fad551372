"""Encode and decode a corpus with a BPE tokenizer.

Rows are processed independently, with no shuffle, so duplicates are preserved and empty input gives
empty output. Output columns overwrite existing columns of the same name.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgauge.llm.batches import map_texts, slice_by_size, with_struct_fields
from shopgauge.llm.bpe_file import BpeFile
from shopgauge.llm.bpe_streams import StreamDecoder, StreamEncoder

# Number of bytes or tokens fed to the streaming encoder or decoder per call.
CHUNK_SIZE = 1 << 16


def encode_texts(
    docs: DataFrame, bpe_file: BpeFile, *, packed: bool = False, decoded: bool = False
) -> DataFrame:
    """Add the ``token_ids`` of each full ``text``, matching the ``tokenizers`` output exactly.

    No special tokens are added, but those that appear in the text are recognised. Null text is
    treated as empty, and invalid UTF-8 is decoded as U+FFFD.

    IDs are returned as an array or, if ``packed``, as a binary of little-endian 32-bit integers.
    With ``decoded``, the same pass also adds the output column of :func:`decode_tokens`.
    """
    encoder = StreamEncoder(bpe_file)
    decoder = StreamDecoder(bpe_file) if decoded else None

    def encode_row(text: bytes) -> tuple:
        packed_ids = _encode_text(encoder, text)
        ids = np.frombuffer(packed_ids, "<i4")
        result = packed_ids if packed else ids
        return (result, _decode_ids(decoder, ids)) if decoded else (result,)

    fields = (
        f"token_ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * decoded
    )
    results = map_texts(
        "text", lambda texts: list(map(encode_row, texts)), f"struct<{fields}>"
    )
    return with_struct_fields(docs, results)


def decode_tokens(
    df: DataFrame, bpe_file: BpeFile, *, readable: bool = False
) -> DataFrame:
    """Decode each ``token_ids`` array into a ``decoded`` column; see :class:`StreamDecoder`.

    A null array decodes to an empty string. Null and unknown IDs are skipped.
    """
    decoder = StreamDecoder(bpe_file, readable=readable)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slice_by_size(
                batch.value_lengths().to_numpy(), 4 * CHUNK_SIZE
            ):
                texts = [
                    _decode_ids(decoder, ids.values.to_numpy())
                    for ids in batch[row_slice]
                ]
                yield pa.array(texts, pa.string())

    non_null_ids = F.coalesce(F.array_compact("token_ids"), F.array())
    return with_struct_fields(df, F.struct(decode(non_null_ids).alias("decoded")))


def _encode_text(encoder: StreamEncoder, text: bytes) -> bytes:
    utf8_decoder = codecs.getincrementaldecoder("utf-8")(errors="replace")
    last_start = max(len(text) - 1, 0) // CHUNK_SIZE * CHUNK_SIZE
    chunks = (
        utf8_decoder.decode(text[start : start + CHUNK_SIZE])
        for start in range(0, last_start, CHUNK_SIZE)
    )
    tokens = list(map(encoder.feed, chunks))
    return b"".join(
        [*tokens, encoder.finish(utf8_decoder.decode(text[last_start:], final=True))]
    )


def _decode_ids(decoder: StreamDecoder, ids: np.ndarray) -> str:
    chunks = (
        ids[start : start + CHUNK_SIZE].tolist()
        for start in range(0, len(ids), CHUNK_SIZE)
    )
    return "".join([*map(decoder.feed, chunks), decoder.finish()])
