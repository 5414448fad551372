"""Score texts with a sharded n-gram model that does not need to fit on a single machine."""

from __future__ import annotations

import itertools
from collections.abc import Sequence
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from shopgauge.llm import ngram_chunks as chunks
from shopgauge.llm.batches import split_batches, slice_by_size, to_utf8_bytes
from shopgauge.llm.ngram_model import CHUNK_BYTES, NgramModel, low_footprint_settings
from shopgauge.llm.ngram_trie import ZERO_PROBABILITY_CODE, Trie, probability_table
from shopgauge.session import materialized

_SCORE_FIELDS = "n_tokens bigint, n_known bigint, base_score double, score double"
# Number of n-gram queries merged at a time, and number of those looked up in the trie per batch.
_QUERY_MERGE_SIZE = 3 << 18
_LOOKUP_BATCH_SIZE = 1 << 15


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    *,
    keep: Sequence[str] = ("doc_id",),
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Score the full ``text`` of each row of ``docs``, returning the ``keep`` columns and:

    - ``n_tokens``: the word count plus the end token; ``n_known``: how many are in the vocabulary.
    - ``base_score``: the log10 probability under a unigram model with add-one smoothing.
    - ``score``: the log10 probability under the full model. Unknown words share one probability.

    Null text is treated as empty. Duplicate rows are each scored, and empty input returns no rows.
    A ``keep`` column with the same name as a score column is replaced.

    The distinct n-grams of each chunk of texts are shuffled to the shards covering their range.
    Lookup tasks memory-map one trie at a time, and the results are cogrouped with their chunk.
    """
    score_schema = StructType.fromDDL(_SCORE_FIELDS)
    passthrough_schema = docs.select(*keep).drop(*score_schema.names).schema
    texts = docs.select(
        F.struct(*passthrough_schema.names).alias("row"),
        to_utf8_bytes("text").alias("text"),
    )
    codebook = model.codebook
    boundaries = model.boundaries
    order = model.order
    unigram_denominator = model.tokens + model.words + 1
    prob_table = probability_table(model.step)

    def encode_chunks(batches):
        for batch in split_batches(batches, "text", chunk_bytes):
            tokens = chunks.pack(codebook.encode(batch["text"], order)[None])
            rows = pa.ListArray.from_arrays([0, len(batch)], batch["row"])
            yield pa.record_batch({"rows": rows, "tokens": [tokens]})

    def generate_queries(batches):
        for batch in batches:
            for chunk_id, tokens in zip(batch["chunk"], batch["tokens"]):
                yield _build_queries(
                    chunk_id.as_py(), chunks.unpack([tokens.as_py()], 1)[0], boundaries
                )

    def run_queries(batches):
        for batch in batches:
            for shard, rows in itertools.groupby(
                batch.to_pylist(), itemgetter("shard")
            ):
                chunk_ids, payloads = zip(*map(itemgetter("chunk", "body"), rows))
                for batch_slice in slice_by_size(
                    list(map(chunks.packed_width, payloads)), _QUERY_MERGE_SIZE
                ):
                    blobs = _answer_queries(
                        model.trie(shard), payloads[batch_slice], order
                    )
                    yield _build_message_batch(
                        chunk_ids[batch_slice], [shard] * len(blobs), blobs
                    )

    def score_chunk(chunk: pa.Table, responses: pa.Table) -> pa.Table:
        tokens = chunks.unpack(chunk["tokens"].to_pylist(), 1)[0]
        lookup_results = chunks.unpack(
            responses.sort_by("shard")["body"].to_pylist(), 2 * order - 1
        )
        scores = _compute_scores(
            tokens, lookup_results, order, unigram_denominator, prob_table
        )
        columns = [*chunk["rows"][0].values.flatten(), *scores]
        return pa.table(columns, names=[*passthrough_schema.names, *score_schema.names])

    # Materialize the chunks so that queries and responses see the same chunk contents and IDs.
    chunk_schema = (
        StructType().add("rows", ArrayType(passthrough_schema)).add("tokens", "binary")
    )
    chunks_with_ids = texts.mapInArrow(encode_chunks, chunk_schema).withColumn(
        "chunk", F.monotonically_increasing_id()
    )
    with low_footprint_settings(docs.sparkSession, chunk_bytes):
        encoded = materialized(chunks_with_ids, "encoded-texts")

    message_schema = "chunk bigint, shard bigint, body binary"
    queries = encoded.select("chunk", "tokens").mapInArrow(
        generate_queries, message_schema
    )
    # Rebalancing lets Spark split the queries for a skewed shard across several tasks.
    partitioned_queries = queries.hint("rebalance", "shard").sortWithinPartitions(
        "shard"
    )
    with low_footprint_settings(docs.sparkSession, chunk_bytes):
        responses = materialized(
            partitioned_queries.mapInArrow(run_queries, message_schema), "answers"
        ).groupBy("chunk")
    output_schema = StructType(
        [*encoded.schema["rows"].dataType.elementType, *score_schema]
    )
    return (
        encoded.groupBy("chunk")
        .cogroup(responses)
        .applyInArrow(score_chunk, output_schema)
    )


def _build_message_batch(
    chunk_ids: Sequence[int], shards: Sequence[int], payloads: list[bytes]
) -> pa.RecordBatch:
    return pa.record_batch(
        {"chunk": list(chunk_ids), "shard": list(shards), "body": payloads}
    )


def _build_queries(
    chunk_id: int, tokens: np.ndarray, boundaries: np.ndarray
) -> pa.RecordBatch:
    grams, _ = chunks.count_distinct_ngrams(tokens, order=len(boundaries))
    shards, spans = zip(*chunks.shard_ranges(grams, boundaries))
    return _build_message_batch(
        [chunk_id] * len(spans), shards, [chunks.pack(grams[:, span]) for span in spans]
    )


def _answer_queries(
    trie: Trie | None, payloads: Sequence[bytes], order: int
) -> list[bytes]:
    """Look up several chunks' n-grams in one sorted pass so that the trie is read sequentially."""
    grams = chunks.unpack(payloads, order)
    unique_indices, ranks = chunks.ngram_ranks(grams)
    lookup_results = np.empty((2 * order - 1, len(unique_indices)), np.int64)
    for start in range(0, len(unique_indices), _LOOKUP_BATCH_SIZE):
        batch_slice = slice(start, start + _LOOKUP_BATCH_SIZE)
        lookup_results[:, batch_slice] = _look_up_ngrams(
            trie, grams.take(unique_indices[batch_slice], axis=1)
        )
    split_points = np.cumsum([chunks.packed_width(payload) for payload in payloads])[
        :-1
    ]
    return [
        chunks.pack(lookup_results.take(chunk_ranks, axis=1))
        for chunk_ranks in np.split(ranks, split_points)
    ]


def _look_up_ngrams(trie: Trie | None, grams: np.ndarray) -> np.ndarray:
    """Look up n-grams. Without a trie, use count 0, backoff weight 1 and probability 0."""
    if trie:
        return trie.look_up(grams)
    return np.tile(
        np.array([[0, *[0, ZERO_PROBABILITY_CODE] * (len(grams) - 1)]]).T,
        grams.shape[1],
    )


def _compute_scores(
    tokens: np.ndarray,
    lookup_results: np.ndarray,
    order: int,
    unigram_denominator: int,
    prob_table: np.ndarray,
) -> list[np.ndarray]:
    """Score each text by interpolating results for n-grams starting at and before each token."""
    _, ranks = chunks.window_ranks(tokens, order)
    starts = np.flatnonzero(tokens[tokens != chunks.PADDING] == chunks.START)
    lengths = np.diff(starts, append=len(ranks))
    text_ids = np.repeat(np.arange(len(starts), dtype=np.int32), lengths)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        values[starts] = 0
        return np.add.reduceat(values, starts, dtype=np.result_type(values, np.int64))

    known_counts = sum_per_text(lookup_results[0][ranks] > 0)
    probs = (lookup_results[0][ranks] + 1) / unigram_denominator
    base_score = sum_per_text(np.log10(probs))
    for lag in range(1, order):
        backoff_weights, discounted_probs = (
            prob_table[lookup_results[row][ranks[:-lag]]]
            for row in (2 * lag - 1, 2 * lag)
        )
        # Contexts must not cross text boundaries.
        crosses_boundary = text_ids[:-lag] != text_ids[lag:]
        backoff_weights[crosses_boundary], discounted_probs[crosses_boundary] = 1, 0
        probs[lag:] *= backoff_weights
        probs[lag:] += discounted_probs
    return [lengths - 1, known_counts, base_score, sum_per_text(np.log10(probs))]
