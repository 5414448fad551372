"""Entry points for running corpus operators by name against a directory of tables."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm import inputs
from shopgauge.llm.batches import to_utf8_bytes
from shopgauge.llm.bpe_file import BpeFile
from shopgauge.llm.decontamination import contamination_report
from shopgauge.llm.documents import in_fold
from shopgauge.llm.inputs import read_table
from shopgauge.llm.language import identify_languages, train_language_identifier
from shopgauge.llm.near_duplicates import MAX_BITS, SHINGLE_WORDS, near_duplicate_groups
from shopgauge.llm.ngram_model import (
    load_ngram_model,
    save_ngram_model,
    train_ngram_model,
)
from shopgauge.llm.ngram_scores import score_texts
from shopgauge.llm.pseudonyms import pseudonymise
from shopgauge.llm.sharding import assign_shards
from shopgauge.llm.site_templates import extract_main_text
from shopgauge.llm.token_counts import UnigramCounter, count_tokens
from shopgauge.llm.tokenization import encode_texts
from shopgauge.llm.vector_search import quantise, top_inner_products
from shopgauge.session import materialized

# DuckDB reference query for ``nearest_embeddings``. It is not designed to scale.
NEAREST_EMBEDDINGS_SQL = (
    resources.files(__package__) / "sql/nearest_embeddings.sql"
).read_text()


def simhash_groups(
    spark: SparkSession,
    source: str,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Return each document's SimHash fingerprint and its near-duplicate group's minimum doc_id."""
    docs = read_table(spark, source, "documents")
    groups = near_duplicate_groups(docs, shingle_words=shingle_words, max_bits=max_bits)
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def balanced_shards(spark: SparkSession, source: str, *, shards: int = 8) -> DataFrame:
    """Assign documents to shards balanced by byte size, keeping identical texts together."""
    # Ordering by digest also randomises the corpus order for training. Texts are read only once.
    manifest = read_table(spark, source, "documents").select(
        "doc_id",
        (F.octet_length(to_utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
        F.unhex(F.sha2(to_utf8_bytes("text"), 256)).alias("digest"),
    )
    sharded = assign_shards(
        materialized(manifest, "manifest"),
        shards,
        group=["digest"],
        size="size",
        within=["doc_id"],
    )
    law_col = F.lit("bytes").alias("law")
    grown_shard_col = F.lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", law_col, "shard", "slot", grown_shard_col
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(2, 4))
    predictions = identify_languages(
        docs, train_language_identifier(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def pseudonymised_texts(spark: SparkSession, source: str) -> DataFrame:
    """Replace each document's PII with keyed pseudonyms and report the replaced spans."""
    docs = pseudonymise(
        read_table(spark, source, "documents"), inputs.pseudonym_key(spark)
    )
    n_replaced = F.size("pii_spans").cast("long").alias("n_replaced")
    return docs.select("doc_id", "text", n_replaced, "pii_spans")


def unigram_token_counts(
    spark: SparkSession, source: str, *, tokenizer: str = inputs.PIECE_FILE
) -> DataFrame:
    """Count the tokens in each document's best segmentation under a SentencePiece vocabulary."""
    counter = UnigramCounter.from_sentencepiece(inputs.tokenizer_path(tokenizer))
    token_counts = count_tokens(read_table(spark, source, "documents"), counter)
    return token_counts.select("doc_id", "n_tokens")


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, allowing word substitutions."""
    docs, benchmark = (
        read_table(spark, source, name) for name in ("documents", "benchmark")
    )
    return contamination_report(docs, benchmark)


def nearest_embeddings(
    spark: SparkSession,
    source: str,
    *,
    k: int = 20,
    query_every: int = 20,
    scale: int = 64,
) -> DataFrame:
    """Find the exact top-k inner-product neighbours of every ``query_every``-th embedding."""
    embeddings = read_table(spark, source, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", scale).alias("vector"))
    vectors = materialized(vectors, "quantised-vectors")
    return top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """Extract each web page's main text, removing its site's template."""
    pages = extract_main_text(read_table(spark, source, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", "text", n_chars, "template_chars")


def language_model_scores(
    spark: SparkSession,
    source: str,
    *,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score documents with a trigram model, holding out a seventh of them from training."""
    docs = read_table(spark, source, "documents").withColumn("held_out", in_fold(2, 7))
    if model:
        ngram_model = load_ngram_model(spark, model)
    else:
        ngram_model = train_ngram_model(docs.filter("NOT held_out"), output)
        if output:
            save_ngram_model(spark, ngram_model, output)
    scores = score_texts(docs, ngram_model, keep=["doc_id", "held_out"])
    train_tokens = F.lit(ngram_model.tokens).cast("long").alias("train_tokens")
    return scores.select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def bpe_round_trip(
    spark: SparkSession, source: str, *, tokenizer: str = inputs.BPE_FILE
) -> DataFrame:
    """Return each document's BPE token count and digests of its token IDs and decoded text."""
    bpe_file = BpeFile(inputs.tokenizer_path(tokenizer))
    encoded = encode_texts(
        read_table(spark, source, "documents"), bpe_file, packed=True, decoded=True
    )
    return encoded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
