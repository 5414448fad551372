"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the output of the previous one. Results are materialized as Parquet in the
cluster's shared directory, so losing an executor recomputes at most part of one stage. Every stage
except the last preserves its input columns, including any extras. See the operator docstrings for
how nulls, ties and duplicate rows are handled. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopgauge.llm import inputs
from shopgauge.llm.bpe_file import BpeFile
from shopgauge.llm.decontamination import drop_contaminated
from shopgauge.llm.language import identify_languages, train_language_identifier
from shopgauge.llm.near_duplicates import drop_near_duplicates
from shopgauge.llm.pseudonyms import pseudonymise
from shopgauge.llm.tokenization import encode_texts
from shopgauge.session import materialized


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match no language in the training labels."""
    predictions_df = identify_languages(
        _nest_original_row(docs), train_language_identifier(docs)
    )
    return predictions_df.filter("NOT rejected").select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate documents, keeping the lowest ``doc_id`` in each group."""
    return drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a passage with an item in the ``benchmark`` table."""
    return drop_contaminated(docs, inputs.read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with pseudonyms and update ``n_chars`` if the column is present."""
    updated_row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length_delta = F.coalesce(F.length("text") - F.length("row.text"), F.lit(0))
        updated_row = updated_row.withField(
            "n_chars", F.col("row.n_chars") + length_delta
        )
    pseudonymised_df = pseudonymise(
        _nest_original_row(docs), inputs.pseudonym_key(spark)
    )
    return pseudonymised_df.select(updated_row.alias("row")).select("row.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token count, BPE ``token_ids`` and ``decoded`` text for each ``doc_id``."""
    encoded_df = encode_texts(
        docs, BpeFile(inputs.tokenizer_path(inputs.BPE_FILE)), decoded=True
    )
    token_count = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded_df.select("doc_id", token_count, "token_ids", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("pii_pseudonyms", hide_personal_data),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir`` and return the final result."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir), name)
    return docs


def _nest_original_row(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest all columns in a ``row`` struct so operators cannot overwrite them."""
    return docs.select("text", F.struct("*").alias("row"))
