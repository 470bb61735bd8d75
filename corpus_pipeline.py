"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last return a subset of the ``documents`` rows.
"""

from pyspark.sql import DataFrame, SparkSession

from starhatch.llm.decontamination import drop_contaminated
from starhatch.llm.frames import materialize_large
from starhatch.llm.jobs import read_corpus_table
from starhatch.llm.language import keep_languages, train_language_model
from starhatch.llm.near_duplicates import drop_near_duplicates
from starhatch.llm.packing import tokenize_and_split, pack_pieces
from starhatch.llm.secret_scan import drop_secrets
from starhatch.llm.tokens import Vocabulary


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on the labelled documents and drop documents it cannot confidently classify."""
    return keep_languages(docs, train_language_model(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80 percent of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item, even if its numbers, units or names differ."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def drop_leaked_credentials(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a secret key, token or password."""
    return drop_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence of at most 2048 tokens."""
    return pack_pieces(tokenize_and_split(docs, Vocabulary.load()))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", drop_leaked_credentials),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_large(stage(spark, docs, sf_dir))
    return docs
