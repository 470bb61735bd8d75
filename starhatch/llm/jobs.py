"""Jobs that run the corpus operators on the ``documents``, ``benchmark`` and ``pages`` tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    transform,
)

from starhatch.llm.decontamination import flag_contamination
from starhatch.llm.extraction import extract_main_text
from starhatch.llm.language import identify_languages, train_language_model
from starhatch.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from starhatch.llm.packing import tokenize_and_split, pack_pieces
from starhatch.llm.repeats import remove_duplicate_substrings
from starhatch.llm.secret_scan import BASE_RULES, find_secrets
from starhatch.llm.sharding import (
    SlotMapStore,
    assign_shards,
    rebalance,
    record_size,
    with_positions,
)
from starhatch.llm.tokens import Vocabulary
from starhatch.llm.training_order import write_training_order
from starhatch.scratch import new_scratch_path, materialize


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    key: str = "epoch-0",
    tokenizer: str | None = None,
) -> DataFrame:
    """Write the documents as shuffled sequences of 2048 token ids and return the sequence index."""
    output_path = out_dir or new_scratch_path(spark, "training-order")
    return write_training_order(
        read_corpus_table(spark, data_dir), output_path, Vocabulary.load(tokenizer), key
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third, marked ``held_out``, is excluded from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_shards(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_shards: int = 40
) -> DataFrame:
    """Assign each document a ``shard``, balanced by byte size, and a position (``slot``) within that shard.

    Slot map versions are stored in ``out_dir``, so later runs with the same directory move as few documents as possible.
    The shard key is the document id, falling back to a checksum of the text if the id is null.
    """
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir)
    records = materialize(
        docs.select("doc_id", record_size("text").alias("size"), checksum)
    )
    keyed_records = records.withColumn("key", coalesce("doc_id", "text_crc32"))
    store = SlotMapStore(spark, out_dir or new_scratch_path(spark, "slot-map"))
    slot_map = rebalance(keyed_records, store, n_shards, "size", "key")
    return with_positions(
        assign_shards(keyed_records, slot_map, "key"), slot_map, records.columns
    ).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        lit(slot_map.version).alias("map_version"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics after removing every 50-byte substring that occurs in an earlier document."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint")
    return remove_duplicate_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - octet_length("kept")).alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(
        read_corpus_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items that each document contains, either verbatim or with different parameters."""
    return flag_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 2048 tokens. Returns each chunk's position and token id checksum."""
    chunks = tokenize_and_split(
        read_corpus_table(spark, data_dir), Vocabulary.load(tokenizer)
    )
    return pack_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate groups by transitively linking documents that share 80 percent of their word bigrams."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir), SimilarityConfig(shingle_words=2)
    )
