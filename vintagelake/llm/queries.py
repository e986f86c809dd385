"""Predefined queries that apply each corpus operator to a full table in a data directory.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url, html). Large output values are returned as digests.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm import bpe, language, warc, web
from vintagelake.llm.capture_index import index_captures
from vintagelake.llm.embeddings import cluster_embeddings
from vintagelake.llm.jaccard import jaccard_classes
from vintagelake.llm.language_model import LanguageModel
from vintagelake.llm.packing import pack_documents
from vintagelake.llm.quality import evaluate_quality
from vintagelake.llm.sharding import assign_shards
from vintagelake.llm.substrings import remove_repeats
from vintagelake.llm.token_counts import count_tokens
from vintagelake.llm.vocabulary import Vocabulary
from vintagelake.session import limit_arrow_batch_size
from vintagelake.sources.inputs import read_input
from vintagelake.sources.scratch import make_unique_scratch_path

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 4096
TOKEN_LIMIT = 1024
SHARDS = 8
# Pages have no fetch timestamp. A fixed date keeps the archives reproducible.
CRAWL_TIME = datetime(2025, 1, 1, tzinfo=UTC)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 5-word shingle count and cluster at a Jaccard threshold of 0.75."""
    return jaccard_classes(_read_documents(spark, data_dir), width=5, percent=75)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token ID checksum."""
    chunks = pack_for_training(_read_documents(spark, data_dir))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and failed rules. Base rules are length and repeated words."""
    base_failed = F.arrays_overlap("failed_rules", F.lit(["length", "repeated_words"]))
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        base_failed.alias("base_failed"),
        *("kept", "n_stop_words", "n_lines"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word spans that occur in earlier documents.

    Returns each document's total and removed word counts, and a digest of the remaining text.
    """
    deduplicated = remove_repeats(
        _read_documents(spark, data_dir).select("doc_id", "text"), width=50
    )
    normalized_text = F.btrim(
        F.regexp_replace(_text(), r"[\x09-\x0D]\s*| \s+", " "), F.lit(" ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts = count_tokens(
        _read_documents(spark, data_dir), Vocabulary.load(COUNTING_TOKENIZER)
    )
    n_bytes = F.octet_length(_text()).cast("long").alias("n_bytes")
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts.select("doc_id", n_bytes, "n_tokens", over_limit)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    Uses the ``rows`` balancing policy: shard row counts differ by at most one.
    """
    assigned = assign_shards(
        _read_documents(spark, data_dir).select("doc_id", "text"), SHARDS
    )
    return assigned.select(
        "doc_id",
        (F.octet_length(_text()).cast("long") + 1).alias("size"),
        F.crc32(_text()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, cluster and keep flag at a cosine similarity of 0.95."""
    return cluster_embeddings(read_input(spark, data_dir, "embeddings"), threshold=0.95)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language, confidence score and ``kept`` flag."""
    predictions = identify_document_languages(_read_documents(spark, data_dir))
    return predictions.select("doc_id", "language", "confidence", "kept")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each raw page's language from its visible text, markup, domain suffix and host."""
    model = LanguageModel.fit(_read_documents(spark, data_dir))
    predictions = language.identify_page_languages(
        read_input(spark, data_dir, "pages"), model
    )
    return predictions.select("page_id", "language", "confidence", "kept")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = Vocabulary.load(TRAINING_TOKENIZER)
    return bpe.round_trip(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to new WARC archives and read back each record with its index position."""
    pages = read_input(spark, data_dir, "pages")
    location = make_unique_scratch_path(spark, "archives")
    archives = warc.write_archives(
        pages, location, F.lit(CRAWL_TIME), least_revisit_bytes=0
    )
    return index_captures(warc.read_archives(archives, payloads=False)).select(
        *("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"),
        *("url_key", "position", "capture_number", "n_captures"),
    )


def identify_document_languages(documents: DataFrame) -> DataFrame:
    """Identify languages with a model fitted on a bounded sample of the documents' own labels.

    ``source`` is used as the document's URL. ``lang`` is only a training label, never a prediction
    feature; the declared language comes solely from markup in the text.
    """
    text = F.col("text").cast("string")
    features = {
        "text": text,
        "address": F.col("source"),
        "declared": web.extract_html_lang(text),
    }
    return language.identify_languages(
        documents, LanguageModel.fit(documents), **features
    )


def pack_for_training(documents: DataFrame) -> DataFrame:
    """Pack documents using the training tokenizer, end-of-document token and sequence length."""
    vocabulary = Vocabulary.load(TRAINING_TOKENIZER)
    return pack_documents(
        documents, vocabulary, end_id=END_OF_DOCUMENT, capacity=SEQUENCE_TOKENS
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    limit_arrow_batch_size(spark)
    return read_input(spark, data_dir, "documents")


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))
