"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the columns
of ``documents``. Every stage accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelake.llm.columns import apply_preserving_columns
from vintagelake.llm.jaccard import drop_near_duplicates
from vintagelake.llm.quality import evaluate_quality
from vintagelake.llm.queries import identify_document_languages, pack_for_training
from vintagelake.llm.substrings import remove_repeats
from vintagelake.session import limit_arrow_batch_size
from vintagelake.sources.inputs import read_input
from vintagelake.sources.scratch import StagingArea, make_unique_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that have no letters or are not confidently matched to a labelled language.

    A null ``lang`` or ``source`` does not exclude a row. Duplicate rows are all kept or all dropped.
    """

    def filter_by_language(df: DataFrame) -> DataFrame:
        return identify_document_languages(df).filter("kept")

    limit_arrow_batch_size(spark)
    return apply_preserving_columns(
        docs, ["text", "lang", "source"], filter_by_language
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return apply_preserving_columns(
        docs, ["text"], lambda df: evaluate_quality(df).filter("kept")
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the lowest ``doc_id``.

    Documents are near duplicates if their five-word shingles have a Jaccard similarity of at least
    0.75. Rows with a null ``doc_id`` are dropped.
    """
    limit_arrow_batch_size(spark)
    return apply_preserving_columns(docs, ["doc_id", "text"], drop_near_duplicates)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word windows that appear in an earlier document, and update ``n_chars``.

    A document is dropped only if all its words are removed, and is unchanged if none are.
    """

    def deduplicate_substrings(df: DataFrame) -> DataFrame:
        deduped_df = remove_repeats(df, width=50).filter(
            "n_removed = 0 OR n_removed < n_words"
        )
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
            F.col("n_chars")
        )
        return deduped_df.withColumn("n_chars", n_chars)

    limit_arrow_batch_size(spark)
    return apply_preserving_columns(
        docs, ["doc_id", "text", "n_chars"], deduplicate_substrings
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows into 4096-token sequences, returning each chunk with its token IDs and CRC."""
    limit_arrow_batch_size(spark)
    return pack_for_training(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("ngram_jaccard_join", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet.

    The final output is kept under ``spark.checkpoint.dir``. Intermediate outputs are deleted when
    the run ends.
    """
    *upstream_stages, (name, final_stage) = STAGES
    docs = read_input(spark, sf_dir, "documents")
    output_path = make_unique_scratch_path(spark, name)
    with StagingArea(spark) as staging:
        for _, stage in upstream_stages:
            docs = staging.keep(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
