"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the data directory. Every stage except the
last preserves its input columns, including any extra ones. Empty input produces empty output at every
stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from clearlane.llm.decontamination import drop_contaminated
from clearlane.llm.language import filter_by_language_score, train_language_model
from clearlane.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from clearlane.llm.repeats import deduplicate_substrings
from clearlane.llm.simhash import drop_near_duplicates
from clearlane.llm.steps import store_step
from clearlane.llm.tables import BENCHMARK, DOCUMENTS
from clearlane.session import build_session
from clearlane.sources.store import replace_table


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the documents' labels and keep those that are at least 50% one language.

    Texts with no letters, including null and empty ones, are dropped. Every other row is scored on its
    text alone, whether or not it has a label or an ID, so duplicate rows get the same result.
    """
    return filter_by_language_score(docs, train_language_model(docs), min_score=0.5)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID (nulls last) in each SimHash group. Texts with no words form one group."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of substrings of 100 bytes or more, and recompute `n_chars`.

    A document is dropped if all its text is removed. Null texts, short texts and rows with a null ID keep their text.
    Rows with the same ID and text get the same result.
    """
    return deduplicate_substrings(docs, min_bytes=100).withColumn(
        "n_chars", length("text").cast("long")
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row, duplicates included, that contains at least 80% of a benchmark item's five-word shingles.

    The previous stage may have removed part of an item, so a row is also dropped if the original document
    with its ID met the threshold and the row still overlaps that item. A row with a null ID is checked on
    its current text alone. Null texts are kept.
    """
    benchmark = BENCHMARK.read(spark, sf_dir)
    original_docs = DOCUMENTS.read(spark, sf_dir)
    return drop_contaminated(
        docs, benchmark, shingle_words=5, threshold=0.8, uncut=original_docs
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split each row into pieces of token IDs and pack them into 2048-token sequences. Null text yields only the end token."""
    return pack_pieces(tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", filter_languages),
    ("simhash_near_dedup", remove_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`. Intermediate results are stored as Parquet in the shared directory."""
    docs = DOCUMENTS.read(spark, sf_dir)
    for _, stage in STAGES[:-1]:
        docs = store_step(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "table", help="table to write, with one row for each training sequence"
    )
    args = parser.parse_args()
    replace_table(assemble_sequences(run(build_session(), args.data_dir)), args.table)


if __name__ == "__main__":
    main()
