"""Queries that run each text operator on its full input table in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from clearlane.llm.block_scoring import Blocks
from clearlane.llm.collocations import mine_collocations
from clearlane.llm.columns import DOCUMENT_KEY_COLUMNS
from clearlane.llm.context_tree import score_with_context_tree
from clearlane.llm.decontamination import find_contamination
from clearlane.llm.divergence import audit_sources
from clearlane.llm.language import identify_languages, train_language_model
from clearlane.llm.licenses import find_notices
from clearlane.llm.minhash import minhash_groups
from clearlane.llm.packing import tokenize_and_split, pack_pieces
from clearlane.llm.quality import (
    apply_quality_rules,
    learn_quality_rules,
    compute_text_statistics,
)
from clearlane.llm.repeats import remove_repeats
from clearlane.llm.simhash import near_duplicate_groups
from clearlane.llm.steps import store_step
from clearlane.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from clearlane.llm.token_counts import compute_length_histogram, compute_length_profile
from clearlane.llm.unigrams import score_with_unigrams
from clearlane.llm.warc import archive_pages, summarize_archived_pages, read_archives
from clearlane.sources.scratch import create_scratch_folder

# Baseline license phrases whose exact matches are counted separately from other notices.
BASE_PHRASES = ("cc by", "general public license", "all rights reserved")


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token length's document count, quantile, and tokens retained if it were the context limit."""
    return compute_length_profile(
        compute_length_histogram(DOCUMENTS.read(spark, data_dir))
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license notices in each document. `score` is the best match's normalized edit similarity, or 0 if none."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0) & match["phrase"].isin(*BASE_PHRASES),
    )
    similarities = transform(
        "matches", lambda match: 1 - match["edits"] / length(match["phrase"])
    )
    return find_notices(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max(similarities), lit(0.0)).alias("score"),
        to_json("matches").alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = DOCUMENTS.read(spark, data_dir)
    is_held_out = _is_held_out(4)
    model = train_language_model(documents.filter(~is_held_out))
    return identify_languages(documents, model).select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row for each benchmark item found in each document. Uncontaminated documents are omitted."""
    return find_contamination(
        DOCUMENTS.read(spark, data_dir), BENCHMARK.read(spark, data_dir)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep: at least 50 words, at most half in repeated trigrams, and no failed learned rule."""
    statistics = store_step(compute_text_statistics(DOCUMENTS.read(spark, data_dir)))
    rules = learn_quality_rules(statistics, LABELS.read(spark, data_dir))
    base_failed = (col("n_words") < 50) | (
        100 * col("n_repeat_words") > 50 * col("n_words")
    )
    return apply_quality_rules(statistics, rules).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & col("failed_rule").isNull()).alias("kept"),
        "failed_rule",
    )


def web_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and summarize each page's record."""
    archive_dir = create_scratch_folder(spark, "archives")
    archive_pages(PAGES.read(spark, data_dir), archive_dir)
    return summarize_archived_pages(read_archives(spark, archive_dir, with_data=False))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence and offset of each document piece, with a checksum in place of its token ids."""
    pieces = tokenize_and_split(DOCUMENTS.read(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings, returning per-document removal counts and a hash of the remainder."""
    return remove_repeats(DOCUMENTS.read(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    groups = near_duplicate_groups(DOCUMENTS.read(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the unigram and context tree models.

    One seventh of the documents are held out from training.
    """
    blocks = Blocks.of(DOCUMENTS.read(spark, data_dir), learn_from=~_is_held_out(7))
    document_key = struct(*DOCUMENT_KEY_COLUMNS).alias("document")
    unigram_scores = (
        score_with_unigrams(blocks)
        .select("*", document_key)
        .withColumnRenamed("log10_probability", "base_score")
    )
    score = col("log10_probability").alias("score")
    tree_scores = score_with_context_tree(blocks).select(
        document_key, score, "bits_per_byte"
    )
    return unigram_scores.join(
        tree_scores.dropDuplicates(["document"]), "document"
    ).drop("document", "variant")


def minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by word bigrams and flag the document to keep in each cluster."""
    return minhash_groups(DOCUMENTS.read(spark, data_dir), shingle_words=2, percent=80)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source's divergence from other sources in the same language and its ten most distinctive terms."""
    return audit_sources(DOCUMENTS.read(spark, data_dir))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2000 collocations per language, with counts of the phrase (a), its parts (l, r) and all words (n)."""
    return mine_collocations(DOCUMENTS.read(spark, data_dir)).selectExpr(
        "lang",
        "rank",
        "phrase",
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
        "score",
    )


def _is_held_out(folds: int) -> Column:
    """Return a predicate that holds out one of `folds` folds by the CRC32 of `doc_id`. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(2)
