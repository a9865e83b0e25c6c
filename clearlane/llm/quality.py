"""Classify document quality with interpretable rules learned from labels.

Feature extraction, training and classification all run as Spark SQL expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    try_divide,
)

from clearlane.llm.columns import (
    WHITESPACE,
    bind_once,
    document_id,
    split_words,
    text_or_empty,
)
from clearlane.llm.decision_list import DecisionList, learn_decision_list
from clearlane.llm.steps import store_step

# Ratio features available to rules, mapped to their (numerator, denominator) columns.
_RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "chars_per_word": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}
FEATURES = (*_RATIO_FEATURES, "n_words")


def compute_text_statistics(documents: DataFrame) -> DataFrame:
    """Return the original `doc_id`, counts over the full text, and the `FEATURES` for each input row.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. `n_symbols` counts the
    characters `#*$%&|<>`. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an
    earlier line. `n_repeat_words` counts the words covered by any trigram that occurs more than once.
    For null or empty text, all counts and ratios are 0. Extra columns are ignored, and empty input
    returns no rows. Each text is loaded in full, using about 40 bytes of memory per input byte.
    """
    text, words = col("text"), col("words")

    def count_chars(char_class: str) -> Column:
        return length(text) - length(regexp_replace(text, f"[{char_class}]+", ""))

    parsed = documents.select(
        document_id(),
        text_or_empty().alias("text"),
        split_words(text_or_empty()).alias("words"),
    )
    parsed = parsed.select(
        "doc_id",
        size(words).alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        count_chars("#*$%&|<>").alias("n_symbols"),
        count_chars(r"\p{Lu}").alias("n_capitals"),
        count_chars(rf"^\p{{L}}{WHITESPACE}").alias("n_non_letters"),
        split(text, "\n").alias("lines"),
        _sorted_trigrams(words).alias("triples"),
    )
    parsed = parsed.withColumn(
        "lines", F.filter("lines", lambda line: line.rlike(f"[^{WHITESPACE}]"))
    )
    counts = parsed.withColumns(
        {
            "n_lines": size("lines"),
            "n_dup_lines": size("lines") - size(array_distinct("lines")),
            "n_repeat_words": bind_once(
                col("triples"), _count_words_in_repeated_trigrams
            ),
        }
    ).drop("lines", "triples")
    ratios = {
        name: coalesce(try_divide(*operands), lit(0.0))
        for name, operands in _RATIO_FEATURES.items()
    }
    return counts.select(
        *(col(name).cast("long") for name in counts.columns)
    ).withColumns(ratios)


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> DecisionList:
    """Train a decision list on the statistics of all labelled documents to predict a `quality` of 0.

    Labels with a null id or quality are ignored. If a document has multiple labels, the lowest is used.
    If there are no low-quality examples, no rules are learned and every document passes.
    """
    reject_labels = labels.groupBy(document_id()).agg(
        (F.min(col("quality").cast("int")) == 0).alias("reject")
    )
    examples = (
        statistics.select("doc_id", *FEATURES)
        .join(reject_labels, "doc_id")
        .drop("doc_id")
    )
    return learn_decision_list(store_step(examples.hint("rebalance")), FEATURES)


def apply_quality_rules(statistics: DataFrame, rules: DecisionList) -> DataFrame:
    """Add a `failed_rule` column with the first rule that rejects the document, or null if it passes."""
    return statistics.withColumn("failed_rule", rules.first_match())


def _sorted_trigrams(words: Column) -> Column:
    """Return every word trigram (`run`) with its start position (`at`), sorted so that duplicates are adjacent."""
    num_trigrams = greatest(size(words) - 2, lit(0))
    trigrams = arrays_zip(*(F.slice(words, start, num_trigrams) for start in (1, 2, 3)))
    positions = F.slice(sequence(lit(0), num_trigrams), 1, num_trigrams)
    return sort_array(arrays_zip(trigrams.alias("run"), positions.alias("at")))


def _count_words_in_repeated_trigrams(triples: Column) -> Column:
    def is_repeated(trigram: Column, index: Column) -> Column:
        return (trigram["run"] == get(triples, index - 1)["run"]) | (
            trigram["run"] == get(triples, index + 1)["run"]
        )

    word_positions = transform(
        F.filter(triples, is_repeated),
        lambda trigram: sequence(trigram["at"], trigram["at"] + 2),
    )
    return size(array_distinct(flatten(word_positions)))
