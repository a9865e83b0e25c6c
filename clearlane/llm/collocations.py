"""Per-language collocation mining: find phrases whose parts occur together far more often than separately."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    map_values,
    pmod,
    struct,
    xxhash64,
)

from clearlane.llm.columns import text_bytes
from clearlane.llm.language import UNDETERMINED
from clearlane.llm.steps import store_step
from clearlane.llm.stripes import build_merged_stripes
from clearlane.operators.ranking import top_n_per_group
from clearlane.session import configured

_SCORE_SCALE = 1_000_000
_RANKING_SALTS = 256


def mine_collocations(
    documents: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumed_percent: int = 50,
    top: int = 2000,
    shard_entries: int = 1 << 20,
) -> DataFrame:
    """Return the `top` phrases per `lang` that have two to `max_words` words and occur at least `min_count` times.

    Words are ASCII-lowercased, and phrases never span any of `.,;:!?` or a line break. Splitting a phrase
    with frequency `count` into parts with frequencies `left_count` and `right_count` gives a `score` of
    floor(10^6 * count^2 / (left_count * right_count)). The lowest-scoring split is used, with ties going to
    the earliest, and `cut` is the number of words before it. A phrase is dropped if a longer phrase containing
    it meets `min_count` and accounts for at least `subsumed_percent` of its occurrences. `rank` starts at 1
    and orders by score descending, count descending, then the UTF-8 bytes of `phrase`. `lang_words` is the
    language's total word count. Counts are exact and include overlaps. `shard_entries` limits how much a task
    merges at once and does not affect the result.

    Null text is treated as empty and a null language as 'und'. Ids and extra columns are ignored, and
    duplicate rows are counted each time. Empty input and languages with no qualifying phrase produce no rows.
    Each text is loaded fully into memory, using about 40 bytes per input byte.
    """
    if max_words < 2 or min(min_count, top, shard_entries) < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count, top and shard_entries at least 1"
        )
    lang = coalesce(col("lang").cast("string"), lit(UNDETERMINED)).alias("lang")
    stripes = store_step(
        build_merged_stripes(
            documents.select(lang, text_bytes()),
            max_words - 1,
            min_count,
            shard_entries,
        )
    )
    aggregations = F.sum("total").alias("total"), F.max(
        array_max(map_values("extensions"))
    ).alias("peak")
    prefixes = store_step(stripes.groupBy("lang", "prefix").agg(*aggregations))

    phrases = stripes.select(
        "lang", "length", "prefix", explode("extensions").alias("word", "count")
    )
    phrases = phrases.selectExpr(
        "lang",
        "int(length) + 1 AS words",
        "concat(prefix, ' ', word) AS phrase",
        "count",
    )
    scored = _with_weakest_split(
        _drop_subsumed(phrases, prefixes, subsumed_percent), prefixes
    )
    lang_words = prefixes.filter("prefix = ''").selectExpr(
        "lang", "total AS lang_words"
    )
    columns = (
        "lang",
        "rank",
        "phrase",
        "count",
        "cut",
        "left_count",
        "right_count",
        "lang_words",
        "score",
    )
    return _top_k_per_language(scored, top).join(lang_words, "lang").select(*columns)


def score_split(count_col: str, left_count_col: str, right_count_col: str) -> Column:
    """Compute the score of a split. Exact for counts below 10^16, whose products fit in 38 decimal digits."""
    joint, left, right = (
        f"cast({name} AS decimal(16, 0))"
        for name in (count_col, left_count_col, right_count_col)
    )
    return expr(f"{joint} * {joint} * {_SCORE_SCALE} div ({left} * {right})")


def _drop_subsumed(phrases: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Drop subsumed phrases. Only one-word extensions are checked, since longer ones cannot be more frequent."""
    right_extensions = prefixes.filter("peak IS NOT NULL").selectExpr(
        "lang", "prefix AS phrase", "peak"
    )
    left_extensions = phrases.filter("words > 2").selectExpr(
        "lang", "substring_index(phrase, ' ', 1 - words)", "count"
    )
    max_counts = (
        right_extensions.union(left_extensions)
        .groupBy("lang", "phrase")
        .agg(F.max("peak").alias("peak"))
    )
    return phrases.join(max_counts, ["lang", "phrase"], "left").filter(
        f"peak IS NULL OR 100 * peak < {percent} * count"
    )


def _with_weakest_split(phrases: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add each phrase's lowest-scoring split. Both parts are at least as frequent as the phrase, so both have stripes."""
    splits = phrases.selectExpr(
        "lang", "phrase", "count", "words", "explode(sequence(1, words - 1)) AS cut"
    )
    for count_col, index_expr in {
        "left_count": "cut",
        "right_count": "cut - words",
    }.items():
        parts = splits.withColumn(
            "prefix", expr(f"substring_index(phrase, ' ', {index_expr})")
        )
        splits = parts.join(
            prefixes.select("lang", "prefix", col("total").alias(count_col)),
            ["lang", "prefix"],
        )
    split = struct(
        score_split("count", "left_count", "right_count").alias("score"),
        "cut",
        "left_count",
        "right_count",
    )
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(F.min(split).alias("weakest"))
        .select("*", "weakest.*")
    )


def _top_k_per_language(scored: DataFrame, top: int) -> DataFrame:
    """Return each language's `top` rows with their `rank`, selected per task, then per salted group, then overall."""
    order = desc("score"), desc("count"), "phrase"
    salted = scored.drop("weakest").withColumn(
        "salt", pmod(xxhash64("phrase"), lit(_RANKING_SALTS))
    )
    ranked = top_n_per_group(
        top_n_per_group(salted, ["lang", "salt"], order, top), ["lang"], order, top
    )
    with configured(
        scored.sparkSession, {"spark.sql.optimizer.windowGroupLimitThreshold": str(top)}
    ):
        return store_step(ranked.withColumn("rank", col("place").cast("long")))
