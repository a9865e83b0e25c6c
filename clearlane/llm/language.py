"""Language identification for documents using a byte-level convolutional network."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    explode,
    length,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    shiftright,
    substring,
    transform,
    when,
    xxhash64,
)

from clearlane.llm.batches import enumerate_parts, flatten_binary_array
from clearlane.llm.byte_network import (
    RECEPTIVE_FIELD_BYTES,
    WINDOW_BYTES,
    ByteNetwork,
    extract_windows,
    train_network,
)
from clearlane.llm.columns import bind_once, document_id, text_bytes, text_or_empty

UNDETERMINED = "und"

_MAX_LANGUAGES = 2000
_WINDOWS_PER_BATCH = 2048


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...] = ()
    network: ByteNetwork | None = None

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language and its probability, a byte-weighted average over all windows."""
        data, offsets = flatten_binary_array(texts)
        sizes = np.diff(offsets)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        all_rows, all_window_indices = enumerate_parts(-(-sizes // WINDOW_BYTES))
        for batch_start in range(
            0, len(all_rows) if self.network else 0, _WINDOWS_PER_BATCH
        ):
            rows, window_indices = (
                values[batch_start : batch_start + _WINDOWS_PER_BATCH]
                for values in (all_rows, all_window_indices)
            )
            starts = offsets[rows] + window_indices * WINDOW_BYTES
            ends = offsets[rows + 1]
            weights = np.minimum(ends - starts, WINDOW_BYTES) / sizes[rows]
            np.add.at(
                scores[:, 1:],
                rows,
                self.network.probabilities(extract_windows(data, starts, ends))
                * weights[:, None],
            )
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            scores.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, scores.max(axis=1).clip(0, 1)], ["lang_pred", "score"]
        )


def train_language_model(
    documents: DataFrame, max_windows: int = 32_768, steps: int = 600, seed: int = 42
) -> LanguageModel:
    """Train on documents that have a `lang` label and at least one letter. Return an empty model if there are none.

    The network is fitted on at most `max_windows` windows, sampled from anywhere in the texts and roughly
    balanced by language. Sampling uses a hash of the text, so it is independent of IDs, row order and partitioning.
    """
    labelled = documents.filter(col("lang").isNotNull() & _has_letter())
    labelled = labelled.select(col("lang").cast("string").alias("lang"), text_bytes())
    labelled = labelled.withColumns(
        {
            "windows": ceil(length("bytes") / WINDOW_BYTES),
            "draw": shiftright(xxhash64(lit(seed), "bytes"), 1),
        }
    )
    lang_stats = (
        labelled.groupBy("lang")
        .agg(F.sum("windows"), F.min("draw"))
        .orderBy("lang")
        .take(_MAX_LANGUAGES + 1)
    )
    if len(lang_stats) > _MAX_LANGUAGES:
        raise ValueError(f"lang has more than {_MAX_LANGUAGES} distinct values")
    if not lang_stats:
        return LanguageModel()
    labels, window_counts, min_hashes = map(list, zip(*lang_stats))

    def lookup_by_language(values: list[int]) -> Column:
        return map_from_arrays(lit(labels), lit(values).cast("array<long>"))[
            col("lang")
        ]

    # Sample every n-th window of each text from a hash-based offset. Each language's minimum hash maps to
    # offset 0, so every language is sampled. Duplicate texts yield identical windows, which are deduplicated.
    stride = lookup_by_language(
        [-(-n_windows * len(labels) // max_windows) for n_windows in window_counts]
    )
    offset = pmod(col("draw") - lookup_by_language(min_hashes), stride)
    window_indices = when(
        offset < col("windows"), sequence(offset, col("windows") - 1, stride)
    )
    sampled_windows = bind_once(
        col("bytes"),
        lambda text: transform(
            window_indices,
            lambda n: substring(
                text, (n * WINDOW_BYTES + 1).cast("int"), RECEPTIVE_FIELD_BYTES
            ),
        ),
    )
    candidates = labelled.select(
        "lang", explode(sampled_windows).alias("window")
    ).distinct()
    sample = (
        candidates.orderBy(xxhash64(lit(seed), "window"), "lang")
        .limit(max_windows)
        .toArrow()
    )

    languages, classes = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    data, offsets = flatten_binary_array(sample["window"].combine_chunks())
    network = train_network(
        extract_windows(data, offsets[:-1], offsets[1:]), classes, steps, seed
    )
    return LanguageModel(tuple(languages), network)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the unchanged `doc_id`, predicted language (`lang_pred`) and probability (`score`) for each input row.

    Predictions use the full text and ignore other columns. Ties go to the language that sorts first. A text
    that is null or has no letters gets `und` with score 0, as does every text if the model has no languages.
    Empty input returns no rows. Each text is held in memory once and scored in small batches.
    """
    return documents.select(
        document_id(), _predict_language(model).alias("found")
    ).select("doc_id", "found.*")


def filter_by_language_score(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows with a language score of at least `min_score`, or all rows containing a letter if the model is empty."""
    if not model.languages:
        return documents.filter(_has_letter())
    return documents.filter(
        _has_letter() & (_predict_language(model)["score"] >= min_score)
    )


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def _predict_language(model: LanguageModel) -> Column:
    @arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        return model.predict(texts)

    return predict(when(_has_letter(), text_bytes()).otherwise(lit(b"")))
