"""Language identification with a byte-level recurrent neural network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    greatest,
    lit,
    map_from_arrays,
    row_number,
    shiftrightunsigned,
    substring,
    when,
    xxhash64,
)

from rollcall.llm.batches import (
    flatten,
    map_values,
    quoted_col,
    lengths_to_offsets,
    text_or_empty,
)
from rollcall.llm.gru import (
    PADDING,
    Weights,
    init_weights,
    predict_position_probabilities,
    train,
)

UNDETERMINED = "und"

# Windows per batch: large enough to amortize NumPy call overhead, small enough to fit in the CPU cache.
_INFERENCE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class Training:
    """Network hyperparameters and training sample settings.

    Only the sample is collected to the driver. It is limited to ``max_languages`` times ``texts_per_language``
    excerpts of ``excerpt_chars`` characters. Increase ``units`` and ``steps`` when training on many languages or on
    closely related ones.
    """

    texts_per_language: int = 1000
    excerpt_chars: int = 512
    max_languages: int = 256
    window_bytes: int = 64
    units: int = 16
    steps: int = 200
    batch_windows: int = 64
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class LanguageIdModel:
    languages: tuple[str, ...]
    weights: Weights
    window_bytes: int

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities, averaged over its bytes. Empty texts get all zeros."""
        data, offsets = flatten(texts)
        lengths = np.diff(offsets)
        window_offsets = lengths_to_offsets(
            np.maximum(1, -(-lengths // self.window_bytes))
        )
        windows = np.full((window_offsets[-1], self.window_bytes), PADDING, np.int16)
        shifts = window_offsets[:-1] * self.window_bytes - offsets[:-1]
        windows.ravel()[np.arange(len(data)) + np.repeat(shifts, lengths)] = data
        batches = np.array_split(windows, -(-len(windows) // _INFERENCE_BATCH_SIZE))
        sums = [
            predict_position_probabilities(self.weights, np.ascontiguousarray(batch.T))
            .sum(axis=0)
            .T
            for batch in batches
        ]
        totals = np.add.reduceat(
            np.concatenate(sums), window_offsets[:-1], dtype=np.float64
        )
        return totals / np.maximum(1, lengths)[:, None]


def train_language_id_model(
    docs: DataFrame,
    config: Training = Training(),
    *,
    text_column: str = "text",
    label_column: str = "lang",
) -> LanguageIdModel:
    """Train on labelled rows whose text contains a letter. If there are none, the model has no languages.

    For each language, the distinct texts with the lowest hashes are sampled, and each text's hash determines its
    excerpt offset. The model is therefore independent of row order and of all other columns.
    """
    text = text_or_empty(text_column)
    labelled_df = docs.select(
        quoted_col(label_column).cast("string").alias("label"), text.alias("text")
    ).dropna()
    excerpts = _sample_excerpts(labelled_df.filter(_has_letter(col("text"))), config)
    rng = np.random.default_rng(config.seed)
    weights = init_weights(config.units, len(excerpts), rng)
    if len(excerpts) > 1:
        learning_rates = np.linspace(
            config.learning_rate, 0, config.steps, endpoint=False
        ).tolist()
        weights = train(
            weights,
            _sample_batches(list(excerpts.values()), config, rng),
            learning_rates,
        )
    return LanguageIdModel(tuple(excerpts), weights, config.window_bytes)


def identify_languages(
    docs: DataFrame,
    model: LanguageIdModel,
    *,
    text_column: str = "text",
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``keep`` columns with each row's predicted language (``lang_pred``) and its probability (``score``).

    The full text is processed bidirectionally in consecutive windows, and the per-byte predictions are averaged.
    ``probabilities`` holds these means in ``model.languages`` order; for multilingual text they approximate the
    proportion of each language. Ties resolve to the first language.

    Text that is null or has no letters is labelled ``und`` with a score of 0, as is all text if the model has no
    languages. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output. No shuffle
    is required.
    """
    labels = np.array([UNDETERMINED, *model.languages], object)

    def predict_batch(texts: pa.Array) -> list:
        probs = (
            np.minimum(model.probabilities(texts), 1)
            if model.languages
            else np.zeros((len(texts), 0))
        )
        scores = np.column_stack([np.zeros(len(texts)), probs])
        return [labels[scores.argmax(axis=1)], scores.max(axis=1), probs.tolist()]

    text = text_or_empty(text_column)
    text_bytes = when(_has_letter(text), text).otherwise("").cast("binary")
    return map_values(
        docs,
        text_bytes,
        predict_batch,
        "lang_pred string, score double, probabilities array<double>",
        keep,
    )


def _has_letter(text: Column) -> Column:
    return text.rlike(r"\p{L}")


def _sample_excerpts(
    labelled_df: DataFrame, config: Training
) -> dict[str, list[bytes]]:
    """Collect a deterministic sample of excerpts for each language.

    The first pass estimates the distinct texts per language, so the second can prefilter to about twice the sample
    size before ranking.
    """
    text_hash = shiftrightunsigned(xxhash64("text"), 1)
    excerpt_chars = config.excerpt_chars
    counts = dict(
        labelled_df.groupBy("label")
        .agg(approx_count_distinct(text_hash))
        .take(config.max_languages + 1)
    )
    if len(counts) > config.max_languages:
        raise ValueError(
            f"There are over {config.max_languages} languages; raise max_languages"
        )
    if not counts:
        return {}
    fractions = [2 * config.texts_per_language / count for count in counts.values()]
    start = (text_hash % greatest(F.length("text") - excerpt_chars + 1, lit(1))).cast(
        "int"
    ) + 1
    sample_df = (
        labelled_df.filter(
            text_hash / 2.0**63
            <= map_from_arrays(lit([*counts]), lit(fractions))[col("label")]
        )
        .select(
            "label",
            text_hash.alias("luck"),
            substring("text", start, excerpt_chars).cast("binary").alias("excerpt"),
        )
        .distinct()
        .withColumn(
            "place", row_number().over(Window.partitionBy("label").orderBy("luck"))
        )
        .filter(col("place") <= config.texts_per_language)
    )
    excerpts: dict[str, list[bytes]] = {}
    for language, excerpt in sorted(sample_df.select("label", "excerpt").collect()):
        excerpts.setdefault(language, []).append(bytes(excerpt))
    return excerpts


def _sample_batches(
    excerpts: list[list[bytes]], config: Training, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches indefinitely, sampling languages uniformly. Some windows are truncated to simulate short texts."""
    width = config.window_bytes
    batch_size = config.batch_windows
    while True:
        windows = np.full((width, batch_size), PADDING, np.int16)
        labels = rng.integers(len(excerpts), size=batch_size)
        lengths = np.minimum(width, rng.integers(1, 3 * width, size=batch_size))
        for i, (label, length, (excerpt_draw, start_draw)) in enumerate(
            zip(labels, lengths, rng.random((batch_size, 2)))
        ):
            excerpt = excerpts[label][int(excerpt_draw * len(excerpts[label]))]
            start = int(start_draw * max(1, len(excerpt) - length + 1))
            window = np.frombuffer(excerpt[start : start + length], np.uint8)
            windows[: len(window), i] = window
        yield windows, labels
