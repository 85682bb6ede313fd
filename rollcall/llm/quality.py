"""Perplexity filtering: train a language model on trusted texts and reject texts that score above nearly all of them."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, exp, greatest, lit, log, pmod, xxhash64

from rollcall.llm.batches import text_or_empty
from rollcall.llm.joins import (
    join_lookup,
    broadcast_if_small,
    row_key,
    exclude_listed_rows,
)
from rollcall.llm.kneser_ney import score_perplexity, train_kneser_ney
from rollcall.operators.quantiles import values_at_ranks
from rollcall.storage.scratch import materialize

# Log perplexities are scaled by this factor and rounded up; quantiles are exact on the quantized values.
_LOG_STEPS = 1_000_000


@dataclass(frozen=True)
class QualityOptions:
    """Perplexity filter settings. One in ``calibration_folds`` trusted texts is held out to calibrate thresholds.

    A language's threshold is the perplexity ``quantile`` of its ``n`` held-out texts, multiplied by a margin of
    ``tolerance ** (1 + widening / n)``. Small samples rarely cover the upper tail, so they get a wider margin.
    Thresholds are per language because less training data raises the perplexity of even high-quality texts.
    """

    order: int = 5
    calibration_folds: int = 4
    quantile: float = 0.99
    tolerance: float = 1.1
    widening: float = 4.0


def classify_quality(
    docs: DataFrame, trusted: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return each row's ``doc_id``, ``lang``, ``perplexity``, per-language ``threshold`` and ``kept`` flag.

    ``trusted`` lists the ``doc_id`` of high-quality documents, all of which are used. They are split into training
    and calibration sets by text hash, so duplicates of a training text cannot leak into calibration and lower a
    threshold. Texts are scored in full, and the threshold is inclusive. Repetitive text has low perplexity; use
    ``evaluate_repetition`` to detect it.

    Null and empty texts are rejected and never trusted. A null ``lang`` is treated as its own language. A language
    with no calibration texts has a null threshold, and all its non-empty texts are kept. Duplicate rows are preserved
    and counted individually. Columns other than ``doc_id``, ``text`` and ``lang`` are ignored, and empty input
    produces empty output.
    """
    return _compute_verdicts(docs, trusted, options).drop("key")


def drop_low_quality(
    docs: DataFrame, trusted: DataFrame, options: QualityOptions = QualityOptions()
) -> DataFrame:
    """Return exactly the rows kept by :func:`classify_quality`, with all columns, even for duplicate or null ids."""
    return exclude_listed_rows(
        docs,
        row_key("lang"),
        _compute_verdicts(docs, trusted, options).filter(~col("kept")),
    )


def _compute_verdicts(
    docs: DataFrame, trusted: DataFrame, options: QualityOptions
) -> DataFrame:
    """Compute each row's verdict, with a ``key`` that hashes the columns the verdict depends on."""
    if not 0 < options.quantile <= 1 or options.calibration_folds < 2:
        raise ValueError(
            "The quantile must be above 0 and at most 1, and there must be two folds or more"
        )
    trusted = broadcast_if_small(trusted.select("doc_id").distinct())
    is_calibration = (
        pmod(xxhash64(text_or_empty("text")), lit(options.calibration_folds)) == 0
    )
    texts = docs.select(
        "doc_id", "lang", "text", row_key("lang"), is_calibration.alias("calibrates")
    )
    training = texts.filter(~col("calibrates") & (text_or_empty("text") != "")).join(
        trusted, "doc_id", "left_semi"
    )
    model = train_kneser_ney(training, options.order)

    scores = materialize(
        score_perplexity(texts, model, keep=["doc_id", "lang", "key", "calibrates"])
    )
    scores = scores.withColumns(
        {"language": xxhash64("lang"), "level": ceil(log("perplexity") * _LOG_STEPS)}
    )
    has_text = col("n_bytes") > 0
    cutoffs = _compute_thresholds(
        scores.filter(col("calibrates") & has_text).join(
            trusted, "doc_id", "left_semi"
        ),
        options,
    )

    cutoff = col("cut")
    is_kept = has_text & (cutoff.isNull() | (col("level") <= cutoff))
    return join_lookup(scores, cutoffs, "language").select(
        "doc_id",
        "lang",
        "key",
        "perplexity",
        exp(cutoff / _LOG_STEPS).alias("threshold"),
        is_kept.alias("kept"),
    )


def _compute_thresholds(calibration: DataFrame, options: QualityOptions) -> DataFrame:
    """Compute the cutoff ``cut`` for each ``language`` in ``calibration``: a histogram-based quantile plus a margin."""
    counts = materialize(calibration.groupBy("language", "level").count())
    rank = greatest(
        ceil(col("group_size") * lit(options.quantile).cast("decimal(13,12)")), lit(1)
    )
    quantiles = values_at_ranks(counts, ["language"], "level", {"quantile": rank})
    sizes = counts.groupBy("language").agg(F.sum("count").alias("size"))
    margin = (
        log(lit(options.tolerance)) * _LOG_STEPS * (1 + options.widening / col("size"))
    )
    return quantiles.join(sizes, "language").select(
        "language", (col("quantile") + margin).alias("cut")
    )
