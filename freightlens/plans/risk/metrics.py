"""Evaluation metrics for risk predictions with known outcomes.

The functions take rows with a ``risk`` score and a ``needs_correction`` label of 1 or 0, and compute metrics
grouped by ``keys``. They apply to both the prediction log and newly trained models.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlens.functions.columns import clamp, explode_records
from freightlens.functions.exact import floor_step_index
from freightlens.operators.aggregate import summarise
from freightlens.operators.ranking import running_totals
from freightlens.sources.inputs import read_input

# Bookings with a risk at or above this threshold go to the pre-check queue.
PRECHECK_THRESHOLD = 0.5

_MODEL_VERSION_KEYS = ("model_version",)
_CLASS_METRICS = ("precision", "recall", "f1")


def is_flagged() -> Column:
    """Return whether ``risk`` meets the pre-check threshold."""
    return F.col("risk") >= PRECHECK_THRESHOLD


def _is_positive() -> Column:
    return F.col("needs_correction") == 1


def get_labelled_predictions(
    prediction_log: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the distinct logged predictions that have both a risk score and a label."""
    columns = (
        "prediction_id",
        "model_version",
        F.col("logged_risk").alias("risk"),
        "needs_correction",
        *extra_columns,
    )
    return (
        prediction_log.filter(
            "logged_risk IS NOT NULL AND needs_correction IS NOT NULL"
        )
        .select(*columns)
        .distinct()
    )


def compute_ranking_metrics(
    predictions: DataFrame, keys: Sequence[str] = _MODEL_VERSION_KEYS
) -> DataFrame:
    """Compute exact ROC AUC (ties count half) and non-interpolated average precision, without binning scores."""
    score_counts = summarise(
        predictions,
        [*keys, "risk"],
        pos=F.count_if(_is_positive()),
        neg=F.count_if(~_is_positive()),
    )
    pos, neg, cumulative_pos, cumulative_neg = map(
        F.col, ("pos", "neg", "pos_so_far", "neg_so_far")
    )
    # Use decimal because pair counts overflow 64 bits at a few billion predictions.
    doubled_concordant_pairs = pos.cast("decimal(17, 0)") * (
        2 * (F.col("neg_in_all") - cumulative_neg) + neg
    )
    precision = cumulative_pos / (cumulative_pos + cumulative_neg)
    return summarise(
        running_totals(score_counts, keys, [F.desc("risk")], ["pos", "neg"]),
        keys,
        predictions=F.sum(pos + neg),
        positives=F.sum(pos),
        roc_auc=F.try_divide(
            F.sum(doubled_concordant_pairs).cast("double"),
            2.0 * F.sum(pos) * F.sum(neg),
        ),
        average_precision=F.try_divide(F.sum(pos * precision), F.sum(pos)),
    )


def compute_confusion_matrix(
    predictions: DataFrame, keys: Sequence[str] = _MODEL_VERSION_KEYS
) -> DataFrame:
    """Count true and false negatives and positives at the pre-check threshold."""
    flagged, positive = is_flagged(), _is_positive()
    return summarise(
        predictions,
        keys,
        predictions=F.count("*"),
        tn=F.count_if(~flagged & ~positive),
        fp=F.count_if(flagged & ~positive),
        fn=F.count_if(~flagged & positive),
        tp=F.count_if(flagged & positive),
        positive_rate=F.avg(positive.cast("int")),
    )


def build_classification_report(
    confusion: DataFrame, keys: Sequence[str] = _MODEL_VERSION_KEYS
) -> DataFrame:
    """Compute per-class precision, recall and F1, plus accuracy and averages, from confusion counts. 0 / 0 yields 0."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    metrics_by_class = {
        "0": _compute_class_metrics(tn, wrongly_taken=fn, missed=fp),
        "1": _compute_class_metrics(tp, wrongly_taken=fp, missed=fn),
    }
    class_metrics = metrics_by_class.values()
    total = tn + fp + fn + tp
    overall_metrics = {
        "accuracy": {
            "precision": F.lit(None),
            "recall": F.lit(None),
            "f1": _divide_or_zero(tn + tp, total),
        },
        "macro avg": {
            name: sum(metrics[name] for metrics in class_metrics) / 2
            for name in _CLASS_METRICS
        },
        "weighted avg": {
            name: _divide_or_zero(
                sum(metrics[name] * metrics["support"] for metrics in class_metrics),
                total,
            )
            for name in _CLASS_METRICS
        },
    }
    entries = metrics_by_class | {
        name: metrics | {"support": total} for name, metrics in overall_metrics.items()
    }
    return confusion.select(
        *keys,
        explode_records(
            {"entry": F.lit(name)} | metrics for name, metrics in entries.items()
        )
    )


def _compute_class_metrics(
    true_positives: Column, wrongly_taken: Column, missed: Column
) -> dict[str, Column]:
    return {
        "precision": _divide_or_zero(true_positives, true_positives + wrongly_taken),
        "recall": _divide_or_zero(true_positives, true_positives + missed),
        "f1": _divide_or_zero(
            2 * true_positives, 2 * true_positives + wrongly_taken + missed
        ),
        "support": true_positives + missed,
    }


def _divide_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.zeroifnull(F.try_divide(numerator, denominator))


def sweep_thresholds(
    predictions: DataFrame, keys: Sequence[str] = _MODEL_VERSION_KEYS
) -> DataFrame:
    """Compute flagged volume, precision and recall at each threshold from 0% to 100%, using a histogram of 1% bins."""
    percent = _bucket_risk(100, first=-1, last=100).alias("percent")
    histogram = summarise(
        predictions, [*keys, percent], rows=F.count("*"), pos=F.count_if(_is_positive())
    )
    meets_threshold = F.col("percent") >= F.col("threshold_pct")
    flagged_count, true_positives = (
        F.sum(F.when(meets_threshold, F.col(count_column)).otherwise(0))
        for count_column in ("rows", "pos")
    )
    return summarise(
        histogram.withColumn(
            "threshold_pct", F.explode(F.sequence(F.lit(0), F.lit(100)))
        ),
        [*keys, "threshold_pct"],
        flagged=flagged_count,
        caught=true_positives,
        flagged_share=flagged_count / F.sum("rows"),
        precision=F.try_divide(true_positives, flagged_count),
        recall=F.try_divide(true_positives, F.sum("pos")),
    )


def compute_calibration(
    predictions: DataFrame, keys: Sequence[str] = _MODEL_VERSION_KEYS
) -> DataFrame:
    """Compare predicted and observed correction rates across ten risk bins."""
    return summarise(
        predictions,
        [*keys, _bucket_risk(10, first=0, last=9).alias("risk_bin")],
        predictions=F.count("*"),
        mean_risk=F.avg("risk"),
        observed_rate=F.avg("needs_correction"),
        mean_squared_gap=F.avg((F.col("risk") - F.col("needs_correction")) ** 2),
    )


def _bucket_risk(steps: int, first: int, last: int) -> Column:
    """Return the risk's index among ``steps`` equal-width bins from 0 to 1, clamped between ``first`` and ``last``."""
    return clamp(floor_step_index(F.col("risk"), steps), first, last).cast("int")


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    return get_labelled_predictions(
        read_input(spark, data_dir, "prediction_log"), *extra_columns
    )


def run_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC and average precision of each logged model version."""
    return compute_ranking_metrics(_read_labelled_predictions(spark, data_dir))


def run_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix at the 0.5 threshold per model version and booking channel."""
    return compute_confusion_matrix(
        _read_labelled_predictions(spark, data_dir, "channel"),
        ["model_version", "channel"],
    )


def run_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per class for each logged model version."""
    return build_classification_report(
        compute_confusion_matrix(_read_labelled_predictions(spark, data_dir))
    )


def run_precheck_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bookings staff would pre-check and how many errors they would catch at each threshold."""
    return sweep_thresholds(_read_labelled_predictions(spark, data_dir))


def run_risk_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each model version's risk scores are calibrated probabilities."""
    return compute_calibration(_read_labelled_predictions(spark, data_dir))
