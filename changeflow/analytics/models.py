"""Models trained on the sales feed: expected volumes, checkout times and void risk."""

import json
import math
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Self

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    exp,
    explode,
    floor,
    greatest,
    hour,
    least,
    lit,
    ln,
    log1p,
    percentile,
    regr_intercept,
    regr_r2,
    regr_slope,
    reverse,
    sequence,
    struct,
    try_divide,
    weekday,
    when,
    zeroifnull,
)

from changeflow.analytics.deliveries import daily_row_counts
from changeflow.feeds import SALES
from changeflow.functions.clock import timestamp_ntz_literal, seconds_between
from changeflow.operators.latest import has_non_null_key
from changeflow.session import materialize
from changeflow.sources.versions import SnapshotTable
from changeflow.spec import DELETE, INGESTION_TIME, INSERT, OPERATION

VALID_DURATION_RANGE_SECONDS = (1, 3_600)

# Fraction of training values in each tail that are treated as data entry errors.
_OUTLIER_SHARE = 0.005
# L2 regularization strength: the weight of the zero-coefficient prior, in training rows.
_PRIOR_ROWS = 10.0
_MAX_LOG_ODDS = 15.0


def score_volumes(
    changes: DataFrame, source_col: str, scoring_days: int = 7
) -> DataFrame:
    """Compare each source's row counts on the last ``scoring_days`` days with a baseline.

    Earlier days form the training set. The expected count is the source's share of all training
    rows times the mean daily volume for that weekday.
    """
    daily = materialize(
        daily_row_counts(changes.filter(col(source_col).isNotNull()), source_col)
    )
    day = col("ingestion_day")
    last_day = daily.select(F.max(day)).scalar()
    is_training = day <= date_sub(last_day, scoring_days)
    training = daily.filter(is_training)

    calendar = daily.select(sequence(F.min(day), F.max(day)).alias("days"))
    date_spine = calendar.select(
        explode("days").alias("ingestion_day"), lit(0).alias("rows")
    )
    weekday_means = (
        training.drop(source_col)
        .unionByName(date_spine.filter(is_training))
        .groupBy(weekday(day).alias("weekday"))
        .agg((F.sum("rows") / count_distinct(day)).alias("level"))
    )
    scoring_dates = calendar.select(F.slice(reverse("days"), 1, scoring_days)).scalar()
    share = col("training_rows") / training.select(F.sum("rows")).scalar()
    return (
        training.groupBy(source_col)
        .agg(F.sum("rows").alias("training_rows"))
        .select(source_col, share.alias("share"), scoring_dates.alias("days"))
        .withColumn("ingestion_day", explode("days"))
        .join(daily, [source_col, "ingestion_day"], "left")
        .withColumn("weekday", weekday(day))
        .join(broadcast(weekday_means), "weekday", "left")
        .select(
            source_col,
            day,
            zeroifnull("rows").alias("actual_rows"),
            (col("share") * col("level")).alias("expected_rows"),
        )
        .withColumn("volume_ratio", try_divide("actual_rows", "expected_rows"))
    )


def fit_checkout_times(slips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of checkout duration in seconds on item count per site."""
    elapsed = seconds_between(col("start_date"), col("end_date")).cast("double")
    seconds = col("seconds")
    items = col("item_count")
    return (
        slips.withColumn("seconds", elapsed)
        .filter(
            seconds.between(*VALID_DURATION_RANGE_SECONDS)
            & (items >= 1)
            & col("site_id").isNotNull()
        )
        .groupBy("site_id")
        .agg(
            count("*").alias("slip_count"),
            regr_intercept(seconds, items).alias("base_seconds"),
            regr_slope(seconds, items).alias("seconds_per_item"),
            when(F.min(seconds) < F.max(seconds), regr_r2(seconds, items)).alias(
                "r_squared"
            ),
            (F.min(items) < F.max(items)).alias("has_slope"),
        )
        .filter("has_slope")
        .drop("has_slope")
    )


def build_void_training_data(changes: DataFrame) -> DataFrame:
    """Return each slip's first insert, with its first delete's ingestion time as ``voided_at``."""
    operation = col(OPERATION)
    columns = [
        name for name in SALES.columns if name not in (*SALES.keys, INGESTION_TIME)
    ]
    return (
        changes.filter(has_non_null_key(SALES.keys) & operation.isin(INSERT, DELETE))
        .groupBy(*SALES.keys)
        .agg(
            F.min(when(operation == INSERT, struct(INGESTION_TIME, *columns))).alias(
                "first"
            ),
            F.min(when(operation == DELETE, col(INGESTION_TIME))).alias("voided_at"),
        )
        .filter(col("first").isNotNull())
        .select(*SALES.keys, "first.*", "voided_at")
    )


@dataclass(frozen=True)
class VoidRiskModel:
    """Logistic regression that predicts from a new slip's fields whether it will be deleted.

    The parameters are stored as plain numbers, so scoring is a column expression that also works
    on streaming DataFrames.

    Attributes:
        bounds: The clipping range of each raw feature.
        intercept: The log-odds of a void when all features are zero.
        weights: The coefficient of each feature, in log-odds per unit.
    """

    bounds: dict[str, list[float]]
    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame, known_before: datetime) -> Self:
        """Fit the model on the output of ``build_void_training_data``.

        Only inserts and deletes ingested before ``known_before`` are used.
        """
        cutoff = timestamp_ntz_literal(known_before)
        raw_features = _raw_features()
        observed = examples.filter(col(INGESTION_TIME) < cutoff)
        is_void = (col("voided_at") < cutoff).eqNullSafe(True)
        row_count, void_count, *ranges = observed.select(
            count("*"), count_if(is_void), *map(_outlier_bounds, raw_features.values())
        ).first()
        bounds = dict(zip(raw_features, ranges, strict=True))
        if void_count in (0, row_count):
            return cls(
                bounds, math.log((void_count + 1) / (row_count - void_count + 1)), {}
            )

        features = _build_features(bounds)
        vector = array_to_vector(array(*features.values()))
        training = observed.select(
            is_void.cast("int").alias("label"), vector.alias("features")
        )
        fitted = LogisticRegression(regParam=_PRIOR_ROWS / row_count).fit(training)
        # Partial sums are merged in nondeterministic order; round for reproducible results.
        weights = [round(float(weight), 6) for weight in fitted.coefficients]
        return cls(
            bounds,
            round(fitted.intercept, 6),
            dict(zip(features, weights, strict=True)),
        )

    @classmethod
    def load(cls, table: SnapshotTable) -> Self:
        return cls(**json.loads(table.read().first()["model"]))

    def save(self, table: SnapshotTable) -> None:
        model = lit(json.dumps(asdict(self))).alias("model")
        table.overwrite(table.spark.range(1, numPartitions=1).select(model))

    def probability(self) -> Column:
        """Return the void probability, which is strictly between 0 and 1 for any input."""
        features = _build_features(self.bounds)
        terms = (features[name] * weight for name, weight in self.weights.items())
        log_odds = _clip(sum(terms, lit(self.intercept)), -_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        return 1 / (1 + exp(-log_odds))


def _raw_features() -> dict[str, Column]:
    """Return the raw feature expressions, each of which evaluates to a finite value or null."""
    price = F.abs(try_divide(col("amount_rp").cast("double"), "item_count"))
    return {
        "log_unit_price": when(price < math.inf, ln(price)),
        "log_items": log1p("item_count"),
        "hour_of_sale": hour("start_date").cast("double"),
    }


def _outlier_bounds(measure: Column) -> Column:
    """Compute integer bounds that exclude outliers.

    Rounding first leaves few distinct values, which makes exact percentiles cheap.
    """
    low = floor(percentile(floor(measure), _OUTLIER_SHARE))
    high = ceil(percentile(ceil(measure), 1 - _OUTLIER_SHARE))
    return array(zeroifnull(low), zeroifnull(high))


def _build_features(bounds: dict[str, list[float]]) -> dict[str, Column]:
    """Clip features to their bounds, impute nulls with the midpoint and add missing-value flags."""
    features = {}
    for name, raw_feature in _raw_features().items():
        low, high = bounds[name]
        features[name] = _clip(coalesce(raw_feature, lit((low + high) / 2)), low, high)
        features[f"no_{name}"] = raw_feature.isNull().cast("double")
    return features


def _clip(value: Column, low: float, high: float) -> Column:
    return greatest(least(value, lit(high)), lit(low))
