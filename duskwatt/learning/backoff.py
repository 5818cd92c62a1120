"""Backoff prediction: use the most specific matching feature group that has enough training rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duskwatt.operators.joins import splittable_join
from duskwatt.operators.ordering import min_row_per_key
from duskwatt.sources.scratch import materialize

# Aggregates the `count` of each (key, value) pair into a representative value and total `count` per key.
Summary = Callable[[DataFrame, Sequence[str], str], DataFrame]


def most_common(counts: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Return the mode and total `count` for each key, breaking ties by the smallest value."""
    mode = F.min_by(value, F.struct(-F.col("count"), value))
    return counts.groupBy(*keys).agg(mode.alias(value), F.sum("count").alias("count"))


def _explode_contexts(
    df: DataFrame, features: Sequence[str], contexts: Sequence[Sequence[str]]
) -> DataFrame:
    """Explode to one row per context with no null features, adding its `level` and nulling features outside it."""

    def context_struct_sql(level: int, context: Sequence[str]) -> str:
        is_usable = " AND ".join(f"{name} IS NOT NULL" for name in context) or "true"
        values = ", ".join(
            f"{name if name in context else 'NULL'} AS context_{name}"
            for name in features
        )
        return f"struct(if({is_usable}, {level}, NULL) AS level, {values})"

    structs = ", ".join(
        context_struct_sql(level, context) for level, context in enumerate(contexts)
    )
    return df.selectExpr("*", f"inline(array({structs}))").dropna(subset="level")


def predict(
    df: DataFrame,
    label: str,
    contexts: Sequence[Sequence[str]],
    summary: Summary,
    min_support: int = 3,
) -> DataFrame:
    """Add a `prediction` column for `label`, trained on the rows with a non-null label.

    `contexts` are lists of feature columns, most informative first. Each row gets the `summary` of the first
    context whose features are all non-null and match at least `min_support` training rows, falling back to
    the summary of all training rows. The prediction is null only if the training set is empty.
    """
    features = list(dict.fromkeys(name for context in contexts for name in context))
    levels = [*contexts, ()]
    context_keys = ["level", *(f"context_{name}" for name in features)]
    feature_counts = materialize(df.groupBy(*features, label).count())

    training = _explode_contexts(feature_counts.dropna(subset=label), features, levels)
    counts = training.groupBy(*context_keys, label).agg(F.sum("count").alias("count"))
    fitted = summary(counts, context_keys, label).withColumnRenamed(label, "prediction")
    supported = fitted.filter(
        (F.col("count") >= min_support) | (F.col("level") == len(contexts))
    )

    scoring_contexts = _explode_contexts(
        feature_counts.select(features).distinct(), features, levels
    )
    candidates = splittable_join(
        scoring_contexts, supported, context_keys, nulls_match=True
    )
    predictions = min_row_per_key(candidates, features, ["level"], ["prediction"]).drop(
        "level"
    )
    return splittable_join(df, predictions, features, "left", nulls_match=True)
