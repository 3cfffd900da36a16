"""Classifiers on sensor values, trained and scored with Spark ML.

Both models see only the 52 sensor values of a reading -- never the pump, the
time or the status -- and are evaluated on pumps they were not trained on, so
a score says something about pumps in general rather than about one pump's
history.  A missing value (NULL or NaN) becomes a sentinel far below any
reading, so a tree can split missing values off on their own -- sensor
dropouts are themselves informative -- and no pass over the data is needed
to fit an imputer.  A channel that is always missing becomes a constant
feature, which no tree ever splits on.

Training is Spark ML's distributed random forest: features are binned once and
the trees are grown from per-partition histograms, so the training set is
never collected in one place.  Seeds are fixed, so the same input gives the
same scores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from machine_health.functions.status import is_exactly
from machine_health.functions.timestamps import parse_reading_time
from machine_health.operators.series import number_series
from machine_health.schema import BROKEN, NORMAL, PUMP_ID, RECOVERING, ROW_ID, STATUS, TIMESTAMP, sensor_columns
from machine_health.workspace import reliable_checkpoint

SEED = 42


def held_out(pump: Column | str = PUMP_ID, folds: int = 4) -> Column:
    """The evaluation pumps: ``pump_id % folds == 0``; the rest are for training."""
    col = F.col(pump) if isinstance(pump, str) else pump
    return F.pmod(col, F.lit(folds)) == 0


# Stands in for a missing sensor value; far outside any physical reading.
MISSING = -1.0e12


def _forest(features: Sequence[str], label: str, trees: int, depth: int, weight: str | None = None) -> Pipeline:
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="features"),
            RandomForestClassifier(
                featuresCol="features",
                labelCol=label,
                numTrees=trees,
                maxDepth=depth,
                seed=SEED,
                probabilityCol="probability",
                **({"weightCol": weight} if weight else {}),
            ),
        ]
    )


def _missing_as_sentinel(df: DataFrame, sensors: Sequence[str]) -> DataFrame:
    """Sensor values with NULL and NaN replaced by the ``MISSING`` sentinel."""
    return df.select(
        *[
            F.coalesce(F.nanvl(F.col(c), F.lit(MISSING)), F.lit(MISSING)).alias(c) if c in sensors else F.col(c)
            for c in df.columns
        ]
    )


def status_from_sensors(raw: DataFrame, threshold: float = 0.5, trees: int = 20, depth: int = 6) -> DataFrame:
    """Score held-out pumps' readings for being down (``BROKEN`` or ``RECOVERING``).

    Labelled readings are those exactly ``NORMAL`` (not down) or exactly
    ``BROKEN``/``RECOVERING`` (down); other labels are unused.  The forest is
    trained on the other pumps and scores every labelled reading of the
    held-out pumps: ``down_score`` is the forest's probability of down and
    ``predicted_down`` is ``down_score >= threshold``.
    """
    sensors = sensor_columns(raw.columns)
    labelled = raw.where(F.col(STATUS).isin(NORMAL, BROKEN, RECOVERING)).select(
        ROW_ID,
        PUMP_ID,
        *sensors,
        F.col(STATUS).isin(BROKEN, RECOVERING).cast("double").alias("down"),
    )
    labelled = _missing_as_sentinel(labelled, sensors)
    train = labelled.where(~held_out())
    model = _forest(sensors, "down", trees, depth).fit(train)
    scored = model.transform(labelled.where(held_out()))
    score = vector_to_array("probability")[1]
    return scored.select(
        ROW_ID, score.alias("down_score"), (score >= F.lit(threshold)).alias("predicted_down")
    )


def failure_precursor_model(
    raw: DataFrame, horizon: int = 30, threshold: float = 0.5, trees: int = 20, depth: int = 6
) -> DataFrame:
    """Warn of a ``BROKEN`` reading from the ``NORMAL`` readings before it.

    A ``NORMAL`` reading is a *precursor* when a ``BROKEN`` reading of the same
    pump follows within ``horizon`` readings.  The forest learns precursors
    from sensor values on the training pumps and scores every timed ``NORMAL``
    reading of the held-out pumps.  Returns ``row_id, pump_id, precursor``
    (the true label), ``warn_score`` and ``predicted_warn``.
    """
    sensors = sensor_columns(raw.columns)
    timed = raw.select(ROW_ID, PUMP_ID, parse_reading_time(TIMESTAMP).alias("ts"), STATUS)
    series = number_series(
        timed, carry=(STATUS,), following={"next_broken": (is_exactly(BROKEN), ("ts",))}
    )
    labels = series.where(is_exactly(NORMAL)).select(
        ROW_ID,
        F.coalesce(F.col("next_broken")["pos"] - F.col("pos") <= F.lit(horizon), F.lit(False))
        .cast("double")
        .alias("precursor"),
    )
    # Labels come from the numbered series and a join; the forest reads its
    # input several times, so the labelled rows are materialised once.
    rows = reliable_checkpoint(_missing_as_sentinel(raw.select(ROW_ID, PUMP_ID, *sensors).join(labels, ROW_ID), sensors))
    train = rows.where(~held_out())
    # Precursors are rare; weight both classes to the same total so the forest
    # does not learn to never warn.
    share = train.agg(F.avg("precursor").alias("share")).first()["share"] or 0.0
    weight = F.when(F.col("precursor") == 1.0, F.lit(0.5 / max(share, 1e-9))).otherwise(F.lit(0.5 / max(1.0 - share, 1e-9)))
    model = _forest(sensors, "precursor", trees, depth, weight="weight").fit(train.withColumn("weight", weight))
    score = vector_to_array("probability")[1]
    return model.transform(rows.where(held_out())).select(
        ROW_ID,
        PUMP_ID,
        F.col("precursor").cast("boolean").alias("precursor"),
        score.alias("warn_score"),
        (score >= F.lit(threshold)).alias("predicted_warn"),
    )


def precision_recall(scored: DataFrame, truth: str, predicted: str) -> DataFrame:
    """One row: precision and recall of a boolean prediction against a boolean truth."""
    t, p = F.col(truth).cast("boolean"), F.col(predicted).cast("boolean")
    counts = scored.agg(
        F.count_if(t & p).alias("tp"), F.count_if(~t & p).alias("fp"), F.count_if(t & ~p).alias("fn")
    )
    return counts.select(
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        F.try_divide(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
    )
