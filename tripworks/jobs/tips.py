"""Tip-regression jobs over the yellow trips of a data folder.

The feature table is written once per job as table ``yellow_tripdata_ml``;
the model trained on its 80 % hash split is saved under the work area, and
the prediction jobs load it from there.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from tripworks.operators.layout import materialize
from tripworks.plans import tips
from tripworks.session import work_path
from tripworks.sources.tables import read_table, table_version

# Saved model and feature table of each version of the trips in this process.
_saved_models: dict[tuple[int, str], str] = {}
_feature_tables: dict[tuple[int, str], str] = {}


def _key(spark: SparkSession, root: str) -> tuple[int, str]:
    return id(spark.sparkContext), table_version(spark, root, "yellow_trips")


def _write_features(spark: SparkSession, root: str) -> DataFrame:
    location = work_path(spark, "tip_features")
    table = materialize(spark, tips.feature_table(read_table(spark, root, "yellow_trips")),
                        "yellow_tripdata_ml", "table", location)
    _feature_tables[_key(spark, root)] = f"{location}/yellow_tripdata_ml"
    return table


def _features(spark: SparkSession, root: str) -> DataFrame:
    """The feature table, written once for the trips as they are now."""
    path = _feature_tables.get(_key(spark, root))
    if path is None:
        return _write_features(spark, root)
    return spark.read.parquet(path)


def tip_feature_table(spark: SparkSession, root: str) -> DataFrame:
    """Writes the feature table as ``yellow_tripdata_ml`` and returns it."""
    return _write_features(spark, root)


def _train(spark: SparkSession, root: str) -> tuple[PipelineModel, DataFrame]:
    rows = tips.labelled(_features(spark, root))
    train, _ = tips.split(rows)
    key = _key(spark, root)
    if key in _saved_models:
        return PipelineModel.load(_saved_models[key]), train
    model = tips.fit(train)
    path = work_path(spark, "tip_model")
    model.write().overwrite().save(path)
    _saved_models[key] = path
    return PipelineModel.load(path), train


def tip_model_train(spark: SparkSession, root: str) -> DataFrame:
    """Model terms of the tip regression (intercept, numeric weights and one
    weight per category seen in training)."""
    model, _ = _train(spark, root)
    return tips.terms_frame(spark, tips.terms(model))


def tip_feature_info(spark: SparkSession, root: str) -> DataFrame:
    """Per-feature statistics of the labelled regression input."""
    return tips.feature_info(tips.labelled(_features(spark, root)))


def tip_predict(spark: SparkSession, root: str) -> DataFrame:
    """The trained model's tip prediction for every labelled trip."""
    model, _ = _train(spark, root)
    return tips.predict(model, tips.labelled(_features(spark, root)))


def tip_model_evaluate(spark: SparkSession, root: str) -> DataFrame:
    """Regression metrics of the trained model over the labelled trips."""
    return tips.evaluate(tip_predict(spark, root))


def tip_explain_predict(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Predictions with a baseline, attributions and the top ``k`` features."""
    model, train = _train(spark, root)
    return tips.explain(spark, model, train, tips.labelled(_features(spark, root)), k)


def tip_model_tune(spark: SparkSession, root: str) -> DataFrame:
    """Five penalty trials, two at a time, on the fixed 80/20 split; the best
    trial's model is saved."""
    rows = tips.labelled(_features(spark, root))
    train, evaluation = tips.split(rows)
    trials, best = tips.tune(spark, train, evaluation)
    best.write().overwrite().save(work_path(spark, "tip_model_tuned"))
    return trials
