"""Tip regression: feature table, training, statistics, evaluation,
prediction with per-feature attributions, and penalty tuning.

The model is an MLlib pipeline: mean imputation of the numeric features,
one indicator per category seen in training (unseen or NULL categories add
nothing), and a linear regression. Fitting and scoring run on the executors;
only model terms (one per feature or category) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import Imputer, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripworks.operators.stats import lower_median, lower_medians

NUMERIC = ("passenger_count", "trip_distance", "fare_amount", "tolls_amount")
CATEGORICAL = ("PULocationID", "DOLocationID", "payment_type")
FEATURES = ("passenger_count", "trip_distance", "PULocationID", "DOLocationID",
            "payment_type", "fare_amount", "tolls_amount")
LABEL = "tip_amount"
PREDICTION = "predicted_tip_amount"
INTERCEPT = "__INTERCEPT__"
TABLE_COLUMNS = ("passenger_count", "trip_distance", "PULocationID", "DOLocationID",
                 "payment_type", "fare_amount", "tolls_amount", "tip_amount")

TERMS_SCHEMA = T.StructType([T.StructField("feature", T.StringType()),
                             T.StructField("category", T.StringType()),
                             T.StructField("weight", T.DoubleType())])


def feature_table(trips: DataFrame) -> DataFrame:
    """Trips with a nonzero fare: four numeric features, three ids as text
    categories and the tip as label."""
    return trips.where(F.col("fare_amount").isNotNull() & (F.col("fare_amount") != 0)).select(
        "passenger_count", "trip_distance",
        F.col("PULocationID").cast("string").alias("PULocationID"),
        F.col("DOLocationID").cast("string").alias("DOLocationID"),
        F.col("payment_type").cast("string").alias("payment_type"),
        "fare_amount", "tolls_amount", "tip_amount")


def labelled(features: DataFrame) -> DataFrame:
    return features.where(F.col(LABEL).isNotNull())


def split_flag(cols: Sequence[str] = TABLE_COLUMNS, train_percent: int = 80) -> Column:
    """True for training rows: a deterministic hash of the row's values."""
    h = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.lit(100))
    return h < F.lit(train_percent)


def split(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    flagged = rows.withColumn("__train", split_flag())
    return (flagged.where("__train").drop("__train"),
            flagged.where(~F.col("__train")).drop("__train"))


def regression_stages(reg: float = 0.0, elastic: float = 0.0) -> Pipeline:
    imputed = [f"{c}__imputed" for c in NUMERIC]
    stages = [Imputer(inputCols=[f"{c}__double" for c in NUMERIC], outputCols=imputed,
                      strategy="mean")]
    # One indexer for the three categories: their labels come from one pass.
    stages.append(StringIndexer(inputCols=list(CATEGORICAL),
                                outputCols=[f"{c}__index" for c in CATEGORICAL],
                                handleInvalid="keep", stringOrderType="alphabetAsc"))
    # The indexer puts unseen and NULL values in one extra, last index;
    # dropping the last index leaves one indicator per category seen in
    # training, and unseen values encode as all zeros.
    stages.append(OneHotEncoder(inputCols=[f"{c}__index" for c in CATEGORICAL],
                                outputCols=[f"{c}__onehot" for c in CATEGORICAL],
                                dropLast=True, handleInvalid="error"))
    stages.append(VectorAssembler(
        inputCols=imputed + [f"{c}__onehot" for c in CATEGORICAL], outputCol="__features"))
    stages.append(LinearRegression(featuresCol="__features", labelCol=LABEL,
                                   predictionCol=PREDICTION, regParam=reg,
                                   elasticNetParam=elastic, solver="auto"))
    return Pipeline(stages=stages)


def model_input(rows: DataFrame) -> DataFrame:
    """The rows with double copies of the numeric features for the imputer."""
    return rows.select("*", *[F.col(c).cast("double").alias(f"{c}__double") for c in NUMERIC])


def fit(rows: DataFrame, reg: float = 0.0, elastic: float = 0.0) -> PipelineModel:
    """Fits the stages on ``rows``, kept (memory, spilling to disk) for the
    few passes the imputer, indexer and regression make."""
    data = model_input(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return regression_stages(reg, elastic).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, rows: DataFrame) -> DataFrame:
    out = model.transform(model_input(rows))
    return out.select(*TABLE_COLUMNS, F.col(PREDICTION).cast("double").alias(PREDICTION))


@dataclass
class Terms:
    intercept: float
    numeric: dict[str, tuple[float, float]]          # feature -> (weight, training mean)
    categories: dict[str, list[tuple[str, float]]]   # feature -> [(category, weight)]


def terms(model: PipelineModel) -> Terms:
    imputer = model.stages[0]
    means = imputer.surrogateDF.first().asDict()
    labels_by_column = dict(zip(CATEGORICAL, model.stages[1].labelsArray))
    lr = model.stages[-1]
    coef = lr.coefficients.toArray()
    numeric = {c: (float(coef[i]), float(means[f"{c}__double"])) for i, c in enumerate(NUMERIC)}
    pos = len(NUMERIC)
    categories = {}
    for c in CATEGORICAL:
        labels = labels_by_column[c]
        categories[c] = [(labels[j], float(coef[pos + j])) for j in range(len(labels))]
        pos += len(labels)
    return Terms(float(lr.intercept), numeric, categories)


def terms_frame(spark: SparkSession, t: Terms) -> DataFrame:
    """One row per model term: feature, category (for an indicator), weight."""
    rows = [(INTERCEPT, None, t.intercept)]
    rows += [(c, None, w) for c, (w, _) in t.numeric.items()]
    rows += [(c, v, w) for c, items in t.categories.items() for v, w in items]
    return spark.createDataFrame(rows, TERMS_SCHEMA)


def predict_in_batches(rows: DataFrame, t: Terms) -> DataFrame:
    """Predictions from model terms, computed per Arrow batch with NumPy
    (``mapInPandas``), for scoring where the fitted pipeline is not at hand.
    Gives the same values as :func:`predict`."""
    out_schema = T.StructType([*rows.select(*TABLE_COLUMNS).schema.fields,
                               T.StructField(PREDICTION, T.DoubleType())])

    def score(batches):
        for b in batches:
            p = np.full(len(b), t.intercept)
            for c, (w, m) in t.numeric.items():
                p += w * b[c].astype("float64").fillna(m).to_numpy()
            for c, items in t.categories.items():
                p += b[c].map(dict(items)).fillna(0.0).astype("float64").to_numpy()
            yield b[list(TABLE_COLUMNS)].assign(**{PREDICTION: p})

    return rows.select(*TABLE_COLUMNS).mapInPandas(score, out_schema)


# ---------------------------------------------------------------- statistics


def feature_info(rows: DataFrame) -> DataFrame:
    """Per feature: min, max, mean, lower median and sample stddev of the
    numeric features; distinct-category count of the text features; NULLs."""
    aggs = []
    for c in FEATURES:
        if c in NUMERIC:
            x = F.col(c).cast("double")
            aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                     F.avg(x).alias(f"{c}__mean"), F.stddev_samp(x).alias(f"{c}__std")]
        else:
            aggs.append(F.count_distinct(c).alias(f"{c}__cats"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
    stats = rows.agg(*aggs).first().asDict()
    medians = lower_medians(rows, NUMERIC)
    out = []
    for c in FEATURES:
        if c in NUMERIC:
            out.append((c, stats[f"{c}__min"], stats[f"{c}__max"], stats[f"{c}__mean"],
                        None if medians[c] is None else float(medians[c]),
                        stats[f"{c}__std"], None, int(stats[f"{c}__nulls"])))
        else:
            out.append((c, None, None, None, None, None, int(stats[f"{c}__cats"]),
                        int(stats[f"{c}__nulls"])))
    schema = ("input string, min double, max double, mean double, median double, "
              "stddev double, category_count bigint, null_count bigint")
    return rows.sparkSession.createDataFrame(out, schema)


def evaluate(predictions: DataFrame) -> DataFrame:
    """Regression metrics of predictions (``tip_amount`` against
    ``predicted_tip_amount``), computed in one aggregate plus an exact
    median of the absolute errors."""
    y, p = F.col(LABEL), F.col(PREDICTION)
    err = y - p
    # The median passes read the predictions again: score the model once.
    predictions = predictions.persist(StorageLevel.MEMORY_AND_DISK)
    row = predictions.agg(
        F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
        F.avg(F.pow(F.log1p(y) - F.log1p(p), 2)).alias("msle"),
        F.count_if((y <= -1) | (p <= -1)).alias("bad_log"),
        F.sum(err * err).alias("sse"), F.var_pop(y).alias("var_y"),
        F.count(F.lit(1)).alias("n"), F.var_pop(err).alias("var_err")).first()
    med = lower_median(predictions.select(F.abs(err).alias("ae")), "ae")
    predictions.unpersist()
    sst = row["var_y"] * row["n"] if row["var_y"] is not None else None
    r2 = 1 - row["sse"] / sst if sst else None
    ev = 1 - row["var_err"] / row["var_y"] if row["var_y"] else None
    msle = None if row["bad_log"] else row["msle"]
    schema = ("mean_absolute_error double, mean_squared_error double, "
              "mean_squared_log_error double, median_absolute_error double, r2_score double, "
              "explained_variance double")
    return predictions.sparkSession.createDataFrame(
        [(row["mae"], row["mse"], msle, med, r2, ev)], schema)


# ---------------------------------------------------------------- attributions


def _category_means(train: DataFrame, t: Terms) -> dict[str, dict[str, float]]:
    """Training frequency of every category (the mean of its indicator), for
    all categorical features in one grouped pass over the unpivoted values."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value"))
                                for c in CATEGORICAL]))
    counts = (train.select(pairs.alias("p")).select("p.feature", "p.value")
              .groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n")).collect())
    n = sum(r["n"] for r in counts if r["feature"] == CATEGORICAL[0])
    out: dict[str, dict[str, float]] = {c: {} for c in CATEGORICAL}
    for r in counts:
        if r["value"] is not None:
            out[r["feature"]][r["value"]] = r["n"] / n
    return out


def explain(spark: SparkSession, model: PipelineModel, train: DataFrame, rows: DataFrame,
            k: int = 3) -> DataFrame:
    """Predictions with a baseline, one attribution per feature and the top
    ``k`` features by absolute attribution.

    Numeric attribution: weight times (value minus training mean), NULL read
    as the mean. Categorical: the row's indicator weight minus the weights
    at their training means. The baseline plus all attributions equals the
    prediction. Weights and means are small literal maps (one entry per
    category), so all of it is column expressions.
    """
    t = terms(model)
    cat_means = _category_means(train, t)
    baseline = t.intercept + sum(w * m for w, m in t.numeric.values())
    cat_base = {}
    for c, items in t.categories.items():
        cat_base[c] = sum(w * cat_means[c].get(v, 0.0) for v, w in items)
        baseline += cat_base[c]
    scored = predict(model, rows)
    attrs = {}
    for c, (w, m) in t.numeric.items():
        x = F.coalesce(F.col(c).cast("double"), F.lit(m))
        attrs[c] = F.lit(w) * (x - F.lit(m))
    for c, items in t.categories.items():
        weights = F.create_map(*[e for v, w in items for e in (F.lit(v), F.lit(w))]) \
            if items else F.create_map()
        own = F.coalesce(weights[F.col(c)], F.lit(0.0))
        attrs[c] = own - F.lit(cat_base[c])
    total = F.lit(baseline)
    for a in attrs.values():
        total = total + a
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), a.alias("attribution"))
                      for c, a in attrs.items()])
    ranked = F.array_sort(pairs, lambda l, r: F.when(
        F.abs(l["attribution"]) > F.abs(r["attribution"]), F.lit(-1))
        .when(F.abs(l["attribution"]) < F.abs(r["attribution"]), F.lit(1))
        .when(l["feature"] < r["feature"], F.lit(-1))
        .when(l["feature"] > r["feature"], F.lit(1)).otherwise(F.lit(0)))
    return scored.select(
        *TABLE_COLUMNS, PREDICTION,
        F.slice(ranked, 1, k).alias("top_feature_attributions"),
        F.lit(baseline).alias("baseline_prediction_value"),
        total.alias("prediction_value"),
        F.abs(total - F.col(PREDICTION)).alias("approximation_error"))


# ---------------------------------------------------------------- tuning

# (l1, l2) penalty pairs tried by the tuner: l1 spread over [0, 20], l2 from
# {0, 0.1, 1, 10}; no two alike.
TRIALS = ((0.0, 0.0), (0.01, 0.1), (0.1, 1.0), (1.0, 0.0), (20.0, 10.0))


def penalty_params(l1: float, l2: float) -> tuple[float, float]:
    """Spark's (regParam, elasticNetParam) for separate L1 and L2 penalties."""
    reg = l1 + l2
    return reg, (l1 / reg if reg else 0.0)


def tune(spark: SparkSession, train: DataFrame, evaluation: DataFrame,
         trials: Sequence[tuple[float, float]] = TRIALS, parallelism: int = 2):
    """Fits one model per trial, at most ``parallelism`` at once, scoring
    each by mean squared error on ``evaluation``. Returns the trial rows
    and the best model (lowest loss, ties to the lowest trial id)."""
    train = model_input(train).cache()

    def run(args):
        i, (l1, l2) = args
        reg, alpha = penalty_params(l1, l2)
        model = regression_stages(reg, alpha).fit(train)
        scored = predict(model, evaluation)
        loss = scored.agg(F.avg(F.pow(F.col(LABEL) - F.col(PREDICTION), 2))).first()[0]
        return i, l1, l2, float(loss), model

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(run, enumerate(trials, start=1)))
    train.unpersist()
    best = min(results, key=lambda r: (r[3], r[0]))
    rows = [(i, l1, l2, loss, i == best[0]) for i, l1, l2, loss, _ in results]
    frame = spark.createDataFrame(
        rows, "trial_id int, l1_reg double, l2_reg double, eval_loss double, is_optimal boolean")
    return frame, best[4]
