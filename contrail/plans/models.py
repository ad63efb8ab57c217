"""Predictive jobs: late-arrival classification and route delay forecasting.

Both train on Spark: the classifier with MLlib's distributed logistic
regression, the forecaster with per-route least-squares aggregates.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.plans.delays import route_monthly_means
from contrail.session import new_work_dir
from contrail.sources.tables import flights as read_flights

LATE_MINUTES = 15
CATEGORICAL = ["airline", "origin", "dest", "route", "month", "day_of_week", "hour"]


def scheduled_hour(dep_time: Column, dep_delay: Column) -> Column:
    """Scheduled departure hour: the actual time less the delay, across midnight; without a delay, the actual hour."""
    minutes = F.floor(dep_time / 100) * 60 + dep_time % 100 - F.coalesce(dep_delay, F.lit(0.0))
    return F.floor(F.pmod(minutes, F.lit(1440)) / 60).cast("int")


def late_arrival_examples(flights: DataFrame, late_minutes: int = LATE_MINUTES) -> DataFrame:
    """Labelled examples: late = arrival delay of `late_minutes` or more."""
    rows = flights.where(F.col("arr_delay").isNotNull() & F.col("dep_date").isNotNull()
                         & F.col("dep_time").isNotNull() & F.col("airline").isNotNull()
                         & F.col("origin").isNotNull() & F.col("dest").isNotNull())
    return rows.select(
        "airline", "origin", "dest",
        F.concat_ws(">", "origin", "dest").alias("route"),
        F.month("dep_date").cast("string").alias("month"),
        F.dayofweek("dep_date").cast("string").alias("day_of_week"),
        scheduled_hour(F.col("dep_time"), F.col("dep_delay")).cast("string").alias("hour"),
        (F.col("arr_delay") >= late_minutes).cast("double").alias("label"))


def late_arrival_pipeline(reg_param: float = 0.01, max_iter: int = 500) -> Pipeline:
    """One-hot encoded carrier, airports, route, month, weekday and hour into logistic regression.

    Codes unseen in training map to an extra "unknown" slot instead of failing.
    """
    # One indexer over all columns fits every vocabulary in a single pass.
    indexer = StringIndexer(inputCols=CATEGORICAL, outputCols=[f"{c}_idx" for c in CATEGORICAL],
                            handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL],
                            outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL], outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=max_iter)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def train_late_arrival_model(flights: DataFrame, test_fraction: float = 0.2, seed: int = 7):
    """Fit on a random split and score the held-out part.

    Returns (model, metrics) where metrics has one row: the optimiser's
    iterations, training and test sizes, the test set's late share, area under
    the ROC curve, accuracy at 0.5 and the accuracy of always predicting the
    majority class.
    """
    examples = late_arrival_examples(flights)
    train, test = examples.randomSplit([1.0 - test_fraction, test_fraction], seed)
    # The optimiser passes over the training rows once per iteration; they are spread evenly over the task slots.
    train = train.repartition(flights.sparkSession.sparkContext.defaultParallelism).persist()
    pipeline = late_arrival_pipeline()
    model = pipeline.fit(train)
    if model.stages[-1].summary.totalIterations >= pipeline.getStages()[-1].getMaxIter():
        raise RuntimeError("the classifier did not converge")
    train_rows = train.count()
    train.unpersist()
    scored = model.transform(test).select("label", "rawPrediction", "prediction").persist()
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(scored)
    stats = scored.agg(
        F.count("*").alias("test_rows"),
        F.avg("label").alias("late_share"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"))
    metrics = stats.select(
        F.lit(model.stages[-1].summary.totalIterations).alias("iterations"),
        F.lit(train_rows).alias("train_rows"), "test_rows", "late_share",
        F.lit(auc).alias("auc"), "accuracy",
        F.greatest(F.col("late_share"), 1 - F.col("late_share")).alias("majority_accuracy"))
    # The metrics are one row; keep them and release the scored rows.
    metrics = metrics.sparkSession.createDataFrame(metrics.collect(), metrics.schema)
    scored.unpersist()
    return model, metrics


def arrival_delay_classifier(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Train a late-arrival classifier, save it, and return its held-out metrics."""
    model, metrics = train_late_arrival_model(read_flights(spark, folder))
    model.write().save(out or new_work_dir(spark, "arrival_delay_classifier"))
    return metrics


def route_forecasts(flights: DataFrame, steadiness: float = 12.0) -> DataFrame:
    """Per route, the mean arrival delay to expect in the month after the table's last month.

    A line is fitted to all monthly means of the route.  Its slope is the least-squares slope
    with `steadiness` added to the spread of the months, so a few months move the forecast
    little from the route's average and a single month not at all.
    """
    monthly = route_monthly_means(flights).withColumn("t", F.col("year") * 12 + F.col("month") - 1)
    last = flights.agg(F.max("dep_date")).first()[0]
    next_t = F.lit(last.year * 12 + last.month if last else None).cast("int")
    fit = monthly.groupBy("origin", "dest").agg(
        F.count("*").alias("months"), F.avg("t").alias("mean_t"), F.avg("mean_arr_delay").alias("mean_delay"),
        F.regr_sxy("mean_arr_delay", "t").alias("sxy"), F.regr_sxx("mean_arr_delay", "t").alias("sxx"))
    slope = F.col("sxy") / (F.col("sxx") + steadiness)
    return fit.select(
        "origin", "dest", "months",
        F.floor(next_t / 12).cast("int").alias("forecast_year"),
        (next_t % 12 + 1).cast("int").alias("forecast_month"),
        (F.col("mean_delay") + slope * (next_t - F.col("mean_t"))).alias("forecast_arr_delay"))


def route_delay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast next month's mean arrival delay per route from its monthly history."""
    return route_forecasts(read_flights(spark, folder))
