"""Learning outage risk from weather, to replace the fixed thresholds.

Every observed cell-hour is an example; its label is whether an unplanned outage
record started in that 0.1-degree cell during that hour.  A logistic regression over
the six weather metrics (missing values imputed with the training median,
features standardised, classes weighted to their inverse frequency) is fit on
the hours before a cut-off and scored on the hours after it, a split by time
so that no future weather leaks into training.  The fixed-threshold rules are
scored on the same held-out hours, so the two can be compared directly.

Training runs in Spark ML (distributed L-BFGS); nothing is collected except
the fitted coefficients and the evaluation figures.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark import StorageLevel
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import DEFAULT_RULES, risk_flag
from gridpulse.operators.enrich import outage_cells
from gridpulse.operators.models import unplanned
from gridpulse.plans.ingest import outage_table
from gridpulse.plans.weather import clean_observations
from gridpulse.schemas import METRICS

TRAIN_SHARE = 0.75  # of the observed time span; the hours after it are held out


def labelled_cell_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed cell-hours with ``label`` 1.0 when an outage started there."""
    obs = clean_observations(spark, data_dir)
    starts = (outage_cells(unplanned(outage_table(spark, data_dir)))
              .select("cell_lat", "cell_lon", "hour").distinct()
              .withColumn("label", F.lit(1.0)))
    return (obs.join(starts, ["cell_lat", "cell_lon", "hour"], "left")
            .fillna(0.0, ["label"]))


def _pipeline() -> Pipeline:
    imputed = [f"{m}_i" for m in METRICS]
    return Pipeline(stages=[
        Imputer(inputCols=METRICS, outputCols=imputed, strategy="median"),
        VectorAssembler(inputCols=imputed, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                           maxIter=50, regParam=0.01),
    ])


def _scores(scored: DataFrame, model: str, score_col: str, predicted: F.Column) -> DataFrame:
    auc = BinaryClassificationEvaluator(rawPredictionCol=score_col, labelCol="label",
                                        metricName="areaUnderROC").evaluate(scored)
    tp = F.count_if(predicted & (F.col("label") == 1.0))
    fp = F.count_if(predicted & (F.col("label") == 0.0))
    fn = F.count_if(~predicted & (F.col("label") == 1.0))
    return scored.agg(
        F.lit(model).alias("model"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("label") == 1.0).alias("positives"),
        F.lit(auc).alias("auc"),
        F.try_divide(tp, tp + fp).cast("double").alias("precision"),
        F.try_divide(tp, tp + fn).cast("double").alias("recall"))


def learned_outage_risk(spark: SparkSession, data_dir: str,
                        train_share: float = TRAIN_SHARE) -> DataFrame:
    """Held-out comparison of the learned risk model with the fixed rules.

    One row per model ('learned', 'fixed_rules') with the held-out rows,
    positives, ROC AUC, and precision and recall of its yes/no call, plus the
    learned coefficients per metric (standardised units) as ``weights``.
    """
    # Reused by every optimiser pass and by both evaluations: materialise once.
    data = labelled_cell_hours(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    first, last = data.agg(F.min("hour"), F.max("hour")).first()
    hours = 0 if first is None else (last - first) // timedelta(hours=1) + 1
    cut = F.lit(first and first + timedelta(hours=int(hours * train_share))).cast("timestamp_ntz")
    train = data.where(F.col("hour") < cut)
    test = data.where(F.col("hour") >= cut)
    pos_share = train.agg(F.avg("label")).first()[0] or 0.0
    pos_w = 0.5 / pos_share if pos_share > 0 else 1.0
    neg_w = 0.5 / (1 - pos_share) if pos_share < 1 else 1.0
    weighted = train.withColumn("weight", F.when(F.col("label") == 1.0, pos_w).otherwise(neg_w))
    model = _pipeline().fit(weighted)
    coefficients = model.stages[-1].coefficients.toArray().tolist()
    weights = F.create_map(*[x for m, c in zip(METRICS, coefficients)
                             for x in (F.lit(m), F.lit(float(c)))])
    scored = model.transform(test).withColumn(
        "p1", vector_to_array(F.col("probability"))[1])
    learned = _scores(scored, "learned", "p1", F.col("prediction") == 1.0)
    fixed = _scores(scored.withColumn("rule", risk_flag(DEFAULT_RULES).cast("double")),
                    "fixed_rules", "rule", risk_flag(DEFAULT_RULES))
    result = (learned.withColumn("weights", weights)
              .unionByName(fixed.withColumn("weights",
                                            F.create_map().cast("map<string,double>"))))
    # The figures are a handful of rows: keep them and release the training set.
    result = result.cache()
    result.count()
    data.unpersist()
    return result
