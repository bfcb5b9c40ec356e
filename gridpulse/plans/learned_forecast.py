"""Outage risk per cell and hour of the newest weather forecast, learned from past outages.

Every observed cell-hour before the forecast run is an example, quiet ones included.  The
model is a logistic regression without class weights, so its probabilities can be read as
shares; each metric also enters squared, since both cold and heat bring outages.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import DEFAULT_RULES, FACTORS, factor_conditions, risk_flag
from gridpulse.operators.forecast import flag_risk
from gridpulse.plans.cell_forecast import OBS_CTE, RISK_SQL, forecast_weather, newest_runs
from gridpulse.plans.ingest import OUTAGE_DATA_CTE
from gridpulse.plans.risk_model import TRAIN_SHARE, labelled_cell_hours
from gridpulse.schemas import METRICS
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore

LEARNED_FORECAST = "learned_risk_forecast"
SCORES = "learned_risk_scores"


class RiskModel:
    """Probability that an outage starts in a cell-hour, from its weather.

    Missing metrics are replaced by their mean, so they speak neither for nor against.
    """

    def __init__(self, examples: DataFrame):
        figures = examples.agg(F.count(F.lit(1)), F.sum("label"), *[F.avg(m) for m in METRICS]).first()
        self.rows, positives = figures[0], figures[1] or 0.0
        self.means = dict(zip(METRICS, (x or 0.0 for x in figures[2:])))
        self.share = positives / self.rows if self.rows else None
        self.model = None
        if 0 < positives < self.rows:
            self.model = LogisticRegression(maxIter=50, regParam=1e-4).fit(self._features(examples))

    def _features(self, rows: DataFrame) -> DataFrame:
        filled = {m: F.coalesce(F.col(m), F.lit(mean)) - F.lit(mean) for m, mean in self.means.items()}
        columns = ({f"x_{m}": c for m, c in filled.items()}
                   | {f"x2_{m}": c * c for m, c in filled.items()})
        return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows.withColumns(columns))

    def score(self, rows: DataFrame) -> DataFrame:
        """``rows`` with ``probability``; NULL if there were no examples to learn from."""
        if self.model is None:
            return rows.withColumn("probability", F.lit(self.share).cast("double"))
        # A finite number of examples never makes anything certain.
        least = 1.0 / (self.rows + 2)
        scored = self.model.transform(self._features(rows)).withColumn(
            "probability", F.greatest(F.lit(least), F.least(F.lit(1 - least),
                                                            vector_to_array("probability")[1])))
        return scored.select(*rows.columns, "probability")


def held_out_scores(examples: DataFrame, share: float = TRAIN_SHARE) -> DataFrame:
    """How a model of the earlier examples and the rule flag do on the later ones.

    One row each: held-out rows and outages, area under the ROC curve, and log loss.  As a
    probability, the flag stands for the share of outages that it had among the earlier examples.
    """
    first, last = examples.agg(F.min("hour"), F.max("hour")).first()
    hours = 0 if first is None else (last - first) // timedelta(hours=1) + 1
    cut = F.lit(first and first + timedelta(hours=int(hours * share))).cast("timestamp_ntz")
    earlier, later = examples.where(F.col("hour") < cut), examples.where(F.col("hour") >= cut)
    flag = risk_flag(DEFAULT_RULES)
    seen = {r["flag"]: (r["outages"] + 1) / (r["n"] + 2) for r in earlier.groupBy(flag.alias("flag")).agg(
        F.sum("label").alias("outages"), F.count(F.lit(1)).alias("n")).collect()}
    scored = materialize(examples.sparkSession, RiskModel(earlier).score(later).select(
        "label", F.col("probability").alias("learned"),
        F.when(flag, seen.get(True, 0.5)).otherwise(seen.get(False, 0.5)).alias("rule")))
    labels = scored.select("label").distinct().count()
    out = None
    for name in ("learned", "rule"):
        p = F.col(name)
        area = BinaryClassificationEvaluator(rawPredictionCol=name).evaluate(scored) if labels == 2 else None
        row = scored.agg(F.lit(name).alias("model"), F.count(F.lit(1)).alias("rows"),
                         F.count_if(F.col("label") == 1).alias("outages"), F.lit(area).cast("double").alias("auc"),
                         F.avg(-F.log(F.when(F.col("label") == 1, p).otherwise(1 - p))).alias("log_loss"))
        out = row if out is None else out.unionByName(row)
    return out


def run_learned_forecast(examples: DataFrame, forecast: DataFrame, store: TableStore) -> DataFrame:
    """Replace the forecast table by the newest run's risks, and the score table beside it.

    Only examples from before the run are used.
    """
    issued_at = F.lit(newest_runs(forecast)[0]).cast("timestamp_ntz")
    examples = materialize(store.spark, examples.where(F.col("hour") < issued_at)
                           .select("hour", "label", *METRICS))
    store.publish(held_out_scores(examples), SCORES)
    rows = forecast.where(F.col("issued_at") == issued_at).select(
        "cell_lat", "cell_lon", F.col("hour").alias("ds"), *METRICS)
    store.publish(RiskModel(examples).score(flag_risk(rows)), LEARNED_FORECAST)
    return store.read(LEARNED_FORECAST)


def learned_risk_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learned probability beside the rule flag for each cell and hour of the newest forecast."""
    return run_learned_forecast(labelled_cell_hours(spark, data_dir), forecast_weather(spark, data_dir),
                                TableStore(spark, run_dir(spark, "learned-forecast")))


# --- do the rules predict anything? ---------------------------------------------

def rule_accuracy(cell_hours: DataFrame) -> DataFrame:
    """Per rule and for all together, how often outages start where it holds and where not.

    All figures come from one pass; ``lift`` is the ratio of both shares.
    """
    conditions = factor_conditions() | {"any": risk_flag()}
    outage = F.col("label") == 1
    counts = [F.struct(F.lit(name).alias("factor"), F.count_if(holds).alias("flagged"),
                       F.count_if(holds & outage).alias("flagged_outages"),
                       F.count_if(~holds).alias("unflagged"),
                       F.count_if(~holds & outage).alias("unflagged_outages"))
              for name, holds in conditions.items()]
    rows = cell_hours.agg(F.array(*counts).alias("counts")).select(F.explode("counts").alias("c")).select("c.*")
    share = F.try_divide(F.col("flagged_outages").cast("double"), F.col("flagged"))
    other = F.try_divide(F.col("unflagged_outages").cast("double"), F.col("unflagged"))
    return rows.withColumn("lift", F.try_divide(share, other))


def risk_rule_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the risk thresholds predict outages, over every observed cell-hour."""
    return rule_accuracy(labelled_cell_hours(spark, data_dir))


# --- reference SQL (DuckDB dialect) ----------------------------------------------

_CASES = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS factor, {rule} AS holds, outage FROM cases" for name, rule in
    [*((f, RISK_SQL[f].format("")) for f in FACTORS),
     ("any", "(" + " OR ".join(rule.format("") for rule in RISK_SQL.values()) + ")")])

CASES_CTE = OUTAGE_DATA_CTE + f""", {OBS_CTE},
starts AS (SELECT DISTINCT CAST(floor(latitude * 10) AS BIGINT) AS cell_lat,
             CAST(floor(longitude * 10) AS BIGINT) AS cell_lon, date_trunc('hour', start_time) AS hour
           FROM outage_data WHERE outage_type IS NOT NULL AND outage_type <> 'Planned'),
cases AS (SELECT o.*, s.hour IS NOT NULL AS outage FROM obs o LEFT JOIN starts s
          ON s.cell_lat = o.cell_lat AND s.cell_lon = o.cell_lon AND s.hour = o.hour)"""

RULE_ACCURACY_SQL = f"""WITH {CASES_CTE},
long AS ({_CASES}),
sums AS (SELECT factor, count(*) FILTER (holds) AS flagged, count(*) FILTER (holds AND outage) AS flagged_outages,
  count(*) FILTER (NOT holds) AS unflagged, count(*) FILTER (NOT holds AND outage) AS unflagged_outages
  FROM long GROUP BY factor)
SELECT *, (flagged_outages / nullif(flagged, 0)) / nullif(unflagged_outages / nullif(unflagged, 0), 0) AS lift
FROM sums
"""
