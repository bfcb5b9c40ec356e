"""Weather thresholds that best tell hours with outages from quiet ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridpulse.functions import DEFAULT_RULES, RiskRules
from gridpulse.operators.running import running_totals
from gridpulse.plans.learned_forecast import CASES_CTE
from gridpulse.plans.risk_model import labelled_cell_hours

# Metric and side that each field of the rules tests.
SIDES = {
    "wind_above": ("windspeed_kph", "above"),
    "precip_above": ("precip_mm", "above"),
    "temp_above": ("temperature_c", "above"),
    "temp_below": ("temperature_c", "below"),
    "humidity_above": ("humidity_pct", "above"),
    "humidity_below": ("humidity_pct", "below"),
    "pressure_above": ("pressure_hpa", "above"),
    "pressure_below": ("pressure_hpa", "below"),
}


def best_thresholds(cases: DataFrame, rules: RiskRules = DEFAULT_RULES) -> DataFrame:
    """Per metric and side, the observed value whose flag separates the ``cases`` best.

    The score is the flagged share of the cases with an outage (``label`` 1) less that of all
    others.  Every observed value is tried: running totals over the sorted values tell how many
    cases each would flag.
    """
    spark = cases.sparkSession
    metrics = sorted({metric for metric, _ in SIDES.values()})
    values = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in metrics]))
    every = (cases.select(values.alias("v"), "label").groupBy("v.metric", "v.value")
             .agg(F.count(F.lit(1)).alias("cases"), F.count_if(F.col("label") == 1).alias("outages")))
    tried = running_totals(every, "metric", "value", ["cases", "outages"])
    # A missing value sorts first and is never flagged, but its case counts.
    totals = every.groupBy("metric").agg(
        F.sum("cases").alias("all_cases"), F.sum("outages").alias("all_outages"),
        F.sum(F.when(F.col("value").isNull(), F.col("cases")).otherwise(0)).alias("missing_cases"),
        F.sum(F.when(F.col("value").isNull(), F.col("outages")).otherwise(0)).alias("missing_outages"))
    tests = spark.createDataFrame([(*SIDES[name], float(getattr(rules, name))) for name in SIDES],
                                  "metric string, side string, current double")
    above = F.col("side") == "above"

    def flagged(what: str) -> Column:
        return F.when(above, F.col(f"all_{what}") - F.col(f"upto_{what}")).otherwise(
            F.col(f"upto_{what}") - F.col(what) - F.col(f"missing_{what}"))
    quiet = F.col("all_cases") - F.col("all_outages")

    def product(a: Column, b: Column) -> Column:
        return a.cast("decimal(19,0)") * b.cast("decimal(19,0)")
    # Both shares over their common denominator: whole numbers compare without rounding.
    exact = (product(F.col("flagged_outages"), quiet)
             - product(F.col("flagged") - F.col("flagged_outages"), F.col("all_outages")))
    beyond = F.when(above, F.col("value") > F.col("current")).otherwise(F.col("value") < F.col("current"))

    def score(flagged: Column, outages: Column) -> Column:
        return outages / F.col("all_outages") - (flagged - outages) / quiet
    best = (tried.where("value IS NOT NULL").join(F.broadcast(totals), "metric").join(F.broadcast(tests), "metric")
            .where((F.col("all_outages") > 0) & (quiet > 0))
            .withColumns({"flagged": flagged("cases"), "flagged_outages": flagged("outages")})
            .groupBy("metric", "side", "all_outages", "all_cases")
            .agg(F.max_by(F.struct("value", "flagged", "flagged_outages"),
                          F.struct(exact.alias("score"), (-F.col("flagged")).alias("fewest"))).alias("best"),
                 F.sum(F.when(beyond, F.col("cases")).otherwise(0)).alias("now"),
                 F.sum(F.when(beyond, F.col("outages")).otherwise(0)).alias("now_outages"))
            .select("metric", "side", F.col("best.value").alias("threshold"), "best.flagged", "best.flagged_outages",
                    score(F.col("best.flagged"), F.col("best.flagged_outages")).alias("score"),
                    score(F.col("now"), F.col("now_outages")).alias("current_score")))
    return tests.drop("current").join(best, ["metric", "side"], "left")


def learned_rules(thresholds: DataFrame, rules: RiskRules = DEFAULT_RULES) -> RiskRules:
    """Rules with the best thresholds; those of ``rules`` stay where nothing was learned."""
    found = {(r["metric"], r["side"]): r["threshold"] for r in thresholds.collect()}
    return RiskRules(**{name: getattr(rules, name) if found.get(test) is None else found[test]
                        for name, test in SIDES.items()})


def best_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best threshold of every rule over all observed cell-hours, beside the current one's score."""
    return best_thresholds(labelled_cell_hours(spark, data_dir))


# --- reference SQL (DuckDB dialect) ----------------------------------------------

_TESTS = ", ".join(f"('{metric}', '{side}', {getattr(DEFAULT_RULES, name)}::DOUBLE)"
                   for name, (metric, side) in SIDES.items())
_VALUES = "\n  UNION ALL ".join(f"SELECT '{m}' AS metric, {m} AS value, outage FROM cases"
                                for m in sorted({metric for metric, _ in SIDES.values()}))

BEST_THRESHOLDS_SQL = f"""WITH {CASES_CTE},
tests(metric, side, current) AS (VALUES {_TESTS}),
vals AS ({_VALUES}),
sums AS (SELECT count(*) FILTER (outage) AS o, count(*) FILTER (NOT outage) AS q FROM cases),
steps AS (SELECT metric, value, count(*) AS n, count(*) FILTER (outage) AS hit FROM vals
          WHERE value IS NOT NULL GROUP BY ALL),
sided AS (SELECT *, side = 'above' AS up FROM steps JOIN tests USING (metric)),
tried AS (SELECT metric, side, value,
    sum(n) OVER w - n AS flagged, sum(hit) OVER w - hit AS outages,
    sum(CASE WHEN up AND value > current OR NOT up AND value < current THEN n ELSE 0 END) OVER g AS now,
    sum(CASE WHEN up AND value > current OR NOT up AND value < current THEN hit ELSE 0 END) OVER g AS now_outages
  FROM sided WINDOW w AS (PARTITION BY metric, side ORDER BY CASE WHEN up THEN -value ELSE value END),
                    g AS (PARTITION BY metric, side)),
best AS (SELECT * FROM tried, sums WHERE o > 0 AND q > 0
         QUALIFY row_number() OVER (PARTITION BY metric, side
                                    ORDER BY outages * q - (flagged - outages) * o DESC, flagged) = 1)
SELECT metric, side, value AS threshold, flagged::BIGINT AS flagged, outages::BIGINT AS flagged_outages,
  outages / o - (flagged - outages) / q AS score, now_outages / o - (now - now_outages) / q AS current_score
FROM tests LEFT JOIN best USING (metric, side)
"""
