"""When open outages will really end, learned from how past ones went.

A forest of regression trees looks at one row of one poll: the estimate that the utility sent,
how far it is overdue, the crew's progress, how long the record has been open and how many
customers it hit.  It learns the logarithm of the hours left, whose mean lies near the median
of the hours, so that a few endless outages don't push up all the others.

Only outages that have ended by then can teach.  Those still open are left out, which makes
predictions a little too short if the feed is not much older than its longest outages.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gridpulse.functions import poll_slot_start
from gridpulse.functions.times import utc_seconds
from gridpulse.operators.snapshots import valid_rows
from gridpulse.plans import inputs
from gridpulse.plans.ingest import feed_versions
from gridpulse.session import materialize, run_dir
from gridpulse.sources.tables import TableStore

FORECAST = "restore_time_forecast"
SCORES = "restore_time_scores"
RESTORED = "Restored"
PROGRESS = ["Active", "Crew Dispatched", "Under Investigation"]
POLL_HOURS = 0.25
HELD_OUT = 5  # one outage of so many judges the model


def outage_ends(rows: DataFrame, polls: DataFrame) -> DataFrame:
    """``rows`` with ``first_poll`` and the poll in which the outage has ended, NULL if it goes on.

    An outage ends when a later row says so, or with the first of ``polls`` after its last row.
    """
    record = Window.partitionBy("objectid")
    later = record.orderBy("poll_id").rowsBetween(1, Window.unboundedFollowing)
    latest = polls.agg(F.max("poll_id")).first()[0]
    order = Window.orderBy("poll_id")  # one row per poll of a fixed calendar
    gone = polls.select(F.col("poll_id").alias("last_poll"), F.lead("poll_id").over(order).alias("gone"))
    seen = rows.withColumns({
        "first_poll": F.min("poll_id").over(record), "last_poll": F.max("poll_id").over(record),
        "restored": F.min(F.when(F.col("status") == RESTORED, F.col("poll_id"))).over(later)})
    missing = gone.where(F.col("last_poll") < F.lit(latest).cast("bigint"))
    return (seen.join(missing, "last_poll", "left")
            .withColumn("end_poll", F.least("restored", "gone")).drop("last_poll", "restored", "gone"))


def sent_hours() -> Column:
    """Hours from a row's poll to the restore time sent with it, negative if that is past."""
    return (utc_seconds("end_time") - utc_seconds(poll_slot_start(F.col("poll_id")))) / 3600


class RestoreModel:
    """Hours that an outage has left, by one row of it; NULL if no outage has ended yet."""

    def __init__(self, ended: DataFrame):
        left = (F.col("end_poll") - F.col("poll_id")) * POLL_HOURS
        lessons = self._features(ended).select("features", F.log(left).alias("label"))
        self.model = None if lessons.isEmpty() else RandomForestRegressor(
            numTrees=20, maxDepth=8, minInstancesPerNode=20, subsamplingRate=0.5, seed=1).fit(lessons)

    @staticmethod
    def _features(rows: DataFrame) -> DataFrame:
        sent, none = sent_hours(), F.lit(0.0)
        columns = {
            "x_sent": F.coalesce(F.log(F.greatest(sent, none) + POLL_HOURS), none),
            "x_overdue": F.coalesce(F.greatest(-sent, none), none),
            "x_unknown": F.col("end_time").isNull().cast("double"),
            "x_age": (F.col("poll_id") - F.col("first_poll")) * POLL_HOURS,
            "x_customers": F.log1p(F.coalesce(F.greatest("customers_affected", F.lit(0)), F.lit(0))),
        } | {f"x_{i}": F.col("status").eqNullSafe(name).cast("double") for i, name in enumerate(PROGRESS)}
        return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows.withColumns(columns))

    def predict(self, rows: DataFrame) -> DataFrame:
        if self.model is None:
            return rows.withColumn("hours_left", F.lit(None).cast("double"))
        return self.model.transform(self._features(rows)).select(
            *rows.columns, F.exp("prediction").alias("hours_left"))


def held_out_errors(ended: DataFrame) -> DataFrame:
    """Median absolute error in hours on outages that the model has not seen, and of the times sent."""
    unseen = F.pmod(F.xxhash64("objectid"), F.lit(HELD_OUT)) == 0
    rows = RestoreModel(ended.where(~unseen)).predict(ended.where(unseen & F.col("end_time").isNotNull()))
    left = (F.col("end_poll") - F.col("poll_id")) * POLL_HOURS
    return rows.agg(F.count(F.lit(1)).alias("rows"),
                    F.percentile_approx(F.abs(F.col("hours_left") - left), 0.5).alias("learned_error"),
                    F.percentile_approx(F.abs(F.greatest(sent_hours(), F.lit(0.0)) - left), 0.5).alias("sent_error"))


def run_restore_forecast(rows: DataFrame, polls: DataFrame, poll: int, store: TableStore) -> DataFrame:
    """Replace the forecast by that of all records open in ``poll``, and the errors beside it.

    ``rows`` are valid feed rows and ``polls`` all landed polls; what is later than ``poll`` is ignored.
    """
    known = materialize(store.spark, outage_ends(
        rows.where(F.col("poll_id") <= poll).select("objectid", "poll_id", "county", "status", "end_time",
                                                    "customers_affected"),
        polls.where(F.col("poll_id") <= poll)).where(~F.col("status").eqNullSafe(RESTORED)))
    ended = known.where("end_poll IS NOT NULL")
    store.publish(held_out_errors(ended), SCORES)
    now = RestoreModel(ended).predict(known.where(F.col("poll_id") == poll))
    store.publish(now.select("objectid", "county", "end_time", "hours_left"), FORECAST)
    return store.read(FORECAST)


def restore_time_forecast(spark: SparkSession, data_dir: str, poll: int = 1343) -> DataFrame:
    """Hours left, as of ``poll``, for each outage record that is open then."""
    return run_restore_forecast(valid_rows(feed_versions(spark, data_dir, max_poll=poll)),
                                inputs.feed(spark, data_dir).select("poll_id").distinct(), poll,
                                TableStore(spark, run_dir(spark, "restore-times")))
