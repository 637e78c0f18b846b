"""Jobs over the model-refresh log: recent runs, the bounded history view,
the quality/cost trend and checkpoint retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludex.operators.ranking import top_n, top_n_per_key
from ludex.schemas import UPDATE_RUNS
from ludex.session import path_exists
from ludex.sources import tables

RUN_COLUMNS = [f.name for f in UPDATE_RUNS.fields]
KEEP_PER_TYPE = 5


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per update_id; a NaN rmse reads as null. A missing log reads
    as an empty table."""
    path = tables.table_path(data_dir, "update_runs")
    if not path_exists(spark, path):
        return spark.createDataFrame([], UPDATE_RUNS)
    df = tables.update_runs(spark, data_dir, RUN_COLUMNS)
    return df.withColumn("rmse", F.nanvl(F.col("rmse"), F.lit(None).cast("double")))


def recent_metrics(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    r = runs(spark, data_dir)
    top = top_n(r, [F.col("created_at").desc(), F.col("update_id").desc()], n, "position")
    return top.select(F.col("position").cast("int"), "update_id", "created_at", "model_type",
                      "update_type", "rmse", "training_time", "num_samples", "num_new_games")


RUNS_CTE = ("runs AS (SELECT * REPLACE (CASE WHEN isnan(rmse) THEN NULL ELSE rmse END AS rmse) "
            "FROM (SELECT DISTINCT * FROM update_runs))")

RECENT_METRICS_SQL = f"""
WITH {RUNS_CTE}
SELECT CAST(position AS INTEGER) AS position, update_id, created_at, model_type, update_type, rmse,
       training_time, num_samples, num_new_games FROM (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, update_id DESC) AS position FROM runs)
WHERE position <= 5
"""


def metrics_last_100(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    r = runs(spark, data_dir)
    return r.orderBy(F.col("update_id").desc()).limit(n).select(*RUN_COLUMNS)


METRICS_LAST_100_SQL = f"""
WITH {RUNS_CTE}
SELECT update_id, created_at, model_type, update_type, checkpoint, num_new_games, total_games,
       num_new_users, total_users, num_samples, total_recommendations, training_time, rmse
FROM runs ORDER BY update_id DESC LIMIT 100
"""


def metrics_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refreshes in time order with the rmse change against the previous
    run of the same model type. The log holds one row per refresh; its
    growth is bounded by the refresh cadence, not by the data volume."""
    r = runs(spark, data_dir)
    order = [F.col("created_at"), F.col("update_id")]
    seq = F.row_number().over(Window.orderBy(*order)).cast("long")
    prev = F.lag("rmse").over(Window.partitionBy("model_type").orderBy(*order))
    return r.select(seq.alias("seq"), "update_id", "created_at", "model_type", "rmse",
                    "training_time", "num_samples", "num_new_games",
                    (F.col("rmse") - prev).alias("rmse_change"))


METRICS_TREND_SQL = f"""
WITH {RUNS_CTE}
SELECT row_number() OVER (ORDER BY created_at, update_id) AS seq, update_id, created_at, model_type, rmse,
       training_time, num_samples, num_new_games,
       rmse - lag(rmse) OVER (PARTITION BY model_type ORDER BY created_at, update_id) AS rmse_change
FROM runs
"""


def retention(r: DataFrame, keep: int = KEEP_PER_TYPE) -> DataFrame:
    """Per (model_type, checkpoint): latest created_at and whether it is
    among the ``keep`` newest of its type."""
    ck = r.groupBy("model_type", "checkpoint").agg(F.max("created_at").alias("created_at"))
    order = [F.col("created_at").desc(), F.col("checkpoint").desc()]
    kept = top_n_per_key(ck, "model_type", order, keep, "_r").select(
        "model_type", "checkpoint", F.lit(True).alias("keep"))
    return (ck.join(kept, ["model_type", "checkpoint"], "left")
            .select("checkpoint", "model_type", "created_at",
                    F.coalesce(F.col("keep"), F.lit(False)).alias("keep")))


def checkpoint_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which checkpoints of the refresh log to keep and which to delete; deleting is left to the
    owner of the folders."""
    return retention(runs(spark, data_dir))


CHECKPOINT_RETENTION_SQL = f"""
WITH {RUNS_CTE},
ck AS (SELECT model_type, checkpoint, max(created_at) AS created_at FROM runs GROUP BY model_type, checkpoint)
SELECT checkpoint, model_type, created_at,
       row_number() OVER (PARTITION BY model_type ORDER BY created_at DESC, checkpoint DESC) <= 5 AS keep
FROM ck
"""
