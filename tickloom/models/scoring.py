"""Daily scoring with a stored direction model.

Models lie side by side below one folder, each in a folder of its own named by
the time it was stored. Scores are appended to a table by day and run; of a
day's runs the last one counts, so a rerun replaces a day's rows without
touching what readers hold open.
"""

from __future__ import annotations

import time
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.models import features as fx
from tickloom.session import read_if_present
from tickloom.sources.feed import latest_bar

SCORES = "ticker string, ts timestamp, close double, probability_up double, prediction int, day date, run string"


def new_version() -> str:
    """A folder name that sorts after all earlier ones."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def latest_model(spark: SparkSession, store: str) -> str | None:
    """The folder of the model stored last, or None; metadata is written last, so a broken store is passed over."""
    stored = read_if_present(spark, f"{store}/*/metadata")
    if stored is None:
        return None
    version = F.regexp_extract("_metadata.file_path", "/([^/]+)/metadata/", 1)
    last = stored.select(version.alias("version")).agg(F.max("version")).first()[0]
    return last and f"{store}/{last}"


def listed_on(instruments: DataFrame, day: F.Column) -> DataFrame:
    """Tickers of the watch list that are still listed after ``day``, each once."""
    delisted = F.col("delisted_on").cast("timestamp")
    return instruments.where(F.col("in_universe") & (delisted.isNull() | (delisted > day))).select("ticker").distinct()


def score_latest_bars(model: PipelineModel, bars: DataFrame, watched: DataFrame) -> DataFrame:
    """Each watched ticker's chance of a higher next close, from its latest bar.

    Features need the ticker's whole history; ``probability_up`` and
    ``prediction`` are null where the latest bar lacks one of them.
    """
    latest = latest_bar(fx.engineer_features(bars.join(watched, "ticker", "left_semi")))
    complete = F.lit(True)
    for name in fx.FEATURES:
        complete = complete & F.col(name).isNotNull()
    up = F.when(complete, F.col("probability")[1])
    scored = model.transform(latest).select("ticker", "ts", "close", up.alias("probability_up"))
    return scored.withColumn("prediction", (F.col("probability_up") > 0.5).cast("int"))


def write_scores(scores: DataFrame, day: F.Column, path: str) -> None:
    """Add a run's scores for ``day`` to the table at ``path``."""
    run = F.lit(new_version())
    scores.withColumns({"day": day.cast("date"), "run": run}).write.mode("append").partitionBy("day", "run").parquet(path)


def read_scores(spark: SparkSession, path: str) -> DataFrame:
    """Every day's scores, as its last run left them."""
    runs = spark.read.schema(SCORES).parquet(path)
    last = runs.groupBy("day").agg(F.max("run").alias("run"))
    return runs.join(last, ["day", "run"]).drop("run")
