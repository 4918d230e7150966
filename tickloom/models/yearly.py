"""Trading on the direction model, refitted at the start of each year.

The model of a year learns only from rows whose outcome was known before the year
began, so its account could have been run at the time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.columns import series_window
from tickloom.models import direction, features
from tickloom.operators.ledger import ledger_input, run_ledger


def yearly_probabilities(rows: DataFrame, settings: direction.Settings = direction.Settings()) -> DataFrame:
    """Each year's bars with the probability of an up move by the logistic model of the years before.

    ``rows`` has the features, the label and ``next_ts``, the time of the ticker's
    next bar. Years before which only one label or none is known are left out.
    """
    complete = F.lit(True)
    for name in features.FEATURES:
        complete = complete & F.col(name).isNotNull()
    scored = []
    for year in sorted(r[0] for r in rows.select(F.year("ts")).distinct().collect()):
        known = rows.where(complete & F.col("label").isNotNull() & (F.year("next_ts") < year))
        count, labels = known.agg(F.count("*"), F.count_distinct("label")).first()
        if labels < 2:
            continue
        train = direction.with_class_weight(known.coalesce(max(1, -(-count // settings.rows_per_partition)))).persist()
        stats = features.scaling_stats(train)
        model = direction.fit_logistic(train, features.FEATURES, settings, stats)
        train.unpersist()
        up = F.when(complete, F.col("probability")[1])
        of_year = model.transform(rows.where(F.year("ts") == year))
        scored.append(of_year.select("ticker", "ts", "close", up.alias("probability_up")))
    if not scored:
        return rows.select("ticker", "ts", "close", F.lit(None).cast("double").alias("probability_up")).limit(0)
    result = scored[0]
    for more in scored[1:]:
        result = result.unionByName(more)
    return result


def model_driven_backtest(bars: DataFrame, path: str, capital: float = 100_000.0) -> DataFrame:
    """An account per ticker that holds shares while the model expects a rise.

    Buys with all cash when the probability is above one half, sells everything
    when it is not, and does nothing without a probability. Features and
    probabilities are stored below ``path``, so later steps never compute them anew.
    """
    spark = bars.sparkSession
    labelled = features.with_direction_label(features.engineer_features(bars))
    labelled.withColumn("next_ts", F.lead("ts").over(series_window("ticker", "ts"))).write.parquet(f"{path}/features")
    yearly_probabilities(spark.read.parquet(f"{path}/features")).write.parquet(f"{path}/probabilities")
    scored = spark.read.parquet(f"{path}/probabilities")
    rises = F.col("probability_up") > 0.5
    ledger = run_ledger(ledger_input(scored, enter=rises, leave=~rises, capital=capital))
    return ledger.join(scored.drop("close"), ["ticker", "ts"]).select(
        "ticker", "ts", "close", "probability_up", F.col("position").alias("shares"), "equity"
    )
