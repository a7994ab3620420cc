"""Learning from schedule facts with Spark ML.

Models use only what is known before departure: airline, origin,
destination, month, day of week, scheduled departure hour, distance and
scheduled time. Classifiers train with Spark ML's distributed optimizers
(tree aggregation per iteration) and the regression from distributed exact
medians, so data is never collected to the driver; only model parameters
are.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightdeck.functions.columns import arrival_delay_minutes, ratio, scheduled_hour
from flightdeck.operators.lookup import bounded_broadcast
from flightdeck.plans.punctuality import exact_percentiles
from flightdeck.sources.tables import checkpoint_root

TRAIN_YEARS = (2014, 2015)
SCORE_YEAR = 2016
OUTPUT_KEY = ["year", "month", "day", "airline", "flight_number", "origin_airport"]


def schedule_facts(flights: DataFrame) -> DataFrame:
    """The flights with the pre-departure features added: the scheduled hour
    (0-23, NULL when the clock is not four digits) and text forms of the
    calendar parts for one-hot encoding."""
    hour = scheduled_hour()
    return (
        flights.withColumn("_hour", F.coalesce(hour, F.lit(-1)).cast("string"))
        .withColumn("_month", F.col("month").cast("string"))
        .withColumn("_dow", F.col("day_of_week").cast("string"))
        .withColumn("_distance", F.coalesce(F.col("distance").cast("double"), F.lit(0.0)))
        .withColumn("_scheduled", F.coalesce(F.col("scheduled_time").cast("double"), F.lit(0.0)))
    )


# One-hot features of the classifiers. Airline, month and scheduled hour carry
# most of the signal; airport one-hots (hundreds of levels) overfit the
# training years and lower the ranking quality on the next year.
CLASSIFIER_CATEGORICAL = ["airline", "_month", "_hour"]


def _feature_stages(categorical: list[str]):
    indexers = [
        StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep", stringOrderType="frequencyDesc")
        for c in categorical
    ]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_idx" for c in categorical],
        outputCols=[f"{c}_vec" for c in categorical],
        handleInvalid="keep",
    )
    numeric = VectorAssembler(inputCols=["_distance", "_scheduled"], outputCol="_numeric")
    scaler = StandardScaler(inputCol="_numeric", outputCol="_numeric_scaled", withMean=True, withStd=True)
    assembler = VectorAssembler(
        inputCols=[f"{c}_vec" for c in categorical] + ["_numeric_scaled"], outputCol="features"
    )
    return indexers + [encoder, numeric, scaler, assembler]


def _classify(train: DataFrame, score: DataFrame, label: str) -> DataFrame:
    model = Pipeline(
        stages=_feature_stages(CLASSIFIER_CATEGORICAL)
        + [LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)]
    ).fit(train)
    scored = model.transform(score)
    return scored.select(
        *OUTPUT_KEY, F.col(label).cast("int").alias("label"), vector_to_array("probability")[1].alias("score")
    )


def arrival_delay_classifier(flights: DataFrame) -> DataFrame:
    """Chance that a flight arrives 15 or more minutes late, learned on
    2014-2015 flights that operated and have an arrival delay, and scored on
    such 2016 flights."""
    facts = schedule_facts(flights).withColumn("_arr", arrival_delay_minutes())
    operated = facts.where((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("_arr").isNotNull())
    labelled = operated.withColumn("_label", (F.col("_arr") >= 15).cast("double"))
    train = labelled.where(F.col("year").isin(*TRAIN_YEARS))
    score = labelled.where(F.col("year") == SCORE_YEAR)
    return _classify(train, score, "_label")


def cancellation_classifier(flights: DataFrame) -> DataFrame:
    """Chance that a flight is cancelled, learned on all 2014-2015 rows and
    scored on every 2016 row."""
    labelled = schedule_facts(flights).withColumn("_label", F.col("cancelled").cast("double"))
    train = labelled.where(F.col("year").isin(*TRAIN_YEARS) & F.col("_label").isNotNull())
    score = labelled.where(F.col("year") == SCORE_YEAR).fillna({"_label": 0.0})
    return _classify(train, score, "_label")


# Groupings of the median model, from all rows to the most specific.
MEDIAN_LEVELS = [(), ("_hour",), ("airline", "_hour")]
# A group's own median counts as much as the wider group's once it has so many rows.
PRIOR_ROWS = 200
# Departures that pull an airport's growth towards none.
PRIOR_DEPARTURES = 100


def _group_key(cols) -> F.Column:
    if not cols:
        return F.lit("*")
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def arrival_delay_regression(flights: DataFrame) -> DataFrame:
    """Arrival delay in minutes for 2016 rows with a known arrival delay,
    predicted from training medians (2014-2015): the median of all rows is
    moved towards that of the row's scheduled hour, and this towards that of
    its airline and hour, each by the weight of the group's history. The median
    is the best constant under absolute error.

    Medians are exact, from counts per (group, value), so a large group never
    sits in one task; the fitted model is one small table per grouping,
    written once and joined with a size-checked broadcast."""
    facts = schedule_facts(flights).withColumn("_arr", arrival_delay_minutes()).where(F.col("_arr").isNotNull())
    train = facts.where(F.col("year").isin(*TRAIN_YEARS))
    scored = facts.where(F.col("year") == SCORE_YEAR)
    checkpoint_root(flights.sparkSession)
    predicted = F.lit(None).cast("double")
    for level, cols in enumerate(MEDIAN_LEVELS):
        keyed = train.select(_group_key(cols).alias("_g"), "_arr")
        medians = exact_percentiles(keyed, "_g", "_arr", {"_median": 0.5}).select(
            F.col("_g").alias(f"_g{level}"), F.col("_median").alias(f"_m{level}"), F.col("flights").alias(f"_n{level}")
        )
        scored = scored.withColumn(f"_g{level}", _group_key(cols)).join(
            bounded_broadcast(medians.checkpoint()), f"_g{level}", "left"
        )
        own, rows = F.col(f"_m{level}"), F.col(f"_n{level}")
        predicted = F.coalesce((own * rows + predicted * PRIOR_ROWS) / (rows + PRIOR_ROWS), predicted, own)
    return scored.select(*OUTPUT_KEY, F.col("_arr").alias("actual"), predicted.cast("double").alias("predicted"))


def airport_profiles(flights: DataFrame) -> DataFrame:
    """Per origin airport code: rows, mean departure delay, delayed share,
    cancellation rate and mean taxi-out time, plus mean taxi-in time as a
    destination."""
    arr = arrival_delay_minutes()
    delayed = F.coalesce(F.col("departure_delay") > 0, F.lit(False)) | F.coalesce(arr > 0, F.lit(False))
    origin = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy(F.col("origin_airport").alias("airport_code"))
        .agg(
            F.count(F.lit(1)).alias("flights"),
            F.avg("departure_delay").alias("avg_departure_delay"),
            F.avg(delayed.cast("double")).alias("delayed_share"),
            F.avg((F.col("cancelled") == 1).cast("double")).alias("cancellation_rate"),
            F.avg("taxi_out").alias("avg_taxi_out"),
        )
    )
    taxi_in = (
        flights.where(F.col("destination_airport").isNotNull())
        .groupBy(F.col("destination_airport").alias("airport_code"))
        .agg(F.avg("taxi_in").alias("avg_taxi_in"))
    )
    return origin.join(taxi_in, "airport_code", "left")


PROFILE_FEATURES = ["avg_departure_delay", "delayed_share", "cancellation_rate", "avg_taxi_out", "avg_taxi_in"]


def airport_delay_clusters(flights: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Airports grouped into ``k`` clusters by k-means on their standardized
    delay, cancellation and taxi-time profile. Missing profile values are
    taken as the mean over airports."""
    checkpoint_root(flights.sparkSession)
    profiles = airport_profiles(flights).checkpoint()
    means = profiles.agg(*[F.avg(c).alias(c) for c in PROFILE_FEATURES]).first().asDict()
    filled = profiles.fillna({c: float(means[c] or 0.0) for c in PROFILE_FEATURES})
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=PROFILE_FEATURES, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True),
            KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed, maxIter=50),
        ]
    )
    model = pipeline.fit(filled)
    return model.transform(filled).select("airport_code", "cluster", "flights", *PROFILE_FEATURES)


def departure_volume_forecast(flights: DataFrame, base_years=(2014, 2015), target_year: int = 2016) -> DataFrame:
    """Monthly departures per origin for ``target_year``: the later base
    year's month scaled by the airport's year-over-year growth. Growth is
    taken with PRIOR_DEPARTURES more in both years, as a few flights say little
    about a trend, and is none when the airport has no earlier year. The actual departures, where known, are included for
    evaluation."""
    first, last = base_years
    monthly = (
        flights.where(F.col("origin_airport").isNotNull())
        .groupBy("origin_airport", "year", "month")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    pivot = monthly.groupBy("origin_airport", "month").agg(
        F.sum(F.when(F.col("year") == first, F.col("n"))).alias("_first"),
        F.sum(F.when(F.col("year") == last, F.col("n"))).alias("_last"),
        F.sum(F.when(F.col("year") == target_year, F.col("n"))).alias("actual_departures"),
    )
    totals = monthly.groupBy("origin_airport").agg(
        F.sum(F.when(F.col("year") == first, F.col("n"))).alias("_t_first"),
        F.sum(F.when(F.col("year") == last, F.col("n"))).alias("_t_last"),
    )
    growth = F.when(
        F.col("_t_first") > 0,
        ratio(F.coalesce("_t_last", F.lit(0)) + PRIOR_DEPARTURES, F.col("_t_first") + PRIOR_DEPARTURES),
    ).otherwise(F.lit(1.0))
    joined = pivot.join(totals, "origin_airport").where(F.col("_last").isNotNull() | F.col("_first").isNotNull())
    base = F.coalesce(F.col("_last").cast("double"), F.col("_first").cast("double"))
    return joined.select(
        "origin_airport",
        F.lit(target_year).alias("year"),
        "month",
        F.coalesce(F.col("_first"), F.lit(0)).cast("long").alias(f"departures_{first}"),
        F.coalesce(F.col("_last"), F.lit(0)).cast("long").alias(f"departures_{last}"),
        (base * growth).alias("forecast_departures"),
        F.coalesce(F.col("actual_departures"), F.lit(0)).cast("long").alias("actual_departures"),
    )
