"""Driver personas: unsupervised clustering and a supervised classifier.

Both work on one feature row per vehicle, built by a single aggregation
over distinct events.  The clustering iterates Lloyd's algorithm in one
dimension; each iteration is one distributed aggregation whose result is
three (sum, count) pairs, so only six numbers travel to the driver.
The classifier is a Spark ML pipeline trained on labelled vehicles and
saved for scoring later data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telesure.functions import rules as R
from telesure.operators.dedup import distinct_events
from telesure.operators.quality import PERSONA_BANDS, in_band
from telesure.session import checkpoint_root

PERSONAS = ("careful", "normal", "fast")
# Starting centres of the speed-to-limit ratio clusters, lowest first.
INITIAL_CENTRES = (0.9, 1.0, 1.1)


def _ratio() -> Column:
    ok = F.col(R.SPEED).isNotNull() & F.col(R.LIMIT).isNotNull() & (F.col(R.LIMIT) > 0)
    return F.when(ok, F.col(R.SPEED).cast("double") / F.col(R.LIMIT).cast("double"))


def mean_ratios(telemetry: DataFrame) -> DataFrame:
    """Per vehicle, the mean speed-to-limit ratio over events with both known and limit > 0."""
    agg = distinct_events(telemetry, ["AutoID", R.SPEED, R.LIMIT]).groupBy("AutoID").agg(
        F.avg(_ratio()).alias("mean_ratio")
    )
    return agg.where(F.col("mean_ratio").isNotNull())


def _nearest(x: Column, centres: tuple[float, ...]) -> Column:
    """Index of the nearest centre; ties go to the lower centre."""
    d = [F.abs(x - F.lit(c)) for c in centres]
    expr = None
    for i in range(len(centres)):
        best = F.lit(True)
        for j in range(len(centres)):
            if j < i:
                best = best & (d[i] < d[j])
            elif j > i:
                best = best & (d[i] <= d[j])
        expr = F.when(best, F.lit(i)) if expr is None else expr.when(best, F.lit(i))
    return expr


def cluster_centres(ratios: DataFrame, initial=INITIAL_CENTRES) -> tuple:
    """Run 1-D Lloyd iterations until no vehicle changes centre; returns the centres.

    An empty cluster keeps its centre.  ``ratios`` should be materialised
    (it is scanned once per iteration).
    """
    centres = tuple(float(c) for c in initial)
    previous = None
    while True:
        a = _nearest(F.col("mean_ratio"), centres)
        aggs = []
        for i in range(len(centres)):
            aggs += [
                F.sum(F.when(a == i, F.col("mean_ratio"))).alias(f"s{i}"),
                F.count(F.when(a == i, F.lit(1))).alias(f"n{i}"),
            ]
        if previous is not None:
            aggs.append(
                F.count(F.when(a != _nearest(F.col("mean_ratio"), previous), F.lit(1))).alias("changed")
            )
        row = ratios.agg(*aggs).first()
        if previous is not None and row["changed"] == 0:
            return centres
        updated = tuple(
            row[f"s{i}"] / row[f"n{i}"] if row[f"n{i}"] else centres[i] for i in range(len(centres))
        )
        previous, centres = centres, updated


def persona_clustering(telemetry: DataFrame, initial=INITIAL_CENTRES) -> DataFrame:
    """Each vehicle's mean ratio, its final cluster centre and the persona of that centre."""
    checkpoint_root(telemetry.sparkSession)
    ratios = mean_ratios(telemetry).checkpoint()
    centres = cluster_centres(ratios, initial)
    a = _nearest(F.col("mean_ratio"), centres)
    ranked = sorted(range(len(centres)), key=lambda i: (centres[i], i))
    centre = F.element_at(F.array(*[F.lit(c) for c in centres]), a + 1)
    persona = F.element_at(
        F.array(*[F.lit(PERSONAS[ranked.index(i)]) for i in range(len(centres))]), a + 1
    )
    return ratios.select("AutoID", "mean_ratio", centre.alias("centre"), persona.alias("persona"))


FEATURES = [
    "mean_ratio",
    "p10_ratio",
    "p50_ratio",
    "p90_ratio",
    "careful_share",
    "normal_share",
    "fast_share",
]


def persona_features(telemetry: DataFrame) -> DataFrame:
    """Per vehicle: ratio mean and quantiles, and the share of events in each persona band."""
    events = distinct_events(telemetry, ["AutoID", R.SPEED, R.LIMIT])
    q = F.percentile_approx(_ratio(), [0.1, 0.5, 0.9], 1000)
    agg = events.groupBy("AutoID").agg(
        F.count("*").alias("n_events"),
        F.avg(_ratio()).alias("mean_ratio"),
        q.alias("q"),
        *[F.avg(in_band(lo, hi).cast("double")).alias(f"{p}_share") for p, (lo, hi) in PERSONA_BANDS.items()],
    )
    return agg.select(
        "AutoID",
        "n_events",
        F.coalesce("mean_ratio", F.lit(0.0)).alias("mean_ratio"),
        F.coalesce(F.col("q")[0], F.lit(0.0)).alias("p10_ratio"),
        F.coalesce(F.col("q")[1], F.lit(0.0)).alias("p50_ratio"),
        F.coalesce(F.col("q")[2], F.lit(0.0)).alias("p90_ratio"),
        *[f"{p}_share" for p in PERSONA_BANDS],
    )


def train_persona_model(features: DataFrame, labels: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit a random-forest persona classifier on the labelled vehicles' features.

    The saved pipeline needs only the feature columns to score.
    """
    train = features.join(labels.select("AutoID", "persona"), "AutoID", "inner")
    indexer = StringIndexer(inputCol="persona", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            RandomForestClassifier(numTrees=50, maxDepth=6, seed=seed),
            IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels),
        ]
    )
    return pipeline.fit(indexer.transform(train))


def score_personas(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Predicted persona per vehicle."""
    return model.transform(features).select("AutoID", F.col("predicted").alias("persona"))


def persona_classifier(
    telemetry: DataFrame, labels: DataFrame, model_path: str, *, train_filter: Column | None = None
) -> DataFrame:
    """Train on the labelled vehicles (optionally a subset), save the model to
    ``model_path`` and score every telemetry vehicle with the saved model."""
    checkpoint_root(telemetry.sparkSession)
    features = persona_features(telemetry).checkpoint()
    train_labels = labels.where(train_filter) if train_filter is not None else labels
    model = train_persona_model(features, train_labels)
    model.write().overwrite().save(model_path)
    return score_personas(PipelineModel.load(model_path), features)
