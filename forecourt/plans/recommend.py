"""Vehicle recommendations for marketing prospects, learned from existing clients.

Clients are linked to the vehicles registered under their plate; a multinomial
logistic regression (Spark MLlib, trained with distributed L-BFGS) learns the
vehicle length class from the profile shared by clients and prospects: age, sex,
rate, family status, children and second car. Every prospect of the marketing load
is scored with the most likely class, its probability, and the model most
registered by clients within that class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, IndexToString, OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators.loads import validate_lines
from forecourt.plans.analytics import client_vehicle_pairs
from forecourt.plans.clients import client_store, typed_clients
from forecourt.plans.marketing import prospect_data_lines
from forecourt.plans.schemas import MARKETING
from forecourt.session import job

NUMERIC = ["age", "taux", "nb_enfants_a_charge"]
CATEGORICAL = ["sexe", "situation_familiale", "deuxieme_voiture"]
LABEL = "longueur"


def training_rows(spark: SparkSession, base: str) -> DataFrame:
    """One row per (client, registered vehicle): the client's profile and the class."""
    pairs = client_vehicle_pairs(spark, base).select("client_id", "marque", "nom", LABEL)
    profiles = typed_clients(client_store(spark, base)).select("client_id", *NUMERIC, *CATEGORICAL)
    return pairs.join(profiles, "client_id").where(F.col(LABEL).isNotNull())


def build_pipeline() -> Pipeline:
    """Impute numbers, one-hot encode categories, fit a multinomial logistic regression."""
    filled = [f"{c}_f" for c in NUMERIC]
    indexed = [f"{c}_i" for c in CATEGORICAL]
    encoded = [f"{c}_v" for c in CATEGORICAL]
    stages = [
        Imputer(inputCols=[f"{c}_d" for c in NUMERIC], outputCols=filled, strategy="median"),
        StringIndexer(inputCols=CATEGORICAL, outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
        VectorAssembler(inputCols=filled + encoded, outputCol="features", handleInvalid="keep"),
        LogisticRegression(family="multinomial", maxIter=50, regParam=0.01, elasticNetParam=0.0),
    ]
    return Pipeline(stages=stages)


def with_numeric_doubles(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.col(c).cast("double").alias(f"{c}_d") for c in NUMERIC])


class ClassModel:
    """A fitted profile-to-class model: the label index and the feature pipeline."""

    def __init__(self, train: DataFrame):
        self.labels_model = StringIndexer(inputCol=LABEL, outputCol="label", handleInvalid="skip").fit(train)
        labelled = self.labels_model.transform(with_numeric_doubles(train))
        self.model: PipelineModel = build_pipeline().fit(labelled)

    def score(self, rows: DataFrame) -> DataFrame:
        """Predicted class and its probability for each row."""
        out = self.model.transform(with_numeric_doubles(rows))
        to_text = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=self.labels_model.labels)
        return to_text.transform(out).withColumn("score", F.array_max(vector_to_array("probability")))


def top_model_per_class(train: DataFrame) -> DataFrame:
    """Per class, the (brand, model) most registered by linked clients."""
    counts = train.groupBy(LABEL, "marque", "nom").agg(F.count(F.lit(1)).alias("k"))
    best = Window.partitionBy(LABEL).orderBy(F.desc("k"), "marque", "nom")
    return counts.withColumn("r", F.row_number().over(best)).where(F.col("r") == 1).select(
        F.col(LABEL).alias("predicted_class"), "marque", "nom"
    )


@job
def recommend_models_for_prospects(spark: SparkSession, base: str) -> DataFrame:
    """Score every accepted marketing prospect with a recommended class and model."""
    train = training_rows(spark, base).cache()
    model = ClassModel(train)
    checked = validate_lines(prospect_data_lines(spark, base), MARKETING)
    prospects = checked.where(F.col("reason").isNull()).select("marketing_id", *NUMERIC, *CATEGORICAL)
    scored = model.score(prospects)
    models = top_model_per_class(train)
    return scored.join(models, "predicted_class", "left").select(
        "marketing_id",
        F.col("predicted_class").alias("recommended_longueur"),
        F.col("score").cast("double").alias("score"),
        F.col("marque").alias("recommended_marque"),
        F.col("nom").alias("recommended_nom"),
    )
