"""Learned models over the fleet and used-car sales, trained and applied with Spark ML.

* :func:`fuel_type_model` fills the holding fuel type where the automated
  feed leaves it empty, from the vehicle's local fuel code, make, body and
  engine figures (a decision tree).
* :func:`resale_price_model` predicts used-car sale prices from price, guide
  and book values, residual value, mileage and age, trained on earlier sales
  and applied to later ones. The price is modelled relative to a reference
  value (the guide value, else the residual value, book value or list price):
  gradient-boosted trees learn the log of sale price over reference value,
  so they correct a good prior multiplicatively instead of learning price
  levels that differ by currency and segment.

Training and scoring are distributed (Spark ML pipelines); nothing is
collected to the driver but the fitted model.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetmart.plans.common import PERIOD, fleet_period, inputs

# Vehicle attributes used to learn the fuel type.
FUEL_CATEGORICAL = ("FUEL_LOCAL", "DESC_MAKE", "DESC_VEHICLETYPE", "BODY_GROUP", "GEAR_BOX")
FUEL_NUMERIC = ("CO2_EMISSIONS", "CC", "DIN")


def _numeric_features(df: DataFrame, cols, prefix: str = "__f_") -> tuple[DataFrame, list[str]]:
    """Numeric columns as doubles with NULL mapped to -1 plus a NULL indicator."""
    out, names = {}, []
    for c in cols:
        out[f"{prefix}{c}"] = F.coalesce(F.col(c).cast("double"), F.lit(-1.0))
        out[f"{prefix}{c}_null"] = F.col(c).isNull().cast("double")
        names += [f"{prefix}{c}", f"{prefix}{c}_null"]
    return df.withColumns(out), names


def _bins(indexed: PipelineModel, least: int = 64) -> int:
    """Bins that a tree needs to hold every category of the fitted indexers, and unseen ones."""
    return max(least, *(len(stage.labels) + 1 for stage in indexed.stages))


def fuel_type_model(spark: SparkSession, source_dir: str, period: dt.date = PERIOD,
                    holdout_digits: tuple[str, ...] = ("0", "1")) -> DataFrame:
    """Predicted holding fuel type for held-out and unlabelled fleet rows of ``period``.

    Labelled rows are those with a fuel type; those whose contract number ends
    in one of ``holdout_digits`` are held out for evaluation, the others train
    the model. Predictions are always a label seen in training.
    """
    t = inputs(spark, source_dir)
    rows = fleet_period(t, period).distinct()
    rows, numeric = _numeric_features(rows, FUEL_NUMERIC)
    labelled = F.col("DESC_FUELTYPE").isNotNull()
    held_out = F.substring(F.col("CD_CONTRACT"), -1, 1).isin(*holdout_digits)
    train = rows.where(labelled & ~F.coalesce(held_out, F.lit(False)))
    score = rows.where(~labelled | F.coalesce(held_out, F.lit(False)))

    indexers = [StringIndexer(inputCol=c, outputCol=f"__i_{c}", handleInvalid="keep") for c in FUEL_CATEGORICAL]
    indexed = Pipeline(stages=indexers).fit(train)
    # The label's index is needed for fitting only; rows to score may have no label.
    label = StringIndexer(inputCol="DESC_FUELTYPE", outputCol="__label").fit(train)
    assemble = VectorAssembler(inputCols=[f"__i_{c}" for c in FUEL_CATEGORICAL] + numeric,
                               outputCol="__features")
    tree = DecisionTreeClassifier(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                                  maxDepth=10, maxBins=_bins(indexed), seed=7)
    model = Pipeline(stages=[indexed, assemble, tree]).fit(label.transform(train))
    to_label = IndexToString(inputCol="__pred", outputCol="predicted_fuel", labels=label.labels)
    return (to_label.transform(model.transform(score))
            .select("CD_COMPANY", "CD_CONTRACT", "DESC_FUELTYPE", "predicted_fuel"))


# Sale attributes known before the sale (no sale outcome is used).
PRICE_AMOUNTS = ("NET_GUIDE_BOOK_VALUE", "RV_BASE_AMOUNT", "NET_BOOK_VALUE", "AVG_PRICE_VEHICLE",
                 "RESIDUALVALUEWITHOUTVAT", "AVG_PRICE_OPTIONAL")
PRICE_NUMERIC = ("REAL_RETURN_KM", "CONTRACTUAL_KM", "CONTRACT_DURATION", "AGE_VEHICLE", "MODEL_AGE",
                 "CO2_EMISSIONS", "DIN", "CC")
PRICE_CATEGORICAL = ("DESC_MAKE", "DESC_FUELTYPE", "CD_COMPANY")
# Reference values the price is modelled against, first positive one wins.
REFERENCE_VALUES = ("NET_GUIDE_BOOK_VALUE", "RV_BASE_AMOUNT", "NET_BOOK_VALUE", "AVG_PRICE_VEHICLE")

SPLIT_DATE = dt.date(2025, 6, 1)


def resale_price_model(spark: SparkSession, source_dir: str, split: dt.date = SPLIT_DATE) -> DataFrame:
    """Predicted sale price of every car sold from ``split`` on, learned from earlier sales."""
    t = inputs(spark, source_dir)
    sold = (t.used_car_sales.distinct()
            .where((F.col("CAR_SOLD_Y_N") == "Y") & F.col("USED_CAR_SALE_AMOUNT").isNotNull()
                   & F.col("USED_CAR_SALE_DATE").isNotNull()))
    logs = {f"__log_{c}": F.log1p(F.greatest(F.col(c), F.lit(0.0))) for c in PRICE_AMOUNTS}
    reference = F.coalesce(*[F.when(F.col(c) > 0, F.col(c)) for c in REFERENCE_VALUES], F.lit(1.0))
    sold = (sold.withColumns(logs).withColumn("__ref", reference)
            .withColumn("__label", F.log(F.greatest(F.col("USED_CAR_SALE_AMOUNT"), F.lit(1e-6)) / F.col("__ref"))))
    sold, numeric = _numeric_features(sold, list(logs) + list(PRICE_NUMERIC))
    train = sold.where(F.col("USED_CAR_SALE_DATE") < F.lit(split))
    later = sold.where(F.col("USED_CAR_SALE_DATE") >= F.lit(split))

    indexers = [StringIndexer(inputCol=c, outputCol=f"__i_{c}", handleInvalid="keep")
                for c in PRICE_CATEGORICAL]
    assemble = VectorAssembler(inputCols=[f"__i_{c}" for c in PRICE_CATEGORICAL] + numeric,
                               outputCol="__features")
    indexed = Pipeline(stages=indexers).fit(train)
    gbt = GBTRegressor(featuresCol="__features", labelCol="__label", predictionCol="__pred",
                       maxIter=40, maxDepth=4, maxBins=_bins(indexed), stepSize=0.1, seed=7)
    model = Pipeline(stages=[indexed, assemble, gbt]).fit(train)
    return (model.transform(later)
            .select("CD_COMPANY", "CD_CONTRACT", "USED_CAR_SALE_DATE",
                    (F.col("__ref") * F.exp("__pred")).alias("predicted_price")))
