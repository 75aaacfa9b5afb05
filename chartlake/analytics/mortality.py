"""Predict whether a patient is recorded as deceased from age, sex and conditions."""

import warnings

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    log1p,
    min_by,
    year,
    zeroifnull,
)

from chartlake.analytics.features import build_code_features
from chartlake.models.bundles import load_order
from chartlake.models.patients import filter_non_null_patient_ids
from chartlake.workspace import materialize

RECORD_COLUMNS = ("patient_birth_dt", "patient_sex", "patient_death_dt")

# Birth years are centred on this year and scaled to decades. It is also imputed for missing dates.
_TYPICAL_BIRTH_YEAR = 1970
# L2 penalty weight relative to the summed loss, so its effect shrinks as the training set grows.
_REGULARIZATION_STRENGTH = 2.0
# Training normally stops at convergence. This limit only guards against a fit that never converges.
_MAX_ITERATIONS = 1000


def score_held_out(
    records: DataFrame, conditions: DataFrame, is_held_out: Column
) -> DataFrame:
    """Return ``died`` and the predicted ``risk`` for the patients matching ``is_held_out``.

    A logistic regression is trained on the remaining patients. If the training set is empty or
    has only one class, the risk falls back to the Laplace-smoothed death rate.
    """
    code_features, num_codes = build_code_features(conditions)
    features_df = _vectorize_features(
        materialize(
            _aggregate_patients(records).join(code_features, "patient_id", "left")
        ),
        num_codes,
    )
    train_df = features_df.where(~is_held_out)
    test_df = features_df.where(is_held_out)
    train_count, death_count = train_df.agg(count("*"), count_if("died")).first()
    if 0 < death_count < train_count:
        # Standardization would weaken the penalty on rare codes, which need it most.
        estimator = LogisticRegression(
            regParam=_REGULARIZATION_STRENGTH / train_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        model = estimator.fit(train_df)
        if model.summary.totalIterations >= _MAX_ITERATIONS:
            warnings.warn(
                f"the model has not converged in {_MAX_ITERATIONS} passes", stacklevel=2
            )
        test_df = model.transform(test_df)
        risk = vector_to_array("probability")[1]
    else:
        risk = lit((death_count + 1) / (train_count + 2))
    return test_df.select("patient_id", "died", risk.alias("risk"))


def _aggregate_patients(records: DataFrame) -> DataFrame:
    return (
        filter_non_null_patient_ids(records)
        .groupBy("patient_id")
        .agg(
            (count("patient_death_dt") > 0).alias("died"),
            year(F.min("patient_birth_dt")).alias("birth_year"),
            min_by("patient_sex", load_order()).alias("sex"),
        )
    )


def _vectorize_features(patients: DataFrame, num_codes: int) -> DataFrame:
    feature_columns = {
        "decades_older": zeroifnull((_TYPICAL_BIRTH_YEAR - col("birth_year")) / 10),
        "birth_unknown": isnull("birth_year"),
        "is_male": col("sex").eqNullSafe("MALE"),
        "is_female": col("sex").eqNullSafe("FEMALE"),
        "burden": log1p(zeroifnull("code_count")),
    }
    features_df = patients.withColumns(
        {
            **feature_columns,
            "slots": coalesce(
                col("slots").cast("array<string>"), array(lit("no code"))
            ),
            "label": col("died").cast("double"),
        }
    )
    vectorizer = CountVectorizer(
        vocabSize=num_codes + 1, inputCol="slots", outputCol="codes"
    )
    assembler = VectorAssembler(
        inputCols=[*feature_columns, "codes"], outputCol="features"
    )
    return assembler.transform(vectorizer.fit(features_df).transform(features_df))
