"""Association between each performance metric and winning, controlling for the other metrics."""

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.columns import all_not_null
from matchmill.models.features import standardize_features
from matchmill.sources.schemas import METRICS
from matchmill.sources.scratch import staged
from matchmill.sources.tables import read_table

_SCHEMA = pa.schema(
    {"term": pa.string(), "coefficient": pa.float64(), "rows_used": pa.int64()}
)


def win_factor_model(participants: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Fit a logistic regression of winning on the standardised metrics and return one row per term.

    Training uses deduplicated rows with no null outcome or metric, and minimises mean log loss plus ``penalty`` times
    the squared coefficients (L2 regularisation). The result is empty unless both wins and losses are present.
    """
    complete_df = participants.filter(all_not_null("win", *METRICS)).distinct()
    labelled_df = staged(
        complete_df.select(*METRICS, F.col("win").cast("double").alias("label"))
    )
    rows_used, win_count = labelled_df.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    coefficients = {}
    if 0 < win_count < rows_used:
        training_df = labelled_df.select(
            "label",
            array_to_vector(standardize_features(labelled_df, METRICS)).alias(
                "features"
            ),
        )
        model = LogisticRegression(
            regParam=2 * penalty, standardization=False, tol=1e-8, maxIter=200
        ).fit(training_df)
        coefficients = {
            **dict(zip(METRICS, model.coefficients.toArray())),
            "intercept": model.intercept,
        }
    terms = [
        {"term": term, "coefficient": value, "rows_used": rows_used}
        for term, value in coefficients.items()
    ]
    return participants.sparkSession.createDataFrame(
        pa.Table.from_pylist(terms, _SCHEMA)
    )


def run_win_factor_model(
    spark: SparkSession, data_dir: str, penalty: float = 0.0005
) -> DataFrame:
    """Estimate each performance metric's coefficient in a logistic regression of winning."""
    return win_factor_model(read_table(spark, data_dir, "participants"), penalty)
