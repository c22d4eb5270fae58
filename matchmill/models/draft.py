"""Predict match outcomes from both teams' champions, training on earlier matches and evaluating on later ones."""

import logging

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.facts import build_lineups, get_match_start_times
from matchmill.operators.sequences import (
    sum_per_key,
    running_count,
    with_running_measures,
)
from matchmill.sources.schemas import TEAM_SIZE
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output

log = logging.getLogger(__name__)

TRAINING_PERCENT = 80
# Prior standard deviation of a champion's effect on its team's log odds of winning.
PRIOR_STDDEV = 0.2
PREDICTIONS_TABLE = "draft_predictions"
QUALITY_TABLE = "draft_prediction_quality"


def build_drafts(participants: DataFrame, match_headers: DataFrame) -> DataFrame:
    """Return ``match_id, side_a, side_b, a_won, held_out`` for matches with a start time and two distinct full teams.

    Side A is the team whose sorted champion names come first, so the assignment does not leak the outcome. The latest
    20% of matches are held out.
    """
    winners = F.col("winners")
    losers = F.col("losers")
    matches = (
        build_lineups(participants)
        .filter(F.col("slices") == 1)
        .filter(
            (F.size(winners) == TEAM_SIZE)
            & (F.size(losers) == TEAM_SIZE)
            & (winners != losers)
        )
        .join(get_match_start_times(match_headers), "match_id")
    )
    ranked = with_running_measures(
        matches,
        [],
        ["start_time", "match_id"],
        place=running_count(),
        size=sum_per_key(F.lit(1)),
    )
    return ranked.select(
        "match_id",
        F.least(winners, losers).alias("side_a"),
        F.greatest(winners, losers).alias("side_b"),
        (winners < losers).alias("a_won"),
        (100 * F.col("place") > TRAINING_PERCENT * F.col("size")).alias("held_out"),
    )


def draft_win_prediction(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Predict side A's win probability in each held-out match, modeling the log odds as a sum of champion effects.

    Draft-based odds are close to even, so logistic regression effectively converges in one Newton step. That step
    is a ridge regression on labels of +2 and -2, which takes one pass over the matches instead of a hundred. Every
    training match is also mirrored with the sides swapped, so a champion's effect is the same on either side.
    """
    matches = checkpoint_dataframe(build_drafts(participants, match_headers))
    train_df = matches.filter(~F.col("held_out"))
    test_df = matches.filter("held_out")
    num_train_matches = train_df.count()
    if not num_train_matches:
        return test_df.select("match_id", "a_won", F.lit(0.5).alias("p_a_wins"))

    def build_example(team_col: str, opponent_col: str, won: Column) -> Column:
        return F.struct(
            _draft_tokens(team_col, opponent_col).alias("tokens"),
            F.when(won, 2.0).otherwise(-2.0).alias("label"),
        )

    mirrored_examples = F.array(
        build_example("side_a", "side_b", F.col("a_won")),
        build_example("side_b", "side_a", ~F.col("a_won")),
    )
    train_examples = train_df.select(F.inline(mirrored_examples))
    # Leave the vocabulary uncapped; the default size limit would drop the rarest champions.
    encoder = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=2**31 - 1
    ).fit(train_examples)
    l2_penalty = 4 / (num_train_matches * PRIOR_STDDEV**2)
    ridge = LinearRegression(
        regParam=l2_penalty, fitIntercept=False, standardization=False
    )
    model = ridge.fit(encoder.transform(train_examples))
    scored = model.transform(
        encoder.transform(
            test_df.withColumn("tokens", _draft_tokens("side_a", "side_b"))
        )
    )
    return scored.select(
        "match_id", "a_won", (1 / (1 + F.exp(-F.col("prediction")))).alias("p_a_wins")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of predicted matches, accuracy, Brier score and ROC AUC."""
    probability = F.col("p_a_wins")
    label = F.col("a_won").cast("double")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="p_a_wins")
    roc_auc = evaluator.evaluate(predictions.withColumn("label", label))
    return predictions.agg(
        F.count("*").alias("matches"),
        F.avg(((probability > 0.5) == F.col("a_won")).cast("double")).alias("accuracy"),
        F.avg((probability - label) ** 2).alias("brier_score"),
        F.when(F.min(label) < F.max(label), roc_auc).alias("roc_area"),
    )


def _draft_tokens(team_col: str, opponent_col: str) -> Column:
    def add_prefix(side_col: str, prefix: str) -> Column:
        return F.transform(side_col, lambda champion: F.concat(F.lit(prefix), champion))

    return F.concat(add_prefix(team_col, "with "), add_prefix(opponent_col, "against "))


def run_draft_win_prediction(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the latest matches from their champions. Writes the predictions and ``draft_prediction_quality``."""
    predictions = checkpoint_dataframe(
        draft_win_prediction(
            *read_tables(spark, data_dir, "participants", "match_headers")
        )
    )
    output = open_output(spark, out_dir)
    output.replace(
        {
            PREDICTIONS_TABLE: predictions,
            QUALITY_TABLE: evaluate_predictions(predictions),
        }
    )
    log.info(
        "Draft model on held-out matches: %s",
        output.read(QUALITY_TABLE).first().asDict(),
    )
    return output.read(PREDICTIONS_TABLE)
