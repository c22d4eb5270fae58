"""Team scoreboards per match. Requires ``team_id``, from an extract or a participants table merged with one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.columns import all_not_null
from matchmill.functions.measures import total
from matchmill.functions.regions import is_in_region
from matchmill.operators.joins import skew_join
from matchmill.sources.schemas import METRICS, STORED_NAME_BY_ALIAS
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import normalize_metric_names
from matchmill.sources.warehouse import open_input

_SHORT_NAME_BY_STORED_NAME = {
    stored: short for short, stored in STORED_NAME_BY_ALIAS.items()
}


def team_scoreboards(
    participants: DataFrame,
    region: str | None = None,
    team_id: int | None = None,
    puuid: str | None = None,
    champion: str | None = None,
) -> DataFrame:
    """Compute each team's lineup, result and totals over distinct rows, and its gold lead over the rest of the match.

    Filters select whole teams without affecting aggregates: a player or champion filter keeps the teams containing it.
    """
    filtered_rows = normalize_metric_names(participants).filter(
        all_not_null("match_id", "team_id") & is_in_region(region)
    )
    passes_filters = F.lit(True)
    for column, filter_value in {
        "team_id": team_id,
        "puuid": puuid,
        "champion": champion,
    }.items():
        if filter_value is not None:
            passes_filters &= F.count_if(F.col(column) == filter_value) > 0
    team_stats = checkpoint_dataframe(
        filtered_rows.distinct()
        .groupBy("match_id", "team_id")
        .agg(
            F.count("*").alias("participant_rows"),
            F.array_join(F.sort_array(F.collect_set("champion")), "|").alias("lineup"),
            (F.count_if("win") > 0).alias("won"),
            *[
                total(metric).alias(_SHORT_NAME_BY_STORED_NAME.get(metric, metric))
                for metric in METRICS
            ],
            passes_filters.alias("chosen"),
        )
    )
    match_gold_totals = team_stats.groupBy("match_id").agg(
        F.when(F.count("*") > 1, F.sum("gold")).alias("all_gold")
    )
    return (
        skew_join(team_stats.filter("chosen"), match_gold_totals, "match_id")
        .withColumn("gold_lead", F.col("gold") - (F.col("all_gold") - F.col("gold")))
        .drop("chosen", "all_gold")
    )


def run_team_scoreboards(
    spark: SparkSession,
    data_dir: str,
    table: str = "participants_extract",
    region: str | None = None,
    team_id: int | None = 100,
    puuid: str | None = None,
    champion: str | None = None,
) -> DataFrame:
    """Compute the lineup, result and totals for each team that passes the filters (team 100 by default)."""
    return team_scoreboards(
        open_input(spark, data_dir).read(table), region, team_id, puuid, champion
    )
