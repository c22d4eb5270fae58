"""Build and publish all dashboard reports together."""

from pyspark.sql import DataFrame, SparkSession

from matchmill.concurrency import map_concurrently
from matchmill.operators.unions import row_counts
from matchmill.reports.leaderboards import (
    champion_metrics,
    most_active_players,
    top_damage_champions,
    most_played_champions,
    player_metrics,
)
from matchmill.reports.matches import (
    game_mode_counts,
    match_details,
    matches_by_day,
    top_game_versions,
)
from matchmill.reports.overview import (
    match_totals,
    overview_from_totals,
    region_summary,
    win_distribution_from_totals,
)
from matchmill.reports.quality import (
    duplicate_keys,
    orphan_rows_from_totals,
    participants_per_match_from_totals,
)
from matchmill.sources.schemas import STORED_TABLES
from matchmill.sources.scratch import staged
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output


def dashboard_reports(
    players: DataFrame,
    match_headers: DataFrame,
    participants: DataFrame,
    champion_min_games: int = 10,
    champion_top_n: int = 30,
    player_min_games: int = 5,
    player_top_n: int = 30,
) -> dict[str, DataFrame]:
    """Return the thirteen dashboard reports, keyed by name.

    The participants table is scanned five times, reading a few columns each time: three scans for the match, player
    and champion aggregates that feed seven reports, and one for each of the two reports that count distinct values.
    """
    aggregates = (
        match_totals(players, participants),
        player_metrics(participants),
        champion_metrics(participants),
    )
    per_match, per_player, per_champion = map_concurrently(
        participants.sparkSession, staged, aggregates
    )
    return {
        "overview": overview_from_totals(
            players, match_headers, per_match, per_player, per_champion
        ),
        "region_summary": region_summary(match_headers, participants),
        "player_stats": most_active_players(per_player, player_min_games, player_top_n),
        "champion_stats": most_played_champions(
            per_champion, champion_min_games, champion_top_n
        ),
        "combat_stats": top_damage_champions(per_champion),
        "duplicate_keys": duplicate_keys(players, match_headers, participants),
        "orphan_rows": orphan_rows_from_totals(
            players, match_headers, per_match, per_player
        ),
        "participants_per_match": participants_per_match_from_totals(per_match),
        "win_distribution": win_distribution_from_totals(per_match),
        "match_details": match_details(match_headers),
        "game_mode_counts": game_mode_counts(match_headers),
        "top_game_versions": top_game_versions(match_headers),
        "matches_by_day": matches_by_day(match_headers),
    }


def run_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    champion_min_games: int = 10,
    champion_top_n: int = 30,
    player_min_games: int = 5,
    player_top_n: int = 30,
) -> DataFrame:
    """Write each dashboard report to a table of the same name and return the row counts.

    Reports are computed concurrently and published only after all of them have been written.
    """
    tables = read_tables(spark, data_dir, *STORED_TABLES)
    reports = dashboard_reports(
        *tables, champion_min_games, champion_top_n, player_min_games, player_top_n
    )
    output = open_output(spark, out_dir)
    output.replace(reports)
    return row_counts(output.read_all(list(reports)), label="report_name")
