import pytest

from matchmill import cli
from matchmill.sources.warehouse import Warehouse
from tests.compare import JOBS


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_job(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)


def test_passes_options_to_job_and_saves_result(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "champion_stats",
            small_dir,
            "--top-n",
            "3",
            "--save-to",
            str(tmp_path),
            "--save-as",
            "csv",
        ]
    )
    assert "win_rate" in capsys.readouterr().out
    assert Warehouse(spark, tmp_path).read("champion_stats").count() == 3


def test_empty_option_value_disables_filter(spark, small_dir, tmp_path):
    no_filter_args = ["--region", "", "--game-mode", "", "--min-games", "1"]
    cli.main(
        [
            "filtered_champion_stats",
            small_dir,
            *no_filter_args,
            "--save-to",
            str(tmp_path),
        ]
    )
    saved_df = Warehouse(spark, tmp_path).read("filtered_champion_stats")
    assert (
        saved_df.groupBy().sum("games").first()[0]
        == Warehouse(spark, small_dir).read("participants").count()
    )


def test_exits_with_error_listing_missing_tables(tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["region_summary", str(tmp_path)])
    assert "match_headers, participants" in capsys.readouterr().err
