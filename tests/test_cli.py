"""Test that CLI commands can be chained, each reading the previous command's output."""

import json
import logging

import pytest

from moundline import cli
from moundline.sources.tables import read_forecasts
from tests.builders import list_part_files, make_deliveries, values


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Yield a CLI runner that expands ``@`` to ``tmp_path`` and returns stdout with spaces removed."""
    monkeypatch.setattr(cli, "get_session", lambda: spark)
    feed = make_deliveries(
        spark,
        [
            {"game_date": "2023-03-25"},
            {},
            {"pitch_type": "SL", "balls": 9},
            {"zone": None},
        ],
    )
    feed.write.parquet(str(tmp_path / "feed"))
    make_deliveries(
        spark, [{"pitch_number": 2, "zone": 1}, {"pitch_number": 9}]
    ).write.parquet(str(tmp_path / "download"))

    def run_command(command: str) -> str:
        cli.main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out.replace(" ", "")

    yield run_command
    logging.getLogger("moundline").setLevel(logging.NOTSET)


def test_feed_to_report_end_to_end(run):
    assert "|bad_count|1|" in run("validate @feed @passed @rejected")
    run("land @feed @chunks --first-year 2023")
    run("combine @chunks @seasons @bad_chunks")
    run("clean @seasons @cleaned @bad_seasons")
    run("build-features @cleaned @features --seasons 2024")
    assert "|2024|1|" in run("refresh-features @download @features")
    assert "|total_rows|all|3.0|" in run("report @features 2024")


def test_feed_to_predictions_end_to_end(spark, run, tmp_path, caplog):
    run("build-master @feed @master")
    run("train @master @model --label pitch_type --max-rounds 1")
    run("evaluate @master @model --label pitch_type")
    assert "top-3 accuracy 100.00%" in caplog.text
    run("score @download @master @model @scores")
    assert values(
        spark.read.parquet(str(tmp_path / "scores")), "pitch_number", "known_pitcher"
    ) == [(9, True)]
    assert "|1|1|9|20|FF|2|" in run("stream-calls @download @master @model @calls")


def test_options_are_applied_to_master_table_and_model(spark, run, tmp_path):
    pitches = [
        {"description": "swinging_strike"},
        *[{"inning_topbot": "Bot", "stand": "R"}] * 10,
    ]
    make_deliveries(spark, pitches).write.parquet(str(tmp_path / "longer"))
    run("build-master @longer @master --whiff-window 10 --side-codes Top=0 Bot=1")
    master = spark.read.parquet(str(tmp_path / "master"))
    assert values(master, "batter_rolling_whiff_rate", "inning_topbot", "stand")[
        -2:
    ] == [(0.1, 1, None), (0, 1, None)]

    hyperparams = {
        "learning_rate": 0.3,
        "max_rounds": 2,
        "max_leaves": 5,
        "max_depth": 3,
        "patience": 7,
    }
    run(
        "train @master @model "
        + " ".join(
            f"--{name.replace('_', '-')} {value}" for name, value in hyperparams.items()
        )
    )
    saved_settings = json.loads((tmp_path / "model" / "model.json").read_text())[
        "settings"
    ]
    assert saved_settings == saved_settings | hyperparams | {"row_share": 0.8}


@pytest.mark.parametrize(
    "command, column",
    [
        ("build-master", "zone"),
        ("season-path", "src_order"),
        ("refresh-master", "game_date"),
        ("store-raw", "game_pk"),
    ],
)
def test_missing_required_column_exits_without_modifying_target(
    spark, run, tmp_path, capsys, command, column
):
    spark.read.parquet(str(tmp_path / "feed")).drop(column).write.parquet(
        str(tmp_path / "lacking")
    )
    files_before = list_part_files(tmp_path / "download")
    with pytest.raises(SystemExit):
        run(f"{command} @lacking @download")
    assert f"Missing columns: {column}" in capsys.readouterr().err
    assert list_part_files(tmp_path / "download") == files_before


def test_merge_corrections_and_streaming_commands(spark, run, tiny_dir, tmp_path):
    run("store-raw @feed @raw")
    merge_output = run("merge-corrections @download @raw")
    assert "|inserted|1|" in merge_output and "|updated|1|" in merge_output
    assert "|FF>FF>SL|" in run("stream-feed at-bats @feed @at_bats")
    read_forecasts(spark, tiny_dir).write.parquet(str(tmp_path / "forecasts"))
    assert "|top1_hits|" in run("stream-accuracy @feed @forecasts @accuracy")


def test_missing_input_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit):
        run("build-master-from-files @feed @master @rejected")
    assert "no season CSV files" in capsys.readouterr().err
