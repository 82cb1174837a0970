"""End-to-end CLI tests, from a synthetic corpus file to generated answers."""

import json

import pytest
from tuneframe import cli
from tuneframe.settings import BatchSettings


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a function that runs a CLI command and returns its output directory, named after the command."""
    monkeypatch.setattr(cli, "get_session", lambda local_cores: spark)

    def run_command(command, *args):
        cli.main([command, *map(str, args), "--output", str(tmp_path / command)])
        return tmp_path / command

    return run_command


def test_flags_populate_settings():
    options = cli._build_parser().parse_args(
        "batch --table t --output o --max-steps 9 --grad-accum 3".split()
    )
    assert cli._settings_from_options(BatchSettings, options) == BatchSettings(
        grad_accum=3, max_steps=9
    )
