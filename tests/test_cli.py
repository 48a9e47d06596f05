"""Tests for the command-line interface."""

from __future__ import annotations

from datetime import date

import pytest

from ebbflow.catalog import discover_queries
from ebbflow.cli import main


def test_list_describes_every_query(capsys):
    main(["list"])
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(discover_queries())


def test_rejects_unknown_query(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--name", "nothing", "--sources", "anywhere"])
    assert "no query called nothing" in capsys.readouterr().err
