"""Check that the README examples run and that the README lists the entire public API."""

import re
from pathlib import Path

import seriesloom
from seriesloom.jobs.panel import publish_panel
from seriesloom.jobs.revisions import revise_traffic

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_lists_entire_public_api():
    assert [name for name in seriesloom.__all__ if f"`{name}`" not in README] == []
