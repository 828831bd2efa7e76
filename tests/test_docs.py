"""Tests that the documentation stays in sync with the code."""

from __future__ import annotations

import re
from pathlib import Path

from gridload.cli import COMMANDS
from gridload.queries.registry import all_queries

ROOT = Path(__file__).parents[1]


def extract_documented_names(doc_path: str) -> set[str]:
    return set(
        re.findall(
            r"^\| `([\w-]+)` \|",
            (ROOT / doc_path).read_text(encoding="utf-8"),
            re.MULTILINE,
        )
    )


def test_guide_lists_every_query():
    assert extract_documented_names("docs/queries.md") == set(all_queries())


def test_readme_lists_every_command():
    assert set(COMMANDS) <= extract_documented_names("README.md")
