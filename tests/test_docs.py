"""Tests that the documentation stays in sync with the code."""

import re
from pathlib import Path

from aislewise.queries.index import QUERIES

ROOT = Path(__file__).parents[1]
LIBRARY = ROOT / "aislewise"


def test_package_imports_follow_readme_dependency_order():
    _, _, package_section = (
        (ROOT / "README.md").read_text(encoding="utf-8").partition("| Package |")
    )
    packages = re.findall(r"`(\w+)`", package_section.partition("\n\n")[0])
    for position, package in enumerate(packages):
        for file in [*LIBRARY.glob(f"{package}.py"), *LIBRARY.glob(f"{package}/*.py")]:
            imported = re.findall(
                r"from aislewise(?:\.| import )(\w+)", file.read_text("utf-8")
            )
            assert set(imported) <= set(packages[: position + 1]), file


def test_every_named_query_is_documented_with_its_summary():
    text = (ROOT / "docs" / "queries.md").read_text(encoding="utf-8")
    documented = dict(re.findall(r"^\| `(\w+)` \| (.*) \|$", text, re.MULTILINE))
    assert documented == {
        name: query.__doc__.splitlines()[0] for name, query in QUERIES.items()
    }
