"""Tests that imports respect the package layering."""

import re
from pathlib import Path

import gridhouse

LIBRARY = Path(gridhouse.__file__).parent
LAYERS = """session files functions operators sources storage plans vault galaxy
    quality reports network models streaming jobs llm""".split()


def test_packages_do_not_import_from_higher_layers():
    for path in LIBRARY.glob("*/*.py"):
        allowed = LAYERS[: LAYERS.index(path.parent.name) + 1]
        imported = re.findall(
            r"^from gridhouse\.(\w+)", path.read_text("utf-8"), re.MULTILINE
        )
        assert set(imported) <= set(allowed), path
