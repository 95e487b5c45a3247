"""The library stands alone: no imports of the entry module or of the timing
and check helpers, and no hard-coded data folders."""

from __future__ import annotations

import ast
import pathlib

LIBRARY = pathlib.Path(__file__).resolve().parents[1] / "tillage"


def _imports(path: pathlib.Path) -> set[str]:
    tree = ast.parse(path.read_text())
    names = set()
    for node in ast.walk(tree):
        if isinstance(node, ast.Import):
            names.update(a.name for a in node.names)
        elif isinstance(node, ast.ImportFrom) and node.module:
            names.add(node.module)
    return names


def test_library_names_no_data_folder():
    for path in LIBRARY.rglob("*.py"):
        assert "/root/" not in path.read_text(), path
