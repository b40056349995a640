"""Where the tests find their tables, and Spark's Python workers the library."""

from __future__ import annotations

import os
from pathlib import Path


def data_root() -> str:
    """The folder that holds sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


def add_to_worker_path() -> None:
    """Let workers import the library wherever the tests are started from."""
    root = str(Path(__file__).resolve().parent.parent)
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    if root not in paths:
        os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [root, *paths]))
