import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def corpus_folder() -> str:
    """Return the path to a generated corpus large enough to measure held-out accuracy."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR names no folder of generated data")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
