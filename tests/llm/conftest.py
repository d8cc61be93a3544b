import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_data_dir():
    """Return the path to a test dataset with ten thousand documents, enough to train models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
