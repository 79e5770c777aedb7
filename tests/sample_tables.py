"""Where the sample tables of the tests lie."""

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_root(), f"sf{sf}")
