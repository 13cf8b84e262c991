"""Small helpers shared by the tests."""

import os


def data_dir(scale: str) -> str:
    """The folder of one table set."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))
