"""Where the test data lies: folders of the one that TEST_DATA_DIR names."""

import os


def data_folder(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
