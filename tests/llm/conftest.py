"""Fixtures for the sample corpus and the tokenizer model."""

import os

import pytest

from cellwake.llm.kernels import vocabulary


@pytest.fixture(scope="session")
def tables(data_dir):
    """Return the directory of sample documents, pages, labels and benchmark items."""
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], vocabulary.DEFAULT_MODEL)


@pytest.fixture(scope="session")
def pieces(model_path):
    return vocabulary.load(model_path)
