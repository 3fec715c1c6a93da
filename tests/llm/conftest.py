"""Shared fixtures for the corpus tests."""

from random import Random

import pytest


@pytest.fixture
def random() -> Random:
    return Random(5)


@pytest.fixture(scope="session")
def corpus(samples) -> str:
    """Return the sample corpus directory."""
    return str(samples / "sf0.01")
