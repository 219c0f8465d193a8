"""Shared fixtures."""

from __future__ import annotations

import itertools

import pytest

from grantscope import Estate
from tests.messy import generate_messy_tables
from tests.support import create_local_session, write_tables


@pytest.fixture(scope="session")
def spark():
    return create_local_session()


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    """Return the data directory of a small estate with many edge-case rows."""
    return write_tables(
        tmp_path_factory.mktemp("messy"), **generate_messy_tables(seed=1)
    )


@pytest.fixture
def data_dir_of(tmp_path):
    """Return a factory that writes the given tables to a new directory and returns its path."""
    counter = itertools.count()
    return lambda **tables: write_tables(tmp_path / f"input-{next(counter)}", **tables)


@pytest.fixture
def estate_of(spark, data_dir_of):
    """Return a factory that builds an ``Estate`` from the given tables."""
    return lambda **tables: Estate.load(spark, data_dir_of(**tables))


@pytest.fixture
def out(tmp_path):
    """Return the path of an output directory that does not exist yet."""
    return str(tmp_path / "output")
