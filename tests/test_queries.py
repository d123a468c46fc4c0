"""Tests for the query catalog."""

import pytest
from postlens.queries.catalog import CATALOG


def test_every_query_has_docstring():
    assert [name for name, query in CATALOG.items() if not query.__doc__] == []
