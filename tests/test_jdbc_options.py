"""Reader options for a source database; none is needed to build them. The credentials are made up for the test."""

from __future__ import annotations

import pytest

from concept_usage.sources.jdbc import jdbc_options

URL = "jdbc:mariadb://db/site"


def test_no_password_differs_from_an_empty_one():
    assert "password" not in jdbc_options(URL, "reader")
    assert "password" not in jdbc_options(URL, "reader", "made-up", no_password=True)
    assert jdbc_options(URL, "reader", "")["password"] == ""
    assert jdbc_options(URL, "reader", "made-up")["password"] == "made-up"


def test_fetch_size():
    assert jdbc_options(URL)["fetchsize"] == "1000"
    assert jdbc_options(URL, fetchsize=100_000)["fetchsize"] == "100000"
    with pytest.raises(ValueError):
        jdbc_options(URL, fetchsize=0)
