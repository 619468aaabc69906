"""Warehouse rules: injected violations are found, and the JDBC load refuses
or succeeds as it should (in-process Derby database private to the test)."""

from __future__ import annotations

import uuid

import pytest

from rows import landed, row
from starmart.export import connection_properties

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def _clean(spark):
    return landed(spark, [row(), row(hour=1), row(atm_id=2, atm_location="Site B", card_type="Card 1")])


def test_connection_properties(tmp_path, monkeypatch):
    # Made-up credentials.
    file = tmp_path / "warehouse.properties"
    file.write_text("# login\nuser = loader\npassword=a=b\n")
    assert connection_properties(str(file)) == {"user": "loader", "password": "a=b"}
    monkeypatch.setenv("WAREHOUSE_USER", "other")
    assert connection_properties(None)["user"] == "other"
