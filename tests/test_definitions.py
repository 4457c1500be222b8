"""Tests for the reference SQL definitions used to validate queries expressible in SQL."""

import pytest
from playgauge.definitions import load_sql_definition


def test_unknown_definition_raises_key_error():
    with pytest.raises(KeyError, match="no_such_table"):
        load_sql_definition("no_such_table")
