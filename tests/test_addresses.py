import os

import pytest

from landgrid.plans import addresses
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_directory_equals_plain_sql(spark, data_dir, folder):
    tables = os.path.join(data_dir, folder)
    assert_same_rows(addresses.run_address_directory(spark, tables), tables, addresses.ADDRESS_DIRECTORY_SQL)


def test_spellings_of_an_address_meet(spark):
    """The addresses are made up for this test."""
    rows = [("M", "Müllerstraße 12 A, Am  Markt", "p1", "b1"), ("M", " MÜLLERSTRASSE 12a,,am markt ", "p1", "b2"),
            ("M", "Müllerstraße 12a, müllerstraße 12 a", "p1", "b2"), (None, "7", "p2", "b3"), ("M", "Platz 3 4", "p2", "b3"),
            ("M", None, "p3", "b4"), ("M", " , ", "p3", "b4"), ("M", "Weg 5 ab", "p3", "b4")]
    found = addresses.address_directory(spark.createDataFrame(rows, "municipal string, location_text string, parcel_identifier string, building_identifier string"))
    assert {tuple(r) for r in found.collect()} == {
        ("M", "müllerstrasse", "12a", "p1", 2), ("M", "am markt", None, "p1", 2), (None, "7", None, "p2", 1),
        ("M", "platz 3", "4", "p2", 1), ("M", "weg 5 ab", None, "p3", 1)}
