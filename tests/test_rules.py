"""Format rules on single values."""

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.rules import is_ip_address


@pytest.mark.parametrize(
    ("address", "valid"),
    [
        ("1.2.3.4", True),
        ("::1.2.3.4", True),
        ("1:1::1:1:1:1.2.3.4", True),
        ("1:2:3:4:5:6:1.2.3.4", True),
        ("1:1:0:0::0:1:1.2.3.4", False),
        ("1:1:1:1::1:1.2.3.4", True),
        ("1::2::3", False),
    ],
)
def test_addresses(spark, address, valid):
    assert spark.range(1).select(is_ip_address(F.lit(address))).first()[0] is valid
