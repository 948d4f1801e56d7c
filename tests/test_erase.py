import os

import pytest

from tests.oracle import assert_matches
from tillroll.plans import erase


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_matches(erase.erase_accounts(spark, data), data, erase.ERASE_ACCOUNTS_SQL)
