"""Current readings and history cards against reference SQL, on clean and on odd tables."""

import datetime as dt

import pytest
from climetrics.plans.series import HISTORY_CARDS_SQL, history_cards
from tests.conftest import duck_for
from tests.helpers import assert_same_rows


@pytest.fixture(params=["small_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_history_cards_match_sql(spark, folder):
    assert_same_rows(history_cards(spark, folder).toPandas(), duck_for(folder).execute(HISTORY_CARDS_SQL).df())
