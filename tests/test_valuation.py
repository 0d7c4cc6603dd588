import datetime as dt

import pytest

from tickwise.plans import valuation
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strategy_values_match_sql(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    assert_same_rows(valuation.value_live_strategies(spark, folder), valuation.STRATEGY_VALUES_SQL, folder)


def test_orders_take_the_first_later_trade_of_their_day(spark):
    """Made-up trades: one before the orders, a free one, two at once, and one on the next day."""
    at = lambda hour, day=3: dt.datetime(2022, 1, day, hour)
    orders = spark.createDataFrame([("A", dt.date(2022, 1, 3), at(h)) for h in (15, 16, 18, 20)], "symbol string, day date, placed_at timestamp")
    trades = spark.createDataFrame([(1, " a", at(14), 1.0), (2, "A", at(15), 0.0), (4, "A", at(17), 4.0), (3, "A", at(17), 3.0),
                                    (5, "A", at(18), 5.0), (6, "A", at(15, 4), 6.0)],
                                   "msg_id bigint, symbol string, trade_ts timestamp, price double")
    found = valuation.first_prices_after(orders, trades).orderBy("placed_at").collect()
    assert [r["trade_price"] for r in found] == [3.0, 3.0, 5.0, None]
