import pytest

from tickwise.plans import reconciliation
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconciled_prices_match_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(reconciliation.reconcile_price_sources(spark, d), reconciliation.RECONCILED_PRICES_SQL, d)
