import datetime as dt

import pytest

from tickwise.plans import listings
from tests.compare import assert_same_rows

SQL_CASES = [
    (listings, "load_listings", "LOAD_LISTINGS_SQL"),
    (listings, "listed_universe_by_date", "LISTED_UNIVERSE_BY_DATE_SQL"),
]


@pytest.mark.parametrize("module,job,sql", SQL_CASES)
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_campaign_job_matches_sql(spark, data_root, module, job, sql, folder):
    d = f"{data_root}/{folder}"
    assert_same_rows(getattr(module, job)(spark, d), getattr(module, sql), d)
