"""Every job on the odd tables: nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from comparing import DATA_DIR
from tablecheck.operators.annotate import ConstraintError
from tablecheck.plans import annotation, profiling

ODD_DIR = os.path.join(DATA_DIR, "odd")

OTHER_JOBS = {
    "annotate_slot_pre": annotation.annotate_slot_pre,
    "annotate_address_pre": annotation.annotate_address_pre,
    "constraint_pass_counts": annotation.constraint_pass_counts,
    "address_pre_failures": annotation.address_pre_failures,
    "approx_column_profile_claim": profiling.approx_column_profile_claim,
    "approx_length_quantiles": profiling.approx_length_quantiles,
}

pytestmark = pytest.mark.skipif(not os.path.isdir(ODD_DIR), reason="no odd tables")


@pytest.fixture(scope="module")
def odd_duck():
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(ODD_DIR):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{os.path.join(ODD_DIR, name)}')")
    yield con
    con.close()


# The odd copy of claim_pre is malformed; that job is expected to refuse it.
REJECTED_ON_ODD = {"annotate_claim_pre"}


@pytest.mark.parametrize("name", sorted(OTHER_JOBS))
def test_odd_tables_run(spark, name):
    df = OTHER_JOBS[name](spark, ODD_DIR)
    df.collect()
    assert df.columns


def test_malformed_constraint_is_rejected_before_scanning(spark):
    # The odd copy of claim_pre holds a LENGTH constraint without a value.
    with pytest.raises(ConstraintError, match="admit_time_LENGTH: bad_value"):
        annotation.annotate_claim_pre(spark, ODD_DIR)
