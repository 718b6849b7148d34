"""Masked extracts: identifiers are replaced consistently and opaquely, other columns untouched."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark.sql import functions as F

from fleetmart.functions import masking
from fleetmart.plans import refresh
from fleetmart.session import shared_dir
from tests.conftest import data_dir

FOLDERS = ["sf0.01", "odd"]


def check_tokens(pairs):
    forward, backward = {}, {}
    for raw, tok in pairs:
        if raw is None:
            assert tok is None
            continue
        assert tok is not None and tok != raw and raw not in tok
        assert forward.setdefault(raw, tok) == tok
        assert backward.setdefault(tok, raw) == raw


@pytest.mark.parametrize("folder", FOLDERS)
def test_masked_table_publication(spark, folder):
    src = data_dir(folder)
    raw = spark.read.parquet(f"{src}/fleet_auto.parquet").where(F.col("DATE_FROM") == "2025-11-30")
    out = refresh.masked_table_publication(spark, src)
    assert out.columns == raw.columns
    assert out.count() == raw.count()
    assert out.where(F.col("ACCOUNT_NAME") != "MASKED").count() == 0
    assert out.where(F.col("ACCOUNT_NAME").isNull()).count() == 0
    keep = [c for c in raw.columns if c not in ("ACCOUNT_NAME", "THA_NORMALIZED_NAME", "VIN", "CD_PLATE")]
    assert raw.select(*keep).exceptAll(out.select(*keep)).count() == 0
    # Row order is not kept by the write, so pair raw and masked values through the raw
    # value's own token, computed by the same policy in one pass.
    masked = refresh.FLEET_PUBLICATION_POLICY
    for col in ("THA_NORMALIZED_NAME", "VIN", "CD_PLATE"):
        pairs = raw.select(col, masked[col](F.col(col)).alias("t")).collect()
        check_tokens(pairs)
        tokens = {r[0] for r in out.select(col).collect()}
        assert tokens == {t for _, t in pairs}


@pytest.mark.parametrize("folder", FOLDERS)
def test_mask_used_sales_columns(spark, folder):
    src = data_dir(folder)
    raw = spark.read.parquet(f"{src}/used_car_sales.parquet")
    out = refresh.mask_columns(spark, src)
    assert out.count() == raw.count()
    assert out.where(F.col("ACCOUNTNAME_NVA") != "MASKED").count() == 0
    pairs = raw.select("CUSTOMER_ID", refresh.USED_SALES_POLICY["CUSTOMER_ID"](F.col("CUSTOMER_ID"))).collect()
    check_tokens(pairs)
    for plate, masked in raw.select("CD_PLATE", refresh.USED_SALES_POLICY["CD_PLATE"](F.col("CD_PLATE"))).collect():
        if plate is None:
            assert masked is None
        else:
            assert len(masked) == len(plate) and masked[-3:] == plate[-3:]
            assert set(masked[:-3]) <= {"X"}


OTHER_PROCESS = """
import sys
from fleetmart.functions import masking
from fleetmart.session import build_session
spark = build_session("local[1]", **{"spark.checkpoint.dir": sys.argv[1]})
print(spark.range(1).select(masking.token()(masking.F.lit("AB-123"))).first()[0])
"""


def test_tokens_are_the_same_in_another_process(spark):
    """Without a configured salt, runs that share a folder mask alike. The plate is made up."""
    own = spark.range(1).select(masking.token()(F.lit("AB-123"))).first()[0]
    other = subprocess.run([sys.executable, "-c", OTHER_PROCESS, shared_dir(spark)], capture_output=True, text=True, check=True)
    assert other.stdout.split()[-1] == own
