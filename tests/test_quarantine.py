"""Rows lost or doubled between the landed tables and the written ones are reported."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from staylens.plans import quarantine
from staylens.plans.warehouse import Warehouse


def test_every_loaded_row_is_written_once(spark, data_root, tmp_path):
    landed = Warehouse.from_dir(spark, f"{data_root}/odd").landed
    staged, quarantined = quarantine.write_listing_rows(landed, str(tmp_path / "rows"))
    assert staged.where("id is null or last_scraped is null").isEmpty()
    assert staged.count() + quarantined.count() == landed.count()
    assert {r["reason"] for r in quarantined.collect()} == {"bad_id", "bad_last_scraped"}


def test_lost_rows_fail_the_reconciliation(spark, sf0001, tmp_path, monkeypatch):
    whole = quarantine.write_listing_rows

    def losing_one(landed, path):
        staged, quarantined = whole(landed, path)
        lost = staged.agg(F.max("id")).first()[0]
        return staged.where(F.col("id") != lost), quarantined

    wh = Warehouse.from_dir(spark, sf0001)
    assert quarantine.reconciled_rows(wh, str(tmp_path / "good")).count() > 0
    monkeypatch.setattr(quarantine, "write_listing_rows", losing_one)
    with pytest.raises(RuntimeError, match="differ from the account"):
        quarantine.reconciled_rows(wh, str(tmp_path / "bad"))
