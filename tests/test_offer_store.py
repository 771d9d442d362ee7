"""The refreshed offer store against one merge of all responses, and what it rewrites."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from redeemscope.plans import jobs
from redeemscope.plans.stores import OfferStore
from redeemscope.schemas import RATE_COLUMNS
from redeemscope.sources import Tables
from tests.conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_log_adds_up_to_the_latest_offers(spark, folder, tmp_path):
    tables = os.path.join(data_root(), folder)
    log = jobs.refresh_rate_store(spark, tables, str(tmp_path / "store")).collect()
    table: Counter = Counter()
    for row in log:
        table[tuple(row[2:])] += 1 if row["change"] == "added" else -1
    assert set(table.values()) <= {0, 1}
    searches = Tables(spark, tables).offer_responses.select("response_id", "check_in").distinct()
    latest = jobs.upsert_latest_searches(spark, tables).join(searches, "response_id").select("check_in", *RATE_COLUMNS)
    want = {tuple(row) for row in latest.distinct().collect()}
    assert {offer for offer, times in table.items() if times} == want
    stored = OfferStore(spark, str(tmp_path / "store"))
    assert {tuple(row) for row in stored.offers().collect()} == want


def test_a_refresh_rewrites_only_the_months_it_changes(spark, small_tables_dir, tmp_path):
    responses = Tables(spark, small_tables_dir).offer_responses
    store = OfferStore(spark, str(tmp_path / "store"))
    written = store.refresh(responses, "2021-12-01")
    assert len(written) > 3
    files, entries = store._files(), store.changes().count()
    assert store.refresh(responses, "2021-12-01") == [] and store._files() == files

    good = responses.where("body LIKE '%Flexible Rate%' AND month(check_in) = 7").orderBy("response_id").limit(1)
    later = good.withColumns({"response_id": F.lit(10**12), "fetched_at": F.col("check_in").cast("timestamp_ntz")})
    assert store.refresh(later, "2022-01-01") == ["2021-07-01"]
    changed = {key for key, folder in store._files().items() if files.get(key) != folder and key[0] == "offers"}
    assert changed == {("offers", "2021-07-01")}
    assert store.changes().where("landed_month < '2022-01-01'").count() == entries
    # The first run's files still hold the other months.
    assert store.expire() == []
