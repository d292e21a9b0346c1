"""The whole batch chain: reruns replace layers, failed runs leave the last good one readable."""

from __future__ import annotations

import pytest

from hearth.plans import catalog, layers
from hearth.schemas import GOLD

from conftest import as_multiset


def test_failed_run_keeps_the_previous_layers(spark, data_dir, monkeypatch):
    root = f"{data_dir}/sf0.001"
    first = catalog.bronze_to_reports(spark, root).collect()
    store = layers.LayerStore(spark, catalog.work_folder(spark, "chain", catalog._input_key(spark, root, ["bronze_documents"])))
    good_run = store.latest_run()
    gold_before = as_multiset(store.read("gold", GOLD).collect())

    def broken(*args, **kwargs):
        raise RuntimeError("report stage failed")

    monkeypatch.setattr(catalog, "write_report_bundle", broken)
    with pytest.raises(RuntimeError):
        catalog.bronze_to_reports(spark, root)
    assert store.latest_run() == good_run
    assert as_multiset(store.read("gold", GOLD).collect()) == gold_before
    monkeypatch.undo()
    again = catalog.bronze_to_reports(spark, root).collect()
    assert store.latest_run() != good_run
    assert as_multiset(again) == as_multiset(first)
    for layer in ("silver", "gold", "flattened_housing"):
        assert store.read(layer).count() > 0


def test_fetch_dataset_pages(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    first = catalog.fetch_dataset(spark, root, "affordability_by_region", 1, 5).collect()
    second = catalog.fetch_dataset(spark, root, "affordability_by_region", 2, 5).collect()
    whole = catalog.fetch_dataset(spark, root, "affordability_by_region", 1, 1000).collect()
    assert first + second == whole[:10]
    with pytest.raises(ValueError):
        catalog.fetch_dataset(spark, root, "unknown", 1, 5)
