"""Readers, writers and the catalog: JSON trees, schema growth, registration."""

import json
import os
import tempfile
import uuid

import pytest

from tidewater.operators.cleaning import union_policy_events
from tidewater.plans import insurance
from tidewater.sources import sinks
from tidewater.sources.schemas import POLICY_EVENT
from tidewater.sources.tables import read_extract, read_json_tree, read_layer, read_raw


def test_json_tree_reads_lines_or_documents(spark):
    # Made-up events, one per line in nested folders, and one indented document per file.
    root = tempfile.mkdtemp(prefix="json-tree-")
    lines = os.path.join(root, "lines", "2025", "01")
    os.makedirs(lines)
    with open(os.path.join(lines, "a.json"), "w") as f:
        f.write(json.dumps({"event_type": "policy_created", "policy_id": "P1", "coverage_amount": 1000, "customer": {"age": 30}}) + "\n")
        f.write(json.dumps({"event_type": "policy_updated", "policy_id": "P1", "extra": "kept out by the schema"}) + "\n")
    docs = os.path.join(root, "docs")
    os.makedirs(docs)
    with open(os.path.join(docs, "b.json"), "w") as f:
        f.write(json.dumps({"event_type": "policy_created", "policy_id": "P2", "customer": {"age": "41"}}, indent=2))
    got = read_json_tree(spark, os.path.join(root, "lines"), POLICY_EVENT)
    assert got.columns == [f.name for f in POLICY_EVENT.fields] and got.count() == 2
    assert sorted(r.coverage_amount or "" for r in got.collect()) == ["", "1000"]
    doc = read_json_tree(spark, docs, POLICY_EVENT, multiline=True).first()
    assert doc.policy_id == "P2" and doc.customer.age == "41"


def test_schema_only_grows_across_versions(spark, sf001):
    out = tempfile.mkdtemp(prefix="grow-")
    legacy = os.path.join(out, "legacy")
    first = insurance.claims_silver(spark, sf001, out=os.path.join(out, "v1"))
    first.limit(5).selectExpr("*", "'x' AS legacy_note").write.parquet(legacy)
    sinks.register_table(spark, "silver.claims", legacy)
    second = insurance.claims_silver(spark, sf001, out=os.path.join(out, "v2"))
    assert "legacy_note" in second.columns and set(first.columns) <= set(second.columns)
    assert second.where("legacy_note IS NOT NULL").count() == 0
    assert spark.table("silver.claims").count() == first.count()
    # Later versions would keep the made-up column; dropping an external table leaves its files.
    spark.sql("DROP TABLE silver.claims")


def test_register_refuses_a_managed_table(spark):
    name = f"scratch.owned_{uuid.uuid4().hex[:8]}"
    spark.sql("CREATE DATABASE IF NOT EXISTS scratch")
    spark.createDataFrame([(1,)], "x int").write.saveAsTable(name)
    with pytest.raises(ValueError):
        sinks.register_table(spark, name, tempfile.mkdtemp())
    assert spark.table(name).count() == 1


def test_extracts_and_layers_by_name_and_path(spark, sf001):
    orders = read_extract(spark, sf001, "orders")
    assert orders.columns == read_raw(spark, sf001, "order_extract").columns and orders.count() > 0
    path = tempfile.mkdtemp(prefix="layer-") + "/orders"
    sinks.write_layer(orders.select("OrderID"), path)
    assert read_layer(spark, path).count() == orders.count()


def test_union_of_policy_events_keeps_columns_of_either_side(spark):
    both = union_policy_events(spark.createDataFrame([("a", 1)], "policy_id string, n int"), spark.createDataFrame([("b", "x"), ("b", "x")], "policy_id string, note string"))
    assert sorted(map(tuple, both.collect()), key=str) == [("a", 1, None), ("b", None, "x"), ("b", None, "x")]
