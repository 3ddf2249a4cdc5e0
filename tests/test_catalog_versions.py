"""The catalog keeps its last complete version, whatever happens to a write."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from souk.sources import catalog as store
from souk.sources.tables import TableFolder
from tests.conftest import rows_of


@pytest.fixture
def products(spark, small_dir):
    return TableFolder(spark, small_dir).products.where("length(product_description) < 2000")


@pytest.fixture
def table():
    return "versions_" + uuid.uuid4().hex[:10]


def failing(rows):
    """The same rows, but reading the last of them fails."""
    return rows.withColumn("price", F.when(F.col("price") >= 0, F.raise_error(F.lit("lost"))).otherwise(F.col("price")))


def test_a_replacement_that_fails_leaves_the_old_catalog(spark, products, table, tmp_path):
    store.create_or_replace(products, table, str(tmp_path))
    before = rows_of(store.scan(spark, table))
    with pytest.raises(Exception, match="lost"):
        store.create_or_replace(failing(products), table, str(tmp_path))
    assert rows_of(store.scan(spark, table)) == before
    # A replacement may read the catalog that it replaces.
    store.create_or_replace(store.scan(spark, table).where("price > 50"), table, str(tmp_path))
    assert rows_of(store.scan(spark, table)) == rows_of(products.where("price > 50"))


def test_a_reader_finishes_on_the_version_it_started_with(spark, products, table, tmp_path):
    store.create_or_replace(products, table, str(tmp_path))
    reader = store.scan(spark, table)
    store.create_or_replace(products.limit(1), table, str(tmp_path))
    assert reader.count() == products.count() and store.scan(spark, table).count() == 1


def test_compaction_leaves_fewer_files_and_the_same_rows(spark, products, table, tmp_path, monkeypatch):
    store.create_or_replace(products, table, str(tmp_path))
    for part in products.randomSplit([1.0] * 5, seed=3):
        store.append(part, table)
    read = store.fresh_scan(spark, table)
    before, files = rows_of(read()), len(read().inputFiles())
    # Lost just before the name changes hands: the old version stays.
    with monkeypatch.context() as patched:
        patched.setattr(store, "CATALOG_COLUMNS", [*store.CATALOG_COLUMNS[:-1], "no_such_column"])
        with pytest.raises(Exception):
            store.compact(spark, table, str(tmp_path))
    assert rows_of(read()) == before
    store.compact(spark, table, str(tmp_path))
    assert rows_of(read()) == before and len(read().inputFiles()) < files / 2


def test_a_batch_counts_once_however_often_it_is_appended(spark, products, table, tmp_path):
    store.create_or_replace(products, table, str(tmp_path))
    read, whole = store.fresh_scan(spark, table), products.count()
    first, second = products.limit(7), products.limit(12)
    # The first try of batch 0 was cut off after some of its rows.
    store.append(first.limit(3), table, batch="listings-0")
    for _ in range(2):
        assert store.append(first, table, batch="listings-0") == 7
    store.append(second, table, batch="listings-1")
    store.append(first, table, batch="other-1")
    assert read().count() == whole + 7 + 12 + 7
    store.compact(spark, table, str(tmp_path))
    # The last batch of each stream can still be appended again.
    store.append(second, table, batch="listings-1")
    store.append(first, table, batch="other-1")
    assert read().count() == whole + 7 + 12 + 7


def test_dropping_removes_the_name_and_its_version(spark, products, table, tmp_path):
    store.create_or_replace(products, table, str(tmp_path))
    store.drop_table(spark, table)
    store.drop_table(spark, table)
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(table)]
