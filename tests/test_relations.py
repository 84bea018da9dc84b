"""Products with the same buyers, and references between tables."""

import os

import pytest

from streamlens.jobs import relations
from streamlens.operators import relations as r
from tests.compare import assert_same, duck


@pytest.mark.parametrize("wide_from", [0, 2, 8])
def test_wide_buyers_give_the_same_products(spark, data_root, wide_from):
    data_dir = os.path.join(data_root, "sf0.001")
    assert_same(relations.products_bought_together(spark, data_dir, wide_from), duck(data_dir), relations.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_repeats_and_missing_keys_change_nothing(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (2, "a"), (2, "b"), (2, "c"), (None, "a"), (3, None), (4, "d")]
    orders = spark.createDataFrame(rows, "uid long, sku string")
    for wide_from in (0, 1000):
        got = {(x.sku, x["rank"]): (x.other_sku, x.common_buyers, x.similarity) for x in r.similar_products(orders, 1, wide_from).collect()}
        assert got == {("a", 1): ("b", 2, 1.0), ("b", 1): ("a", 2, 1.0), ("c", 1): ("a", 1, 0.5)}


def test_reference_audit_of_empty_and_odd_tables(spark):
    orders = spark.createDataFrame([(1,), (1,), (7,), (7,), (None,)], "uid long")
    users = spark.createDataFrame([(1,), (2,), (None,)], "id long")
    assert tuple(r.audit_reference("o.uid", orders, "uid", users, "id").first()) == ("o.uid", 5, 1, 2, 1, 2)
    assert tuple(r.audit_reference("o.uid", orders.limit(0), "uid", users.limit(0), "id").first()) == ("o.uid", 0, 0, 0, 0, 0)
