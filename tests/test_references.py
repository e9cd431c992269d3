"""Names that definitions mention."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ddlkeeper.operators import inventory, references
from tests import builders as b


@pytest.mark.parametrize(("definition", "names"), [
    ("select * from sales.orders", ["sales.orders"]),
    ("[sales].[order lines] join SALES.[Orders]", ["[sales].[order lines]", "SALES.[Orders]"]),
    ("db.sales.orders, srv.db.sales.orders", []),
    ("db..orders .sales.orders", []),
    ("sales.orders. where x.y.", ["sales.orders", "x.y"]),
    ("销售.订单_1 -- hr.staff 'hr.pay'", ["销售.订单_1", "hr.staff", "hr.pay"]),
    ("[] .x [a[b].c [sales.orders", ["[b].c", "sales.orders"]),
    ("a.b,c.d", ["a.b", "c.d"]),
    (None, None),
])
def test_two_part_names_are_read_from_left_to_right(spark, definition, names):
    df = spark.createDataFrame([(definition,)], "d string")
    assert df.select(references.mentioned_names(F.col("d"))).first()[0] == names


def test_case_brackets_and_dbo_do_not_split_a_reference(spark):
    cat = b.catalog(
        spark, objects=[(1, "dbo", "p", "P ", None), (2, "Sales", "Orders", "U ", None),
                        (3, "sales", "v", "V ", None), (4, "dbo", "t", "U ", None),
                        (5, "dbo", "TT_ids_1A", "TT", None)],
        table_types=[(5, "ids")],
        texts=[(1, "exec dbo.P; select [SALES].[orders ], sales.Orders, [Dbo].T, dbo.ids, sales.gone, x.t"),
               (3, None)])
    resolved = inventory.resolve_table_type_names(cat.objects, cat.table_types)
    rows = references.module_references(
        inventory.catalog_inventory(cat.objects, cat.table_types, cat.databases), cat.texts, resolved)
    assert sorted((r.name_key, r.ref_key, r.n_mentions, r.in_catalog) for r in rows.collect()) == [
        ("p", "ids", 1, True), ("p", "sales.gone", 1, False), ("p", "sales.orders", 2, True),
        ("p", "t", 1, True)]
