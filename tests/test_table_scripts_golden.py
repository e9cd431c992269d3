"""Table scripts print exactly the expected text."""

from __future__ import annotations

from pyspark.sql import functions as F

from ddlkeeper.operators import scripts
from tests.builders import catalog, column

ORDER_LINE = """USE Shop
GO

CREATE TABLE OrderLine
(
       [OrderID] [bigint] not null ,
       [LineNo] [int] not null ,
       [Code] [varchar] (20) not null ,
       [Price] [decimal] (12,2) null
)
GO

ALTER TABLE OrderLine ADD CONSTRAINT PK_OrderLine PRIMARY KEY CLUSTERED
(
    OrderID
    ,LineNo
)
GO
ALTER TABLE OrderLine ADD CONSTRAINT UQ_OrderLine UNIQUE NONCLUSTERED
(
    Code
)
GO
CREATE NONCLUSTERED INDEX IX_OrderLine ON OrderLine
(
    Price
)
GO

ALTER TABLE OrderLine ADD CONSTRAINT DF_OrderLine_Price default ((0)) for Price
GO

"""

NOTE = """USE Shop
GO

CREATE TABLE sales.Note
(
       [Text] [ntext] null
)
GO


"""


def _shop(spark):
    """Made-up tables: one with a two-column key, a unique constraint, an index and a default."""
    objects = [(1, "dbo", "OrderLine", "U ", None), (2, "sales", "Note", "U ", None),
               (10, "dbo", "PK_OrderLine", "PK", 1), (11, "dbo", "UQ_OrderLine", "UQ", 1),
               (12, "dbo", "DF_OrderLine_Price", "D ", 1)]
    cols = [column(1, 1, "OrderID", 127), column(1, 2, "LineNo", 56),
            column(1, 3, "Code", 167, 20), column(1, 4, "Price", 106, 12, True, default_id=12, scale=2),
            column(2, 1, "Text", 231, -1, True)]
    return catalog(spark, db_name="Shop", objects=objects, columns=cols,
                   texts=[(12, "((0))")],
                   indexes=[(1, 1, "PK_OrderLine"), (1, 2, "UQ_OrderLine"), (1, 3, "IX_OrderLine"),
                            (2, 0, None)],
                   index_keys=[(1, 1, 1, 1), (1, 1, 2, 2), (1, 2, 3, 1), (1, 3, 4, 1)])


def _scripts(spark, eol="\n"):
    cat = _shop(spark)
    names = cat.objects.select("object_id", F.col("name").alias("table"))
    return {r.table: r.source_code for r in
            scripts.table_scripts(cat, eol).join(names, "object_id").collect()}


def test_keys_indexes_defaults_and_sizes_are_printed(spark):
    assert _scripts(spark) == {"OrderLine": ORDER_LINE, "Note": NOTE}


def test_crlf_line_ends_reach_every_generated_line(spark):
    assert _scripts(spark, "\r\n")["OrderLine"] == ORDER_LINE.replace("\n", "\r\n")
