"""Declared constraints (NOT NULL, length, primary key) enforced as a validation job.

Parquet cannot enforce them, so a table is split into valid rows and
rejected ones with one row per violated rule.  Key uniqueness is a grouped
count joined back on the key (a map-side combined aggregate, and a join AQE
can split if one key is repeated very often), not a window over the key.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class ConstraintSpec:
    """Rules of one table: NOT NULL columns, maximum lengths, and a primary key."""

    not_null: list[str] = field(default_factory=list)
    max_length: dict[str, int] = field(default_factory=dict)
    primary_key: list[str] = field(default_factory=list)
    # The column named in a primary-key violation.
    key_column: str = ""


SETTINGS_SPEC = ConstraintSpec(
    not_null=["source_name", "source_type", "connection_string", "local_path", "vcs_type",
              "vcs_exe", "poll_interval", "is_enabled"],
    max_length={"source_name": 50, "source_type": 20, "connection_string": 200,
                "local_path": 200, "vcs_type": 200, "vcs_exe": 200, "vcs_path": 200},
    primary_key=["source_name"],
    key_column="source_name",
)

CHANGE_SET_SPEC = ConstraintSpec(
    not_null=["obj_name", "object_type"],
    max_length={"db_name": 50, "obj_name": 256, "object_type": 10, "last_operation": 40},
    primary_key=["source_name", "db_name", "obj_name", "object_type"],
    key_column="obj_name",
)


def _violations(df: DataFrame, spec: ConstraintSpec) -> DataFrame:
    """Adds ``_violations``: an array of (rule, column_name) structs, empty when valid."""
    checks = []
    for c in spec.not_null:
        checks.append(F.when(F.col(c).isNull(), F.struct(F.lit("not_null").alias("rule"),
                                                         F.lit(c).alias("column_name"))))
    for c, n in spec.max_length.items():
        checks.append(F.when(F.length(c) > n, F.struct(F.lit("max_length").alias("rule"),
                                                       F.lit(c).alias("column_name"))))
    out = df
    if spec.primary_key:
        dup_keys = (df.groupBy(*spec.primary_key).count().where(F.col("count") > 1)
                    .select(*spec.primary_key, F.lit(True).alias("_dup")))
        out = df.join(dup_keys, spec.primary_key, "left")
        checks.append(F.when(F.col("_dup"), F.struct(F.lit("primary_key").alias("rule"),
                                                     F.lit(spec.key_column).alias("column_name"))))
    arr = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return out.withColumn("_violations", arr).drop("_dup")


def check_constraints(df: DataFrame, spec: ConstraintSpec, id_columns: list[str]
                      ) -> tuple[DataFrame, DataFrame]:
    """Splits ``df`` into valid rows and rejections ``(*id_columns, rule, column_name)``."""
    v = _violations(df, spec)
    valid = v.where(F.size("_violations") == 0).drop("_violations")
    rejected = (v.where(F.size("_violations") > 0)
                .select(*id_columns, F.explode("_violations").alias("_v"))
                .select(*id_columns, "_v.rule", "_v.column_name"))
    return valid, rejected


def check_settings(settings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid settings rows, and one rejection per distinct violated rule of a source."""
    valid, rejected = check_constraints(settings, SETTINGS_SPEC, ["source_name"])
    return valid, rejected.distinct()


def check_change_set(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid change rows, and one rejection per violated rule and column of a row."""
    return check_constraints(changes, CHANGE_SET_SPEC,
                             ["source_name", "name_key", "object_type"])


REJECTION_SCHEMAS = {
    "settings": T.StructType([T.StructField(c, T.StringType())
                              for c in ["source_name", "rule", "column_name"]]),
    "change_set": T.StructType([T.StructField(c, T.StringType())
                                for c in ["source_name", "name_key", "object_type", "rule",
                                          "column_name"]]),
}
