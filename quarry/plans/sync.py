"""Changes that bring an environment's tables and columns in line with production.

Scale notes: every column becomes one row with the set of its definitions
before environments are compared, so copies of catalog rows cost nothing. The
comparison is one join on (site, environment, table, column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.catalog import COMPARED_FIELDS, PRODUCTION, SNAPSHOT, read_catalog, snapshots
from quarry.session import fresh_dir, fresh_table_name
from quarry.sources.tables import create_table_as

_COLUMN = ["table_name", "column_name"]


def schema_sync_plan(columns: DataFrame) -> DataFrame:
    """One row per change, for every site with a production snapshot and each
    of its other environments: 'create_table', 'drop_table', 'add_column',
    'drop_column' and 'change_column', with production's definition of columns
    to add or change. 'review_column' stands for a column to add or change of
    which production has several definitions. Columns of tables to create are
    listed, those of tables to drop are not."""
    definition = F.struct(*COMPARED_FIELDS)
    defined = snapshots(columns).groupBy(*SNAPSHOT, *_COLUMN).agg(F.sort_array(F.collect_set(definition)).alias("definitions"))
    production = defined.filter(F.col("env") == PRODUCTION).drop("env").withColumnRenamed("definitions", "wanted")
    others = defined.filter(F.col("env") != PRODUCTION).withColumnRenamed("definitions", "present")
    environments = others.select(*SNAPSHOT).distinct().join(production.select("site").distinct(), "site", "left_semi")
    wanted = production.join(environments, "site")
    both = wanted.join(others.join(environments, SNAPSHOT, "left_semi"), [*SNAPSHOT, *_COLUMN], "full")
    table = Window.partitionBy(*SNAPSHOT, "table_name")
    marked = both.select(
        "*", F.count("wanted").over(table).alias("in_production"), F.count("present").over(table).alias("in_environment"),
        F.row_number().over(table.orderBy("column_name")).alias("n"))
    no_column, no_definition = F.lit(None).cast("string"), F.lit(None).cast(marked.schema["wanted"].dataType.elementType)

    def change(action, column, defined_as=no_definition):
        return F.struct(action.alias("action"), column.alias("column_name"), defined_as.alias("definition"))

    several = F.size("wanted") > 1
    to_set = F.when(~several, F.col("wanted")[0])
    of_table = F.when(F.col("n") > 1, None) \
        .when(F.col("in_environment") == 0, change(F.lit("create_table"), no_column)) \
        .when(F.col("in_production") == 0, change(F.lit("drop_table"), no_column))
    of_column = F.when(F.col("in_production") == 0, None) \
        .when(F.col("wanted").isNull(), change(F.lit("drop_column"), F.col("column_name"))) \
        .when(F.col("present").isNull(), change(F.when(several, "review_column").otherwise("add_column"), F.col("column_name"), to_set)) \
        .when(F.col("wanted") != F.col("present"),
              change(F.when(several, "review_column").otherwise("change_column"), F.col("column_name"), to_set))
    changes = marked.select(*SNAPSHOT, "table_name", F.explode(F.array_compact(F.array(of_table, of_column))).alias("c"))
    return changes.select(*SNAPSHOT, "c.action", "table_name", "c.column_name", *[F.col(f"c.definition.{f}") for f in COMPARED_FIELDS])


def schema_sync_plan_job(spark: SparkSession, root: str) -> DataFrame:
    """Store the changes that bring every environment in line with its site's production."""
    name = fresh_table_name("schema_sync_plan")
    return create_table_as(schema_sync_plan(read_catalog(spark, root, "catalog_columns")), name, fresh_dir(spark, name))
