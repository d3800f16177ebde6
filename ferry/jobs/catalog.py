"""Catalog jobs over the source catalog: relation choice, renames, keys, indexes, types, tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ferry.jobs.common import COLUMN_RENAMES, DECLARED_FOREIGN_KEYS, SHOP, TABLE_RENAMES, table
from ferry.operators import catalog as K

# Relations never migrated: the migration bookkeeping table and the audit log.
EXCLUDED_RELATIONS = ("schema_migrations", "audit-log")
TENANT_PREFIXES = ("tenant_", "Tenant_")


def select_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Relations to migrate, with the bookkeeping tables excluded, split into tables and views."""
    return K.select_relations(table(spark, folder, "catalog_tables"), include=(), exclude=EXCLUDED_RELATIONS)


def rename_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The shop column catalog with target table and column names."""
    cols = table(spark, folder, "catalog_columns").filter(F.col("table_schema") == SHOP)
    return K.rename_catalog(cols, TABLE_RENAMES, COLUMN_RENAMES)


def map_catalog_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalog column with its target type; unknown types flagged."""
    return K.map_catalog_types(table(spark, folder, "catalog_columns"))


def unknown_types_report(spark: SparkSession, folder: str) -> DataFrame:
    """Declarations across all schemas that the type map does not know."""
    return K.unknown_types(table(spark, folder, "catalog_columns"))


def discover_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Foreign-key columns of every schema that point inside their own schema, with rules."""
    return K.discover_foreign_keys(table(spark, folder, "catalog_columns"),
                                   table(spark, folder, "catalog_key_usage"),
                                   table(spark, folder, "catalog_key_rules"))


def group_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """One row per constraint with aligned column lists."""
    return K.group_foreign_keys(table(spark, folder, "catalog_key_usage"),
                                table(spark, folder, "catalog_key_rules"))


def declared_key_rows(spark: SparkSession) -> DataFrame:
    """The user-declared foreign keys as one row per column."""
    rows = []
    for schema, tname, cname, cols, ref_table, ref_cols in DECLARED_FOREIGN_KEYS:
        for i, (c, r) in enumerate(zip(cols, ref_cols), start=1):
            rows.append((schema, tname, cname, i, c, ref_table, r))
    return spark.createDataFrame(
        rows, "table_schema string, table_name string, constraint_name string, position int, "
              "column_name string, ref_table string, ref_column string")


def merge_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Shop key-usage rows plus the declared keys, without de-duplication."""
    usage = table(spark, folder, "catalog_key_usage").filter(F.col("table_schema") == SHOP).select(
        "table_schema", "table_name", "constraint_name", "position", "column_name", "ref_table", "ref_column")
    return usage.unionByName(declared_key_rows(spark))


def foreign_key_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Final shop foreign keys: discovered and renamed, plus declared, folded per constraint."""
    found = discover_foreign_keys(spark, folder).filter(F.col("table_schema") == SHOP)
    renamed = found.select(
        K.renamed_table(F.col("table_name"), TABLE_RENAMES).alias("table_name"),
        "constraint_name", "position",
        K.renamed_column(F.col("table_name"), F.col("column_name"), COLUMN_RENAMES).alias("column_name"),
        K.renamed_table(F.col("ref_table"), TABLE_RENAMES).alias("ref_table"),
        K.renamed_column(F.col("ref_table"), F.col("ref_column"), COLUMN_RENAMES).alias("ref_column"),
    )
    declared = declared_key_rows(spark).filter(F.col("table_schema") == SHOP).drop("table_schema")
    rows = renamed.unionByName(declared).distinct()
    folded = K.fold_foreign_keys(rows, ["table_name", "constraint_name"])
    return folded.select("table_name", "constraint_name", "columns", "ref_table", "ref_columns")


def group_index_columns(spark: SparkSession, folder: str) -> DataFrame:
    """One row per index with unique flag, ordered columns, method and generated name."""
    return K.group_index_columns(table(spark, folder, "catalog_indexes")).drop("index_type")


def index_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Every index of all schemas with its target method; unknown types flagged."""
    return K.index_plan(table(spark, folder, "catalog_indexes"))


def tenant_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Columns whose declarations disagree across tenant schemas."""
    return K.schema_drift(table(spark, folder, "catalog_columns"), TENANT_PREFIXES)


def check_default_literals(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared default of every schema, its kind, and whether it reads into its column."""
    return K.default_literals(table(spark, folder, "catalog_columns"))


def load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Parent-first load levels per schema, with tables on key cycles flagged."""
    return K.load_order(table(spark, folder, "catalog_tables"), table(spark, folder, "catalog_key_usage"))


def tenant_migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Per source schema: whether it can be migrated as it stands."""
    return K.migration_plan(table(spark, folder, "catalog_tables"), table(spark, folder, "catalog_columns"),
                            table(spark, folder, "catalog_key_usage"))


SELECT_RELATIONS_SQL = """
SELECT DISTINCT table_schema, table_name,
       CASE table_type WHEN 'BASE TABLE' THEN 'table' WHEN 'VIEW' THEN 'view' END AS kind
FROM catalog_tables
WHERE table_name NOT IN ('schema_migrations', 'audit-log')
"""

RENAME_CATALOG_SQL = """
SELECT CASE WHEN table_name = 'payments' THEN 'renamed_payments' ELSE table_name END AS table_name,
       position,
       CASE WHEN table_name = 'payments' AND column_name = 'payment_id' THEN 'renamed_payment_id'
            WHEN table_name = 'payments' AND column_name = 'note' THEN 'renamed_note'
            ELSE column_name END AS column_name,
       table_name AS original_table_name, column_name AS original_column_name
FROM catalog_columns WHERE table_schema = 'shop'
"""

MAP_CATALOG_TYPES_SQL = r"""
WITH b AS (
  SELECT table_schema, table_name, position,
         regexp_extract(lower(trim(column_type)), '^([^\s(]*)', 1) AS base_type,
         regexp_extract(regexp_extract(lower(trim(column_type)), '^(\S*)', 1), '(\(.*)$', 1) AS width,
         (contains(lower(column_type), 'unsigned') OR contains(lower(column_type), 'zerofill')) AS widened
  FROM catalog_columns),
m AS (
  SELECT *, CASE
    WHEN base_type IN ('year','tinyint','smallint') THEN CASE WHEN widened THEN 'int' ELSE 'smallint' END
    WHEN base_type IN ('mediumint','int') THEN CASE WHEN widened THEN 'bigint' ELSE 'int' END
    WHEN base_type = 'bigint' THEN 'bigint'
    WHEN base_type = 'float' THEN CASE WHEN widened THEN 'double precision' ELSE 'real' END
    WHEN base_type = 'double' THEN 'double precision'
    WHEN base_type = 'bit' THEN 'bit varying' || width
    WHEN base_type IN ('json','date','time','numeric','decimal') THEN base_type || width
    WHEN base_type IN ('datetime','timestamp') THEN 'timestamp' || width
    WHEN base_type = 'char' THEN 'character' || width
    WHEN base_type = 'varchar' THEN 'character varying' || width
    WHEN base_type IN ('geometry','point','linestring','polygon') THEN 'geometry' || width
    WHEN base_type IN ('enum','set') THEN 'character varying(255)'
    WHEN base_type IN ('tinytext','text','mediumtext','longtext') THEN 'text' || width
    WHEN base_type IN ('binary','varbinary') THEN 'bytea'
    WHEN base_type IN ('tinyblob','blob','mediumblob','longblob') THEN 'bytea' || width
  END AS t FROM b)
SELECT table_schema, table_name, position, base_type,
       CASE WHEN t IN ('character(0)', 'character varying(0)') THEN replace(t, '(0)', '(1)') ELSE t END AS target_type,
       t IS NOT NULL AS known
FROM m
"""

UNKNOWN_TYPES_SQL = r"""
SELECT base_type, count(*) AS columns, count(DISTINCT table_schema) AS schemas
FROM (SELECT table_schema, regexp_extract(lower(trim(column_type)), '^([^\s(]*)', 1) AS base_type
      FROM catalog_columns)
WHERE base_type NOT IN ('json','bit','year','tinyint','smallint','mediumint','int','bigint','float',
  'double','numeric','decimal','char','varchar','date','time','datetime','timestamp','geometry','point',
  'linestring','polygon','enum','set','tinytext','mediumtext','longtext','text','binary','varbinary',
  'tinyblob','mediumblob','longblob','blob')
GROUP BY base_type
"""

DISCOVER_FOREIGN_KEYS_SQL = """
SELECT u.table_schema, u.table_name, u.constraint_name, u.position, u.column_name, u.ref_table,
       u.ref_column, r.update_rule, r.delete_rule
FROM catalog_key_usage u
LEFT JOIN catalog_key_rules r USING (table_schema, table_name, constraint_name)
WHERE u.ref_schema = u.table_schema
  AND EXISTS (SELECT 1 FROM catalog_columns c WHERE c.table_schema = u.table_schema
              AND c.table_name = u.table_name AND c.column_name = u.column_name)
"""

GROUP_FOREIGN_KEYS_SQL = """
SELECT u.table_schema, u.table_name, u.constraint_name,
       list(u.column_name ORDER BY u.position) AS columns,
       first(u.ref_schema) AS ref_schema, first(u.ref_table) AS ref_table,
       list(u.ref_column ORDER BY u.position) AS ref_columns,
       first(r.update_rule) AS update_rule, first(r.delete_rule) AS delete_rule
FROM catalog_key_usage u
LEFT JOIN catalog_key_rules r USING (table_schema, table_name, constraint_name)
GROUP BY u.table_schema, u.table_name, u.constraint_name
"""

MERGE_FOREIGN_KEYS_SQL = """
SELECT table_schema, table_name, constraint_name, position, column_name, ref_table, ref_column
FROM catalog_key_usage WHERE table_schema = 'shop'
UNION ALL SELECT 'shop', 'refunds', 'refunds_payment_foreign', 1, 'payment_id', 'payments', 'payment_id'
UNION ALL SELECT 'shop', 'payments', 'payments_merchant_id_foreign', 1, 'merchant_id', 'merchants', 'merchant_id'
"""

GROUP_INDEX_COLUMNS_SQL = """
WITH g AS (
  SELECT table_schema, table_name, index_name, min(non_unique) = 0 AS is_unique,
         list(column_name ORDER BY position) AS columns,
         CASE first(index_type) WHEN 'BTREE' THEN 'BTREE' WHEN 'HASH' THEN 'HASH'
              WHEN 'SPATIAL' THEN 'GIST' WHEN 'FULLTEXT' THEN 'GIN' ELSE 'BTREE' END AS method
  FROM catalog_indexes GROUP BY table_schema, table_name, index_name),
o AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY table_schema, table_name
            ORDER BY index_name = 'PRIMARY' DESC, index_name COLLATE "C") - 1 AS INTEGER) AS ordinal FROM g)
SELECT table_schema, table_name, index_name, is_unique, columns, method, ordinal,
       CASE WHEN index_name = 'PRIMARY' THEN NULL
            ELSE table_schema || '_' || table_name || '_' || columns[1] || CAST(ordinal AS VARCHAR) || '_idx' END
         AS target_name
FROM o
"""

INDEX_PLAN_SQL = """
SELECT table_schema, table_name, index_name,
       CASE first(index_type) WHEN 'BTREE' THEN 'BTREE' WHEN 'HASH' THEN 'HASH'
            WHEN 'SPATIAL' THEN 'GIST' WHEN 'FULLTEXT' THEN 'GIN' ELSE 'BTREE' END AS method,
       first(index_type) NOT IN ('BTREE', 'HASH', 'SPATIAL', 'FULLTEXT') AS unknown_method
FROM catalog_indexes GROUP BY table_schema, table_name, index_name
"""

TENANT_SCHEMA_DRIFT_SQL = """
WITH d AS (
  SELECT DISTINCT table_schema, table_name, column_name, lower(trim(column_type)) AS decl
  FROM catalog_columns WHERE starts_with(table_schema, 'tenant_') OR starts_with(table_schema, 'Tenant_')),
pd AS (SELECT table_name, column_name, decl, count(DISTINCT table_schema) AS n FROM d GROUP BY ALL),
pc AS (SELECT table_name, column_name, count(DISTINCT table_schema) AS schemas,
              count(DISTINCT decl) AS declarations FROM d GROUP BY ALL),
best AS (SELECT table_name, column_name, arg_min(decl, (-n, decl COLLATE "C")) AS most_common FROM pd GROUP BY ALL)
SELECT pc.table_name, pc.column_name, schemas, declarations, most_common
FROM pc JOIN best USING (table_name, column_name)
WHERE schemas >= 2 AND declarations > 1
"""

SHOP_FOREIGN_KEY_PLAN_SQL = """
WITH found AS (
  SELECT u.table_name, u.constraint_name, u.position, u.column_name, u.ref_table, u.ref_column
  FROM catalog_key_usage u
  WHERE u.table_schema = 'shop' AND u.ref_schema = u.table_schema
    AND EXISTS (SELECT 1 FROM catalog_columns c WHERE c.table_schema = u.table_schema
                AND c.table_name = u.table_name AND c.column_name = u.column_name)),
renamed AS (
  SELECT CASE WHEN table_name = 'payments' THEN 'renamed_payments' ELSE table_name END AS table_name,
         constraint_name, position,
         CASE WHEN table_name = 'payments' AND column_name = 'payment_id' THEN 'renamed_payment_id'
              WHEN table_name = 'payments' AND column_name = 'note' THEN 'renamed_note' ELSE column_name END AS column_name,
         CASE WHEN ref_table = 'payments' THEN 'renamed_payments' ELSE ref_table END AS ref_table,
         CASE WHEN ref_table = 'payments' AND ref_column = 'payment_id' THEN 'renamed_payment_id'
              WHEN ref_table = 'payments' AND ref_column = 'note' THEN 'renamed_note' ELSE ref_column END AS ref_column
  FROM found),
rows AS (
  SELECT DISTINCT * FROM (
    SELECT * FROM renamed
    UNION ALL SELECT 'refunds', 'refunds_payment_foreign', 1, 'payment_id', 'payments', 'payment_id'
    UNION ALL SELECT 'payments', 'payments_merchant_id_foreign', 1, 'merchant_id', 'merchants', 'merchant_id'))
SELECT table_name, constraint_name, list(column_name ORDER BY position) AS columns,
       first(ref_table) AS ref_table, list(ref_column ORDER BY position) AS ref_columns
FROM rows GROUP BY table_name, constraint_name
"""

LOAD_ORDER_SQL = """
WITH RECURSIVE
base AS (SELECT DISTINCT table_schema, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE'),
edges AS (SELECT DISTINCT u.table_schema AS s, u.table_name AS child, u.ref_table AS parent
          FROM catalog_key_usage u
          JOIN base b1 ON b1.table_schema = u.table_schema AND b1.table_name = u.table_name
          JOIN base b2 ON b2.table_schema = u.ref_schema AND b2.table_name = u.ref_table
          WHERE u.ref_schema = u.table_schema AND u.ref_table <> u.table_name),
reach(s, a, b) AS (SELECT s, child, parent FROM edges
                   UNION SELECT r.s, r.a, e.parent FROM reach r JOIN edges e ON e.s = r.s AND e.child = r.b),
cyc AS (SELECT DISTINCT s, a AS t FROM reach WHERE a = b),
bad AS (SELECT DISTINCT r.s, r.a AS t FROM reach r JOIN cyc ON cyc.s = r.s AND cyc.t = r.b
        UNION SELECT s, t FROM cyc),
good_edges AS (SELECT e.* FROM edges e WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.s = e.s AND bad.t = e.child)),
walk(s, t, node, depth) AS (
  SELECT table_schema, table_name, table_name, 0 FROM base b
  WHERE NOT EXISTS (SELECT 1 FROM bad WHERE bad.s = b.table_schema AND bad.t = b.table_name)
  UNION ALL SELECT w.s, w.t, e.parent, w.depth + 1 FROM walk w JOIN good_edges e ON e.s = w.s AND e.child = w.node)
SELECT b.table_schema, b.table_name, CAST(lv.level AS INTEGER) AS level, cyc.t IS NOT NULL AS in_cycle
FROM base b
LEFT JOIN (SELECT s, t, max(depth) AS level FROM walk GROUP BY s, t) lv ON lv.s = b.table_schema AND lv.t = b.table_name
LEFT JOIN cyc ON cyc.s = b.table_schema AND cyc.t = b.table_name
"""

TENANT_MIGRATION_PLAN_SQL = f"""
SELECT s.table_schema, CAST(coalesce(o.tables, 0) AS BIGINT) AS tables,
       CAST(coalesce(c.columns, 0) AS BIGINT) AS columns, CAST(coalesce(c.unknown_types, 0) AS BIGINT) AS unknown_types,
       CAST(coalesce(o.cyclic_tables, 0) AS BIGINT) AS cyclic_tables, o.max_level,
       coalesce(c.unknown_types, 0) = 0 AND coalesce(o.cyclic_tables, 0) = 0 AS ready
FROM (SELECT DISTINCT table_schema FROM catalog_tables) s
LEFT JOIN (SELECT table_schema, count(*) AS tables, count(*) FILTER (WHERE in_cycle) AS cyclic_tables,
                  max(level) AS max_level FROM ({LOAD_ORDER_SQL}) GROUP BY table_schema) o USING (table_schema)
LEFT JOIN (SELECT m.table_schema, count(*) AS columns, count(*) FILTER (WHERE NOT m.known) AS unknown_types
           FROM ({MAP_CATALOG_TYPES_SQL}) m
           JOIN (SELECT DISTINCT table_schema, table_name FROM catalog_tables WHERE table_type = 'BASE TABLE') b
             USING (table_schema, table_name)
           GROUP BY m.table_schema) c USING (table_schema)
"""

PUBLISH_SCHEMA_SQL = f"""
SELECT c.table_name, c.column_name, c.position, m.target_type, c.is_nullable <> 'NO' AS nullable,
       nullif(c.comment, '') AS comment, nullif(t.table_comment, '') AS table_comment
FROM catalog_columns c
JOIN catalog_tables t ON t.table_schema = c.table_schema AND t.table_name = c.table_name AND t.table_type = 'BASE TABLE'
JOIN ({MAP_CATALOG_TYPES_SQL}) m ON m.table_schema = c.table_schema AND m.table_name = c.table_name
  AND m.position = c.position
WHERE c.table_schema = 'shop'
"""

CHECK_DEFAULT_LITERALS_SQL = r"""
WITH b AS (
  SELECT table_schema, table_name, column_name, column_default, column_type, is_nullable,
         trim(column_default) AS d,
         regexp_extract(lower(trim(column_type)), '^([^\s(]*)', 1) AS base,
         (contains(lower(column_type), 'unsigned') OR contains(lower(column_type), 'zerofill')) AS widened,
         regexp_extract(regexp_extract(lower(trim(column_type)), '^(\S*)', 1), '(\(.*)$', 1) AS width
  FROM catalog_columns WHERE column_default IS NOT NULL),
c AS (
  SELECT *, try_cast(nullif(regexp_extract(width, '^\((\d+)', 1), '') AS INTEGER) AS n,
         coalesce(try_cast(nullif(regexp_extract(width, '^\(\d+,\s*(\d+)', 1), '') AS INTEGER), 0) AS sc,
         CASE WHEN upper(d) = 'NULL' THEN 'null'
              WHEN regexp_matches(upper(d), '^(CURRENT_TIMESTAMP|NOW|LOCALTIMESTAMP|UTC_TIMESTAMP|CURRENT_DATE|CURDATE)(\(\d*\))?$') THEN 'clock'
              WHEN regexp_matches(d, '^[bB]''[01]+''$') THEN 'bit'
              WHEN regexp_matches(d, '^0[xX][0-9A-Fa-f]+$') THEN 'hex'
              WHEN regexp_matches(d, '^0000-00-00( 00:00:00(\.0+)?)?$') THEN 'zero_date'
              ELSE 'literal' END AS kind,
         base IN ('json','bit','year','tinyint','smallint','mediumint','int','bigint','float','double','numeric',
                  'decimal','char','varchar','date','time','datetime','timestamp','geometry','point','linestring',
                  'polygon','enum','set','tinytext','mediumtext','longtext','text','binary','varbinary','tinyblob',
                  'mediumblob','longblob','blob') AS known,
         base IN ('year','tinyint','smallint','mediumint','int','bigint') AS is_int,
         base IN ('date','datetime','timestamp') AS is_date
  FROM b),
l AS (
  SELECT *,
    CASE
      WHEN is_int THEN regexp_matches(d, '^-?\d+$') AND CASE
        WHEN base = 'bigint' AND widened THEN try_cast(d AS HUGEINT) BETWEEN 0 AND 18446744073709551615
        WHEN base IN ('year','tinyint','smallint') AND NOT widened THEN try_cast(d AS HUGEINT) BETWEEN -32768 AND 32767
        WHEN base IN ('year','tinyint','smallint') OR (base IN ('mediumint','int') AND NOT widened)
          THEN try_cast(d AS HUGEINT) BETWEEN -2147483648 AND 2147483647
        ELSE try_cast(d AS HUGEINT) BETWEEN -9223372036854775808 AND 9223372036854775807 END
      WHEN base IN ('numeric','decimal') THEN regexp_matches(d, '^-?\d+(\.\d+)?$')
        AND length(ltrim(regexp_extract(d, '^-?(\d*)', 1), '0')) <= coalesce(n, 10) - sc
      WHEN base IN ('float','double') THEN try_cast(d AS DOUBLE) IS NOT NULL
      WHEN base = 'date' THEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}$') AND try_cast(d AS DATE) IS NOT NULL
      WHEN base IN ('datetime','timestamp') THEN regexp_matches(d, '^\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)?$')
        AND try_cast(d AS TIMESTAMP) IS NOT NULL
      WHEN base IN ('enum','set') THEN list_contains(list_transform(
        regexp_extract_all(column_type, '''((?:[^'']|'''')*)''', 1), lambda x: replace(x, '''''', '''')), d)
      WHEN base IN ('char','varchar') THEN length(d) <= greatest(coalesce(n, 1), 1)
      WHEN base = 'json' THEN json_valid(d) AND trim(d) <> ''
      WHEN base = 'bit' THEN false
      ELSE true END AS literal_ok
  FROM c)
SELECT table_schema, table_name, column_name, column_default, base AS base_type, kind,
  CASE WHEN NOT known THEN NULL
       WHEN kind = 'null' THEN is_nullable <> 'NO'
       WHEN kind = 'clock' THEN is_date
       WHEN kind = 'zero_date' THEN is_date OR (NOT is_int AND literal_ok)
       WHEN kind = 'bit' THEN (base = 'bit' AND length(regexp_extract(d, '''([01]+)''', 1)) <= coalesce(n, 1)) OR is_int
       WHEN kind = 'hex' THEN base IN ('binary','varbinary','tinyblob','mediumblob','longblob','blob','bit') OR is_int
       ELSE literal_ok END AS readable
FROM l
"""
