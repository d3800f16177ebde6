"""The type map over every kind of declaration, and the conformed Spark types."""

from __future__ import annotations

from pyspark.sql import types as T

from ferry.functions import types as ty
from ferry.operators import catalog as K
from ferry.spec import catalog_specs

# Declarations and the target type each must map to (None: unknown to the map).
DECLARATIONS = {
    "tinyint(1)": "smallint", "tinyint(4) unsigned": "int", "smallint(5) unsigned": "int",
    "mediumint(9)": "int", "int(11)": "int", "int(10) unsigned zerofill": "bigint", "bigint(20)": "bigint",
    "bigint(20) unsigned": "bigint", "year(4)": "smallint", "float": "real", "float unsigned": "double precision",
    "double": "double precision", "DOUBLE PRECISION": "double precision", "decimal(19,2)": "decimal(19,2)",
    "decimal(65,30)": "decimal(65,30)", "numeric(8,3) unsigned": "numeric(8,3)", "char(0)": "character(1)",
    "char(2)": "character(2)", "Varchar(20)": "character varying(20)", "datetime(6)": "timestamp(6)",
    "timestamp": "timestamp", "date": "date", "time": "time", "json": "json", "bit(12)": "bit varying(12)",
    "varbinary(16)": "bytea", "binary(16)": "bytea", "mediumblob": "bytea", "longtext": "text",
    "enum('debit','a(b)','it''s')": "character varying(255)", "set('a','b')": "character varying(255)",
    "point": "geometry", "polygon": "geometry", "multipoint": None, "vector(3)": None,
}


def catalog(spark, decls):
    rows = [("s", "t", i + 1, f"c{i}", d, "YES", None, "", "") for i, d in enumerate(decls)]
    return spark.createDataFrame(rows, "table_schema string, table_name string, position int, column_name string, "
                                       "column_type string, is_nullable string, column_default string, "
                                       "extra string, comment string")


def test_every_declaration_maps(spark):
    decls = list(DECLARATIONS)
    out = {r.position: r for r in K.map_catalog_types(catalog(spark, decls)).collect()}
    for i, d in enumerate(decls):
        r = out[i + 1]
        assert r.target_type == DECLARATIONS[d], d
        assert r.known == (DECLARATIONS[d] is not None), d


def test_base_type_is_first_token(spark):
    out = K.map_catalog_types(catalog(spark, ["DOUBLE PRECISION", "int(10) unsigned zerofill"])).collect()
    assert [r.base_type for r in out] == ["double", "int"]


def test_conformed_spark_types(spark):
    decls = ["smallint(5) unsigned", "int(10) unsigned zerofill", "bigint(20) unsigned", "decimal(12,2)",
             "decimal(65,30)", "datetime(6)", "date", "bit(8)", "point", "float", "tinyint(1)"]
    spec = catalog_specs(catalog(spark, decls), "s")["t"]
    got = [c.spark_type for c in spec.columns]
    assert got == [T.IntegerType(), T.LongType(), T.DecimalType(20, 0), T.DecimalType(12, 2), T.StringType(),
                   T.TimestampNTZType(), T.DateType(), T.StringType(), T.BinaryType(), T.FloatType(),
                   T.ShortType()]


def test_enum_labels_keep_quotes_commas_and_parentheses(spark):
    spec = catalog_specs(catalog(spark, ["enum('debit','a(b)','it''s','x,y')"]), "s")["t"]
    assert spec.columns[0].labels == ("debit", "a(b)", "it's", "x,y")


def test_type_map_entries_are_unique():
    bases = [b for b, *_ in ty.TYPE_MAP]
    assert len(bases) == len(set(bases)) == 34
