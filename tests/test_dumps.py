"""Rows of SQL dumps, on statements made up for these tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from ferry.plans.dumps import import_dump
from ferry.plans.migrate import Target
from ferry.session import fresh_dir, fresh_namespace
from ferry.spec import specs_by_table
from tests.compare import multiset

COLUMNS = ["id bigint(20)", "body text", "raw varbinary(9)", "flags bit(4)", "at datetime(6)", "price decimal(9,2)"]
TEXTS = ["", "NULL", "it's; (1,'x'),(2", "a\\", "\\'", "\\\\n\\0", "\0\n\r\x1a\t\"'", "INSERT INTO `notes` VALUES (9);", "  \x85 é 漢 🙂", "x" * 300_000, "\\" * 5_001 + "'" * 4_000, None]
MARKS = {"\\": "\\\\", "\0": "\\0", "\n": "\\n", "\r": "\\r", "\x1a": "\\Z", "'": "\\'", '"': '\\"'}


def quoted(text: str | None) -> str:
    return "NULL" if text is None else "'" + "".join(MARKS.get(c, c) for c in text) + "'"


@pytest.fixture(scope="module")
def specs(spark):
    rows = [("s", name, at, *c.split(" "), "YES", None, "auto_increment" * (at == 1), "") for name in ("notes", "empty") for at, c in enumerate(COLUMNS, 1)]
    found = specs_by_table(spark.createDataFrame(rows, "table_schema string, table_name string, position int, column_name string, column_type string, "
                                                       "is_nullable string, column_default string, extra string, comment string"))
    return {name: spec for (_, name), spec in found.items()}


def loaded(spark, specs, tmp_path, lines: list[str]) -> tuple[Target, dict[str, int]]:
    path = os.path.join(tmp_path, "dump.sql")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("\n".join(lines) + "\n")
    target = Target(spark, fresh_namespace("dump"), fresh_dir(spark, "dumped"))
    return target, {r["table_name"]: r["loaded_rows"] for r in import_dump(spark, path, specs, target).collect()}


def test_texts_and_types_come_back(spark, specs, tmp_path):
    rows = [f"({n},{quoted(text)},0x00FF,0x05,'2024-02-29 01:02:03.000004',-1.50)" for n, text in enumerate(TEXTS)]
    more = "(77,NULL,'',NULL,'0000-00-00 00:00:00',NULL)"
    lines = ["-- made up for the test", "CREATE TABLE `notes` (", "  `id` bigint(20)", ");", f"INSERT INTO `notes` VALUES {','.join(rows)};",
             f"INSERT INTO `notes` VALUES {more},{more};", "INSERT INTO `other` VALUES (1);", "UNLOCK TABLES;"]
    target, counts = loaded(spark, specs, tmp_path, lines)
    assert counts == {"notes": len(TEXTS) + 2, "empty": 0}
    common = (b"\x00\xff", "101", dt.datetime(2024, 2, 29, 1, 2, 3, 4), Decimal("-1.50"))
    got = multiset(target.table("notes").read().collect())
    zero = (77, None, b"", None, dt.datetime(1, 1, 1), None)
    assert got == multiset([(n, text, *common) for n, text in enumerate(TEXTS)] + [zero, zero])
    assert target.table("notes").get_property("identity.id.next_value") == "78"


@pytest.mark.parametrize("line", ["INSERT INTO `notes` VALUES (1,'a',NULL,NULL,NULL,1),(2,'cut", "INSERT INTO `notes` VALUES (1,'a');",
                                  "INSERT INTO `notes` (`id`) VALUES (1);", "INSERT INTO `notes` VALUES (1,'a' 'b',NULL,NULL,NULL,1);"])
def test_unreadable_statements_stop_the_import(spark, specs, tmp_path, line):
    with pytest.raises(Exception, match="cannot read the statement|does not have 6 fields"):
        loaded(spark, specs, tmp_path, [line])
