"""Loading from CSV, and dashboard tables built from loaded tables."""

import csv
import os
import tempfile

import pytest
from cartwise.sources.csv_export import read_typed_csv

TABLES = ["departments", "aisles", "products", "orders", "order_products", "order_rejects", "line_rejects"]


def same_rows(a, b):
    return a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_csv_fields_keep_their_text_and_malformed_rows_are_set_apart(spark):
    # Made-up rows: quotes, line breaks, empty text against null, and five malformed ones.
    folder = tempfile.mkdtemp(prefix="csv-")
    lines = ["id,name,n", '1,"a, ""b""\nc",2', '2,"",', "3,,4", '4," x ",5', "x,y,6", "7,z", "8,z,8,9", "9,z,1.5",
             "10,z,70000", "11,ende\\,3"]
    with open(os.path.join(folder, "t.csv"), "w", newline="") as file:
        file.write("\n".join(lines) + "\n")
    found = read_typed_csv(spark, os.path.join(folder, "t.csv"), "id bigint, name string, n smallint").collect()
    assert [tuple(r)[:3] for r in found if r._malformed_row is None] == [
        (1, 'a, "b"\nc', 2), (2, "", None), (3, None, 4), (4, " x ", 5), (11, "ende\\", 3)
    ]
    assert [r._malformed_row for r in found if r._malformed_row] == lines[5:10]
    assert all(r.file_name.endswith("t.csv") for r in found)
