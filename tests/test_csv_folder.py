"""Import of a folder of CSV exports whose columns come in different orders."""

from __future__ import annotations

import pytest

from retailscope import schema
from retailscope.sources.csv_folder import read_export_folder

NAMES = [schema.DISPLAY_NAMES[n] for n in schema.RAW_NAMES]
VALUES = {d: "7" if schema.TYPES[n].typeName() != "string" else f"{n}, ü" for n, d in zip(schema.RAW_NAMES, NAMES, strict=True)}


def _line(names, **changed):
    return ",".join(f'"{v}"' for v in ({**VALUES, **changed}[n] for n in names))


def test_each_file_is_bound_by_its_own_header(spark, tmp_path):
    turned = NAMES[::-1]
    first = [",".join(NAMES), _line(NAMES), "", "too,few", _line(NAMES), ",".join(NAMES)]
    (tmp_path / "a.csv").write_text("\n".join(first) + "\n", encoding="utf-8")
    (tmp_path / "b.csv").write_bytes("\r\n".join([",".join(turned), _line(turned, Age="NA")]).encode())
    (tmp_path / "empty.csv").write_text("")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300b")  # so that files are split
    try:
        records, rejects = read_export_folder(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert records.columns == ["source_file", *schema.RAW_NAMES]
    rows = sorted((r.source_file, r.customer_id or 0, r.age or 0, r.location) for r in records.collect())
    full = ("a.csv", 7, 7, "location, ü")
    # A header line that is repeated further down is a data line.
    assert rows == [("a.csv", 0, 0, "Location"), full, full, ("b.csv", 7, 0, "location, ü")]
    assert [tuple(r) for r in rejects.collect()] == [("a.csv", "too,few")]


def test_missing_column_names_the_file(spark, tmp_path):
    (tmp_path / "short.csv").write_text(",".join(NAMES[1:]) + "\n")
    with pytest.raises(ValueError, match="short.csv lacks the columns Customer ID"):
        read_export_folder(spark, str(tmp_path))
