"""Helpers to write small input tables and read job output without Spark's readers."""

from __future__ import annotations

import csv
import gzip
import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airside.schemas import TABLES, to_ddl


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to Parquet using an input table's schema. Missing columns are null."""
    assert all(row.keys() <= TABLES[table].keys() for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(to_ddl(TABLES[table])))
        ),
        path,
    )


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    assert rows_by_table.keys() <= TABLES.keys()
    for table in TABLES:
        write_rows(folder / f"{table}.parquet", table, rows_by_table.get(table, []))
    return str(folder)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def landed(data_dir: str, kind: str) -> list[dict]:
    return [
        file for file in read_rows(data_dir, "landed_files") if file["kind"] == kind
    ]


def read_csv_folder(folder: str) -> list[dict]:
    rows = []
    for path in sorted(Path(folder).rglob("part-*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_json_folder(folder: str) -> list[dict]:
    plain = [path.read_bytes() for path in Path(folder).rglob("part-*.json")]
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in Path(folder).rglob("part-*.json.gz")
    ]
    return [
        json.loads(line)
        for content in plain + decompressed
        for line in content.splitlines()
    ]


def list_data_files(folder: str) -> set[str]:
    """Return the relative paths of the part files under a folder. File names are unique to each write."""
    return {str(path.relative_to(folder)) for path in Path(folder).rglob("part-*")}
