"""Helpers for building small input tables in tests."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridframe.sources.tables import SCHEMAS, read_table

NAN, INF = float("nan"), float("inf")
RECEIVED_AT = datetime(2025, 3, 1)


@cache
def _arrow_schema(table: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


class InputFolder:
    """A test input folder with one Parquet directory per table. Each call to ``add`` appends one file."""

    def __init__(self, spark: SparkSession, root: Path) -> None:
        self.spark = spark
        self.root = root
        self.path = str(root)
        self._rows = Counter()
        for table in SCHEMAS:
            (root / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, rows: Iterable[dict]) -> DataFrame:
        """Append rows and return the whole table. Omitted columns are null, and IDs auto-increment unless given."""
        schema = _arrow_schema(table)
        rows, first_id = list(rows), self._rows[table] + 1
        if schema.names[0].endswith("_id"):
            rows = [
                {schema.names[0]: row_id, **row}
                for row_id, row in enumerate(rows, first_id)
            ]
        assert all(set(row) <= set(schema.names) for row in rows)
        self._rows[table] += len(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            self.root / f"{table}.parquet" / f"{first_id:08d}.parquet",
        )
        return self[table]

    def add_files(self, files: dict[str, str | bytes]) -> DataFrame:
        payloads = {
            path: body.encode() if isinstance(body, str) else body
            for path, body in files.items()
        }
        rows = (
            {"file_path": path, "modified_at": RECEIVED_AT, "payload": body}
            for path, body in payloads.items()
        )
        return self.add("source_files", rows)

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.path, table)


def at(label: str) -> datetime:
    return datetime.fromisoformat(label)


def hourly_range(label: str, count: int) -> list[datetime]:
    return [at(label) + timedelta(hours=hour) for hour in range(count)]


def make_reading(
    ts: datetime | str | None, amount: float | None, region: str = "A", **others: object
) -> dict:
    ts = at(ts) if isinstance(ts, str) else ts
    defaults = {
        "dataset": "demand",
        "series": "load",
        "file_year": ts.year if ts else 1995,
        "line_no": 1,
    }
    return {
        **defaults,
        "region_code": region,
        "ts": ts,
        "amount": amount,
        "received_at": RECEIVED_AT,
        **others,
    }


def cells(sheet: str, values: dict[str, object], **labels: object) -> list[dict]:
    """Build the cell records for one spreadsheet row from a mapping of headings to values."""
    return [
        {
            "sheet": sheet,
            "heading": heading,
            "text_value" if isinstance(value, str) else "amount": value,
            **labels,
        }
        for heading, value in values.items()
    ]


def link(
    source: str,
    target: str,
    levels: tuple[str, str] = ("zone", "market"),
    **weights: float | None,
) -> dict:
    codes = {"source_code": source, "target_code": target}
    return {"source_level": levels[0], "target_level": levels[1], **codes, **weights}


def make_square(west: float, south: float, size: float) -> list[list[float]]:
    east, north = west + size, south + size
    return [[west, south], [east, south], [east, north], [west, north], [west, south]]


def region(
    code: str, level: str = "zone", rings: list | None = None, **others: object
) -> dict:
    geojson = rings and json.dumps({"type": "Polygon", "coordinates": rings})
    return {
        "geo_level": level,
        "region_code": code,
        "country": code[:2],
        "geojson": geojson,
        **others,
    }


def point(
    dataset: str,
    entity_class: str,
    elements: str,
    param: str | None = None,
    value=None,
    **index,
) -> dict:
    """Build a ``sector_store`` row. A row without ``param`` declares its entity."""
    value_field = {"text_value" if isinstance(value, str) else "amount": value}
    labels = {
        "dataset": dataset,
        "entity_class": entity_class,
        "elements": elements,
        "param": param,
    }
    return {**labels, "alternative": param and "Base", **value_field, **index}


def make_biomass_fact(
    quantity: float | None, cost: float | None, **others: object
) -> dict:
    """Build a biomass fact row with a default region, type and scenario."""
    nuts_codes = {
        "nuts3": "DE000011",
        "nuts2": "DE00001",
        "nuts1": "DE0000",
        "nuts0": "DE",
    }
    dimensions = {"type_code": 2141, "scenario": "high", "main_category": "agriculture"}
    return {**nuts_codes, **dimensions, "quantity": quantity, "cost": cost, **others}


def choice(kind: str, item: str, enabled: bool = True, **others: object) -> dict:
    return {"kind": kind, "item": item, "enabled": enabled, **others}


def rule(kind, dataset, source, target, positions, **others):
    (source_class, _, source_param), (target_class, _, target_param) = source.partition(
        "."
    ), target.partition(".")
    classes = {
        "source_class": source_class,
        "target_class": target_class,
        "positions": positions,
    }
    params = {
        "source_param": source_param or None,
        "target_param": target_param or None,
    }
    return choice(
        kind,
        f"{dataset} {source} {target} {positions}",
        dataset=dataset,
        **classes,
        **params,
        **others,
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples, with doubles rounded to 9 decimal places."""
    table = (df.select(*columns) if columns else df).toArrow()
    return to_multiset(zip(*(column.to_pylist() for column in table.columns)))


def to_multiset(rows: Iterable[Iterable]) -> Counter:
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )
