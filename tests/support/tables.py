"""Factories for synthetic rows and tables, with defaults for fields that a test does not set."""

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from aislewise.schemas import TABLES


def make_date(day_number: int) -> date:
    return date(2025, 3, 1) + timedelta(days=day_number - 1)


def make_timestamp(day_number: int, hours: float = 12) -> datetime:
    return datetime(2025, 3, 1, tzinfo=UTC) + timedelta(
        days=day_number - 1, hours=hours
    )


def make_listing(
    seq: int, product_id: str | None = "A", on: int = 1, **overrides
) -> dict:
    return {
        "ingest_seq": seq,
        "scraped_at": make_timestamp(on),
        "product_id": product_id,
        "name": f"Kettle {seq}",
        "category": "Kitchen",
        "company": "Velora",
        "description": "A kettle",
        "price": "$10.00",
        "url": f"https://shop.example/p/{product_id}",
        "reviews_count": "5",
        "avg_rating": "4.0",
    } | overrides


def page(page_id: int, html: str | None, on: int = 1, **overrides) -> dict:
    return {
        "page_id": page_id,
        "fetched_at": make_timestamp(on),
        "category": "Kitchen",
        "base_url": "https://shop.example/top/kitchen",
        "page_no": 1,
        "http_status": 200,
        "html": html,
    } | overrides


def make_card(
    item_id: str, title: str = "Velora - Kettle", price: str = "$10.00"
) -> str:
    return (
        f'<div class="zg-grid-general-faceout"><div data-asin="{item_id}">'
        f'<div class="p13n-sc-truncate">{title}</div><span class="p13n-sc-price">{price}</span>'
        "</div></div>"
    )


def line(line_id: int, payload: str | None) -> dict:
    return {"line_id": line_id, "received_at": make_timestamp(1), "payload": payload}


def category(category_id: int, name: str) -> dict:
    return {
        "category_id": category_id,
        "category_name": name,
        "created_at": make_timestamp(-30),
    }


def company(company_id: int, name: str, industry: str | None = None) -> dict:
    return {
        "company_id": company_id,
        "company_name": name,
        "company_industry": industry,
    }


def make_product(
    row_id: int, product_id: str, price: object = "10.00", **overrides
) -> dict:
    return {
        "id": row_id,
        "product_id": product_id,
        "name": f"Velora - Stored kettle {row_id}",
        "category_id": 1,
        "company_id": 1,
        "description": "A kettle",
        "price": _to_decimal(price),
        "url": f"https://shop.example/p/{product_id}",
        "created_at": make_timestamp(-20),
        "updated_at": make_timestamp(-10),
    } | overrides


def make_metric(
    metric_id: int,
    product_id: str,
    on: int = 1,
    rating: object = "4.00",
    reviews: int | None = 5,
    featured: bool | None = False,
) -> dict:
    return {
        "metric_id": metric_id,
        "product_id": product_id,
        "reviews_count": reviews,
        "avg_rating": _to_decimal(rating),
        "is_featured": featured,
        "snapshot_date": make_date(on),
        "created_at": make_timestamp(on),
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table]))


def make_df(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def write_data_folder(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def _to_decimal(value: object) -> Decimal | None:
    return None if value is None else Decimal(str(value))
