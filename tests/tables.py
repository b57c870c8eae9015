"""Write small hand-built tables as Parquet so queries can read them like real data."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

SCHEMAS = {
    "department": "id BIGINT, name STRING, division STRING",
    "employee": "employee_id BIGINT, name STRING, salary BIGINT, department_id BIGINT, manager_id BIGINT, "
    "experience STRING, hire_date DATE, conditions STRING",
    "app_users": "users_id BIGINT, name STRING, role STRING, banned STRING, join_date DATE, favorite_brand STRING",
    "activity": "player_id BIGINT, device_id BIGINT, event_date DATE, games_played INT",
    "payments": "id BIGINT, country STRING, state STRING, amount BIGINT, trans_date DATE, ingest_ts TIMESTAMP_NTZ",
    "chargebacks": "trans_id BIGINT, trans_date DATE",
    "trips": "id BIGINT, client_id BIGINT, driver_id BIGINT, city_id INT, status STRING, request_at DATE, "
    "ride_distance BIGINT, ride_duration BIGINT",
    "calls": "from_id BIGINT, to_id BIGINT, duration BIGINT",
    "product": "product_id BIGINT, product_name STRING, product_category STRING, brand STRING, width BIGINT, "
    "length BIGINT, height BIGINT",
    "shop_orders": "order_id BIGINT, line_no INT, lines_in_order INT, customer_id BIGINT, product_id BIGINT, "
    "order_date DATE, customer_pref_delivery_date DATE, quantity INT, unit_price DECIMAL(12,2), platform STRING, "
    "warehouse STRING",
    "price_changes": "product_id BIGINT, new_price DECIMAL(10,2), change_date DATE",
    "game_matches": "match_id BIGINT, first_player BIGINT, second_player BIGINT, first_score INT, second_score INT, "
    "match_day DATE",
}


_ARROW = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
    "DECIMAL(12,2)": pa.decimal128(12, 2),
    "DECIMAL(10,2)": pa.decimal128(10, 2),
}


def _arrow_schema(ddl: str) -> pa.Schema:
    fields = []
    for part in ddl.split(", "):
        name, typ = part.split(" ", 1)
        fields.append(pa.field(name, _ARROW[typ]))
    return pa.schema(fields)


def write_tables(spark: SparkSession, tables: dict[str, list[tuple]]) -> str:
    """A fresh folder holding the given tables (and empty versions of the others)."""
    folder = tempfile.mkdtemp(prefix="tables-")
    for name, ddl in SCHEMAS.items():
        schema = _arrow_schema(ddl)
        rows = tables.get(name, [])
        columns = list(zip(*rows)) if rows else [[] for _ in schema]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, schema)], schema=schema)
        pq.write_table(table, os.path.join(folder, f"{name}.parquet"))
    return folder
