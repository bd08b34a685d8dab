"""Declared schemas of the ERP tables and a reader that applies them.

Every table is read with its declared schema, so timestamps stay
``timestamp_ntz`` (local wall-clock time), decimals keep their scale and no
file is sampled to infer types.  A table lives in ``<base>/<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_L = T.LongType()
_S = T.StringType()
_B = T.BooleanType()
_D = T.DateType()
_TS = T.TimestampNTZType()
_AMOUNT = T.DecimalType(18, 4)
_RATE = T.DecimalType(18, 6)
_QTY = T.DecimalType(18, 8)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CONTRACT = _struct(
    ("contract_id", _L),
    ("valid_from", _D),
    ("valid_to", _D),
    ("deleted", _B),
    ("job_position_id", _L),
    ("position_name", _S),
    ("name_in_contract", _S),
    ("wage", _AMOUNT),
    ("wage_variable_1", _AMOUNT),
    ("wage_variable_2", _AMOUNT),
)

STEP = _struct(
    ("type", _S),
    ("started_at", _TS),
    ("finished_at", _TS),
    ("created_at", _TS),
    ("updated_at", _TS),
)

SCHEMAS: dict[str, T.StructType] = {
    "people": _struct(
        ("id", _L),
        ("firstname", _S),
        ("lastname", _S),
        ("cost_center_id", _L),
        ("contracts", T.ArrayType(CONTRACT)),
    ),
    "cost_centers": _struct(("id", _L), ("code", _S), ("name", _S), ("deleted", _B)),
    "accounts": _struct(("id", _L), ("number", _S), ("name", _S), ("free_attributes", _S)),
    "currency_rates": _struct(
        ("currency_id", _S),
        ("valid_from", _TS),
        ("valid_to", _TS),
        ("imported_rate", _RATE),
        ("fixed_rate", _RATE),
    ),
    "attendance_records": _struct(
        ("id", _L),
        ("person_id", _L),
        ("time", _TS),
        ("type", _S),
        ("is_break", _B),
        ("ip_address", _S),
        ("created_at", _TS),
        ("updated_at", _TS),
    ),
    "work_records": _struct(
        ("id", _L),
        ("person_id", _L),
        ("batch_id", _L),
        ("stage_id", _L),
        ("workflow_operation_id", _L),
        ("started_at", _TS),
        ("finished_at", _TS),
        ("created_at", _TS),
        ("quantity", _AMOUNT),
        ("worker_minutes", _AMOUNT),
        ("effectiveness_standard_time_minutes", _AMOUNT),
        ("delivery_bill_id", _L),
        ("delivery_bill_package_id", _L),
        ("deleted", _B),
    ),
    "activities": _struct(
        ("id", _L),
        ("person_id", _L),
        ("started_at", _TS),
        ("finished_at", _TS),
        ("operation_id", _L),
        ("batch_id", _L),
        ("activity_type", _S),
        ("deleted", _B),
    ),
    "ledger_moves": _struct(
        ("id", _L),
        ("account_id", _L),
        ("accounting_document_id", _L),
        ("cost_center_id", _L),
        ("time", _TS),
        ("text", _S),
        ("debit_amount", _AMOUNT),
        ("credit_amount", _AMOUNT),
        ("deleted", _B),
        ("document_number", _S),
        ("received_document_number", _S),
        ("document_type", _S),
        ("document_deleted", _B),
        ("issue_date", _D),
        ("due_date", _D),
        ("supplier_address_name", _S),
        ("supplier_company_name", _S),
    ),
    "stock_moves": _struct(
        ("id", _L),
        ("stock_document_id", _L),
        ("document_type", _S),
        ("stock_id", _L),
        ("goods_id", _L),
        ("batch_id", _L),
        ("reserving_batch_id", _L),
        ("position", _S),
        ("quantity", _QTY),
        ("moved_at", _TS),
        ("cancelled_stock_move_id", _L),
        ("cancelled_quantity", _QTY),
    ),
    "batches": _struct(
        ("id", _L),
        ("number", _S),
        ("production_batch", _B),
        ("goods_id", _L),
        ("sales_order_item_id", _L),
        ("consuming_sales_order_ids", T.ArrayType(_L)),
        ("root_batch_id", _L),
        ("repairing_batch_id", _L),
        ("created_at", _TS),
        ("finished_at", _TS),
        ("serial_numbers", T.ArrayType(_S)),
    ),
    "supply_demand_matches": _struct(
        ("id", _L),
        ("used_supply_id", _L),
        ("using_supply_id", _L),
        ("is_batch", _B),
        ("demand_id", _L),
        ("goods_id", _L),
        ("using_operation_id", _L),
    ),
    "process_executions": _struct(
        ("id", _L),
        ("process_definition_id", _L),
        ("entity_id", _L),
        ("free_attributes", _S),
        ("created_at", _TS),
        ("steps", T.ArrayType(STEP)),
    ),
    "sales_orders": _struct(
        ("id", _L),
        ("created_at", _TS),
        ("free_attributes", _S),
        ("serial_number", _S),
        ("items", T.ArrayType(_struct(("id", _L), ("deleted", _B)))),
    ),
    "production_evidence": _struct(
        ("id", _L),
        ("type", _S),
        ("person_id", _L),
        ("batch_id", _L),
        ("stage_id", _L),
        ("started_at", _TS),
        ("finished_at", _TS),
        ("count", _AMOUNT),
        ("standard_time_minutes", _AMOUNT),
        ("deleted", _B),
        ("target_batch_id", _L),
    ),
    "goods": _struct(
        ("id", _L),
        ("code", _S),
        ("name", _S),
        ("workflow_id", _L),
        ("free_attributes", _S),
        ("used_in", T.ArrayType(_struct(("goods_id", _L), ("ignored", _B)))),
        (
            "used_by_operations",
            T.ArrayType(_struct(("workflow_operation_id", _L), ("workflow_id", _L), ("deleted", _B))),
        ),
    ),
    "enum_values": _struct(
        ("id", _L),
        ("enum_id", _S),
        ("code", _S),
        ("label", _S),
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``base`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))
