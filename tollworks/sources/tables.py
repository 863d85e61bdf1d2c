"""Declared schemas of the raw inputs and a loader that applies them.

Inputs are read with a declared ``StructType`` rather than whatever a file says, so a
column that drifts in type fails loudly at the scan instead of deep inside a job.
Each table is one Parquet dataset named ``<name>.parquet`` under a root folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


L, I, S, D, B, F = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", L), ("tax_id", S), ("birth_date", D), ("sex_code", I), ("marital_code", I),
        ("state", S), ("is_person", B), ("income_band", S), ("occupation", S), ("tax_status", S),
        ("postcode", S), ("created_at", TS)),
    "subscriptions": _schema(
        ("subscription_id", L), ("customer_id", L), ("tax_id", S), ("tag_id", L), ("device_id", S),
        ("serial", S), ("balance_id", L), ("plate", S), ("vehicle_class", S), ("axles", I), ("plan", S),
        ("segment", S), ("sub_segment", S), ("started_at", TS), ("cancelled_at", TS),
        ("first_subscription_id", L), ("origin_subscription_id", L), ("exit_type", S), ("partner_code", S),
        ("waiver_pct", F), ("waiver_text", S), ("waiver_from", TS), ("waiver_to", TS)),
    "message_passages": _schema(
        ("item_id", L), ("message_id", L), ("operator_code", I), ("created_at", TS),
        ("operator_passage_id", L), ("resend_no", I), ("epoch_s", L), ("plaza", I), ("lane", I),
        ("device_id", S), ("automatic", I), ("manual_reason", I), ("tag_read", I), ("ocr", I)),
    "file_details": _schema(
        ("detail_id", L), ("file_id", L), ("operator_id", L), ("passed_at", TS), ("received_at", TS),
        ("plaza", I), ("lane", I), ("device_id", S), ("passage_status", I), ("billing_status", I)),
    "passage_links": _schema(
        ("transaction_id", L), ("item_id", L), ("detail_id", L), ("subscription_id", L), ("lane_id", L),
        ("passed_at", TS), ("amount", MONEY), ("dispute_status", S), ("disputed_at", TS)),
    "ledger": _schema(
        ("entry_id", L), ("transaction_id", L), ("subscription_id", L), ("balance_id", L),
        ("occurred_at", TS), ("amount", MONEY), ("balance_before", MONEY), ("op_type", I), ("plate", S),
        ("paid_by_card", B)),
    "monthly_metrics": _schema(
        ("month", D), ("subscription_id", L), ("billing_status", S), ("month_end_balance", MONEY),
        ("current_balance", MONEY), ("top_up_errors", L), ("tickets", L), ("highway_passages", L),
        ("parking_passages", L), ("transit_passages", L), ("postcode_billed", L), ("postcode_fees", L),
        ("card_prefix_billed", L), ("card_prefix_fees", L)),
    "active_base": _schema(
        ("active_on", D), ("subscription_id", L), ("segment", S), ("cobrand_billed", I)),
    "vendor_delivery": _schema(
        ("tax_id", S), ("vendor", S), ("delivered_on", D), ("income_band", S), ("occupation", S),
        ("tax_status", S), ("postcode", S)),
    "lanes": _schema(
        ("lane_id", L), ("plaza_id", L), ("operator_id", L), ("operator_code", I), ("legal_name", S),
        ("partner_type", S), ("group_name", S), ("state", S), ("region", S), ("road", S)),
    "score_params": _schema(
        ("segment", S), ("message_fail", I), ("message_ok", I), ("file_fail", I), ("file_ok", I),
        ("quota", I), ("min_score", I)),
    "reported_shares": _schema(
        ("operator", S), ("month", D), ("provider_a", F), ("provider_b", F), ("provider_c", F),
        ("provider_d", F), ("provider_e", F)),
    "replacement_history": _schema(
        ("subscription_id", L), ("old_device_id", S), ("new_device_id", S), ("replaced_on", D)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one input table under ``root`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


class Tables:
    """Lazy access to the input tables of one root folder: ``Tables(spark, root).ledger``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)

    def with_tables(self, **tables: DataFrame) -> Tables:
        """The same folder with some tables replaced, such as a ledger cut at a date."""
        other = Tables(self.spark, self.root)
        other.__dict__.update(tables)
        return other

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)
