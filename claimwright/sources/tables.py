"""Declared schemas of the claim tables and a reader that enforces them.

Digit strings (accounts, claim numbers, zips, tax ids) are always text; money
is ``decimal(18,2)``; timestamps carry no zone; the payload is a flat
``map<string,string>``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PAYLOAD = T.MapType(T.StringType(), T.StringType(), True)
MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, B, D = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    "pre_billing": _schema(
        ("pm_sk", L), ("src_sk", L), ("cust_id", I), ("pat_acct", S), ("claim_num", S),
        ("insurance_name", S), ("claim_type", S), ("status", S), ("note", S),
        ("data_modified", B), ("created_at", TS), ("content", PAYLOAD)),
    "billing": _schema(
        ("pm_sk", L), ("src_sk", L), ("cust_id", I), ("pat_acct", S), ("claim_num", S),
        ("charges", MONEY), ("patient_name", S), ("policy_number", S), ("insurance_name", S),
        ("claim_type", S), ("sending_method", S), ("fax", S), ("accident_state", S),
        ("bill_sent_at", TS), ("created_at", TS)),
    "pending": _schema(
        ("id", L), ("cust_id", I), ("pat_acct", S), ("gross_charges", MONEY), ("notes", S),
        ("holding_info", S), ("is_exception_corrected", B), ("processed", B),
        ("processed_at", TS), ("created_at", TS), ("content", PAYLOAD)),
    "rejected": _schema(
        ("id", L), ("cust_id", I), ("pat_acct", S), ("processed", B), ("processed_at", TS),
        ("created_at", TS), ("content", PAYLOAD)),
    "accepted": _schema(("cust_id", I), ("pat_acct", S), ("created_at", TS)),
    "alerts": _schema(
        ("created_at", TS), ("cust_id", I), ("pat_acct", S), ("claim_num", S), ("pm_sk", L),
        ("src_sk", L), ("charges", MONEY), ("claim_type", S), ("patient_name", S),
        ("policy_number", S), ("insurance_name", S), ("vx_carrier_lob", S),
        ("work_comp_flag", S), ("note", S), ("code", S), ("effective_date", D),
        ("processed", B), ("processed_at", TS), ("assigned", S)),
    "export_ledger": _schema(
        ("cust_id", I), ("pat_acct", S), ("total_charges", MONEY),
        ("vx_carrier_claim_number", S), ("created_at", TS)),
    "inbox_lines": _schema(("file_name", S), ("line_no", L), ("line", S), ("loaded_at", TS)),
    "payments": _schema(("cust_id", I), ("pat_acct", S), ("charges", MONEY), ("trans_date", D), ("duplicate_payment", B)),
    "invoices": _schema(("cust_id", I), ("pat_acct", S), ("invoiced_at", TS), ("duplicate_payment", B)),
    "resend_rules": _schema(("rule_no", L), ("pm_sk", L), ("carrier", S), ("state", S), ("party", S), ("fax", S)),
    "carriers": _schema(("insurance_name", S), ("fp_fax", S), ("tp_fax", S)),
    "icd_codes": _schema(("code", S), ("info", S)),
    "address_ref": _schema(("zip9", S), ("zip5", S), ("addr1", S), ("city", S), ("state", S)),
    "registry": _schema(("npi", S), ("organization_name", S), ("other_names", T.ArrayType(S, True))),
    "enrollment": _schema(
        ("cust_id", I), ("cust_name", S), ("billing_provider_taxid", S), ("billing_provider", S),
        ("billing_provider_npi", S), ("billing_provider_addr", S), ("billing_provider_phone", S),
        ("billing_provider_taxonomy", S)),
    "state_fax": _schema(("created_at", TS), ("state", S), ("fax", S)),
}

ALERT_COLUMNS = [f.name for f in SCHEMAS["alerts"].fields]


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table from ``base`` with its declared schema."""
    df = spark.read.parquet(table_path(base, name))
    schema = SCHEMAS.get(name)
    return conform(df, schema) if schema is not None else df
