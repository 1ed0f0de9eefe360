"""Declared schemas of the raw source tables and a typed Parquet catalog.

Ids are strings (never inferred, so ``007`` keeps its zeros), money is whole yen in
``decimal(18,2)``, rates ``decimal(9,6)``, quantities ``bigint`` and timestamps carry
no zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from supplylens.sources.versions import current_path

# Column layout of each source system's table, in the order the systems export them.
TABLE_DDL: dict[str, str] = {
    "product_master": (
        "product_id STRING, product_name STRING, base_unit_quantity BIGINT, brand_name STRING, "
        "item_group STRING, item_hierarchy STRING, detail_category STRING, tax_classification STRING, "
        "transport_group STRING, import_export_group STRING, country_of_origin STRING"
    ),
    "partner_master": (
        "partner_id STRING, partner_name STRING, partner_type STRING, partner_category STRING, "
        "tax_id STRING, address STRING, city STRING, state_province STRING, postal_code STRING, "
        "country STRING, contact_person STRING, contact_email STRING, contact_phone STRING, "
        "payment_terms STRING, credit_limit DECIMAL(18,2), currency STRING, is_active STRING, "
        "account_group STRING, region STRING, valid_from DATE, valid_to DATE"
    ),
    "price_condition": (
        "price_condition_id STRING, product_id STRING, product_name STRING, customer_id STRING, "
        "customer_name STRING, list_price_ex_tax DECIMAL(18,2), selling_price_ex_tax DECIMAL(18,2), "
        "discount_rate DECIMAL(9,6), price_type STRING, minimum_order_quantity BIGINT, currency STRING, "
        "valid_from DATE, valid_to DATE, remarks STRING"
    ),
    "bom_line": (
        "bom_id STRING, bom_name STRING, product_id STRING, site_id STRING, production_process_id STRING, "
        "component_product_id STRING, component_quantity_per DECIMAL(18,4), component_quantity_uom STRING, "
        "supplier_id STRING, component_category STRING, is_critical STRING"
    ),
    "order_header": "order_id STRING, order_timestamp TIMESTAMP_NTZ, location_id STRING, customer_id STRING",
    "order_item": (
        "order_id STRING, line_number INT, product_id STRING, quantity BIGINT, "
        "promised_delivery_date TIMESTAMP_NTZ, pricing_date DATE"
    ),
    "shipment_item": (
        "shipment_id STRING, order_id STRING, line_number INT, product_id STRING, quantity BIGINT, "
        "carrier_name STRING, transportation_mode STRING, planned_ship_date DATE, "
        "actual_ship_timestamp TIMESTAMP_NTZ, expected_ship_date DATE, actual_arrival_timestamp TIMESTAMP_NTZ, "
        "delivery_status STRING"
    ),
    "transport_cost": (
        "cost_id STRING, shipment_id STRING, location_id STRING, cost_type STRING, cost_amount DECIMAL(18,2), "
        "currency STRING, billing_date DATE"
    ),
    "po_header": (
        "purchase_order_id STRING, order_date DATE, expected_delivery_date DATE, supplier_id STRING, "
        "supplier_name STRING, account_group STRING, location_id STRING, purchase_order_number STRING, "
        "currency STRING, order_subtotal_ex_tax DECIMAL(18,2), shipping_fee_ex_tax DECIMAL(18,2), "
        "tax_amount DECIMAL(18,2), discount_amount_incl_tax DECIMAL(18,2), order_total_incl_tax DECIMAL(18,2), "
        "order_status STRING, approver STRING, payment_method STRING, payment_confirmation_id STRING, "
        "payment_date DATE, payment_amount DECIMAL(18,2)"
    ),
    "po_item": (
        "purchase_order_id STRING, line_number INT, material_id STRING, material_name STRING, "
        "material_category STRING, material_type STRING, product_id STRING, unspsc_code STRING, quantity BIGINT, "
        "unit_price_ex_tax DECIMAL(18,2), line_subtotal_incl_tax DECIMAL(18,2), line_subtotal_ex_tax DECIMAL(18,2), "
        "line_tax_amount DECIMAL(18,2), line_tax_rate DECIMAL(9,6), line_shipping_fee_incl_tax DECIMAL(18,2), "
        "line_discount_incl_tax DECIMAL(18,2), line_total_incl_tax DECIMAL(18,2), "
        "reference_price_ex_tax DECIMAL(18,2), purchase_rule STRING, ship_date DATE, shipping_status STRING, "
        "carrier_tracking_number STRING, shipped_quantity BIGINT, carrier_name STRING, delivery_address STRING, "
        "receiving_status STRING, received_quantity BIGINT, received_date DATE, receiver_name STRING, "
        "receiver_email STRING, cost_center STRING, project_code STRING, department_code STRING, "
        "account_user STRING, user_email STRING"
    ),
    "inventory_monthly": (
        "product_id STRING, product_name STRING, location_id STRING, year_month STRING, "
        "inventory_quantity BIGINT, inventory_status STRING, snapshot_date DATE"
    ),
    "payroll_record": (
        "payroll_id STRING, employee_id STRING, employee_name STRING, department STRING, position STRING, "
        "payment_period STRING, base_salary DECIMAL(18,2), overtime_pay DECIMAL(18,2), allowances DECIMAL(18,2), "
        "deductions DECIMAL(18,2), net_salary DECIMAL(18,2), payment_date DATE, currency STRING, "
        "employment_type STRING, cost_center STRING"
    ),
}

# Declared primary keys; the duplicate-key check and idempotent appends use them.
PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "order_header": ("order_id",),
    "order_item": ("order_id", "line_number"),
    "shipment_item": ("shipment_id", "order_id", "line_number"),
    "po_header": ("purchase_order_id",),
    "po_item": ("purchase_order_id", "line_number"),
    "price_condition": ("price_condition_id",),
    "transport_cost": ("cost_id",),
    "payroll_record": ("payroll_id",),
    "inventory_monthly": ("product_id", "location_id", "year_month", "inventory_status"),
    "product_master": ("product_id",),
    "partner_master": ("partner_id",),
    "bom_line": ("bom_id",),
}

TABLE_NAMES: tuple[str, ...] = tuple(TABLE_DDL)

# Plans that other systems hand over: demand forecasts and the shipments planned for each order.
PLAN_DDL: dict[str, str] = {
    "demand_forecast": """product_id string, site_id string, snapshot_date date, forecast_week date,
        mean decimal(18,4), p10 decimal(18,4), p50 decimal(18,4), p90 decimal(18,4)""",
    "shipment_plan": """order_id string, shipment_seq int, carrier_id string, transportation_mode string,
        planned_ship_date date""",
}


_SCHEMAS: dict[str, StructType] = {}


def table_schema(name: str) -> StructType:
    """The declared ``StructType`` of a source table."""
    if name not in _SCHEMAS:
        _SCHEMAS[name] = StructType.fromDDL((TABLE_DDL | PLAN_DDL)[name])
    return _SCHEMAS[name]


class SourceTables:
    """Lazy, typed access to the source tables stored as ``<root>/<table>.parquet``.

    Reads use the declared schema, so no inference pass touches the files; columns
    bind by name, and Parquet column pruning and filter pushdown apply downstream. Of a
    table that was replaced, the newest finished version is read.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        """The table read with its declared schema (columns bound by name; no schema inference pass)."""
        return self.spark.read.schema(table_schema(name)).format(self.fmt).load(current_path(self.spark, self.path(name)))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_DDL or name in PLAN_DDL:
            return self.table(name)
        raise AttributeError(name)


class MetastoreTables(SourceTables):
    """The same typed access over tables registered in the session catalog (``<database>.<table>``).

    Columns are selected by name and cast to the declared types, so managed tables
    with wider or reordered columns feed the jobs unchanged.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database, fmt="table")
        self.database = database

    def path(self, name: str) -> str:
        return f"{self.database}.{name}"

    def table(self, name: str) -> DataFrame:
        df = self.spark.table(self.path(name))
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name).fields])


# Keys whose equal rows are guaranteed to be complete copies of one another. For
# these tables an exact de-duplication can run on the key alone after projecting
# only the columns a job needs, instead of shuffling whole rows.
COPY_KEYS: dict[str, tuple[str, ...]] = {
    "order_header": ("order_id",),
    "transport_cost": ("cost_id",),
    "po_item": ("purchase_order_id", "line_number"),
    "payroll_record": ("payroll_id",),
}

# Tables whose rows are guaranteed never to repeat: de-duplication is a no-op there.
NEVER_REPEATED: frozenset[str] = frozenset(
    {"product_master", "partner_master", "price_condition", "bom_line", "po_header", "inventory_monthly"})


def drop_repeats(df: DataFrame, table: str) -> DataFrame:
    """Count exact repeated rows of ``table`` once.

    For a table with a copy key, ``df`` may be any projection that keeps the key:
    rows equal in the key are copies, so a distinct over the projection is exact and
    shuffles only the projected columns. Otherwise ``df`` must hold every column.

    The distinct is a hash aggregation with a map-side phase, so copies collapse
    inside each input task before anything is shuffled: even a row repeated a
    billion times sends at most one copy per task across the network. (Partitioning
    on the next join key first would save a shuffle but would send every copy of a
    hot key to one task.)
    """
    if table in NEVER_REPEATED:
        return df
    key = COPY_KEYS.get(table)
    if not (key and all(k in df.columns for k in key)):
        missing = set(table_schema(table).fieldNames()) - set(df.columns)
        if missing:
            raise ValueError(f"{table}: exact repeats need every column; missing {sorted(missing)}")
    return df.distinct()
