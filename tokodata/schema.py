"""Table specifications of the e-commerce warehouse.

Every table has one explicit schema, a key, the references it makes to other
tables and, for the four tables the shop edits, the columns a patch may change.
Jobs read these specs instead of repeating column lists.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
MONEY_SUM = T.DecimalType(28, 2)
MEAN_DAYS = T.DecimalType(14, 6)
MEAN_ORDER_VALUE = T.DecimalType(32, 6)
PERCENT = T.DecimalType(5, 2)

# Sale statuses the sales form offers.
SALE_STATUSES = ("Pending", "Completed", "Cancelled")


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    key: str | None
    references: tuple[tuple[str, str], ...] = ()
    entity: str | None = None
    legacy_name: str | None = None
    legacy_columns: dict[str, str] = field(default_factory=dict)

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    @property
    def updatable(self) -> list[str]:
        return [c for c in self.column_names if c != self.key]

    def type_of(self, column: str) -> T.DataType:
        return dict(self.columns)[column]


def _spec(name, columns, key, references=(), entity=None, legacy_name=None, legacy_columns=None):
    return TableSpec(
        name=name,
        columns=tuple(columns),
        key=key,
        references=tuple(references),
        entity=entity,
        legacy_name=legacy_name,
        legacy_columns=dict(legacy_columns or {}),
    )


S = T.StringType()

DIM_CATEGORY = _spec(
    "dim_category",
    [("category_id", S), ("category_name", S)],
    key="category_id",
    legacy_name="dim_kategori_utama",
    legacy_columns={"id_kategori_utama": "category_id", "nama_kategori": "category_name"},
)

DIM_SUBCATEGORY = _spec(
    "dim_subcategory",
    [("subcategory_id", S), ("category_id", S)],
    key="subcategory_id",
    references=[("category_id", "dim_category")],
    legacy_name="dim_sub_kategori",
    legacy_columns={"id_sub_kategori": "subcategory_id", "id_kategori_utama": "category_id"},
)

DIM_PRODUCT = _spec(
    "dim_product",
    [("product_id", S), ("product_name", S), ("brand", S), ("subcategory_id", S)],
    key="product_id",
    references=[("subcategory_id", "dim_subcategory")],
    entity="product",
    legacy_name="dim_produk",
    legacy_columns={
        "id_produk": "product_id",
        "nama_produk": "product_name",
        "brand": "brand",
        "id_sub_kategori": "subcategory_id",
    },
)

DIM_CUSTOMER = _spec(
    "dim_customer",
    [("customer_id", S), ("customer_name", S), ("email", S), ("address", S), ("phone", S)],
    key="customer_id",
    entity="customer",
    legacy_name="dim_pelanggan",
    legacy_columns={
        "id_pelanggan": "customer_id",
        "nama": "customer_name",
        "email": "email",
        "alamat": "address",
        "nomor_telepon": "phone",
    },
)

DIM_EMPLOYEE = _spec(
    "dim_employee",
    [("employee_id", S), ("employee_name", S), ("job_title", S), ("phone", S)],
    key="employee_id",
    entity="employee",
    legacy_name="dim_karyawan",
    legacy_columns={
        "id_karyawan": "employee_id",
        "nama_karyawan": "employee_name",
        "jabatan": "job_title",
        "nomor_telepon": "phone",
    },
)

DIM_ORDER = _spec(
    "dim_order",
    [("order_id", S), ("order_date", T.DateType())],
    key="order_id",
    legacy_name="dim_pesanan",
    legacy_columns={"id_pesanan": "order_id", "tanggal_pesanan": "order_date"},
)

FACT_SALES = _spec(
    "fact_sales",
    [
        ("sale_id", S),
        ("product_id", S),
        ("customer_id", S),
        ("order_id", S),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("line_total", MONEY),
        ("sale_date", T.DateType()),
        ("sale_status", S),
    ],
    key="sale_id",
    references=[
        ("product_id", "dim_product"),
        ("customer_id", "dim_customer"),
        ("order_id", "dim_order"),
    ],
    entity="sale",
    legacy_name="fakta_penjualan",
    legacy_columns={
        "id_detail": "sale_id",
        "id_produk": "product_id",
        "id_pelanggan": "customer_id",
        "id_pesanan": "order_id",
        "jumlah": "quantity",
        "harga_satuan": "unit_price",
        "total_harga": "line_total",
        "tanggal_pesanan": "sale_date",
        "status_pesanan": "sale_status",
    },
)

FACT_SHIPMENT = _spec(
    "fact_shipment",
    [
        ("shipment_id", S),
        ("order_id", S),
        ("employee_id", S),
        ("courier", S),
        ("shipment_status", S),
        ("ship_date", T.DateType()),
    ],
    key="shipment_id",
    references=[("order_id", "dim_order"), ("employee_id", "dim_employee")],
    legacy_name="fakta_pengiriman",
    legacy_columns={
        "id_pengiriman": "shipment_id",
        "id_pesanan": "order_id",
        "id_karyawan": "employee_id",
        "kurir": "courier",
        "status_pengiriman": "shipment_status",
        "tanggal_kirim": "ship_date",
    },
)

FACT_RATING = _spec(
    "fact_rating",
    [("order_id", S), ("rating", T.IntegerType())],
    key=None,
    references=[("order_id", "dim_order")],
    legacy_name="fakta_rating",
    legacy_columns={"id_pesanan": "order_id", "rating_belanja": "rating"},
)

CHANGE_LOG = _spec(
    "change_log",
    [
        ("seq", T.LongType()),
        ("entity", S),
        ("op", S),
        ("key", S),
        ("body", S),
        ("received_at", T.TimestampNTZType()),
    ],
    key="seq",
)

SALES_FEED = _spec(
    "sales_feed",
    [("feed_id", T.LongType()), ("received_at", T.TimestampNTZType())]
    + [(c, S) for c, _ in FACT_SALES.columns],
    key="feed_id",
)

WAREHOUSE_TABLES: tuple[TableSpec, ...] = (
    DIM_CATEGORY,
    DIM_SUBCATEGORY,
    DIM_PRODUCT,
    DIM_CUSTOMER,
    DIM_EMPLOYEE,
    DIM_ORDER,
    FACT_SALES,
    FACT_SHIPMENT,
    FACT_RATING,
)

WRITABLE_TABLES: tuple[TableSpec, ...] = (DIM_PRODUCT, DIM_CUSTOMER, DIM_EMPLOYEE, FACT_SALES)

SPECS: dict[str, TableSpec] = {s.name: s for s in WAREHOUSE_TABLES + (CHANGE_LOG, SALES_FEED)}

ENTITY_TABLES: dict[str, TableSpec] = {s.entity: s for s in WRITABLE_TABLES}
