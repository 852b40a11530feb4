"""The monthly customer snapshot: declared schema, reads, the current version of each row, and labels.

A snapshot row is one customer in one month (``numero_de_cliente``, ``foto_mes``). Extracts can be delivered twice
(exact repeats) or restated later (a second, different row with a later ``loaded_at``); the *current* row of a
customer-month is the one loaded last. Customer 0 is a placeholder for accounts not tied to a customer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEY = ["numero_de_cliente", "foto_mes"]
LABEL = "clase_ternaria"
PLACEHOLDER_CUSTOMER = 0

# The three churn classes as delivered: churned from next month, churned the month after, stayed.
CHURN_NEXT = "BAJA+1"
CHURN_LATER = "BAJA+2"
STAYS = "CONTINUA"
CLASSES = [CHURN_NEXT, CHURN_LATER, STAYS]

# Customer columns in extract order, with their types.
CUSTOMER_COLUMNS = [
    ("active_quarter", "int"), ("cliente_vip", "int"), ("internet", "int"), ("cliente_edad", "int"),
    ("cliente_antiguedad", "int"), ("mrentabilidad", "double"), ("mrentabilidad_annual", "double"),
    ("mcomisiones", "double"), ("mactivos_margen", "double"), ("mpasivos_margen", "double"),
    ("cproductos", "int"), ("tcuentas", "int"), ("ccuenta_corriente", "int"), ("mcuenta_corriente", "double"),
    ("ccaja_ahorro", "int"), ("mcaja_ahorro", "double"), ("mcaja_ahorro_dolares", "double"),
    ("mcuentas_saldo", "double"), ("ctarjeta_debito", "int"), ("ctarjeta_debito_transacciones", "int"),
    ("ctarjeta_visa", "int"), ("ctarjeta_visa_transacciones", "int"), ("mtarjeta_visa_consumo", "double"),
    ("ctarjeta_master", "int"), ("ctarjeta_master_transacciones", "int"), ("mtarjeta_master_consumo", "double"),
    ("cprestamos_personales", "int"), ("mprestamos_personales", "double"), ("cplazo_fijo", "int"),
    ("mplazo_fijo_pesos", "double"), ("cpayroll_trx", "int"), ("mpayroll", "double"),
    ("ccajas_transacciones", "int"), ("ctrx_quarter", "int"), ("thomebanking", "int"), ("tmobile_app", "int"),
    ("cmobile_app_trx", "int"), ("ccallcenter_transacciones", "int"),
]

# Fields every credit card brand carries, in extract order; each appears once per brand prefix.
CARD_FIELDS = [
    ("delinquency", "int"), ("status", "int"), ("mfinanciacion_limite", "double"), ("Fvencimiento", "int"),
    ("Finiciomora", "int"), ("msaldototal", "double"), ("msaldopesos", "double"), ("msaldodolares", "double"),
    ("mconsumospesos", "double"), ("mconsumosdolares", "double"), ("mlimitecompra", "double"),
    ("madelantopesos", "double"), ("madelantodolares", "double"), ("fultimo_cierre", "int"), ("mpagado", "double"),
    ("mpagospesos", "double"), ("mpagosdolares", "double"), ("fechaalta", "int"), ("mconsumototal", "double"),
    ("cconsumos", "int"), ("cadelantosefectivo", "int"), ("mpagominimo", "double"),
]
CARD_BRANDS = ["Master", "Visa"]

_TYPES = {"int": T.IntegerType(), "long": T.LongType(), "double": T.DoubleType(), "string": T.StringType(),
          "timestamp": T.TimestampType()}


def _columns() -> list[tuple[str, str]]:
    cols = [("numero_de_cliente", "long"), ("foto_mes", "int")] + CUSTOMER_COLUMNS
    for brand in CARD_BRANDS:
        cols += [(f"{brand}_{name}", kind) for name, kind in CARD_FIELDS]
    return cols + [(LABEL, "string"), ("loaded_at", "timestamp"), ("source_file", "string")]


SNAPSHOT_COLUMNS = _columns()
SNAPSHOT_SCHEMA = T.StructType([T.StructField(n, _TYPES[k], True) for n, k in SNAPSHOT_COLUMNS])
FEATURE_COLUMNS = [n for n, k in SNAPSHOT_COLUMNS if k in ("int", "double") and n not in KEY]
DOUBLE_COLUMNS = [n for n, k in SNAPSHOT_COLUMNS if k == "double"]


def read_snapshot(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read snapshot extracts with the declared schema (no inference), from Parquet or headed CSV."""
    reader = spark.read.schema(SNAPSHOT_SCHEMA)
    if fmt == "csv":
        return reader.option("header", True).option("nullValue", "NA").option("emptyValue", None).csv(path)
    return reader.format(fmt).load(path)


def latest_per_key(df: DataFrame, key: list[str] = KEY, order: str = "loaded_at") -> DataFrame:
    """Keep, per key, the row with the greatest ``order`` value (ties broken by ``source_file`` when present).

    A ``row_number() = 1`` filter lets Spark plan a partial group limit before the shuffle, so repeated
    versions are reduced map-side; the window only sorts within each key.
    """
    ties = [F.col("source_file").desc()] if "source_file" in df.columns and order != "source_file" else []
    w = Window.partitionBy(*key).orderBy(F.col(order).desc(), *ties)
    return df.withColumn("_version", F.row_number().over(w)).where(F.col("_version") == 1).drop("_version")


def current_rows(snapshot: DataFrame) -> DataFrame:
    """The current row of every real customer-month: placeholder customer dropped, latest load kept.

    Filters on ``foto_mes`` or column selections applied afterwards are pushed below the window to the scan.
    """
    return latest_per_key(snapshot.where(F.col("numero_de_cliente") != PLACEHOLDER_CUSTOMER))


def target_expr(label: str = LABEL, negative: str = STAYS, positives: tuple = (CHURN_NEXT, CHURN_LATER)) -> Column:
    """0/1 churn target compared by value: 0 for the negative class, 1 for a churn class, NULL otherwise."""
    return (F.when(F.col(label) == negative, F.lit(0))
            .when(F.col(label).isin(*positives), F.lit(1))
            .otherwise(F.lit(None).cast("int")))


def with_target(df: DataFrame, label: str = LABEL, name: str = "target") -> DataFrame:
    return df.withColumn(name, target_expr(label))


def load_current(spark: SparkSession, snapshot_path: str) -> DataFrame:
    return current_rows(read_snapshot(spark, snapshot_path))


def month(df: DataFrame, foto_mes: int) -> DataFrame:
    return df.where(F.col("foto_mes") == F.lit(foto_mes))


def labelled_month(spark: SparkSession, snapshot_path: str, foto_mes: int) -> DataFrame:
    """Current rows of one month that carry a churn label, with the 0/1 ``target``."""
    df = with_target(month(load_current(spark, snapshot_path), foto_mes))
    return df.where(F.col("target").isNotNull())


def nan_sql(expr: str) -> str:
    """DuckDB test for NaN by its text form (``isnan`` misses some NaN values in filtered plans)."""
    return f"(CAST({expr} AS VARCHAR) IN ('nan', '-nan'))"


# Reference SQL (DuckDB dialect) for the current labelled rows, the shared start of the checking queries.
CURRENT_ROWS_SQL = """
cur AS (
  SELECT *,
         CASE WHEN clase_ternaria = 'CONTINUA' THEN 0
              WHEN clase_ternaria IN ('BAJA+1', 'BAJA+2') THEN 1 END AS target
  FROM monthly_snapshot
  WHERE numero_de_cliente <> 0
  QUALIFY row_number() OVER (PARTITION BY numero_de_cliente, foto_mes
                             ORDER BY loaded_at DESC, source_file DESC) = 1
)"""
