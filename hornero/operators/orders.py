"""Order intake and order reads: size codes, request defaults, pricing, tickets and searches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions.text import blank_to_null, fold, strip

# Size words the order service accepts (case-sensitive) and the stored code each maps to.
SIZE_CODES = {
    "PEQUEÑA": "S", "PEQUEÑO": "S", "SMALL": "S", "S": "S",
    "MEDIANA": "M", "MEDIANO": "M", "MEDIUM": "M", "M": "M",
    "GRANDE": "L", "LARGE": "L", "L": "L",
    "FAMILIAR": "XL", "FAMILY": "XL", "EXTRA_LARGE": "XL", "XL": "XL",
}
# Display label of each stored size code.
SIZE_LABELS = {"S": "Pequeña", "M": "Mediana", "L": "Grande", "XL": "Familiar"}
ORDER_STATUSES = ("pendiente", "preparando", "en_camino", "entregado", "cancelado")
ORDER_MODES = ("para_llevar", "domicilio")


def _map(d: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in d.items() for x in kv])


def size_code(sent: Column) -> Column:
    """Stored size code for a sent size; anything unknown (or NULL) becomes 'M'."""
    return F.coalesce(F.try_element_at(_map(SIZE_CODES), sent), F.lit("M"))


def size_label(code: Column) -> Column:
    """Display label of a size code; unknown codes show as themselves."""
    return F.coalesce(F.try_element_at(_map(SIZE_LABELS), code), code)


def normalize_order_sizes(orders: DataFrame) -> DataFrame:
    """``orders`` has request_id and the body VARIANT ``v``."""
    sent = J.any_text(F.col("v"), "pizza_size")
    code = size_code(sent)
    return orders.select("request_id", sent.alias("size_sent"), code.alias("pizza_size"),
                         size_label(code).alias("size_label"))


def order_quantity(v: Column) -> Column:
    """Quantity as an integer (numeric strings allowed, truncated); 1 when missing, 0 or unreadable,
    and NULL when it is too large to store."""
    n = J.number(v, "quantity")
    q = n.try_cast("int")
    readable = n.isNotNull() | F.coalesce(J.is_number_kind(J.kind(v, "quantity")), F.lit(False))
    return F.when(~readable | (q == 0), F.lit(1)).otherwise(q)


def default_order_id(v: Column, ts: Column, request_id: Column) -> Column:
    """The body's order_id when it is non-empty text, else 'ORD-<epoch ms of ts>-<request id>'."""
    given = J.text(v, "order_id")
    generated = F.concat(F.lit("ORD-"), F.unix_millis(ts).cast("string"), F.lit("-"), request_id.cast("string"))
    return F.when(given.isNotNull() & (F.length(strip(given)) > 0), given).otherwise(generated)


def default_order_requests(orders: DataFrame) -> DataFrame:
    """Fill the defaults the order service applies before storing a new order."""
    v = F.col("v")
    rid = J.integer(v, "receta_id")
    mode = blank_to_null(J.text(v, "modo_entrega"))
    return orders.select(
        "request_id",
        default_order_id(v, F.col("ts"), F.col("request_id")).alias("order_id"),
        order_quantity(v).alias("quantity"),
        F.when(J.absent(v, "unit_price"), F.lit(0).cast("decimal(10,2)"))
        .otherwise(J.number(v, "unit_price").try_cast("decimal(10,2)")).alias("unit_price"),
        J.number(v, "total_price").try_cast("decimal(10,2)").alias("total_price"),
        F.coalesce(mode, F.lit("para_llevar")).alias("mode"),
        F.lit("pendiente").alias("status"),
        blank_to_null(J.text(v, "nombre")).alias("customer"),
        blank_to_null(J.text(v, "orden_direccion")).alias("address"),
        blank_to_null(J.text(v, "pizza_name")).alias("pizza_name"),
        blank_to_null(J.text(v, "pizza_category")).alias("pizza_category"),
        F.when(rid != 0, rid).alias("recipe_id"),
    )


def price_order_requests(orders: DataFrame, recipes: DataFrame) -> DataFrame:
    """Price from the recipe's base price; flag submitted totals that disagree (report only)."""
    v = F.col("v")
    req = orders.select(
        "request_id", J.integer(v, "receta_id").alias("recipe_id"), order_quantity(v).alias("quantity"),
        J.number(v, "total_price").try_cast("decimal(18,2)").alias("submitted_total"),
    )
    active = recipes.filter(F.col("active")).select(F.col("id").alias("recipe_id"), F.col("base_price").alias("unit_price"))
    df = req.join(active, "recipe_id", "inner")
    total = (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)")
    return df.select(
        "request_id", "recipe_id", "quantity", "unit_price", total.alias("total_price"), "submitted_total",
    ).withColumn("mismatch", F.coalesce(F.col("submitted_total") != F.col("total_price"), F.lit(False)))


def order_tickets(order_lines: DataFrame) -> DataFrame:
    """One ticket per order: total, first line's customer/status/cashier, and the items text."""
    text = F.concat(
        F.coalesce(F.col("pizza_name"), F.lit("null")), F.lit(" "), size_label(F.col("pizza_size")),
        F.lit(" x"), F.col("quantity").cast("string"),
    )
    agg = order_lines.groupBy("order_id").agg(
        F.sum("total_price").cast("decimal(20,2)").alias("total"),
        F.min_by(F.struct("customer", "status", "cashier_email"), F.col("line_no")).alias("first"),
        F.sort_array(F.collect_list(F.struct(F.col("line_no"), text.alias("t")))).alias("items"),
        F.count(F.lit(1)).alias("line_count"),
    )
    return agg.select(
        "order_id", "total", "first.customer", "first.status", "first.cashier_email",
        F.array_join(F.transform("items", lambda x: x["t"]), ", ").alias("items"), "line_count",
    )


def search_orders(order_lines: DataFrame, text: str) -> DataFrame:
    """Lines whose folded customer name is LIKE '%<folded text>%' ('%' and '_' in text are wildcards)."""
    pattern = F.concat(F.lit("%"), fold(F.lit(text)), F.lit("%"))
    return order_lines.filter(F.like(fold(F.col("customer")), pattern)).select(
        "order_id", "line_no", "customer", "status", "cashier_email", "total_price"
    )


def orders_by_cashier(order_lines: DataFrame, emails: DataFrame) -> DataFrame:
    """Lines whose folded cashier email equals a folded email of ``emails`` (one column)."""
    e = emails.select(fold(F.col(emails.columns[0])).alias("k")).distinct()
    o = order_lines.withColumn("k", fold(F.col("cashier_email")))
    return o.join(e, "k", "left_semi").select("order_id", "line_no", "cashier_email", "status", "total_price")
