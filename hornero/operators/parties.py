"""Staff users and couriers: directory, contact resolution and delivery assignment."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hornero.functions import json_body as J
from hornero.functions.text import email_key, fold, strip
from hornero.operators.orders import default_order_id

BOGOTA = "America/Bogota"


def user_directory(users: DataFrame) -> DataFrame:
    """Users without credentials, with normalised email and an active flag."""
    return users.select(
        "id", "name", email_key(F.col("email")).alias("email"), "phone", "role", "status",
        (F.lower(strip(F.col("status"))) == "activo").alias("is_active"), "created_at",
    )


def find_users(contacts: DataFrame, users: DataFrame) -> DataFrame:
    """Resolve (kind, contact) pairs: emails trimmed and lower-cased, phones trimmed; the lowest
    id wins when a phone is shared."""
    by_email = users.select(F.lit("email").alias("kind"), email_key(F.col("email")).alias("k"), "id", "name", "role", "status")
    by_phone = users.select(F.lit("phone").alias("kind"), strip(F.col("phone")).alias("k"), "id", "name", "role", "status")
    keyed = by_email.unionByName(by_phone).groupBy("kind", "k").agg(
        F.min_by(F.struct("id", "name", "role", "status"), F.col("id")).alias("u")
    )
    c = contacts.withColumn(
        "k", F.when(F.col("kind") == "email", email_key(F.col("contact"))).otherwise(strip(F.col("contact")))
    )
    return c.join(keyed, ["kind", "k"], "left").select(
        "kind", "contact", F.col("u.id").alias("user_id"), F.col("u.name").alias("name"),
        F.col("u.role").alias("role"), F.col("u.status").alias("status"),
    )


def courier_contacts(events: DataFrame) -> DataFrame:
    """(kind, key) each status request identifies its courier by: the email when ``correo`` is
    non-empty text, otherwise the phone when ``telefono`` is non-empty; a failed email never
    falls back to the phone."""
    v = F.col("v")
    correo = J.text(v, "correo")
    tel = J.any_text(v, "telefono")
    has_mail = correo.isNotNull() & (F.length(strip(correo)) > 0)
    has_tel = tel.isNotNull() & (F.length(strip(tel)) > 0)
    kind = F.when(has_mail, "email").when(has_tel, "phone")
    key = F.when(has_mail, fold(correo)).when(has_tel, tel)
    return events.withColumn("matched_by", kind).withColumn("ck", key)


def resolve_couriers(events: DataFrame, couriers: DataFrame) -> DataFrame:
    """Per event: how the courier was matched, the lowest matching id, and whether that courier
    may act (status, folded and trimmed, is not 'inactivo'; NULL status passes).

    One equi-join on (kind, key) instead of an OR condition.
    """
    keyed = (
        couriers.select(F.lit("email").alias("matched_by"), fold(F.col("email")).alias("ck"), "id", "status")
        .unionByName(couriers.select(F.lit("phone").alias("matched_by"), F.col("phone").alias("ck"), "id", "status"))
        .filter(F.col("ck").isNotNull())
        .groupBy("matched_by", "ck")
        .agg(F.min_by(F.struct("id", "status"), F.col("id")).alias("c"))
    )
    df = courier_contacts(events).join(keyed, ["matched_by", "ck"], "left")
    st = fold(strip(F.col("c.status")))
    authorized = F.col("c.id").isNotNull() & F.coalesce(st != "inactivo", F.lit(True))
    return df.select("*", F.col("c.id").alias("courier_id"), authorized.alias("authorized")).drop("c", "ck")


def first_active_courier(couriers: DataFrame) -> DataFrame:
    """One row (or none): the lowest id whose folded, trimmed status is 'activo'."""
    return couriers.filter(fold(strip(F.col("status"))) == "activo").agg(F.min("id").alias("courier_id")).filter(
        F.col("courier_id").isNotNull()
    )


def assign_deliveries(orders: DataFrame, couriers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """A pending delivery for each home-delivery order request, with the first active courier.

    Returns (deliveries, rejects). The courier side is a one-row aggregate, so pairing it with
    every order is a broadcast of one row, not a cross product. The date is the Bogotá date of
    the request time and the promised time is Bogotá wall time plus two hours, wrapping at midnight.
    """
    v = F.col("v")
    addr = J.text(v, "orden_direccion")
    home = orders.filter(
        (J.text(v, "modo_entrega") == "domicilio") & addr.isNotNull() & (F.length(strip(addr)) > 0)
    )
    local = F.from_utc_timestamp(F.col("ts"), BOGOTA)
    base = home.select(
        "request_id",
        default_order_id(v, F.col("ts"), F.col("request_id")).alias("order_id"),
        addr.alias("address"),
        J.text(v, "nombre").alias("customer"),
        F.to_date(local).alias("assigned_on"),
        F.date_format(local + F.expr("INTERVAL 2 HOURS"), "HH:mm:ss").alias("promised_time"),
    )
    courier = F.broadcast(first_active_courier(couriers))
    deliveries = base.join(courier, how="cross").select(
        "request_id", "order_id", "address", "customer", "assigned_on", "promised_time", "courier_id",
        F.lit("pendiente").alias("status"),
    )
    # With no active courier every request is rejected; the anti-join against the one-row (or
    # empty) courier side keeps all requests exactly in that case.
    rejects = base.join(courier, how="left_anti").select(
        "request_id", "order_id", F.lit("no_courier").alias("reason")
    )
    return deliveries, rejects


def delivery_punctuality(reports: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Minutes between a delivery's promised time and the first report that it arrived.

    reports: delivery_id, ts. A promise is two hours after the order on the order's Bogotá day, so a
    promised time before 02:00 belongs to the next day.
    """
    arrived = reports.groupBy("delivery_id").agg(F.min("ts").alias("delivered_at"))
    is_time = F.col("promised_time").rlike("^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$")
    day = F.date_add("assigned_on", F.when(F.col("promised_time") < "02:00:00", 1).otherwise(0))
    wall = F.try_to_timestamp(F.concat_ws(" ", day.cast("string"), F.when(is_time, F.col("promised_time"))), F.lit("yyyy-MM-dd HH:mm:ss"))
    promised = F.when(is_time, F.to_utc_timestamp(wall, BOGOTA))
    late = F.floor((F.unix_micros("delivered_at") - F.unix_micros("promised_at")) / F.lit(60_000_000))
    return (
        deliveries.join(arrived, deliveries["id"] == arrived["delivery_id"])
        .select("delivery_id", "order_id", "courier_id", promised.alias("promised_at"), "delivered_at")
        .withColumn("late_minutes", late.cast("bigint"))
    )
