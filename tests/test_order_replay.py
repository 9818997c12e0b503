"""The replay of order requests against a plain loop over the log."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hornero.operators.orders import ORDER_STATUSES, SIZE_CODES
from hornero.plans import orders
from hornero.sources.tables import Tables, table_path
from hornero.sources.versions import read_latest
from tests.pyref import get, missing, number, parse, strip
from tests.requests_util import log


def text(body, key):
    value = get(body, key)
    return value if isinstance(value, str) and strip(value) else None


def any_text(body, key):
    value = get(body, key)
    return None if missing(value) else str(value)


def size(body):
    return SIZE_CODES.get(any_text(body, "pizza_size"), "M")


def whole(value):
    return int(value) if value is not None and value == int(value) else None


def money(value):
    return None if value is None else value.quantize(Decimal("0.01"))


def plain_replay(t: Tables, placed: dict) -> tuple[dict, dict]:
    """One request after the other; ``placed`` has the accepted new orders with their recipe."""
    book: dict = {}
    for row in t.order_lines.orderBy("order_id", "line_no").collect():
        book.setdefault(row.order_id, []).append(row.asDict() | {"changed_by": None})
    emails: dict = {}
    for row in t.app_users.orderBy("id").collect():
        emails.setdefault(strip(row.email).lower(), row.email)
    deliveries = {row.id: row.order_id for row in t.deliveries.collect()}
    known = {row.request_id: row.authorized for row in orders.resolve_couriers(t.spark, t.data_dir).collect()}
    refused = {}
    for r in t.api_requests.orderBy("request_id").collect():
        body, parts = parse(r.body), r.path.split("/")
        caller = emails.get(strip(r.actor_email).lower()) if r.actor_email else None
        order = parts[-1]
        if r.method == "POST" and r.path == "/api/ordenes" and r.request_id in placed:
            order, recipe = placed[r.request_id]
            lines = book.setdefault(order, [])
            lines.append({
                "order_id": order, "line_no": max([line["line_no"] for line in lines], default=0) + 1,
                "pizza_id": whole(number(get(body, "pizza_id"))), "quantity": int(number(get(body, "quantity"))),
                "unit_price": money(number(get(body, "unit_price"))), "total_price": money(number(get(body, "total_price"))),
                "pizza_size": size(body), "status": "pendiente", "mode": text(body, "modo_entrega"),
                "customer": text(body, "nombre"), "recipe_id": recipe, "cashier_email": caller or r.actor_email,
                "changed_by": r.request_id,
            })
        elif r.method in ("PUT", "DELETE") and r.path.startswith("/api/ordenes/") and (r.method == "DELETE" or body is not None):
            lines = book.get(order, [])
            needed = ("pizza_id", "quantity", "unit_price", "total_price", "pizza_size")
            if not lines:
                refused[r.request_id] = "not_found"
            elif caller is None or min(lines, key=lambda line: line["line_no"])["cashier_email"] != caller:
                refused[r.request_id] = "forbidden"
            elif r.method == "DELETE":
                del book[order]
            elif any(missing(get(body, key)) for key in needed):
                refused[r.request_id] = "missing_field"
            else:
                recipe = whole(number(get(body, "receta_id")))
                for line in lines:
                    line |= {
                        "pizza_id": whole(number(get(body, "pizza_id"))), "quantity": int(number(get(body, "quantity"))),
                        "unit_price": money(number(get(body, "unit_price"))), "total_price": money(number(get(body, "total_price"))),
                        "pizza_size": size(body), "status": text(body, "estado") or "pendiente",
                        "mode": text(body, "modo_entrega") or "para_llevar", "customer": text(body, "nombre"),
                        "recipe_id": recipe or None, "changed_by": r.request_id,
                    }
        elif r.method == "PATCH" or (r.method == "PUT" and r.path.startswith("/api/domicilios/")):
            is_report = r.method == "PUT"
            status = any_text(body, "nuevoEstado" if is_report else "estado")
            order = deliveries.get(int(parts[3])) if is_report else any_text(body, "order_id")
            reason = (
                "bad_body" if body is None else "unauthorized" if is_report and not known[r.request_id]
                else "bad_status" if status not in ORDER_STATUSES
                else "not_found" if (order is None if is_report else not book.get(order)) else None
            )
            if reason:
                refused[r.request_id] = reason
                continue
            for line in book.get(order, []):
                line |= {"status": status, "changed_by": r.request_id}
    return {(line["order_id"], line["line_no"]): line for lines in book.values() for line in lines}, refused


def random_log(t: Tables, seed: int, n: int) -> list[tuple]:
    """A made-up log in which a few orders are placed, edited, deleted and reported again and again."""
    rng = random.Random(seed)
    stored = [(r.order_id, r.cashier_email) for r in t.order_lines.where("line_no = 1").orderBy("order_id").limit(4).collect()]
    deliveries = [r.id for r in t.deliveries.orderBy("order_id", "id").limit(4).collect()]
    courier = t.couriers.where("email IS NOT NULL AND status <> 'inactivo'").first().email
    names = [order for order, _ in stored] + ["NEW-1", "NEW-2"]
    people = sorted({email for _, email in stored}) + [" " + stored[0][1].upper(), "nobody@local.example", None]
    # An order's cashier and recipes that can always be resolved make most requests succeed.
    rows = []
    for request_id in range(1, n + 1):
        actor, order = rng.choice(people[:2] * 3 + people), rng.choice(names)
        body = {
            "pizza_id": rng.choice([1, "2", 3]), "quantity": rng.choice([1, "2", 3.0]), "unit_price": 10.5, "total_price": rng.randint(0, 99),
            "pizza_size": rng.choice(["S", "GRANDE", "XXL"]), "nombre": rng.choice(["Ana", "Luz"]), "pizza_name": "no such pizza",
            "modo_entrega": "para_llevar", "order_id": order, "estado": rng.choice([*ORDER_STATUSES, "perdido"]),
        }
        kind = rng.choice(["place", "place", "edit", "delete", "delete", "status", "report"])
        if kind == "place":
            rows.append((request_id, "POST", "/api/ordenes", actor, body))
        elif kind == "edit":
            body = rng.choice([body, body, {k: v for k, v in body.items() if k != "quantity"}, "{broken"])
            rows.append((request_id, "PUT", f"/api/ordenes/{order}", actor, body))
        elif kind == "delete":
            rows.append((request_id, "DELETE", f"/api/ordenes/{order}", actor, None))
        elif kind == "status":
            rows.append((request_id, "PATCH", "/api/ordenes/domicilio/estado", actor, rng.choice([body, body, body, "[]"])))
        else:
            report = {"nuevoEstado": body["estado"], "correo": rng.choice([courier, courier, "x@local.example"])}
            rows.append((request_id, "PUT", f"/api/domicilios/{rng.choice(deliveries + [10**9])}/estado", actor, report))
    return rows


def compare(spark, data_dir: str, out: str) -> None:
    t = Tables(spark, data_dir)
    outcome = orders.place_orders(spark, data_dir, out + "/placed").collect()
    placed = {r.request_id: (r.order_id, r.recipe_id) for r in outcome if r.accepted}
    expected, refused = plain_replay(t, placed)
    refused |= {r.request_id: r.reason for r in outcome if not r.accepted}
    found = orders.replay_order_requests(spark, data_dir, out + "/replayed")
    rows = {(row.order_id, row.line_no): row.asDict() for row in found.collect()}
    assert rows == {key: {name: line[name] for name in found.columns} for key, line in expected.items()}
    rejects = read_latest(spark, out + "/replayed", "rejects").collect()
    assert {r.request_id: r.reason for r in rejects} == refused
    assert read_latest(spark, out + "/replayed", "order_lines").count() == len(expected)


def test_given_log(spark, medium, scratch):
    compare(spark, medium, scratch)


@pytest.mark.parametrize("seed", [1, 2])
def test_random_logs(spark, small, scratch, seed):
    t = Tables(spark, small)
    for name in os.listdir(small):
        if name != "api_requests.parquet":
            os.symlink(os.path.join(small, name), os.path.join(scratch, name))
    log(spark, random_log(t, seed, 400)).write.parquet(table_path(scratch, "api_requests"))
    compare(spark, scratch, scratch + "/out")


def test_huge_quantity_is_refused(spark, small, scratch):
    for name in os.listdir(small):
        if name != "api_requests.parquet":
            os.symlink(os.path.join(small, name), os.path.join(scratch, name))
    recipe = Tables(spark, small).recipes.where("active").first().id
    order = {
        "pizza_id": 1, "quantity": 10**12, "unit_price": 1, "total_price": 1, "pizza_size": "S", "nombre": "Ana",
        "pizza_name": "no such pizza", "modo_entrega": "para_llevar",
    }
    bodies = [order, order | {"receta_id": recipe}, order | {"quantity": 1}]
    rows = [(i, "POST", "/api/ordenes", None, body) for i, body in enumerate(bodies, start=1)]
    log(spark, rows).write.parquet(table_path(scratch, "api_requests"))
    outcome = orders.place_orders(spark, scratch, scratch + "/out").orderBy("request_id").collect()
    assert [row.reason for row in outcome] == ["stock_insuficiente", "stock_insuficiente", None]
    quantities = orders.default_order_requests(spark, scratch).orderBy("request_id").select("quantity")
    assert [row.quantity for row in quantities.collect()] == [None, None, 1]
    assert orders.price_order_requests(spark, scratch).where(F.col("total_price").isNotNull()).count() == 0
