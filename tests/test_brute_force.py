"""Request jobs against plain-Python restatements of their rules over the whole request log."""

from __future__ import annotations

import re

import pandas as pd
import pytest
from tests import pyref as P
from tests.conftest import sf_dir

SIZES = ("PEQUEÑA", "MEDIANA", "GRANDE", "FAMILIAR")


def requests(data):
    return pd.read_parquet(f"{data}/api_requests.parquet")


def _routes(df, pairs):
    keep = []
    for r in df.itertuples():
        for method, pattern in pairs:
            if r.method == method and re.fullmatch(pattern, r.path):
                keep.append(r)
                break
    return keep


def ingredient_rules():
    return [lambda o: P.text_rule(o, "nombre", max_len=100), lambda o: P.text_rule(o, "unidad_medida", max_len=20),
            lambda o: P.number_rule(o, "costo_unitario", positive=True),
            lambda o: P.text_rule(o, "alergenos", required=False, max_len=500),
            lambda o: P.number_rule(o, "vida_util", integer=True, positive=True),
            lambda o: P.text_rule(o, "proveedor", required=False, max_len=100)]


def lot_rules():
    return [lambda o: P.number_rule(o, "ingrediente_id", integer=True, positive=True),
            lambda o: P.number_rule(o, "cantidad_disponible", minimum=0),
            lambda o: P.number_rule(o, "min_threshold", minimum=0),
            lambda o: P.text_rule(o, "lote", max_len=50), lambda o: P.iso_date_rule(o, "fecha_vencimiento")]


def movement_rules():
    return [lambda o: P.number_rule(o, "ingrediente_id", integer=True, positive=True),
            lambda o: P.text_rule(o, "tipo_movimiento", enum=("ENTRADA", "SALIDA")),
            lambda o: P.text_rule(o, "motivo", max_len=100), lambda o: P.number_rule(o, "cantidad", positive=True),
            lambda o: P.text_rule(o, "referencia", required=False, max_len=100),
            lambda o: P.text_rule(o, "usuario", max_len=50), lambda o: P.text_rule(o, "lote", required=False, max_len=50)]


def recipe_rules():
    def lines(o):
        v = P.get(o, "ingredientes")
        if P.missing(v):
            return "ingredientes:required"
        if not isinstance(v, list):
            return "ingredientes:type"
        if len(v) < 1:
            return "ingredientes:min"
        for it in v:
            if not isinstance(it, dict):
                return "ingredientes:item"
            i, q = P.number(P.get(it, "ingrediente_id")), P.number(P.get(it, "cantidad_requerida"))
            if i is None or i != i.to_integral_value() or i <= 0 or q is None or q <= 0:
                return "ingredientes:item"
        return None

    return [lambda o: P.text_rule(o, "nombre", max_len=100), lambda o: P.text_rule(o, "tipo_pizza", max_len=50),
            lambda o: P.text_rule(o, "tamano", enum=SIZES), lambda o: P.number_rule(o, "precio_base", positive=True),
            lambda o: P.number_rule(o, "tolerancia_merma", required=False, between=(0, 100)), lines]


def stock_check_rules(prepare):
    rules = [lambda o: P.number_rule(o, "receta_id", integer=True, positive=True),
             lambda o: P.number_rule(o, "cantidad", required=prepare, integer=True, positive=True)]
    if prepare:
        rules += [lambda o: P.text_rule(o, "usuario", max_len=50),
                  lambda o: P.text_rule(o, "referencia", required=False, max_len=100)]
    return rules


def order_rules():
    def address(o):
        return P.text_rule(o, "orden_direccion") if P.get(o, "modo_entrega") == "domicilio" else None

    return [lambda o: P.text_rule(o, "pizza_size"), lambda o: P.number_rule(o, "total_price"),
            lambda o: P.text_rule(o, "nombre"), lambda o: P.text_rule(o, "pizza_name"),
            lambda o: P.text_rule(o, "modo_entrega"),
            lambda o: P.number_rule(o, "quantity", positive=True, missing_code="positive"),
            lambda o: P.number_rule(o, "unit_price", positive=True, missing_code="positive"), address]


def user_rules():
    return [lambda o: P.text_rule(o, "nombre"), lambda o: P.text_rule(o, "email", pattern=r"^[^\s@]+@[^\s@]+\.[^\s@]+$"),
            lambda o: P.text_rule(o, "telefono"),
            lambda o: P.text_rule(o, "rol", enum=("admin", "cajero", "domiciliario", "supervisor"), lower_enum=True),
            lambda o: P.text_rule(o, "estado", enum=("activo", "inactivo"), lower_enum=True)]


def _collisions(reqs, stored, key_of):
    """Brute force: compare every request with every stored row and every earlier request."""
    out = {}
    for i, (rid, target, key) in enumerate(reqs):
        if any(k == key and sid != target for sid, k in stored):
            out[rid] = (key, "existing")
        elif any(k2 == key and (t2 is None or t2 != target) for rid2, t2, k2 in reqs if rid2 < rid):
            out[rid] = (key, "batch")
    return out


def _active_recipes_in_catalog_order(data):
    rec = pd.read_parquet(f"{data}/recipes.parquet")
    rec = rec[rec.active]
    return sorted(rec.itertuples(), key=lambda r: (P.fold(r.type), P.fold(r.size), r.id))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_match_by_name_equals_scan(spark, scale):
    from hornero.plans import recipes as plans

    data = sf_dir(scale)
    terms = set()
    for r in requests(data).itertuples():
        if r.method == "POST" and r.path == "/api/ordenes":
            o = P.parse(r.body)
            if o is not None and P.missing(P.get(o, "receta_id")):
                t = P.get(o, "pizza_name")
                if P.is_text(t) and t != "":
                    terms.add(t)
    catalog = _active_recipes_in_catalog_order(data)
    want = {}
    for t in terms:
        hit = next((r for r in catalog if t.lower() in r.name.lower()), None)
        want[t] = (hit.id, hit.name) if hit else (None, None)
    got = {r.term: (r.recipe_id, r.recipe_name) for r in plans.match_recipe_by_name(spark, data).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_feasibility_equals_line_checks(spark, scale):
    from decimal import Decimal

    from hornero.plans import recipes as plans

    data = sf_dir(scale)
    ing = pd.read_parquet(f"{data}/ingredients.parquet")
    active_ing = {int(r.id): r for r in ing.itertuples() if r.active}
    lines = pd.read_parquet(f"{data}/recipe_lines.parquet")
    lots = pd.read_parquet(f"{data}/stock_lots.parquet")
    stock = {int(k): Decimal(v) for k, v in lots.groupby("ingredient_id").qty.sum().items()}
    active_rec = {int(r.id) for r in _active_recipes_in_catalog_order(data)}
    want = {}
    for r in requests(data).itertuples():
        if not (r.method == "POST" and r.path == "/api/validaciones/stock-suficiente"):
            continue
        o = P.parse(r.body)
        if o is None:
            continue
        rid, cnt = P.number(P.get(o, "receta_id")), P.get(o, "cantidad")
        cnt = Decimal(1) if P.missing(cnt) else P.number(cnt)
        if rid is None or cnt is None or rid != rid.to_integral_value() or cnt != cnt.to_integral_value():
            continue
        if rid <= 0 or cnt <= 0 or int(rid) not in active_rec:
            continue
        missing = []
        for ln in lines[lines.recipe_id == int(rid)].itertuples():
            if int(ln.ingredient_id) not in active_ing:
                continue
            need = Decimal(ln.qty) * int(cnt)
            if stock.get(int(ln.ingredient_id), Decimal(0)) < need:
                i = active_ing[int(ln.ingredient_id)]
                missing.append((P.fold(i.name), need, i.name, i.unit))
        missing.sort(key=lambda m: (m[0], m[1]))
        want[int(r.request_id)] = (int(rid), int(cnt), not missing, [(m[2], m[1], m[3]) for m in missing])
    got = {r.request_id: (r.recipe_id, r["count"], r.feasible, [(m.name, m.need, m.unit) for m in r.missing])
           for r in plans.recipe_feasibility(spark, data).collect()}
    assert got == want


def test_ingredient_demand_equals_python(spark):
    from decimal import ROUND_HALF_UP, Decimal

    from hornero.plans import sales as plans

    data = sf_dir("sf0.01")
    raw = pd.read_parquet(f"{data}/pizza_sales.parquet")
    from hornero.operators import sales as ops
    from hornero.sources.tables import load_table
    valid = ops.valid_sales(ops.type_sales(load_table(spark, data, "pizza_sales"), keep_raw=True)).collect()
    units, sales, lines = {}, {}, {}
    for r in valid:
        names = {n.strip() for n in (r.pizza_ingredients or "").split(",") if n.strip()}
        for n in names:
            if r.quantity_i is not None:
                units[n] = units.get(n, 0) + r.quantity_i
            sales[n] = sales.get(n, Decimal(0)) + r.amount
            lines[n] = lines.get(n, 0) + 1
    got = {r.ingredient: (r.units, r.sales, r.lines) for r in plans.ingredient_demand(spark, data).collect()}
    want = {n: (units.get(n), sales[n].quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), lines[n]) for n in sales}
    assert got == want and len(raw) >= len(valid)


def test_stock_coverage_equals_python(spark):
    import datetime as dt
    from decimal import ROUND_HALF_UP, Decimal

    from hornero.plans import inventory as plans

    data = sf_dir("sf0.01")
    mv = pd.read_parquet(f"{data}/movements.parquet")
    last = mv.ts.dropna().dt.tz_convert("UTC").dt.date.max()
    first = last - dt.timedelta(days=29)
    day = mv.ts.dt.tz_convert("UTC").dt.date
    recent = mv[(mv.kind == "SALIDA") & (day >= first) & (day <= last)]
    issued = {int(k): Decimal(v) for k, v in recent.groupby("ingredient_id").qty.sum().items()}
    lots = pd.read_parquet(f"{data}/stock_lots.parquet")
    stock = {int(k): Decimal(v) for k, v in lots.groupby("ingredient_id").qty.sum().items()}
    got = {r.ingredient_id: (r.on_hand, r.coverage_days) for r in plans.stock_coverage(spark, data).collect()}
    for iid, (on_hand, cover) in got.items():
        assert on_hand == stock.get(iid, Decimal(0))
        daily = (issued.get(iid, Decimal(0)) / 30).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP)
        want = None if daily == 0 else (on_hand / daily).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP)
        assert cover == want, (iid, cover, want)
