"""Recipes as bills of materials: components, cost, margin, catalogue, stock feasibility, menu.

A recipe has 3 to 8 lines; lines of inactive ingredients drop out of every cost and feasibility
result. Feasibility is computed once per distinct (recipe, count) pair and joined back to the
requests, so the work grows with the catalogue, not with the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hornero.functions.text import fold, strip
from hornero.functions.units import divide_half_up
from hornero.operators.inventory import on_hand

MISSING_TYPE = "array<struct<name:string,need:decimal(21,2),unit:string>>"


def catalog_key(recipes: DataFrame | None = None) -> list[Column]:
    """Catalogue order: folded type, folded size as text, then id."""
    return [fold(F.col("type")), fold(F.col("size")), F.col("id")]


def recipe_components(lines: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Recipe lines with ingredient name, unit and unit cost; lines of inactive ingredients drop."""
    ing = ingredients.filter(F.col("active")).select(
        F.col("id").alias("i_id"), F.col("name").alias("ingredient_name"), "unit", "unit_cost"
    )
    return lines.join(ing, lines["ingredient_id"] == ing["i_id"], "inner").select(
        F.col("id").alias("line_id"), "recipe_id", "ingredient_id", "qty", "ingredient_name", "unit", "unit_cost"
    )


def _costs(components: DataFrame) -> DataFrame:
    return components.groupBy("recipe_id").agg(
        F.sum(F.col("qty") * F.col("unit_cost")).cast("decimal(31,4)").alias("cost")
    )


def recipe_cost(recipes: DataFrame, components: DataFrame) -> DataFrame:
    """Unrounded ingredient cost of every active recipe; 0 with no active lines."""
    active = recipes.filter(F.col("active")).select(F.col("id").alias("recipe_id"))
    return active.join(_costs(components), "recipe_id", "left").select(
        "recipe_id", F.coalesce(F.col("cost"), F.lit(0).cast("decimal(31,4)")).alias("cost")
    )


def recipe_margin(recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """Margin = price - cost; percent of price to 2 places, NULL for a zero price."""
    r = recipes.filter(F.col("active")).select(F.col("id").alias("recipe_id"), "name", "base_price")
    df = r.join(costs, "recipe_id", "inner")
    margin = (F.col("base_price") - F.col("cost")).cast("decimal(32,4)")
    pct = divide_half_up(margin * 100, F.col("base_price"), 4).try_cast("decimal(10,2)")
    return df.select("recipe_id", "name", "base_price", "cost", margin.alias("margin"), pct.alias("margin_pct"))


def recipe_catalog(recipes: DataFrame, components: DataFrame) -> DataFrame:
    """Active recipes in catalogue order with cost and a name-sorted ingredient list."""
    items = components.groupBy("recipe_id").agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    fold(F.col("ingredient_name")).alias("k"), F.col("line_id"),
                    F.col("ingredient_id"), F.col("ingredient_name").alias("name"), "unit", "qty", "unit_cost",
                )
            )
        ).alias("items"),
        F.sum(F.col("qty") * F.col("unit_cost")).cast("decimal(31,4)").alias("cost"),
    )
    active = recipes.filter(F.col("active"))
    df = active.join(items, active["id"] == items["recipe_id"], "left")
    ingredients = F.transform(
        F.coalesce(F.col("items"), F.array().cast(items.schema["items"].dataType)),
        lambda x: F.struct(
            x["ingredient_id"].alias("ingredient_id"), x["name"].alias("name"), x["unit"].alias("unit"),
            x["qty"].alias("qty"), x["unit_cost"].alias("unit_cost"),
        ),
    )
    return df.select(
        "id", "name", "type", "size", "base_price", "waste_tolerance",
        F.coalesce(F.col("cost"), F.lit(0).cast("decimal(31,4)")).alias("cost"),
        ingredients.alias("ingredients"),
    ).orderBy(*catalog_key())


def feasibility(pairs: DataFrame, components: DataFrame, lots: DataFrame) -> DataFrame:
    """Per distinct (recipe_id, count): ``feasible`` and the ``missing`` lines.

    need = line qty x count, checked line by line (repeated lines each alone) against the
    ingredient's total stock over all lots; a recipe without active lines is feasible.
    """
    stock = on_hand(lots)
    lines = components.join(stock, "ingredient_id", "left").select(
        "recipe_id", "ingredient_name", "unit", "qty", F.coalesce(F.col("on_hand"), F.lit(0)).alias("on_hand")
    )
    df = pairs.join(lines, "recipe_id", "left")
    whole = F.col("qty") * F.col("count")
    need, short = whole.try_cast("decimal(21,2)"), F.col("on_hand") < whole
    per = df.groupBy("recipe_id", "count").agg(
        F.coalesce(F.bool_and(~short), F.lit(True)).alias("feasible"),
        F.sort_array(
            F.collect_list(
                F.when(short, F.struct(fold(F.col("ingredient_name")).alias("k"), need.alias("need"),
                                       F.col("ingredient_name").alias("name"), F.col("unit")))
            )
        ).alias("m"),
    )
    missing = F.transform(F.col("m"), lambda x: F.struct(x["name"].alias("name"), x["need"].alias("need"), x["unit"].alias("unit")))
    return per.select("recipe_id", "count", "feasible", missing.cast(MISSING_TYPE).alias("missing"))


def recipe_availability(recipes: DataFrame, components: DataFrame, lots: DataFrame, costs: DataFrame) -> DataFrame:
    """Every active recipe at count 1: price, cost, available now, and what is missing."""
    active = recipes.filter(F.col("active"))
    pairs = active.select(F.col("id").alias("recipe_id"), F.lit(1).alias("count"))
    feas = feasibility(pairs, components, lots)
    return (
        active.select(F.col("id").alias("recipe_id"), "name", "type", "size", "base_price")
        .join(costs, "recipe_id", "inner")
        .join(feas, "recipe_id", "inner")
        .select("recipe_id", "name", "type", "size", "base_price", "cost",
                F.col("feasible").alias("available"), "missing")
    )


def availability_summary(availability: DataFrame) -> DataFrame:
    return availability.agg(
        F.count(F.lit(1)).alias("total_recipes"),
        F.count_if(F.col("available")).alias("available"),
        F.count_if(~F.col("available")).alias("unavailable"),
    )


def menu_by_type(availability: DataFrame) -> DataFrame:
    """Available recipes grouped by type, the first recipe per (type, size) in catalogue order.

    An empty type falls back to the name's second word, then 'Desconocido'; an empty size to
    'MEDIANA'. Types compare as exact text.
    """
    avail = availability.filter(F.col("available"))
    second_word = F.nullif(F.get(F.split(F.col("name"), " "), 1), F.lit(""))
    menu_type = F.when(F.col("type") != "", F.col("type")).otherwise(F.coalesce(second_word, F.lit("Desconocido")))
    menu_size = F.when(F.col("size") != "", F.col("size")).otherwise(F.lit("MEDIANA"))
    order = F.struct(fold(F.col("type")), fold(F.col("size")), F.col("recipe_id"))
    first = F.min_by(F.struct("recipe_id", "name", "base_price"), order)
    return (
        avail.groupBy(menu_type.alias("menu_type"), menu_size.alias("menu_size"))
        .agg(first.alias("f"))
        .select("menu_type", "menu_size", "f.recipe_id", "f.name", "f.base_price")
        .orderBy("menu_type", "menu_size")
    )


def duplicate_active_recipes(recipes: DataFrame) -> DataFrame:
    """Active recipes sharing (type, size) once trimmed and folded; the lowest id is the keeper."""
    active = recipes.filter(F.col("active")).select(
        F.col("id").alias("recipe_id"), "type", "size",
        fold(strip(F.col("type"))).alias("kt"), fold(strip(F.col("size"))).alias("ks"),
    )
    groups = active.groupBy("kt", "ks").agg(F.min("recipe_id").alias("keeper_id"), F.count(F.lit(1)).alias("n")).filter(
        F.col("n") >= 2
    )
    return active.join(groups, ["kt", "ks"], "inner").select(
        "recipe_id", "type", "size", "keeper_id", (F.col("recipe_id") == F.col("keeper_id")).alias("is_keeper")
    )


def match_recipe_by_name(terms: DataFrame, recipes: DataFrame) -> DataFrame:
    """For each term, the first active recipe in catalogue order whose lower-cased name contains
    the lower-cased term.

    Instead of comparing every term with every recipe, each active recipe name is expanded into
    its distinct lower-cased substrings (bounded by the catalogue: a name of length L has at most
    L(L+1)/2) and terms are matched by an equi-join on that text.
    """
    active = recipes.filter(F.col("active")).select(
        "id", "name", fold(F.col("type")).alias("kt"), fold(F.col("size")).alias("ks"),
        F.lower(F.col("name")).alias("lname"),
    )
    n = F.length(F.col("lname"))
    subs = (
        active.select("*", F.explode(F.sequence(F.lit(1), F.greatest(n, F.lit(1)))).alias("s"))
        .select("*", F.explode(F.sequence(F.col("s"), F.greatest(n, F.col("s")))).alias("e"))
        .select("id", "name", "kt", "ks", F.substring(F.col("lname"), F.col("s"), F.col("e") - F.col("s") + 1).alias("sub"))
        .filter(F.length("sub") > 0)
    )
    best = subs.groupBy("sub").agg(
        F.min_by(F.struct("id", "name"), F.struct("kt", "ks", "id")).alias("m")
    )
    t = terms.select(F.col("term"), F.lower(F.col("term")).alias("lterm"))
    return t.join(best, t["lterm"] == best["sub"], "left").select(
        "term", F.col("m.id").alias("recipe_id"), F.col("m.name").alias("recipe_name")
    )


def match_recipe_by_type_size(pairs: DataFrame, recipes: DataFrame, costs: DataFrame) -> DataFrame:
    """For each (type, size): the first active recipe in catalogue order with that type (ignoring
    case) and upper-cased size, with its cost and price; unmatched pairs keep NULLs."""
    active = recipes.filter(F.col("active"))
    first = active.groupBy(F.lower(F.col("type")).alias("lt"), F.upper(F.col("size")).alias("us")).agg(
        F.min_by(F.struct(F.col("id").alias("recipe_id"), "base_price"), F.struct(*catalog_key())).alias("m")
    ).select("lt", "us", "m.recipe_id", "m.base_price")
    matched = first.join(costs, "recipe_id", "left")
    p = pairs.select("type", "size", F.lower(F.col("type")).alias("lt"), F.upper(F.col("size")).alias("us"))
    return p.join(matched, ["lt", "us"], "left").select("type", "size", "recipe_id", "cost", "base_price")


def recipe_profit(order_lines: DataFrame, recipes: DataFrame, components: DataFrame) -> DataFrame:
    """Units, revenue, ingredient cost and profit of every recipe sold, cancelled lines left out.

    Revenue is the total as stored. Lines without a known recipe share one row whose recipe, cost
    and profit are NULL, so that revenue adds up to that of all lines.
    """
    known = recipes.select(F.col("id").alias("recipe_id"), "name")
    sold = (
        order_lines.filter(F.col("status") != "cancelado")
        .groupBy("recipe_id")
        .agg(F.sum("quantity").alias("units"), F.sum("total_price").alias("revenue"))
        .join(known, "recipe_id", "left")
        .groupBy(F.when(F.col("name").isNotNull(), F.col("recipe_id")).alias("recipe_id"), "name")
        .agg(F.sum("units").cast("bigint").alias("units"), F.sum("revenue").cast("decimal(38,2)").alias("revenue"))
    )
    unit_cost = F.when(F.col("name").isNotNull(), F.coalesce(F.col("cost"), F.lit(0).cast("decimal(31,4)")))
    df = sold.join(_costs(components), "recipe_id", "left").withColumn(
        "cost", (unit_cost.cast("decimal(18,4)") * F.col("units")).cast("decimal(38,4)")
    )
    df = df.withColumn("profit", (F.col("revenue").cast("decimal(30,4)") - F.col("cost")).cast("decimal(38,4)"))
    share = divide_half_up(F.col("profit") * 100, F.col("revenue"), 4).cast("decimal(38,2)")
    return df.select("recipe_id", "name", "units", "revenue", "cost", "profit", share.alias("profit_pct"))


def recipe_status(recipes: DataFrame, components: DataFrame, lots: DataFrame) -> DataFrame:
    """Cost of every active recipe and whether one can be made now: recipe_id, cost, available."""
    return recipe_availability(recipes, components, lots, recipe_cost(recipes, components)).select("recipe_id", "cost", "available")


def changed_ingredients(old: tuple[DataFrame, DataFrame], new: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Ingredients whose price, active flag or total stock differs; each side is (ingredients, lots)."""
    def state(ingredients: DataFrame, lots: DataFrame) -> DataFrame:
        stock = on_hand(lots).withColumnRenamed("ingredient_id", "id")
        return ingredients.join(stock, "id", "left").select(
            "id", "unit_cost", "active", F.coalesce("on_hand", F.lit(0)).cast("decimal(38,2)").alias("on_hand")
        )

    return state(*old).exceptAll(state(*new)).select(F.col("id").alias("ingredient_id")).distinct()


def refresh_recipes(status: DataFrame, changed: DataFrame, recipes: DataFrame, components: DataFrame, lots: DataFrame,
                    lines: DataFrame) -> DataFrame:
    """Recalculate the recipes that use a changed ingredient and keep those whose status differs.

    status: the stored recipe_status. lines names every ingredient of a recipe, inactive ones too, so that
    one turned inactive counts. Returns recipe_id, old_cost, new_cost, old_available, new_available, margin_pct.
    """
    touched = lines.join(changed, "ingredient_id", "left_semi").select("recipe_id").distinct()
    some = recipes.join(touched, recipes["id"] == touched["recipe_id"], "left_semi")
    parts = components.join(touched, "recipe_id", "left_semi")
    fresh = recipe_status(some, parts, lots).select("recipe_id", F.col("cost").alias("new_cost"), F.col("available").alias("new_available"))
    margins = recipe_margin(some, recipe_cost(some, parts)).select("recipe_id", F.col("margin_pct").cast("decimal(38,2)").alias("margin_pct"))
    old = status.select("recipe_id", F.col("cost").alias("old_cost"), F.col("available").alias("old_available"))
    return old.join(fresh, "recipe_id").join(margins, "recipe_id").where(
        "old_cost <> new_cost OR old_available <> new_available"
    ).select(
        "recipe_id", F.col("old_cost").cast("decimal(38,4)").alias("old_cost"), F.col("new_cost").cast("decimal(38,4)").alias("new_cost"),
        "old_available", "new_available", "margin_pct",
    )
