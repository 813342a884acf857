"""Category hierarchy: full paths, and sales rolled up from subcategories to departments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.arithmetic import cast_amount, sum_or_zero
from tillhouse.model import CATEGORIES
from tillhouse.operators.hierarchy import ancestors
from tillhouse.sales import Sales, line_value, order_month
from tillhouse.sources.warehouse import DEFAULT_PARTITION, Warehouse

PATH_SEPARATOR = " > "
MAX_CATEGORY_DEPTH = 3


def category_paths(categories: DataFrame) -> DataFrame:
    """Return each category's root, computed level and path; all null if an ancestor is missing or there is a cycle.

    A category is ``valido`` if it has a root and its computed level matches its declared level, within the maximum depth.
    """
    ancestor_lookup = categories.select(
        F.col("id_categoria").alias("ancestor"),
        "nome",
        F.col("id_categoria_pai").isNull().alias("is_root"),
    )
    path_from_root = F.sort_array(F.collect_list(F.struct("steps", "nome")), asc=False)
    paths = (
        _get_category_ancestors(categories)
        .join(ancestor_lookup, "ancestor")
        .groupBy("id_categoria")
        .agg(
            F.max(F.when(F.col("is_root"), F.col("ancestor"))).alias("id_raiz"),
            F.count("*").cast("int").alias("nivel"),
            F.array_join(path_from_root["nome"], PATH_SEPARATOR).alias(
                "caminho_completo"
            ),
        )
    )
    declared_levels = categories.select(
        "id_categoria", F.col("nivel").alias("declarado")
    )
    resolved = declared_levels.join(
        paths.where(F.col("id_raiz").isNotNull()), "id_categoria", "left"
    )
    is_valid = F.col("nivel").eqNullSafe(F.col("declarado")) & (
        F.col("declarado") <= MAX_CATEGORY_DEPTH
    )
    return resolved.select(
        "id_categoria", "id_raiz", "nivel", "caminho_completo", is_valid.alias("valido")
    )


def store_category_paths(warehouse: Warehouse) -> None:
    """Recompute ``caminho_completo`` in the trusted categories table if rows were added since the last refresh."""
    table = warehouse.trusted(CATEGORIES.name)
    if table.parts.keys() - {DEFAULT_PARTITION}:
        categories = table.read().drop("caminho_completo")
        paths = category_paths(categories).select("id_categoria", "caminho_completo")
        table.replace(categories.join(paths, "id_categoria"))


def category_tree_sales(sales: Sales) -> DataFrame:
    """Return monthly sales per category, including descendants; ``valor_proprio`` covers only its own products.

    Lines are pre-aggregated by category before the ancestor join, so only the aggregates fan out.
    """
    categories = sales.tables["categoria"]
    lines = sales.sold_lines("qtd_produto", "vlr_unitario")
    category_totals = sales.totals_by(
        "id_categoria",
        lines,
        [order_month()],
        qtd=F.col("qtd_produto"),
        valor=line_value(),
    )
    rolled_up = (
        category_totals.join(_get_category_ancestors(categories), "id_categoria")
        .groupBy("mes_ano", F.col("ancestor").alias("id_categoria"))
        .agg(
            sum_or_zero("qtd").alias("total_qtd"),
            cast_amount(sum_or_zero("valor")).alias("total_valor"),
            cast_amount(sum_or_zero(F.when(F.col("steps") == 0, F.col("valor")))).alias(
                "valor_proprio"
            ),
        )
    )
    with_names = rolled_up.join(
        categories.select("id_categoria", "nome"), "id_categoria"
    )
    return with_names.select(
        "mes_ano", "id_categoria", "nome", "total_qtd", "total_valor", "valor_proprio"
    )


def _get_category_ancestors(categories: DataFrame) -> DataFrame:
    return ancestors(categories, "id_categoria", "id_categoria_pai")
