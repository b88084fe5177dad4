"""The combined shop app: one run serves the page picked from its menu.

Menu choices: 'ventas' (sales page), 'inventario' (inventory page),
'clientes' (figures and charts on the smaller client frame) and 'empleados'
(staff page).  ``serve`` returns the chosen page; ``headline`` returns its
headline figures in long form (pagina, indicador, valor), the cards the app
shows on top of each page.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.plans import client, employee, inventory, sales
from vitrina.plans.common import Page

MENU = ("ventas", "inventario", "clientes", "empleados")


def serve(spark: SparkSession, folder: str, choice: str) -> Page:
    """The page behind one menu choice, with its default filters."""
    if choice == "ventas":
        return sales.page(spark, folder)
    if choice == "inventario":
        return inventory.page(spark, folder)
    if choice == "clientes":
        return client.reduced_page(spark, folder)
    if choice == "empleados":
        return employee.page(spark, folder)
    raise ValueError(f"unknown menu choice {choice!r}; expected one of {MENU}")


_FIGURES = {
    "ventas": (sales.kpis, ["ventas_totales", "total_ventas", "ticket_promedio"]),
    "inventario": (inventory.kpis, ["total_productos", "disponibles", "stock_total",
                                    "bajo_minimo", "precio_promedio", "valor_inventario"]),
    "clientes": (client.kpis, ["total_clientes", "membresias_activas", "promedio_puntos",
                               "total_ventas"]),
    "empleados": (employee.kpis, ["total_empleados", "activos", "duracion_promedio",
                                  "sucursales_con_personal"]),
}


def headline(spark: SparkSession, folder: str, choice: str) -> DataFrame:
    """Headline figures of one page as rows (pagina, indicador, valor)."""
    figures, names = _FIGURES[choice]
    row = figures(serve(spark, folder, choice).base())
    pairs = F.array(*[F.struct(F.lit(n).alias("indicador"), F.col(n).cast("double").alias("valor"))
                      for n in names])
    return row.select(F.lit(choice).alias("pagina"), F.inline(pairs))


def shop_app(spark: SparkSession, folder: str, choices: Sequence[str] = MENU) -> DataFrame:
    """One run of the app over the given menu choices (all four by default)."""
    out = None
    for choice in choices:
        part = headline(spark, folder, choice)
        out = part if out is None else out.unionByName(part)
    return out


# ------------------------------------------------------ reference SQL (DuckDB)


def _long(page: str, sql: str, names: Sequence[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{page}' AS pagina, '{n}' AS indicador, CAST({n} AS DOUBLE) AS valor "
        f"FROM ({sql}) k" for n in names)


SHOP_APP_SQL = " UNION ALL ".join([
    _long("ventas", sales.SALES_KPIS_SQL, _FIGURES["ventas"][1]),
    _long("inventario", inventory.INV_KPIS_SQL, _FIGURES["inventario"][1]),
    _long("clientes", client.CLIENT_KPIS_REDUCED_SQL, _FIGURES["clientes"][1]),
    _long("empleados", employee.EMP_KPIS_SQL, _FIGURES["empleados"][1]),
])
