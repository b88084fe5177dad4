"""Staff page: employees with their branch, shift, state and contract length.

The page keeps the employees whose branch name, shift and state are each in
the user's lists.  An empty list keeps no row and a null never matches, so by
default (every branch of the branch table, the three shifts and the four
states) employees without a known branch, shift or state drop.  Matching is
exact: 'ACTIVO' or 'Activo ' is not 'Activo'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.columns import full_name, round_half_up_ratio
from vitrina.operators.filters import Empty, member, regex_search
from vitrina.operators.measures import count_by, ranked_top, with_position, with_share
from vitrina.plans.common import Page
from vitrina.sources.tables import open_tables

COLUMNS = ["id_empleado", "empleado", "nombre_sucursal", "nombre_turno", "nombre_estado",
           "fecha_inicio_contrato", "fecha_fin_contrato", "duracion_contrato"]

# Shift and employment-state choices offered by the staff page, in page order.
SHIFTS = ["Mañana", "Tarde", "Noche"]
STATES = ["Activo", "Vacaciones", "Suspendido", "Retirado"]


def staff_frame(tables: ShopTables) -> DataFrame:
    """Employees with their branch name and contract length in days."""
    branches = tables.sucursal.select("id_sucursal", "nombre_sucursal")
    staff = tables.empleado.join(branches, "id_sucursal", "left")
    return staff.select(
        "id_empleado", full_name("nombre", "apellido_paterno").alias("empleado"),
        "nombre_sucursal", "nombre_turno", "nombre_estado", "fecha_inicio_contrato",
        "fecha_fin_contrato",
        F.datediff("fecha_fin_contrato", "fecha_inicio_contrato").alias("duracion_contrato"))


def filter_rows(staff: DataFrame, branches: Sequence[str] | None = None,
                shifts: Sequence[str] | None = SHIFTS,
                states: Sequence[str] | None = STATES) -> DataFrame:
    """Employees in every list; ``branches=None`` means every branch of the branch table.

    Every branch name comes from the branch table, so "every branch" is
    simply a known (non-null) branch name.
    """
    rows = member(staff, "nombre_sucursal", branches, Empty.NONE)
    rows = member(rows, "nombre_turno", shifts, Empty.NONE)
    return member(rows, "nombre_estado", states, Empty.NONE)


# ---------------------------------------------------------------- results


def kpis(rows: DataFrame) -> DataFrame:
    """Employees, active employees, mean contract days (half up, 2 decimals), branches."""
    figures = rows.agg(
        F.count(F.lit(1)).alias("total_empleados"),
        F.count_if(F.col("nombre_estado") == "Activo").alias("activos"),
        F.sum("duracion_contrato").alias("_days"),
        F.count("duracion_contrato").alias("_n"),
        F.count_distinct("nombre_sucursal").alias("sucursales_con_personal"))
    return figures.select(
        "total_empleados", "activos",
        round_half_up_ratio("_days", "_n", 2).alias("duracion_promedio"),
        "sucursales_con_personal")


def by_branch(rows: DataFrame) -> DataFrame:
    """Employees per branch."""
    return count_by(rows, ["nombre_sucursal"], "empleados")


def by_state(rows: DataFrame) -> DataFrame:
    """Employees and share per employment state."""
    return with_share(count_by(rows, ["nombre_estado"], "empleados"), "empleados")


def durations(rows: DataFrame) -> DataFrame:
    """Each employee with its contract length and place from shortest to longest."""
    order = [F.col("duracion_contrato").asc_nulls_last(), F.col("id_empleado").asc()]
    return with_position(rows, order).select("posicion", "id_empleado", "empleado",
                                             "duracion_contrato")


def search(rows: DataFrame, term: str | None) -> DataFrame:
    """Employees whose name contains a match of the regular expression."""
    return regex_search(rows, ["empleado"], term).select(*COLUMNS)


def top_branches(rows: DataFrame) -> DataFrame:
    """Three branches with the most employees, ranked."""
    return ranked_top(by_branch(rows), 3, "empleados", "nombre_sucursal")


def top_states(rows: DataFrame) -> DataFrame:
    """Three employment states with the most employees, ranked."""
    return ranked_top(count_by(rows, ["nombre_estado"], "empleados"), 3, "empleados",
                      "nombre_estado")


def top_shifts(rows: DataFrame) -> DataFrame:
    """Three shifts with the most employees, ranked."""
    return ranked_top(count_by(rows, ["nombre_turno"], "empleados"), 3, "empleados",
                      "nombre_turno")


RESULTS = {
    "emp_kpis": kpis,
    "emp_by_branch": by_branch,
    "emp_by_state": by_state,
    "emp_durations": durations,
    "emp_search": lambda rows: search(rows, ""),
    "emp_top_branches": top_branches,
    "emp_top_states": top_states,
    "emp_top_shifts": top_shifts,
}


def page(spark: SparkSession, folder: str, branches: Sequence[str] | None = None,
         shifts: Sequence[str] | None = SHIFTS, states: Sequence[str] | None = STATES) -> Page:
    """The staff page job.  The staff table is small per branch; it is read directly."""
    staff = staff_frame(open_tables(spark, folder))
    return Page(filter_rows(staff, branches, shifts, states), dict(RESULTS))


# ------------------------------------------------- jobs by name (spark, folder)


def employee_page(spark: SparkSession, folder: str) -> DataFrame:
    """The staff rows kept by the page defaults."""
    return page(spark, folder).rows.select(*COLUMNS)


def emp_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline staff figures."""
    return kpis(page(spark, folder).rows)


def emp_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Employees per branch on the page."""
    return by_branch(page(spark, folder).rows)


def emp_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Employees and share per state on the page."""
    return by_state(page(spark, folder).rows)


def emp_durations(spark: SparkSession, folder: str) -> DataFrame:
    """Contract lengths in order on the page."""
    return durations(page(spark, folder).rows)


def emp_search(spark: SparkSession, folder: str) -> DataFrame:
    """An example search: employees whose name contains 'an' (any case)."""
    return search(page(spark, folder).rows, "an")


def emp_top_branches(spark: SparkSession, folder: str) -> DataFrame:
    """Three branches with the most staff."""
    return top_branches(page(spark, folder).rows)


def emp_top_states(spark: SparkSession, folder: str) -> DataFrame:
    """Three states with the most staff."""
    return top_states(page(spark, folder).rows)


def emp_top_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Three shifts with the most staff."""
    return top_shifts(page(spark, folder).rows)


# ------------------------------------------------------ reference SQL (DuckDB)

EMPLOYEE_PAGE_CTE = """
WITH page AS (
  SELECT e.id_empleado, e.nombre || ' ' || e.apellido_paterno AS empleado, s.nombre_sucursal,
         e.nombre_turno, e.nombre_estado, e.fecha_inicio_contrato, e.fecha_fin_contrato,
         CAST(e.fecha_fin_contrato - e.fecha_inicio_contrato AS INTEGER) AS duracion_contrato
  FROM empleado e LEFT JOIN sucursal s ON s.id_sucursal = e.id_sucursal
  WHERE s.nombre_sucursal IN (SELECT nombre_sucursal FROM sucursal)
    AND e.nombre_turno IN ('Mañana', 'Tarde', 'Noche')
    AND e.nombre_estado IN ('Activo', 'Vacaciones', 'Suspendido', 'Retirado')
)
"""


def _ranked_sql(key: str) -> str:
    return EMPLOYEE_PAGE_CTE + f"""
SELECT CAST(row_number() OVER (ORDER BY n DESC, {key}) AS INTEGER) AS rango, {key},
       n AS empleados
FROM (SELECT {key}, count(*) AS n FROM page WHERE {key} IS NOT NULL GROUP BY {key})
ORDER BY n DESC, {key} LIMIT 3
"""


EMPLOYEE_PAGE_SQL = EMPLOYEE_PAGE_CTE + "SELECT * FROM page"
EMP_KPIS_SQL = EMPLOYEE_PAGE_CTE + """
SELECT count(*) AS total_empleados,
       count(*) FILTER (WHERE nombre_estado = 'Activo') AS activos,
       CAST(round(CAST(sum(duracion_contrato) AS DECIMAL(38,10)) / count(duracion_contrato), 2)
            AS DOUBLE) AS duracion_promedio,
       count(DISTINCT nombre_sucursal) AS sucursales_con_personal
FROM page
"""
EMP_BY_BRANCH_SQL = EMPLOYEE_PAGE_CTE + """
SELECT nombre_sucursal, count(*) AS empleados FROM page GROUP BY nombre_sucursal
"""
EMP_BY_STATE_SQL = EMPLOYEE_PAGE_CTE + """
SELECT nombre_estado, count(*) AS empleados,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM page GROUP BY nombre_estado
"""
EMP_DURATIONS_SQL = EMPLOYEE_PAGE_CTE + """
SELECT row_number() OVER (ORDER BY duracion_contrato ASC NULLS LAST, id_empleado) AS posicion,
       id_empleado, empleado, duracion_contrato
FROM page
"""
EMP_SEARCH_SQL = EMPLOYEE_PAGE_CTE + """
SELECT * FROM page WHERE regexp_matches(empleado, 'an', 'i')
"""
EMP_TOP_BRANCHES_SQL = _ranked_sql("nombre_sucursal")
EMP_TOP_STATES_SQL = _ranked_sql("nombre_estado")
EMP_TOP_SHIFTS_SQL = _ranked_sql("nombre_turno")
