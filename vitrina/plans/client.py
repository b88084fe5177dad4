"""Client page: a 360 view of each client.

Grain of the full frame: one row per client and each combination of its
phones, its membership periods (through its registration), its sales and each
sale's products.  An empty side gives one empty entry, so every client has at
least one row, and a sale counts once per phone, membership and product row
of its client; the totals keep that fan-out on purpose.

Loyalty points arrive as text and are read leniently (anything that is not a
plain decimal number becomes 0).  Missing labels are filled ('Sin ciudad',
'Sin país', 'No especificado', 'Sin membresía', 'Sin nivel').

A smaller frame (clients, memberships and sales only, with generic 'Sin
<column>' labels) serves the headline figures of the combined shop app.

Page defaults: registrations from 00:00:00 of the first registration day to
00:00:00 of the last one, so unregistered clients drop, and no list choice.

Scale: the walk-in client holds a large share of sales.  The sales side is
therefore joined to the per-client rows with a salted inner join (the rows of
a hot client are spread over many tasks), and clients without sales are added
back through an anti join against the distinct client ids of the sales, which
partial aggregation keeps small.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import (cents, exact_mean, from_cents, full_name, lenient_number,
                                       month_label)
from vitrina.operators.filters import Empty, instant_range, member
from vitrina.operators.joins import dealt, left_join, salted_join, tasks_for
from vitrina.operators.measures import count_by, options, top_k, with_share
from vitrina.operators.sinks import dated_name, read_csv, write_listing
from vitrina.plans.common import Page, day_bounds, empty_like, instant_bounds
from vitrina.session import shared_folder
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.tables import ShopTables, open_tables, preload, source_key

DETAIL_COLUMNS = ["id_cliente", "nombre_completo", "genero", "ciudad", "pais",
                  "fecha_registro", "estado_membresia", "nivel_fidelizacion",
                  "puntos_acumulados", "puntos_fidelizacion", "monto_venta",
                  "descuento_aplicado", "numero_telefono", "producto_descripcion"]

REDUCED_COLUMNS = ["id_cliente", "nombre_completo", "genero", "ciudad", "pais",
                   "fecha_registro", "estado_membresia", "nivel_fidelizacion",
                   "puntos_acumulados", "monto_venta", "descuento_aplicado", "fecha_venta"]

REDUCED_PAGE_COLUMNS = ["id_cliente", "nombre_completo", "genero", "pais", "ciudad",
                        "fecha_registro", "membresia_inicio", "membresia_expiracion",
                        "estado_membresia", "puntos_acumulados", "nivel_fidelizacion",
                        "fecha_ultima_compra", "monto_cliente_frecuente", "monto_venta",
                        "fecha_venta", "descuento_aplicado"]

DIRECTORY_COLUMNS = ["id_cliente", "nombre_completo", "genero", "ciudad", "pais",
                     "fecha_registro", "nivel_fidelizacion", "puntos_acumulados",
                     "estado_membresia", "monto_venta"]

# File name of the client directory download, followed by the run date.
DIRECTORY_PREFIX = "clientes_tienda_deportiva_"
# The same for the rows of the combined app's client page.
ROWS_PREFIX = "clientes_"

# Labels for missing values on the client page.
PAGE_LABELS = {"ciudad": "Sin ciudad", "pais": "Sin país", "genero": "No especificado",
               "estado_membresia": "Sin membresía", "nivel_fidelizacion": "Sin nivel"}


def _generic_label(column: str) -> str:
    """Label of the combined app for a missing value: 'Sin ' and the column name."""
    return f"Sin {column}"


def _with_sales(per_client: DataFrame, sales: DataFrame, counted: DataFrame,
                tasks: int | None) -> DataFrame:
    """Every per-client row times each of its sales rows; one empty entry when none.

    ``counted`` has the client of each sale, before anything multiplies the sales.
    The rows are dealt over ``tasks`` tasks, so each can sort its own in memory.
    """
    matched = salted_join(sales, per_client, "id_cliente", "inner", counted=counted, tasks=tasks,
                          multiplies=True)
    buyers = counted.select("id_cliente").distinct()
    idle = dealt(per_client.join(buyers, "id_cliente", "left_anti"), tasks, "id_cliente")
    for field in sales.schema.fields:
        if field.name != "id_cliente":
            idle = idle.withColumn(field.name, F.lit(None).cast(field.dataType))
    return matched.unionByName(idle)


def client_frame(tables: ShopTables) -> DataFrame:
    """The lazy full client frame (module docstring), plus fecha_ultima_compra."""
    preload(tables, "cliente", "telefono_cliente", "historial_membresia", "venta", "producto")
    clients = tables.cliente.select(
        "id_cliente",
        full_name("nombre", "apellido_paterno", "apellido_materno").alias("nombre_completo"),
        "genero", "ciudad", "pais", "fecha_registro", "id_cliente_registrado",
        F.col("nivel").alias("nivel_fidelizacion"),
        lenient_number("puntos_acumulados").alias("puntos_acumulados"),
        lenient_number("puntos_fidelizacion").alias("puntos_fidelizacion"),
        "fecha_ultima_compra")
    phones = tables.telefono_cliente.select("id_cliente", "numero_telefono")
    memberships = tables.historial_membresia.select(
        "id_cliente_registrado", F.col("estado").alias("estado_membresia"))
    # memberships first, phones last: the per-client rows then come out
    # partitioned by client id, the key of the sales join and the anti join
    per_client = (left_join(clients, memberships, "id_cliente_registrado")
                  .join(phones, "id_cliente", "left"))
    sales = tables.venta.filter(F.col("id_cliente").isNotNull()).select(
        "id_venta", "id_cliente", F.col("monto_total").alias("monto_venta"),
        "descuento_aplicado")
    products = tables.producto.select("id_venta",
                                      F.col("descripcion").alias("producto_descripcion"))
    items = sales.join(products.hint("merge"), "id_venta", "left").drop("id_venta")
    frame = _with_sales(per_client, items, sales.select("id_cliente"),
                        tasks_for(tables.venta, tables.producto))
    return frame.select(
        "id_cliente", "nombre_completo",
        F.coalesce(F.col("genero"), F.lit(PAGE_LABELS["genero"])).alias("genero"),
        F.coalesce(F.col("ciudad"), F.lit(PAGE_LABELS["ciudad"])).alias("ciudad"),
        F.coalesce(F.col("pais"), F.lit(PAGE_LABELS["pais"])).alias("pais"),
        "fecha_registro",
        F.coalesce(F.col("estado_membresia"),
                   F.lit(PAGE_LABELS["estado_membresia"])).alias("estado_membresia"),
        F.coalesce(F.col("nivel_fidelizacion"),
                   F.lit(PAGE_LABELS["nivel_fidelizacion"])).alias("nivel_fidelizacion"),
        "puntos_acumulados", "puntos_fidelizacion",
        F.coalesce(F.col("monto_venta"), F.lit(0.0)).alias("monto_venta"),
        F.coalesce(F.col("descuento_aplicado"), F.lit(0.0)).alias("descuento_aplicado"),
        "numero_telefono", "producto_descripcion", "fecha_ultima_compra")


def reduced_frame(tables: ShopTables) -> DataFrame:
    """Clients times memberships times sales, with generic missing-value labels."""
    return reduced_page_frame(tables).select(*REDUCED_COLUMNS)


def reduced_page_frame(tables: ShopTables) -> DataFrame:
    """The smaller frame with the dates of the membership, the last purchase and the frequent-buyer amount."""
    preload(tables, "cliente", "historial_membresia", "venta")
    clients = tables.cliente.select(
        "id_cliente",
        full_name("nombre", "apellido_paterno", "apellido_materno").alias("nombre_completo"),
        "genero", "ciudad", "pais", "fecha_registro", "id_cliente_registrado",
        F.col("nivel").alias("nivel_fidelizacion"),
        lenient_number("puntos_acumulados").alias("puntos_acumulados"), "fecha_ultima_compra",
        F.coalesce("monto_frecuente", F.lit(0.0)).alias("monto_cliente_frecuente"))
    memberships = tables.historial_membresia.select(
        "id_cliente_registrado", F.col("estado").alias("estado_membresia"),
        F.col("fecha_inicio").alias("membresia_inicio"),
        F.col("fecha_expiracion").alias("membresia_expiracion"))
    per_client = left_join(clients, memberships, "id_cliente_registrado")
    sales = tables.venta.filter(F.col("id_cliente").isNotNull()).select(
        "id_cliente", F.col("monto_total").alias("monto_venta"), "descuento_aplicado",
        "fecha_venta")
    frame = _with_sales(per_client, sales, sales.select("id_cliente"), tasks_for(tables.venta))
    labelled = [F.coalesce(F.col(c), F.lit(_generic_label(c))).alias(c)
                for c in ("genero", "ciudad", "pais", "estado_membresia", "nivel_fidelizacion")]
    return frame.select(
        "id_cliente", "nombre_completo", *labelled[:3], "fecha_registro", *labelled[3:],
        "puntos_acumulados",
        F.coalesce(F.col("monto_venta"), F.lit(0.0)).alias("monto_venta"),
        F.coalesce(F.col("descuento_aplicado"), F.lit(0.0)).alias("descuento_aplicado"),
        "fecha_venta", "membresia_inicio", "membresia_expiracion", "fecha_ultima_compra",
        "monto_cliente_frecuente")


def detail_snapshot(spark: SparkSession, folder: str,
                    store: SnapshotStore = SNAPSHOTS) -> DataFrame:
    """The full client frame written once as a table and reused by the page results."""
    return store.frame(spark, "client_detail", source_key(folder),
                       lambda: client_frame(open_tables(spark, folder)),
                       cluster_by="fecha_registro")


def reduced_snapshot(spark: SparkSession, folder: str,
                     store: SnapshotStore = SNAPSHOTS) -> DataFrame:
    """The smaller client frame written once as a table and reused."""
    return store.frame(spark, "client_detail_reduced", source_key(folder),
                       lambda: reduced_page_frame(open_tables(spark, folder)))


def filter_rows(detail: DataFrame, first: dt.date | None, last: dt.date | None,
                cities: Sequence[str] | None = None, genders: Sequence[str] | None = None,
                levels: Sequence[str] | None = None,
                states: Sequence[str] | None = None) -> DataFrame:
    """Registrations from first 00:00 to last 00:00; empty lists remove nothing."""
    if first is None or last is None:
        return empty_like(detail)
    rows = instant_range(detail, "fecha_registro", first, last)
    for column, chosen in (("ciudad", cities), ("genero", genders),
                           ("nivel_fidelizacion", levels), ("estado_membresia", states)):
        rows = member(rows, column, chosen, Empty.ALL)
    return rows


# ---------------------------------------------------------------- results


# The client's own fields: equal on all of a client's rows of the frame.
CLIENT_FIELDS = ["nombre_completo", "genero", "ciudad", "pais", "fecha_registro",
                 "nivel_fidelizacion", "puntos_acumulados", "puntos_fidelizacion",
                 "fecha_ultima_compra"]


def client_summary(rows: DataFrame) -> DataFrame:
    """One row per client of the given frame rows.

    Holds the client's own fields, how many rows the client has (its fan-out
    over phones, memberships, sales and products), whether any row has an
    active membership, the sums of sale amounts and discounts over its rows
    (in cents), and one (membership state, sale amount) pair picked from its
    rows: the smallest, so the same input always gives the same pick.

    Every result of the client page is a question about clients, so they all
    start here: the fan-out is reduced once, with partial aggregation per
    task, instead of once per result.  Texts are keys in that first step, as
    Spark sorts all rows of a task to find the largest text of each group.
    """
    fields = [c for c in CLIENT_FIELDS if c in rows.columns]
    states = rows.groupBy("id_cliente", *fields, "estado_membresia").agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum(cents("monto_venta")).alias("ventas_c"),
        F.sum(cents("descuento_aplicado")).alias("descuentos_c"),
        F.min("monto_venta").alias("monto_venta"))
    return states.groupBy("id_cliente").agg(
        *[F.max(c).alias(c) for c in fields],
        F.sum("filas").alias("filas"),
        F.max(F.when(F.col("estado_membresia") == "Activa", 1).otherwise(0)).alias("activa"),
        F.sum("ventas_c").alias("ventas_c"),
        F.sum("descuentos_c").alias("descuentos_c"),
        F.min(F.struct("estado_membresia", "monto_venta")).alias("_pick"))


def kpis(clients: DataFrame) -> DataFrame:
    """Clients, clients with an active membership, mean points per client, sales.

    ``clients`` is a :func:`client_summary`; sales add up every row, so a sale
    counts once per phone, membership and product row of its client.
    """
    return clients.agg(
        F.count(F.lit(1)).alias("total_clientes"),
        F.coalesce(F.sum("activa"), F.lit(0)).cast("long").alias("membresias_activas"),
        exact_mean("puntos_acumulados").alias("promedio_puntos"),
        from_cents(F.coalesce(F.sum("ventas_c"), F.lit(0))).alias("total_ventas"))


def by_city(clients: DataFrame, k: int = 10) -> DataFrame:
    """The k cities with the most clients."""
    return top_k(count_by(clients, ["ciudad"], "clientes"), k, "clientes", "ciudad")


def by_level(clients: DataFrame) -> DataFrame:
    """Clients and share per loyalty level."""
    return with_share(count_by(clients, ["nivel_fidelizacion"], "clientes"), "clientes")


def by_gender(clients: DataFrame) -> DataFrame:
    """Clients per gender label."""
    return count_by(clients, ["genero"], "clientes")


def registrations_month(clients: DataFrame) -> DataFrame:
    """Clients registered per month."""
    dated = clients.filter(F.col("fecha_registro").isNotNull()).withColumn(
        "mes_anio", month_label("fecha_registro"))
    return count_by(dated, ["mes_anio"], "clientes")


def top_by_purchases(clients: DataFrame, k: int = 10) -> DataFrame:
    """The k named clients with the most rows (fan-out counts, no sale counts 1), with points."""
    named = clients.filter(F.col("nombre_completo").isNotNull()).select(
        "id_cliente", "nombre_completo", "ciudad", F.col("filas").alias("num_compras"),
        F.col("puntos_acumulados").alias("puntos"))
    return top_k(named, k, "num_compras", "id_cliente")


def best_buyers(clients: DataFrame, k: int = 10) -> DataFrame:
    """The k named clients with the largest sales total over their rows, with discounts."""
    named = clients.filter(F.col("nombre_completo").isNotNull()).select(
        "id_cliente", "nombre_completo", "nivel_fidelizacion",
        from_cents(F.coalesce("ventas_c", F.lit(0))).alias("total_compras"),
        from_cents(F.coalesce("descuentos_c", F.lit(0))).alias("descuentos"))
    return top_k(named, k, "total_compras", "id_cliente")


def points_ranking(clients: DataFrame, k: int = 15) -> DataFrame:
    """The k named clients with the most loyalty points, with their last purchase date."""
    named = clients.filter(F.col("nombre_completo").isNotNull())
    ranked = top_k(named, k, "puntos_acumulados", "id_cliente")
    return ranked.select(
        "id_cliente", "nombre_completo", "nivel_fidelizacion", "puntos_acumulados",
        "puntos_fidelizacion",
        F.coalesce(F.date_format("fecha_ultima_compra", "yyyy-MM-dd"), F.lit("N/A"))
        .alias("ultima_compra"))


def city_summary(clients: DataFrame, k: int = 15) -> DataFrame:
    """The k cities with the most clients, with sales and mean points over the rows.

    The mean weighs each client by its number of rows (an exact decimal sum of
    points times rows over the rows' count).
    """
    weighted = F.col("puntos_acumulados").cast("decimal(38,6)") * F.col("filas")
    grouped = clients.filter(F.col("ciudad").isNotNull()).groupBy("ciudad").agg(
        F.count(F.lit(1)).alias("total_clientes"),
        from_cents(F.coalesce(F.sum("ventas_c"), F.lit(0))).alias("ventas_totales"),
        F.try_divide(F.sum(weighted).cast("double"), F.sum("filas")).cast("double")
        .alias("puntos_promedio"))
    return top_k(grouped, k, "total_clientes", "ciudad")


def directory(clients: DataFrame) -> DataFrame:
    """One listing row per client, state and sale amount from the client's picked row."""
    return clients.select(
        "*", F.col("_pick.estado_membresia").alias("estado_membresia"),
        F.col("_pick.monto_venta").alias("monto_venta")).select(*DIRECTORY_COLUMNS)


def write_directory(clients: DataFrame, folder: str, day: dt.date | None = None) -> str:
    """Write the directory as a CSV folder named with the run date; returns its path."""
    return write_listing(directory(clients), folder, dated_name(DIRECTORY_PREFIX, day))


def charts(clients: DataFrame, k: int = 10) -> DataFrame:
    """All charts of the combined app's client page in one table, with its top clients.

    One pass over the clients counts them by city, level, gender and registration month;
    of the cities only the k largest stay.  The k named clients with the most rows follow.
    """
    keys = {"ciudad": F.col("ciudad"), "nivel": F.col("nivel_fidelizacion"), "genero": F.col("genero"),
            "mes": month_label("fecha_registro")}
    counts = count_by(clients.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("resultado"), key.alias("clave")) for name, key in keys.items()]))),
        ["resultado", "clave"], "cantidad")
    place = F.row_number().over(Window.partitionBy("resultado").orderBy(F.desc("cantidad"), "clave"))
    nothing = [F.lit(None).cast("string").alias("nombre_completo"), F.lit(None).cast("string").alias("ciudad"),
               F.lit(None).cast("double").alias("puntos")]
    shown = (counts.withColumn("_place", place).filter((F.col("resultado") != "ciudad") | (F.col("_place") <= k))
             .select("resultado", "clave", "cantidad", *nothing))
    return shown.unionByName(top_by_purchases(clients, k).select(
        F.lit("cliente").alias("resultado"), F.col("id_cliente").cast("string").alias("clave"),
        F.col("num_compras").alias("cantidad"), "nombre_completo", "ciudad", "puntos"))


def write_rows(rows: DataFrame, folder: str, day: dt.date | None = None) -> str:
    """Write the combined app's page rows as a CSV folder named with the run date; returns its path."""
    return write_listing(rows.select(*REDUCED_PAGE_COLUMNS), folder, dated_name(ROWS_PREFIX, day))


def by_city_approx(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct clients per city (every city), with bounded memory per group.

    HyperLogLog++ sketches merge across tasks; the standard error is about
    ``relative_error``, so 5 % is several standard errors away.
    """
    return (rows.filter(F.col("ciudad").isNotNull()).groupBy("ciudad")
            .agg(F.greatest(F.approx_count_distinct("id_cliente", relative_error), F.lit(1))
                 .alias("clientes")))


def count_approx(rows: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct clients and clients with an active membership."""
    active = F.when(F.col("estado_membresia") == "Activa", F.col("id_cliente"))
    return rows.agg(F.approx_count_distinct("id_cliente", relative_error).alias("clientes"),
                    F.approx_count_distinct(active, relative_error).alias("activos"))


def choice_options(tables: ShopTables) -> DataFrame:
    """Filter choices present in the frame, read from clients and memberships only.

    Every client appears in the full frame, so its city, gender and level
    choices are those of the client table; membership states are those of the
    client-membership join.  Neither needs the phone and sales fan-out.
    """
    clients = tables.cliente.select(
        F.coalesce("ciudad", F.lit(PAGE_LABELS["ciudad"])).alias("ciudad"),
        F.coalesce("genero", F.lit(PAGE_LABELS["genero"])).alias("genero"),
        F.coalesce("nivel", F.lit(PAGE_LABELS["nivel_fidelizacion"])).alias("nivel"),
        "id_cliente_registrado")
    memberships = tables.historial_membresia.select("id_cliente_registrado", "estado")
    states = (clients.select("id_cliente_registrado")
              .join(memberships, "id_cliente_registrado", "left")
              .select(F.coalesce("estado", F.lit(PAGE_LABELS["estado_membresia"]))
                      .alias("estado")))
    return (options(clients, {"ciudad": "ciudad", "genero": "genero", "nivel": "nivel"})
            .unionByName(options(states, {"estado": "estado"})))


RESULTS = {
    "client_kpis": kpis,
    "client_by_city": by_city,
    "client_by_level": by_level,
    "client_by_gender": by_gender,
    "client_registrations_month": registrations_month,
    "client_top_by_purchases": top_by_purchases,
    "client_best_buyers": best_buyers,
    "client_points_ranking": points_ranking,
    "client_city_summary": city_summary,
    "client_directory": directory,
}


def page(spark: SparkSession, folder: str, first: dt.date | None = None,
         last: dt.date | None = None, store: SnapshotStore = SNAPSHOTS, **choices) -> Page:
    """The client page job: snapshot, default (or given) choices, results.

    The results come from the per-client summary of the page rows, written
    once as a small snapshot (keyed by the frame snapshot and the choices).
    """
    detail = detail_snapshot(spark, folder, store)
    lo, hi = day_bounds(detail, "fecha_registro")
    rows = filter_rows(detail, first or lo, last or hi, **choices)
    key = (store.version(spark, "client_detail", source_key(folder)), first or lo, last or hi,
           tuple(sorted((k, tuple(v) if v is not None else None) for k, v in choices.items())))

    def summary() -> DataFrame:
        return store.frame(spark, "client_summary", key, lambda: client_summary(rows))

    return Page(rows, dict(RESULTS), {"first": lo, "last": hi, "detail": detail},
                basis=summary)


def reduced_page(spark: SparkSession, folder: str, first: dt.date | None = None,
                 last: dt.date | None = None, store: SnapshotStore = SNAPSHOTS, **choices) -> Page:
    """The client page of the combined app: the smaller frame, the user's choices, figures and charts.

    Both results come from one summary of the rows per client, written once.
    """
    detail = reduced_snapshot(spark, folder, store)
    lo, hi = day_bounds(detail, "fecha_registro")
    rows = filter_rows(detail, first or lo, last or hi, **choices)
    key = (store.version(spark, "client_detail_reduced", source_key(folder)), first or lo, last or hi,
           tuple(sorted((k, tuple(v) if v is not None else None) for k, v in choices.items())))

    def summary() -> DataFrame:
        return store.frame(spark, "client_summary_reduced", key, lambda: client_summary(rows))

    return Page(rows, {"client_kpis_reduced": kpis, "client_charts_reduced": charts},
                {"first": lo, "last": hi, "detail": detail}, basis=summary)


# ------------------------------------------------- jobs by name (spark, folder)


def client_detail(spark: SparkSession, folder: str) -> DataFrame:
    """The full client frame."""
    return detail_snapshot(spark, folder).select(*DETAIL_COLUMNS)


def client_detail_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """The smaller client frame of the combined app."""
    return reduced_snapshot(spark, folder).select(*REDUCED_COLUMNS)


def client_page(spark: SparkSession, folder: str) -> DataFrame:
    """The client frame rows kept by the page defaults."""
    return page(spark, folder).rows.select(*DETAIL_COLUMNS)


def client_filtered(spark: SparkSession, folder: str) -> DataFrame:
    """An example user choice: 2023-2024 registrations, two genders, top levels."""
    return filter_rows(detail_snapshot(spark, folder), dt.date(2023, 1, 1),
                       dt.date(2024, 12, 31), genders=["F", "M"],
                       levels=["Oro", "Platino", "Sin nivel"],
                       states=["Activa", "Sin membresía"]).select(*DETAIL_COLUMNS)


def client_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest and latest registration instant."""
    return instant_bounds(open_tables(spark, folder).cliente, "fecha_registro")


def client_options(spark: SparkSession, folder: str) -> DataFrame:
    """Cities, genders, levels and membership states present."""
    return choice_options(open_tables(spark, folder))


def client_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures of the client page."""
    return page(spark, folder).result("client_kpis")


def client_kpis_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Headline client figures on the smaller frame."""
    return reduced_page(spark, folder).result("client_kpis_reduced")


def client_page_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """The smaller frame's rows kept by the page defaults."""
    return reduced_page(spark, folder).rows.select(*REDUCED_PAGE_COLUMNS)


def client_charts_reduced(spark: SparkSession, folder: str) -> DataFrame:
    """Charts and top clients of the combined app's client page."""
    return reduced_page(spark, folder).result("client_charts_reduced")


def client_count_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated client counts on the client page."""
    return count_approx(page(spark, folder).rows)


def client_by_city(spark: SparkSession, folder: str) -> DataFrame:
    """Ten cities with the most clients on the page."""
    return page(spark, folder).result("client_by_city")


def client_by_city_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct clients per city on the page."""
    return by_city_approx(page(spark, folder).rows)


def client_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Clients and share per loyalty level on the page."""
    return page(spark, folder).result("client_by_level")


def client_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Clients per gender on the page."""
    return page(spark, folder).result("client_by_gender")


def client_registrations_month(spark: SparkSession, folder: str) -> DataFrame:
    """Clients registered per month on the page."""
    return page(spark, folder).result("client_registrations_month")


def client_top_by_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Ten clients with the most purchase rows on the page."""
    return page(spark, folder).result("client_top_by_purchases")


def client_best_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Ten clients with the highest purchases on the page."""
    return page(spark, folder).result("client_best_buyers")


def client_points_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen clients with the most points on the page."""
    return page(spark, folder).result("client_points_ranking")


def client_city_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Fifteen cities with the most clients on the page."""
    return page(spark, folder).result("client_city_summary")


def client_directory(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the dated directory CSV (in the shared folder by default) and read it back."""
    target = out or f"{shared_folder(spark)}/exports/clientes-{uuid.uuid4().hex}"
    clients = page(spark, folder).base()
    path = write_directory(clients, target)
    return read_csv(spark, path, directory(clients).schema)


# ------------------------------------------------------ reference SQL (DuckDB)

_POINTS_SQL = ("CASE WHEN regexp_full_match({c}, '\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)\\s*') "
               "THEN CAST(trim({c}) AS DOUBLE) ELSE 0.0 END")

CLIENT_PAGE_CTE = f"""
WITH clients AS (
  SELECT id_cliente,
         nombre || ' ' || apellido_paterno || ' ' || apellido_materno AS nombre_completo,
         genero, ciudad, pais, fecha_registro, id_cliente_registrado,
         nivel AS nivel_fidelizacion,
         {_POINTS_SQL.format(c='puntos_acumulados')} AS puntos_acumulados,
         {_POINTS_SQL.format(c='puntos_fidelizacion')} AS puntos_fidelizacion,
         fecha_ultima_compra
  FROM cliente
),
detail AS (
  SELECT c.id_cliente, c.nombre_completo,
         coalesce(c.genero, 'No especificado') AS genero,
         coalesce(c.ciudad, 'Sin ciudad') AS ciudad,
         coalesce(c.pais, 'Sin país') AS pais,
         c.fecha_registro,
         coalesce(h.estado, 'Sin membresía') AS estado_membresia,
         coalesce(c.nivel_fidelizacion, 'Sin nivel') AS nivel_fidelizacion,
         c.puntos_acumulados, c.puntos_fidelizacion,
         coalesce(v.monto_total, 0.0) AS monto_venta,
         coalesce(v.descuento_aplicado, 0.0) AS descuento_aplicado,
         t.numero_telefono, p.descripcion AS producto_descripcion, c.fecha_ultima_compra
  FROM clients c
  LEFT JOIN telefono_cliente t ON t.id_cliente = c.id_cliente
  LEFT JOIN historial_membresia h ON h.id_cliente_registrado = c.id_cliente_registrado
  LEFT JOIN venta v ON v.id_cliente = c.id_cliente
  LEFT JOIN producto p ON p.id_venta = v.id_venta
),
bounds AS (
  SELECT CAST(CAST(min(fecha_registro) AS DATE) AS TIMESTAMP) AS t0,
         CAST(CAST(max(fecha_registro) AS DATE) AS TIMESTAMP) AS t1
  FROM cliente
),
page AS (SELECT detail.* FROM detail, bounds WHERE fecha_registro >= t0 AND fecha_registro <= t1)
"""

CLIENT_REDUCED_CTE = f"""
WITH reduced AS (
  SELECT c.id_cliente,
         c.nombre || ' ' || c.apellido_paterno || ' ' || c.apellido_materno AS nombre_completo,
         coalesce(c.genero, 'Sin genero') AS genero,
         coalesce(c.ciudad, 'Sin ciudad') AS ciudad,
         coalesce(c.pais, 'Sin pais') AS pais,
         c.fecha_registro,
         coalesce(h.estado, 'Sin estado_membresia') AS estado_membresia,
         coalesce(c.nivel, 'Sin nivel_fidelizacion') AS nivel_fidelizacion,
         {_POINTS_SQL.format(c='c.puntos_acumulados')} AS puntos_acumulados,
         coalesce(v.monto_total, 0.0) AS monto_venta,
         coalesce(v.descuento_aplicado, 0.0) AS descuento_aplicado,
         v.fecha_venta, h.fecha_inicio AS membresia_inicio,
         h.fecha_expiracion AS membresia_expiracion, c.fecha_ultima_compra,
         coalesce(c.monto_frecuente, 0.0) AS monto_cliente_frecuente
  FROM cliente c
  LEFT JOIN historial_membresia h ON h.id_cliente_registrado = c.id_cliente_registrado
  LEFT JOIN venta v ON v.id_cliente = c.id_cliente
),
bounds AS (
  SELECT CAST(CAST(min(fecha_registro) AS DATE) AS TIMESTAMP) AS t0,
         CAST(CAST(max(fecha_registro) AS DATE) AS TIMESTAMP) AS t1
  FROM cliente
),
page AS (SELECT reduced.* FROM reduced, bounds WHERE fecha_registro >= t0 AND fecha_registro <= t1)
"""

_KPIS_SQL = """
, per_client AS (
  SELECT id_cliente, max(puntos_acumulados) AS p,
         max(CASE WHEN estado_membresia = 'Activa' THEN 1 ELSE 0 END) AS a,
         sum(CAST(monto_venta AS DECIMAL(18,2))) AS s
  FROM page GROUP BY id_cliente
)
SELECT count(*) AS total_clientes, CAST(coalesce(sum(a), 0) AS BIGINT) AS membresias_activas,
       CAST(sum(CAST(p AS DECIMAL(38,6))) AS DOUBLE) / nullif(count(p), 0) AS promedio_puntos,
       CAST(coalesce(sum(s), 0) AS DOUBLE) AS total_ventas
FROM per_client
"""

_COLS = ", ".join(DETAIL_COLUMNS)
CLIENT_DETAIL_SQL = CLIENT_PAGE_CTE + f"SELECT {_COLS} FROM detail"
CLIENT_DETAIL_REDUCED_SQL = CLIENT_REDUCED_CTE + f"SELECT {', '.join(REDUCED_COLUMNS)} FROM reduced"
CLIENT_PAGE_REDUCED_SQL = CLIENT_REDUCED_CTE + f"SELECT {', '.join(REDUCED_PAGE_COLUMNS)} FROM page"
CLIENT_CHARTS_REDUCED_SQL = CLIENT_REDUCED_CTE + """
, keys AS (
  SELECT 'ciudad' AS resultado, ciudad AS clave, id_cliente FROM page
  UNION ALL SELECT 'nivel', nivel_fidelizacion, id_cliente FROM page
  UNION ALL SELECT 'genero', genero, id_cliente FROM page
  UNION ALL SELECT 'mes', strftime(fecha_registro, '%Y-%m'), id_cliente FROM page
),
counts AS (SELECT resultado, clave, count(DISTINCT id_cliente) AS cantidad FROM keys GROUP BY ALL),
cities AS (SELECT * FROM counts WHERE resultado = 'ciudad' ORDER BY cantidad DESC, clave LIMIT 10),
top AS (SELECT id_cliente, nombre_completo, ciudad, count(*) AS n, max(puntos_acumulados) AS p
        FROM page WHERE nombre_completo IS NOT NULL GROUP BY id_cliente, nombre_completo, ciudad
        ORDER BY n DESC, id_cliente LIMIT 10)
SELECT *, NULL::VARCHAR AS nombre_completo, NULL::VARCHAR AS ciudad, NULL::DOUBLE AS puntos
FROM (SELECT * FROM counts WHERE resultado <> 'ciudad' UNION ALL SELECT * FROM cities)
UNION ALL SELECT 'cliente', id_cliente::VARCHAR, n, nombre_completo, ciudad, p FROM top
"""
CLIENT_PAGE_SQL = CLIENT_PAGE_CTE + f"SELECT {_COLS} FROM page"
CLIENT_FILTERED_SQL = CLIENT_PAGE_CTE + f"""
SELECT {_COLS} FROM detail
WHERE fecha_registro >= TIMESTAMP '2023-01-01 00:00:00'
  AND fecha_registro <= TIMESTAMP '2024-12-31 00:00:00'
  AND genero IN ('F', 'M') AND nivel_fidelizacion IN ('Oro', 'Platino', 'Sin nivel')
  AND estado_membresia IN ('Activa', 'Sin membresía')
"""
CLIENT_BOUNDS_SQL = """
SELECT min(fecha_registro) AS fecha_min, max(fecha_registro) AS fecha_max FROM cliente
"""
CLIENT_OPTIONS_SQL = """
SELECT DISTINCT campo, valor FROM (
  SELECT 'ciudad' AS campo, coalesce(ciudad, 'Sin ciudad') AS valor FROM cliente
  UNION ALL SELECT 'genero', coalesce(genero, 'No especificado') FROM cliente
  UNION ALL SELECT 'nivel', coalesce(nivel, 'Sin nivel') FROM cliente
  UNION ALL SELECT 'estado', coalesce(h.estado, 'Sin membresía')
            FROM cliente c LEFT JOIN historial_membresia h
              ON h.id_cliente_registrado = c.id_cliente_registrado
)
"""
CLIENT_KPIS_SQL = CLIENT_PAGE_CTE + _KPIS_SQL
CLIENT_KPIS_REDUCED_SQL = CLIENT_REDUCED_CTE + _KPIS_SQL
CLIENT_BY_CITY_SQL = CLIENT_PAGE_CTE + """
SELECT ciudad, count(DISTINCT id_cliente) AS clientes FROM page GROUP BY ciudad
ORDER BY clientes DESC, ciudad LIMIT 10
"""
CLIENT_BY_LEVEL_SQL = CLIENT_PAGE_CTE + """
, g AS (SELECT nivel_fidelizacion, count(DISTINCT id_cliente) AS clientes
        FROM page GROUP BY nivel_fidelizacion)
SELECT nivel_fidelizacion, clientes,
       CASE WHEN sum(clientes) OVER () <> 0
            THEN CAST(clientes AS DOUBLE) / sum(clientes) OVER () END AS share
FROM g
"""
CLIENT_BY_GENDER_SQL = CLIENT_PAGE_CTE + """
SELECT genero, count(DISTINCT id_cliente) AS clientes FROM page GROUP BY genero
"""
CLIENT_REGISTRATIONS_MONTH_SQL = CLIENT_PAGE_CTE + """
SELECT strftime(fecha_registro, '%Y-%m') AS mes_anio, count(DISTINCT id_cliente) AS clientes
FROM page WHERE fecha_registro IS NOT NULL GROUP BY 1
"""
CLIENT_TOP_BY_PURCHASES_SQL = CLIENT_PAGE_CTE + """
SELECT id_cliente, nombre_completo, ciudad, count(*) AS num_compras,
       max(puntos_acumulados) AS puntos
FROM page WHERE nombre_completo IS NOT NULL
GROUP BY id_cliente, nombre_completo, ciudad
ORDER BY num_compras DESC, id_cliente LIMIT 10
"""
CLIENT_BEST_BUYERS_SQL = CLIENT_PAGE_CTE + """
SELECT id_cliente, nombre_completo, nivel_fidelizacion,
       CAST(sum(CAST(monto_venta AS DECIMAL(18,2))) AS DOUBLE) AS total_compras,
       CAST(sum(CAST(descuento_aplicado AS DECIMAL(18,2))) AS DOUBLE) AS descuentos
FROM page WHERE nombre_completo IS NOT NULL
GROUP BY id_cliente, nombre_completo, nivel_fidelizacion
ORDER BY sum(CAST(monto_venta AS DECIMAL(18,2))) DESC, id_cliente LIMIT 10
"""
CLIENT_POINTS_RANKING_SQL = CLIENT_PAGE_CTE + """
SELECT id_cliente, nombre_completo, nivel_fidelizacion,
       max(puntos_acumulados) AS puntos_acumulados,
       max(puntos_fidelizacion) AS puntos_fidelizacion,
       coalesce(strftime(max(fecha_ultima_compra), '%Y-%m-%d'), 'N/A') AS ultima_compra
FROM page WHERE nombre_completo IS NOT NULL
GROUP BY id_cliente, nombre_completo, nivel_fidelizacion
ORDER BY puntos_acumulados DESC, id_cliente LIMIT 15
"""
CLIENT_CITY_SUMMARY_SQL = CLIENT_PAGE_CTE + """
SELECT ciudad, count(DISTINCT id_cliente) AS total_clientes,
       CAST(sum(CAST(monto_venta AS DECIMAL(18,2))) AS DOUBLE) AS ventas_totales,
       CAST(sum(CAST(puntos_acumulados AS DECIMAL(38,6))) AS DOUBLE)
         / nullif(count(puntos_acumulados), 0) AS puntos_promedio
FROM page GROUP BY ciudad
ORDER BY total_clientes DESC, ciudad LIMIT 15
"""
