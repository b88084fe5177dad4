"""How clients buy: scores, how many come back, members over time, and what promotions bring.

The jobs reduce the sales to one row per client first, with partial aggregation, so the
walk-in client with its large share of sales never meets one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.functions.columns import cents, from_cents, month_label
from vitrina.operators.measures import with_bands
from vitrina.sources.snapshot import SNAPSHOTS, SnapshotStore
from vitrina.sources.tables import ShopTables, open_tables, source_key

WORD = 64  # months that one bitmap holds


def buying_clients(tables: ShopTables) -> DataFrame:
    """Each known client with dated sales: last purchase, days since, number of sales and net amount in cents."""
    sales = tables.venta.filter(F.col("fecha_venta").isNotNull())
    latest = sales.agg(F.max("fecha_venta").alias("latest"))
    net = cents("monto_total") - F.coalesce(cents("descuento_aplicado"), F.lit(0))
    buyers = sales.filter(F.col("id_cliente").isNotNull()).groupBy("id_cliente").agg(
        F.max("fecha_venta").alias("ultima_compra"), F.count(F.lit(1)).alias("num_ventas"), F.sum(net).alias("neto_c"))
    levels = tables.cliente.select("id_cliente", F.coalesce("nivel", F.lit("Sin nivel")).alias("nivel_fidelizacion"))
    return (buyers.join(levels, "id_cliente").crossJoin(F.broadcast(latest))
            .withColumn("dias", F.date_diff(F.to_date("latest"), F.to_date("ultima_compra"))).drop("latest"))


def rfm_scores(clients: DataFrame) -> DataFrame:
    """``clients`` with scores from 1 (worst) to 5 for recency, frequency and amount.

    A score tells how many fifths of the clients are strictly worse; equal clients score the same.
    """
    scored = with_bands(clients.withColumn("_fresh", -F.col("dias")),
                        {"_fresh": "recencia", "num_ventas": "frecuencia", "neto_c": "monto"})
    return scored.select("id_cliente", "nivel_fidelizacion", "ultima_compra", "dias", "num_ventas",
                         from_cents("neto_c").alias("monto_neto"), "recencia", "frecuencia", "monto")


def purchase_months(sales: DataFrame) -> DataFrame:
    """Distinct pairs of a client's first purchase month (primero) and a month it bought in (mes).

    Months are numbers (12 times the year, plus the month from 0).  A client's months are
    collected as bits, 64 to a word, so a client travels as a few numbers.
    """
    month = F.year("fecha_venta") * 12 + F.month("fecha_venta") - 1
    dated = sales.filter(F.col("id_cliente").isNotNull() & F.col("fecha_venta").isNotNull()).select(
        "id_cliente", month.alias("mes"))
    low, high = dated.agg(F.min("mes"), F.max("mes")).first()
    if low is None:
        return dated.select(F.col("mes").alias("primero"), "mes", "id_cliente")
    place = F.col("mes") - low
    words = range((high - low) // WORD + 1)
    bits = [F.bit_or(F.when(F.floor(place / WORD) == word, F.call_function("shiftleft", F.lit(1).cast("long"), place % WORD))
                     .otherwise(F.lit(0).cast("long"))).alias(f"bits{word}") for word in words]
    clients = dated.groupBy("id_cliente").agg(F.min("mes").alias("primero"), *bits)
    months = [F.when(F.getbit(f"bits{i // WORD}", F.lit(i % WORD)) == 1, F.lit(low + i)) for i in range(high - low + 1)]
    return clients.select("primero", F.explode(F.array_compact(F.array(*months))).alias("mes"), "id_cliente")


def retention(sales: DataFrame) -> DataFrame:
    """Clients per month of first purchase and number of months since, with their share of the first month's."""
    counted = purchase_months(sales).groupBy("primero", "mes").agg(F.count(F.lit(1)).alias("clientes"))
    first = F.max(F.when(F.col("mes") == F.col("primero"), F.col("clientes"))).over(Window.partitionBy("primero"))
    label = F.format_string("%04d-%02d", F.floor(F.col("primero") / 12), F.col("primero") % 12 + 1)
    return counted.select(label.alias("cohorte"), (F.col("mes") - F.col("primero")).cast("int").alias("meses"),
                          "clientes", (F.col("clientes") / first).alias("share"))


def members_by_month(clients: DataFrame, periods: DataFrame) -> DataFrame:
    """Members on the last day of each month, and those who joined and left since the month before.

    A client's periods become the set of months at whose end it is a member, so overlapping
    periods count once; the changes follow from that set alone.
    """
    def month(day: str) -> Column:
        return F.year(day) * 12 + F.month(day) - 1

    held = periods.join(clients.filter(F.col("id_cliente_registrado").isNotNull()), "id_cliente_registrado").select(
        "id_cliente", month("fecha_inicio").alias("first"), "fecha_inicio", "fecha_expiracion",
        # the end of the last month counts only if the period reaches it
        (month("fecha_expiracion") - (F.col("fecha_expiracion") < F.last_day("fecha_expiracion")).cast("int")).alias("last"))
    bounds = held.agg(F.min("first").alias("low"), F.max("first").alias("high"))
    covered = held.crossJoin(F.broadcast(bounds)).withColumn("last", F.least("high", F.coalesce("last", "high"))).filter("first <= last")
    each = covered.groupBy("id_cliente", "high").agg(
        F.array_distinct(F.flatten(F.collect_set(F.sequence("first", "last")))).alias("now"))
    after = F.transform("now", lambda m: m + 1)

    def of_kind(kind: str, months: Column) -> Column:
        return F.transform(months, lambda m: F.struct(m.alias("m"), F.lit(kind).alias("kind")))

    changes = each.select("high", F.inline(F.concat(
        of_kind("in", F.col("now")), of_kind("new", F.array_except("now", after)), of_kind("gone", F.array_except(after, "now")))))
    counts = changes.filter("m <= high").groupBy("m").agg(*[
        F.count_if(F.col("kind") == kind).alias(name) for kind, name in (("in", "miembros"), ("new", "altas"), ("gone", "bajas"))])
    months = bounds.filter("low IS NOT NULL").select(F.explode(F.sequence("low", "high")).alias("m"))
    return months.join(counts, "m", "left").fillna(0).select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("mes"), "miembros", "altas", "bajas")


def promotions(sales: DataFrame) -> DataFrame:
    """Sales, net amount and discounts of each promotion, the clients it won, and its effect on a sale's net amount.

    A client is won by the promotions of its first sales.  The effect compares a promotion's
    sales with the ordinary ones of the same month.
    """
    names = ["nombre_promocion", "tipo_promocion"]
    offered = F.col(names[0]).isNotNull() | F.col(names[1]).isNotNull()
    discount = F.coalesce(cents("descuento_aplicado"), F.lit(0))
    dated = sales.filter(F.col("fecha_venta").isNotNull())
    monthly = dated.groupBy(month_label("fecha_venta").alias("mes"), *names).agg(
        F.count(F.lit(1)).alias("n"), F.sum(cents("monto_total") - discount).alias("net"), F.sum(discount).alias("off"))
    usual = monthly.filter(~offered).select("mes", (F.col("net") / F.col("n")).alias("usual"))
    compared = F.col("usual").isNotNull()
    found = monthly.filter(offered).join(usual, "mes", "left").groupBy(*names).agg(
        F.sum("n").alias("ventas"), from_cents(F.sum("net")).alias("monto_neto"), from_cents(F.sum("off")).alias("descuentos"),
        F.try_divide(F.sum(F.when(compared, F.col("net") - F.col("n") * F.col("usual"))),
                     F.sum(F.when(compared, F.col("n"))) * 100).alias("efecto"))

    # A client's first sale under each promotion, and its first one of all: a few rows a client.
    firsts = dated.filter(F.col("id_cliente").isNotNull()).groupBy("id_cliente", *names).agg(F.min("fecha_venta").alias("at"))
    first = F.min("at").over(Window.partitionBy("id_cliente"))
    won = (firsts.withColumn("first", first).filter((F.col("at") == F.col("first")) & offered)
           .groupBy(*[F.col(n).alias(f"_{n}") for n in names]).agg(F.count(F.lit(1)).alias("clientes_nuevos")))
    same = F.col(names[0]).eqNullSafe(F.col(f"_{names[0]}")) & F.col(names[1]).eqNullSafe(F.col(f"_{names[1]}"))
    return found.join(won, same, "left").select(
        *names, "ventas", "monto_neto", "descuentos", F.coalesce("clientes_nuevos", F.lit(0).cast("long")).alias("clientes_nuevos"), "efecto")


# ------------------------------------------------- jobs by name (spark, folder)


def client_rfm(spark: SparkSession, folder: str, store: SnapshotStore = SNAPSHOTS) -> DataFrame:
    """Every buying client with its scores, beside its loyalty level."""
    clients = store.frame(spark, "buying_clients", source_key(folder), lambda: buying_clients(open_tables(spark, folder)))
    return rfm_scores(clients)


def client_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many clients of each month of first purchase buy again in each later month."""
    return retention(open_tables(spark, folder).venta)


def membership_months(spark: SparkSession, folder: str) -> DataFrame:
    """Members at the end of each month, with those who joined and left."""
    tables = open_tables(spark, folder)
    return members_by_month(tables.cliente.select("id_cliente", "id_cliente_registrado"), tables.historial_membresia)


def promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """What each promotion brings."""
    return promotions(open_tables(spark, folder).venta)


# ------------------------------------------------------ reference SQL (DuckDB)

MEMBERSHIP_MONTHS_SQL = """
WITH h AS (SELECT c.id_cliente, h.fecha_inicio, h.fecha_expiracion FROM historial_membresia h
           JOIN cliente c ON c.id_cliente_registrado = h.id_cliente_registrado),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(fecha_inicio)), date_trunc('month', max(fecha_inicio)),
                                         INTERVAL 1 MONTH)) AS DATE) AS mes FROM h),
s AS (SELECT DISTINCT m.mes, h.id_cliente FROM m JOIN h ON h.fecha_inicio <= last_day(m.mes)
      AND (h.fecha_expiracion IS NULL OR h.fecha_expiracion >= last_day(m.mes)) AND coalesce(h.fecha_expiracion >= h.fecha_inicio, true)),
n AS (SELECT m.mes, (SELECT count(*) FROM s WHERE s.mes = m.mes) AS miembros,
             (SELECT count(*) FROM s WHERE s.mes = m.mes AND NOT EXISTS (
                SELECT 1 FROM s b WHERE b.id_cliente = s.id_cliente AND b.mes = s.mes - INTERVAL 1 MONTH)) AS altas FROM m)
SELECT strftime(mes, '%Y-%m') AS mes, miembros, altas,
       CAST(coalesce(lag(miembros) OVER (ORDER BY n.mes), 0) + altas - miembros AS BIGINT) AS bajas FROM n
"""

PROMOTION_EFFECT_SQL = """
WITH v AS (SELECT *, CAST(monto_total - coalesce(descuento_aplicado, 0) AS DECIMAL(18,2)) AS neto,
                  date_trunc('month', fecha_venta) AS mes, min(fecha_venta) OVER (PARTITION BY id_cliente) AS primera
           FROM venta WHERE fecha_venta IS NOT NULL),
o AS (SELECT mes, CAST(sum(neto) AS DOUBLE) / count(*) AS usual FROM v
      WHERE nombre_promocion IS NULL AND tipo_promocion IS NULL GROUP BY mes)
SELECT nombre_promocion, tipo_promocion, count(*) AS ventas, CAST(sum(neto) AS DOUBLE) AS monto_neto,
       CAST(coalesce(sum(CAST(descuento_aplicado AS DECIMAL(18,2))), 0) AS DOUBLE) AS descuentos,
       count(DISTINCT id_cliente) FILTER (WHERE fecha_venta = primera) AS clientes_nuevos, avg(neto - usual) AS efecto
FROM v LEFT JOIN o ON o.mes = v.mes WHERE nombre_promocion IS NOT NULL OR tipo_promocion IS NOT NULL GROUP BY ALL
"""

CLIENT_RFM_SQL = """
WITH g AS (
  SELECT v.id_cliente, max(v.fecha_venta) AS ultima_compra, count(*) AS num_ventas,
         sum(CAST(v.monto_total - coalesce(v.descuento_aplicado, 0) AS DECIMAL(18,2))) AS neto
  FROM venta v WHERE v.fecha_venta IS NOT NULL AND v.id_cliente IN (SELECT id_cliente FROM cliente)
  GROUP BY v.id_cliente
),
d AS (SELECT *, date_diff('day', CAST(ultima_compra AS DATE),
                          (SELECT CAST(max(fecha_venta) AS DATE) FROM venta)) AS dias FROM g)
SELECT d.id_cliente, coalesce(c.nivel, 'Sin nivel') AS nivel_fidelizacion, ultima_compra,
       CAST(dias AS INTEGER) AS dias, num_ventas, CAST(neto AS DOUBLE) AS monto_neto,
       CAST(1 + 5 * (rank() OVER (ORDER BY dias DESC) - 1) // count(*) OVER () AS INTEGER) AS recencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY num_ventas) - 1) // count(*) OVER () AS INTEGER) AS frecuencia,
       CAST(1 + 5 * (rank() OVER (ORDER BY neto) - 1) // count(*) OVER () AS INTEGER) AS monto
FROM d JOIN cliente c ON c.id_cliente = d.id_cliente
"""

CLIENT_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT id_cliente, date_trunc('month', fecha_venta) AS mes FROM venta
           WHERE id_cliente IS NOT NULL AND fecha_venta IS NOT NULL),
f AS (SELECT *, min(mes) OVER (PARTITION BY id_cliente) AS primero FROM m),
g AS (SELECT primero, date_diff('month', primero, mes) AS meses, count(*) AS clientes FROM f GROUP BY ALL)
SELECT strftime(primero, '%Y-%m') AS cohorte, CAST(meses AS INTEGER) AS meses, clientes,
       CAST(clientes AS DOUBLE) / first_value(clientes) OVER (PARTITION BY primero ORDER BY meses) AS share
FROM g
"""
