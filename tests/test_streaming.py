"""Streaming totals on built rows: late records, restarts, exactly-once counting."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from vitrina.sources.schemas import SCHEMAS
from vitrina.streaming.sales_totals import read_totals, start_month_totals, start_payment_totals

TS = dt.datetime


def _sale(i, sold, recorded, total, discount, pago):
    row = {f.name: None for f in SCHEMAS["venta"].fields}
    row.update(id_venta=i, fecha_venta=sold, registrado_en=recorded, monto_total=total,
               descuento_aplicado=discount, id_pago=pago, impuesto=0.0, precio_momento=total)
    return tuple(row[f.name] for f in SCHEMAS["venta"].fields)


# made-up sales records for the test
WAVE_1 = [_sale(1, TS(2024, 1, 5, 10), TS(2024, 1, 5, 10), 100.10, 5.05, 10),
          _sale(2, TS(2024, 1, 31, 23), TS(2024, 2, 1, 1), 50.0, None, 11),
          _sale(3, None, TS(2024, 2, 2), 70.0, 1.0, 12)]
# a sale recorded six weeks late must still count in January
WAVE_2 = [_sale(4, TS(2024, 2, 10), TS(2024, 2, 10), 20.0, 0.0, None),
          _sale(5, TS(2024, 1, 20), TS(2024, 3, 3), 10.0, 2.5, 99)]


def _land(spark, rows, landing):
    spark.createDataFrame(rows, SCHEMAS["venta"]).coalesce(1).write.mode("append").parquet(landing)


def _expected_months(rows):
    df = pd.DataFrame(rows, columns=SCHEMAS["venta"].fieldNames())
    df = df[df.fecha_venta.notna()]
    df["mes"] = df.fecha_venta.dt.strftime("%Y-%m")
    df["net"] = df.monto_total - df.descuento_aplicado.fillna(0)
    out = df.groupby("mes").agg(num_ventas=("id_venta", "size"), monto_neto=("net", "sum"),
                                descuentos=("descuento_aplicado", "sum"))
    return {m: (r.num_ventas, round(r.monto_neto, 2), round(r.descuentos, 2))
            for m, r in out.iterrows()}


def test_month_totals_survive_restarts_and_late_rows(spark, scratch):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    for wave in (WAVE_1, WAVE_2):
        _land(spark, wave, landing)
        query = start_month_totals(spark, landing, table, ckpt)
        query.awaitTermination()
    # a further restart with no new file must not count anything twice
    start_month_totals(spark, landing, table, ckpt).awaitTermination()
    got = {r["mes"]: (r["num_ventas"], r["monto_neto"], r["descuentos"])
           for r in read_totals(spark, table).collect()}
    assert got == _expected_months(WAVE_1 + WAVE_2)
    assert got["2024-01"] == (3, 152.55, 7.55)


def test_payment_totals_look_up_payments(spark, scratch):
    payments = spark.createDataFrame(
        [(10, 1, None, None, None), (11, None, 7, 8, "Credito"), (12, None, 7, None, None)],
        SCHEMAS["pago"])
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    for wave in (WAVE_1, WAVE_2):
        _land(spark, wave, landing)
        start_payment_totals(spark, landing, payments, table, ckpt).awaitTermination()
    got = {r["tipo_pago"]: (r["num_ventas"], r["monto_neto"])
           for r in read_totals(spark, table).collect()}
    assert got == {"QR": (1, 95.05), "TARJETA": (1, 50.0), "SIN_REGISTRO": (2, 27.5)}


@pytest.mark.parametrize("files_per_trigger", [1])
def test_several_micro_batches_add_up(spark, scratch, files_per_trigger):
    landing, table, ckpt = f"{scratch}/in", f"{scratch}/table", f"{scratch}/ckpt"
    for row in WAVE_1 + WAVE_2:
        _land(spark, [row], landing)
    start_month_totals(spark, landing, table, ckpt,
                       files_per_trigger=files_per_trigger).awaitTermination()
    got = {r["mes"]: r["num_ventas"] for r in read_totals(spark, table).collect()}
    assert got == {"2024-01": 3, "2024-02": 1}
