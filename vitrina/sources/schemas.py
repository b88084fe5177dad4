"""Fixed schemas of the shop's base tables.

Timestamps are local shop time without a zone (``timestamp_ntz``); money is
``double`` with at most two decimals.  A reader rejects any input whose column
names or types differ from these (nullability is not compared).
"""

from __future__ import annotations

from pyspark.sql.types import (ArrayType, DataType, DateType, DoubleType,
                               IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType)

_L, _S, _D, _I = LongType(), StringType(), DoubleType(), IntegerType()
_TS, _DT = TimestampNTZType(), DateType()


def _schema(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    # one row per sale, with invoice header and promotion
    "venta": _schema(
        ("id_venta", _L), ("fecha_venta", _TS), ("monto_total", _D), ("impuesto", _D),
        ("descuento_aplicado", _D), ("precio_momento", _D), ("id_cliente", _L),
        ("id_empleado", _L), ("id_pago", _L), ("id_factura", _L),
        ("numero_factura", _S), ("nit", _L), ("razon_social", _S),
        ("tipo_promocion", _S), ("valor_promocion", _D), ("nombre_promocion", _S),
        ("registrado_en", _TS)),
    # invoice lines; no line id
    "detalle_factura": _schema(
        ("id_factura", _L), ("descripcion_producto", _S), ("cantidad", _D),
        ("monto_total", _D)),
    # payments and their optional method ids
    "pago": _schema(
        ("id_pago", _L), ("id_qr", _L), ("id_efectivo", _L), ("id_tarjeta", _L),
        ("tipo_tarjeta", _S)),
    # one row per product in a sale
    "producto": _schema(
        ("id_producto", _L), ("id_venta", _L), ("id_proveedor", _L),
        ("nombre_producto", _S), ("descripcion", _S), ("marca", _S), ("precio", _D),
        ("material", _S), ("talla", _I), ("temporada", _S), ("estado", _S),
        ("nombre_categoria", _S), ("descripcion_categoria", _S),
        ("nombre_proveedor", _S), ("tipo_proveedor", _S)),
    # clients with address, registration and loyalty data
    "cliente": _schema(
        ("id_cliente", _L), ("nombre", _S), ("apellido_paterno", _S),
        ("apellido_materno", _S), ("genero", _S), ("ci", _S), ("pais", _S),
        ("ciudad", _S), ("calle", _S), ("numero_de_provincia", _I),
        ("id_cliente_registrado", _L), ("fecha_registro", _TS),
        ("puntos_acumulados", _S), ("puntos_fidelizacion", _S), ("nivel", _S),
        ("fecha_ultima_compra", _DT), ("monto_frecuente", _D)),
    "telefono_cliente": _schema(("id_cliente", _L), ("numero_telefono", _S)),
    "historial_membresia": _schema(
        ("id_historial_membresia", _L), ("id_cliente_registrado", _L),
        ("fecha_inicio", _DT), ("fecha_expiracion", _DT), ("estado", _S)),
    "empleado": _schema(
        ("id_empleado", _L), ("nombre", _S), ("apellido_paterno", _S),
        ("apellido_materno", _S), ("id_sucursal", _L), ("nombre_turno", _S),
        ("nombre_estado", _S), ("fecha_inicio_contrato", _DT),
        ("fecha_fin_contrato", _DT)),
    "sucursal": _schema(
        ("id_sucursal", _L), ("numero_sucursal", _I), ("nombre_sucursal", _S),
        ("ciudad", _S), ("pais", _S)),
    # purchases of the older system
    "compra": _schema(
        ("id_compra", _L), ("fecha_compra", _TS), ("monto", _D), ("descuento", _D),
        ("id_producto", _L), ("id_cliente", _L), ("id_pago_qr", _L),
        ("id_pago_tarjeta", _L), ("id_pago_efectivo", _L),
        ("id_pago_transferencia", _L)),
    # catalogue of the older system; sucursales = branches stocking the article
    "articulo": _schema(
        ("id_producto", _L), ("codigo_producto", _S), ("descripcion", _S),
        ("color", _S), ("id_fabrica", _L), ("nombre_fabrica", _S),
        ("pais_fabrica", _S), ("sucursales", ArrayType(_L, True))),
    # inventory snapshot; dates arrive as text
    "inventario": _schema(
        ("id", _S), ("nombre", _S), ("marca", _S), ("categoria", _S),
        ("precio", _D), ("stock_actual", _L), ("stock_minimo", _L),
        ("stock_maximo", _L), ("estado", _S), ("proveedor", _S),
        ("fecha_ingreso", _S), ("ultima_venta", _S)),
}


def _shape(kind: DataType) -> str:
    """Type text without nullability, so that only names and types compare."""
    if isinstance(kind, ArrayType):
        return f"array<{_shape(kind.elementType)}>"
    return kind.simpleString()


def schema_differences(expected: StructType, actual: StructType) -> list[str]:
    """Human-readable differences between two schemas (empty when they match)."""
    want = {f.name: _shape(f.dataType) for f in expected.fields}
    got = {f.name: _shape(f.dataType) for f in actual.fields}
    problems = [f"missing column {name} {kind}" for name, kind in want.items()
                if name not in got]
    problems += [f"unexpected column {name} {kind}" for name, kind in got.items()
                 if name not in want]
    problems += [f"column {name} is {got[name]}, expected {kind}"
                 for name, kind in want.items() if name in got and got[name] != kind]
    return problems
