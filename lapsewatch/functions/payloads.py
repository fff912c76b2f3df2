"""Parsers for the JSON arrays of invoices and collection attempts in each export row.

Payloads account for most of an export's size. These expressions parse only the requested fields
without exploding the arrays, so that a job can reduce row size before a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    expr,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    replace,
    struct,
    transform,
    when,
    xxhash64,
)

from lapsewatch.functions.dates import parse_leading_date, period_end, period_start
from lapsewatch.functions.status import detail, get_hyphen_part, state
from lapsewatch.functions.values import evaluate_once, parse_number

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


class PayloadField(NamedTuple):
    """A typed field of a payload element: its JSON key and the parser for its string value."""

    key: str
    read: Callable[[Column], Column] = lambda text: text


def _parse_installment_part(text: Column, index: int) -> Column:
    """The contract (0) or the installment (1) in text such as "Contrato# 7-Cuota# 2"."""
    return get_hyphen_part(
        replace(replace(text, lit("Contrato# ")), lit("Cuota# ")), index
    )


def _parse_discount(text: Column) -> Column:
    """Parse a discount, with a fast path that skips `parse_number` when it is "0"."""
    return when(text == "0", 0.0).otherwise(parse_number(text))


# JSON keys of invoices and collection attempts, as written by the billing system.
INVOICE_FIELDS = {
    "factura": PayloadField("factura"),
    "total_sin_descuento": PayloadField("valorTotalFacturaSinDescuento", parse_number),
    "total_con_descuento": PayloadField("valorTotalFacturaConDescuento", parse_number),
    "cuota_sin_descuento": PayloadField("valorCuotaSinDescuento", parse_number),
    "cuota_con_descuento": PayloadField("valorCuotaConDescuento", parse_number),
    "porcentaje_descuento": PayloadField("porcentajeDescuento", _parse_discount),
    "valor_descuento": PayloadField("valorDescuento", _parse_discount),
    "contrato": PayloadField("cuota", lambda text: _parse_installment_part(text, 0)),
    "cuota": PayloadField("cuota", lambda text: _parse_installment_part(text, 1)),
    "periodo_inicial": PayloadField("periodoCuota", period_start),
    "periodo_final": PayloadField("periodoCuota", period_end),
}
ATTEMPT_FIELDS = {
    "estado": PayloadField("Estado", state),
    "comentario": PayloadField("Estado", detail),
    "fecha_envio": PayloadField("FechaEnvio", parse_leading_date),
    "fecha_ideal": PayloadField("fechaidealpago", parse_leading_date),
    "mensaje": PayloadField("Mensaje"),
}
DISCOUNT_FIELDS = ("porcentaje_descuento", "valor_descuento")
_REQUIRED_ATTEMPT_FIELDS = ("estado", "fecha_envio", "fecha_ideal")


def parse_json_array(payload: Column | str, keys: Sequence[str]) -> Column:
    """Parse a JSON array of objects, reading `keys` as strings; null for any other payload.

    On its own, `from_json` wraps a single object in an array and ignores trailing content after
    the first value. Parsing `[payload, [sentinel]]` instead rejects both cases. The sentinel holds
    the payload's own hash, so a payload cannot spoof it.
    """
    fields_ddl = ", ".join(f"`{key}`: string" for key in dict.fromkeys(keys))
    sentinel = xxhash64(payload).cast("string")
    wrapped = concat(
        lit("["), payload, lit(f',[{{"{keys[0]}":"'), sentinel, lit('"}]]')
    )
    parsed = from_json(
        wrapped, f"array<array<struct<{fields_ddl}>>>", _STRICT_JSON_OPTIONS
    )

    def unwrap_if_valid(pair: Column) -> Column:
        elements = get(pair, 0)
        has_sentinel = get(get(pair, 1), 0)[keys[0]] == sentinel
        return when(has_sentinel & forall(elements, isnotnull), elements)

    return evaluate_once(parsed, unwrap_if_valid)


def _parse_typed_elements(
    payload: Column | str, fields: Mapping[str, PayloadField]
) -> Column:
    def parse_element(element: Column, index: Column) -> Column:
        values = [
            field.read(element[field.key]).alias(name) for name, field in fields.items()
        ]
        return struct((index + 1).alias("posicion"), *values)

    return transform(
        parse_json_array(payload, [field.key for field in fields.values()]),
        parse_element,
    )


def invoices(
    payload: Column | str, field_names: Sequence[str] = tuple(INVOICE_FIELDS)
) -> Column:
    """Parse an invoice array: 1-based `posicion` and the given fields, each null if malformed."""
    return _parse_typed_elements(
        payload, {name: INVOICE_FIELDS[name] for name in field_names}
    )


def attempts(
    payload: Column | str, field_names: Sequence[str] = tuple(ATTEMPT_FIELDS)
) -> Column:
    """Parse an array of collection attempts, keeping those with a status and both dates.

    Each struct holds the requested fields and its `posicion` in the payload, which is assigned
    before invalid attempts are filtered out.
    """

    def is_valid(attempt: Column) -> Column:
        has_status, has_sent_date, has_due_date = (
            attempt[name].isNotNull() for name in _REQUIRED_ATTEMPT_FIELDS
        )
        return has_status & has_sent_date & has_due_date

    def select_fields(attempt: Column) -> Column:
        return struct(
            *[attempt[name].alias(name) for name in ("posicion", *field_names)]
        )

    fields = {
        name: ATTEMPT_FIELDS[name] for name in (*field_names, *_REQUIRED_ATTEMPT_FIELDS)
    }
    return transform(
        F.filter(_parse_typed_elements(payload, fields), is_valid), select_fields
    )


def invoice_totals(payload: Column | str) -> Column:
    """Compute `discount_totals` over all invoices in a payload; null if it is malformed."""
    return discount_totals(invoices(payload, DISCOUNT_FIELDS))


def discount_totals(parsed_invoices: Column) -> Column:
    """Aggregate invoices with `DISCOUNT_FIELDS` into additive totals for the discount features.

    The struct holds the counts of all invoices (`emitidas`), those with a discount above 0
    (`con_descuento`) and those with a non-null percentage (`con_porcentaje`), plus the sum of the
    percentages (`suma_porcentaje`).
    """

    def add_invoice(acc: Column, invoice: Column) -> Column:
        percentage = invoice["porcentaje_descuento"]
        increments = {
            "emitidas": lit(1),
            "con_descuento": when(invoice["valor_descuento"] > 0, 1).otherwise(0),
            "con_porcentaje": percentage.isNotNull().cast("int"),
            "suma_porcentaje": coalesce(percentage, lit(0.0)),
        }
        return struct(
            *[(acc[name] + delta).alias(name) for name, delta in increments.items()]
        )

    initial_totals = expr(
        "struct(0 emitidas, 0 con_descuento, 0 con_porcentaje, 0D suma_porcentaje)"
    )
    return aggregate(parsed_invoices, initial_totals, add_invoice)
