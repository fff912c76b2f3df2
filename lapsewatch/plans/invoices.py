"""Invoice lines, discount features and billing validation.

The reports deduplicate the export to one row per program. Their windows therefore cover a single
payload's invoices, however often the program was exported, and reuse the deduplication shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    explode_outer,
    inline,
    isnull,
    lag,
    lit,
    struct,
    transform,
    trunc,
    try_divide,
    when,
    zeroifnull,
)

from lapsewatch.functions.dates import parse_time
from lapsewatch.functions.payloads import INVOICE_FIELDS, invoice_totals, invoices
from lapsewatch.operators.joins import lookup_join
from lapsewatch.operators.means import with_group_means
from lapsewatch.plans import programs
from lapsewatch.plans.programs import (
    CODE,
    FEE_COLUMNS,
    HOUSEHOLD_SIZE_COLUMNS,
    first_row_per_program,
)
from lapsewatch.storage.scratch import materialize

INVOICE_FEATURES = ("q_facturas", "prom_perc_desc", "q_desc_otorgado", "cambio_cuota")

# Amounts are rounded to whole currency units, so they may differ by one.
_ROUNDING_TOLERANCE = 1
_AMOUNT_FIELDS = (
    "cuota_sin_descuento",
    "cuota_con_descuento",
    "porcentaje_descuento",
    "valor_descuento",
)
_PERIOD_FIELDS = ("periodo_inicial", "periodo_final")


def lines(export: DataFrame) -> DataFrame:
    """Explode each export row into one typed row per invoice."""
    exploded = export.select("fila", CODE, inline(invoices("cuotas")))
    return exploded.select("fila", "posicion", CODE, *INVOICE_FIELDS)


def discount_features(totals: Column) -> list[Column]:
    """Derive invoice count, mean discount percentage and discounted count from `invoice_totals`."""
    return [
        zeroifnull(totals["emitidas"]).cast("bigint").alias("q_facturas"),
        try_divide(totals["suma_porcentaje"], totals["con_porcentaje"]).alias(
            "prom_perc_desc"
        ),
        zeroifnull(totals["con_descuento"]).cast("bigint").alias("q_desc_otorgado"),
    ]


def aggregate_discounts_by_program(rows: DataFrame) -> DataFrame:
    """Aggregate the per-row totals in `facturas` into discount features per invoiced program."""
    field_names = rows.schema["facturas"].dataType.names
    sums = struct(*[F.sum(f"facturas.{name}").alias(name) for name in field_names])
    invoiced = rows.filter(col(CODE).isNotNull() & (col("facturas.emitidas") > 0))
    program_totals = invoiced.groupBy(CODE).agg(sums.alias("facturas"))
    return program_totals.select(CODE, *discount_features(col("facturas")))


def with_fee_change(rows: DataFrame) -> DataFrame:
    """Add `cambio_cuota`, the last fee minus the first."""
    return rows.withColumn(
        "cambio_cuota", col("valor_ultima_cuota") - col("valor_cuota_1")
    )


def features(export: DataFrame) -> DataFrame:
    """Compute invoice features for each clean row whose program has at least one invoice."""
    totals = when(
        isnull("defecto") & programs.has_household_size(), invoice_totals("cuotas")
    )
    with_totals = programs.parse_export(export).withColumn("facturas", totals)
    earliest = programs.earliest_applications(
        with_totals, [*HOUSEHOLD_SIZE_COLUMNS, *FEE_COLUMNS, "defecto", "facturas"]
    )
    rows = materialize(programs.sound(earliest).filter(programs.has_household_size()))
    imputed = programs.with_fees_imputed(
        with_group_means(rows, HOUSEHOLD_SIZE_COLUMNS, FEE_COLUMNS)
    )
    invoiced = lookup_join(
        with_fee_change(imputed), aggregate_discounts_by_program(rows), [CODE], "inner"
    )
    return invoiced.select("fila", CODE, *INVOICE_FEATURES)


def monthly_totals(export: DataFrame) -> DataFrame:
    """Aggregate invoice counts, program counts and amounts by period start month and program type."""
    fields = [
        "periodo_inicial",
        "cuota_sin_descuento",
        "cuota_con_descuento",
        "valor_descuento",
    ]
    return (
        _program_invoices(export, fields, "tipo_programa")
        .groupBy(trunc("periodo_inicial", "month").alias("mes"), "tipo_programa")
        .agg(
            count("*").alias("facturas"),
            count_distinct(CODE).alias("programas"),
            count_if(col("valor_descuento") > 0).alias("con_descuento"),
            F.sum("cuota_sin_descuento").alias("bruto"),
            F.sum("cuota_con_descuento").alias("neto"),
            F.sum("valor_descuento").alias("descuento"),
        )
    )


def violations(export: DataFrame) -> DataFrame:
    """Return one row per invoice and failed validation rule, in a single scan with no shuffle."""

    def installment_key(invoice: Column) -> Column:
        return concat(invoice["contrato"], lit("-"), invoice["cuota"])

    parsed_invoices = invoices(
        "cuotas", [*_AMOUNT_FIELDS, *_PERIOD_FIELDS, "contrato", "cuota"]
    )
    rows = (
        export.select("fila", CODE, parsed_invoices.alias("facturas"))
        .withColumn("billed", transform("facturas", installment_key))
        .withColumn("factura", explode_outer("facturas"))
    )

    invoice = col("factura")
    gross, net, percentage, discount = (invoice[name] for name in _AMOUNT_FIELDS)
    start, end = (invoice[name] for name in _PERIOD_FIELDS)
    first_position = array_position("billed", installment_key(invoice))
    rules = {
        "missing_amount": gross.isNull()
        | net.isNull()
        | percentage.isNull()
        | discount.isNull(),
        "net_mismatch": F.abs(gross - discount - net) > _ROUNDING_TOLERANCE,
        "percent_mismatch": F.abs(gross * percentage / 100 - discount)
        > _ROUNDING_TOLERANCE,
        "bad_period": start.isNull() | end.isNull() | (end < start),
        "repeated_installment": first_position < invoice["posicion"],
    }
    failed_rules = array(
        *[when(is_violated, name) for name, is_violated in rules.items()]
    )
    results = rows.select(
        "fila", "factura.posicion", explode(failed_rules).alias("regla"), CODE
    )
    return results.dropna(subset=["posicion", "regla"])


def coverage_gaps(export: DataFrame) -> DataFrame:
    """Find the date ranges between a program's invoices that no billing period covers."""
    preceding_window = (
        Window.partitionBy(CODE)
        .orderBy("periodo_inicial", "posicion")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    periods = _program_invoices(export, _PERIOD_FIELDS).filter(
        "periodo_final >= periodo_inicial"
    )
    gaps = periods.select(
        CODE,
        date_add(F.max("periodo_final").over(preceding_window), 1).alias("desde"),
        date_sub("periodo_inicial", 1).alias("hasta"),
    )
    return gaps.withColumn("dias", datediff("hasta", "desde") + 1).filter("dias > 0")


def fee_changes(export: DataFrame, horizon_days: int = 90) -> DataFrame:
    """Find fee changes between consecutive invoices and flag cancellations within `horizon_days`."""
    cancelled_at = parse_time(col("fecha_rescindido")).alias("fecha_rescindido")
    invoice_window = Window.partitionBy(CODE).orderBy("periodo_inicial", "posicion")
    fee = col("cuota_sin_descuento")
    previous_fee = col("cuota_anterior")
    in_horizon = datediff("fecha_rescindido", "periodo_inicial").between(
        0, horizon_days
    )
    fields = ["periodo_inicial", "cuota_sin_descuento"]
    return (
        _program_invoices(export, fields, cancelled_at)
        .dropna(subset=fields)
        .withColumn("cuota_anterior", lag(fee).over(invoice_window))
        .filter(fee != previous_fee)
        .select(
            CODE,
            "posicion",
            "periodo_inicial",
            previous_fee,
            (fee - previous_fee).alias("cambio"),
            coalesce(in_horizon, lit(False)).alias("cancelado"),
        )
    )


def _program_invoices(
    export: DataFrame, fields: list[str], *columns: Column | str
) -> DataFrame:
    """Explode the invoices in each program's first export row, keeping that row's `columns`."""
    rows = first_row_per_program(
        export, invoices("cuotas", fields).alias("facturas"), *columns
    )
    return rows.select("*", inline("facturas")).drop("facturas")
