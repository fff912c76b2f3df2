"""Input table schemas and the model's feature columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


class FileColumn(NamedTuple):
    """Mapping from a source file header to its column name and type in the landed table."""

    header: str
    name: str
    type: DataType


# Headers of the program export spreadsheet.
PROGRAM_SHEET_COLUMNS = (
    FileColumn("CodigoPrograma", "codigo_programa", LONG),
    FileColumn("EstadoActual", "estado_actual", STRING),
    FileColumn("fechaSolicitud", "fecha_solicitud", TIMESTAMP_NTZ),
    FileColumn("FechaRescindido", "fecha_rescindido", STRING),
    FileColumn("TipoPrograma", "tipo_programa", STRING),
    FileColumn("Documento_cliente", "documento_cliente", STRING),
    FileColumn("tomador", "tomador", STRING),
    FileColumn("edad", "edad", DOUBLE),
    FileColumn("#_inscritos_activos", "inscritos_activos", LONG),
    FileColumn("#_mascotas_activas", "mascotas_activas", LONG),
    FileColumn("valorCuota_1", "valor_cuota_1", STRING),
    FileColumn("valorUltimaCuota", "valor_ultima_cuota", DOUBLE),
    FileColumn("fechaIdealPago_CuotaCancelada", "fecha_ideal_pago", TIMESTAMP_NTZ),
    FileColumn("LocalidadVenta", "localidad_venta", STRING),
    FileColumn("Cuotas", "cuotas", STRING),
    FileColumn("GestionesRecaudo", "gestiones_recaudo", STRING),
    FileColumn("fechaNacimiento", "fecha_nacimiento", STRING),
    FileColumn("coordenadas", "coordenadas", STRING),
    FileColumn("Estados", "estados", STRING),
    FileColumn("Observaciones", "observaciones", STRING),
    FileColumn("Direccion", "direccion", STRING),
)

# Trailing column without a header that holds overflow values from malformed export rows.
OVERFLOW_COLUMN = "unnamed_21"

# Headers of the member roster spreadsheet.
ROSTER_SHEET_COLUMNS = (
    FileColumn("NOMBRE_TOMADOR", "nombre_tomador", STRING),
    FileColumn("EDAD_INSCRITO", "edad_inscrito", DOUBLE),
    FileColumn("PLAN_EXEQUIAL", "plan_exequial", STRING),
    FileColumn("PROFESION_TOMADOR", "profesion_tomador", STRING),
    FileColumn("PROFESION_INSCRITO", "profesion_inscrito", STRING),
    FileColumn("PARENTESCO", "parentesco", STRING),
    FileColumn("SUCURSAL_VENTA", "sucursal_venta", STRING),
)

# Model features: 20 categorical (including 16 household counts) and 7 numeric.
PROFESSION_COUNT_COLUMNS = (
    "agricultor",
    "comerciante",
    "docente",
    "empleado",
    "estudiante",
    "hogar",
    "independiente",
    "oficios_varios",
    "pensionado",
)
KINSHIP_COUNT_COLUMNS = (
    "esposa",
    "esposo",
    "hermana",
    "hermano",
    "hija",
    "hijo",
    "madre",
)
HOUSEHOLD_COUNT_COLUMNS = (*PROFESSION_COUNT_COLUMNS, *KINSHIP_COUNT_COLUMNS)
CATEGORICAL_FEATURES = (
    "q_personas",
    "q_mascotas",
    "localidad",
    "nombre_plan",
    *HOUSEHOLD_COUNT_COLUMNS,
)
NUMERIC_FEATURES = (
    "edad",
    "dia_pago_cuota",
    "duracion",
    "prom_perc_desc",
    "gestion_exitosa",
    "gestion_no_ejecutada",
    "promedio_edad_inscritos",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
# Tenure leaks the target: it is truncated by the cancellation being predicted.
LEAK_FREE_FEATURES = tuple(name for name in FEATURES if name != "duracion")


def camel_case(name: str) -> str:
    """Convert a snake_case column name to the camelCase header used in business feature files."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


def _make_camel_case_column(name: str, data_type: DataType) -> FileColumn:
    return FileColumn(camel_case(name), name, data_type)


FEATURE_FILE_COLUMNS = (
    _make_camel_case_column("codigo_programa", LONG),
    *(
        _make_camel_case_column(name, STRING)
        for name in ("estado", *CATEGORICAL_FEATURES)
    ),
    *(_make_camel_case_column(name, DOUBLE) for name in NUMERIC_FEATURES),
)


def _build_schema(**kinds: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in kinds.items()]
    )


def _landed(columns: Iterable[FileColumn]) -> dict[str, DataType]:
    return {column.name: column.type for column in columns}


_PROGRAM_COLUMNS = {**_landed(PROGRAM_SHEET_COLUMNS), OVERFLOW_COLUMN: STRING}

TABLE_SCHEMAS = {
    "program_export": _build_schema(fila=LONG, **_PROGRAM_COLUMNS),
    "program_updates": _build_schema(
        fila=LONG, fecha_corte=DateType(), **_PROGRAM_COLUMNS
    ),
    "member_roster": _build_schema(**_landed(ROSTER_SHEET_COLUMNS)),
    "prepared_features": _build_schema(fila=LONG, **_landed(FEATURE_FILE_COLUMNS)),
    "program_notes": _build_schema(
        nota_id=LONG,
        codigo_programa=LONG,
        fecha=TIMESTAMP_NTZ,
        texto=STRING,
        neg=DOUBLE,
        pos=DOUBLE,
    ),
    "export_workbooks": _build_schema(file_name=STRING, file_bytes=BinaryType()),
    "roster_workbooks": _build_schema(file_name=STRING, file_bytes=BinaryType()),
    "feature_files": _build_schema(file_name=STRING, file_text=STRING),
    "stop_words": _build_schema(palabra=STRING),
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], source: str
) -> None:
    """Fail fast if `source` is missing required columns, listing all of them in the error."""
    existing_columns = set(df.columns)
    missing = [name for name in required_columns if name not in existing_columns]
    if missing:
        raise MissingColumnsError(f"{source} lacks the column(s) {', '.join(missing)}")
