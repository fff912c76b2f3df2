"""Test input data. All names, ID numbers and corrupted payloads are synthetic."""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.plans.attempts import COMMENT_COLUMNS
from lapsewatch.schemas import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TABLE_SCHEMAS

STOP_WORDS = frozenset(["de", "el", "la", "más", "no", "otro", "y"])
EXPORT_DATES = (date(2023, 9, 30), date(2023, 10, 31), date(2023, 11, 30))


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[name]))


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Return the result of `make_arrow_table` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write the result of `make_arrow_table` to a Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def program(fila: int, **overrides) -> dict:
    """Build a valid export row with one invoice and a program code and holder unique to `fila`."""
    return {
        "fila": fila,
        "codigo_programa": fila,
        "estado_actual": "Activo - Vigente",
        "fecha_solicitud": datetime(2020, 1, 1),
        "tipo_programa": "Familiar",
        "documento_cliente": str(1000 + fila),
        "tomador": f"Holder {fila}",
        "edad": 40.0,
        "inscritos_activos": 2,
        "mascotas_activas": 0,
        "valor_cuota_1": "100",
        "valor_ultima_cuota": 120.0,
        "cuotas": '[{"porcentajeDescuento": 0, "valorDescuento": 0}]',
    } | overrides


def generate_dirty_tables(seed: int = 11) -> dict[str, list[dict]]:
    """Generate up to a few hundred rows per landed table from small pools of edge-case values."""
    rng = _RandomRowGenerator(seed)
    updates = [
        rng.program(fila) | {"fecha_corte": rng.choice(EXPORT_DATES)}
        for fila in range(1, 120)
    ]
    notes = [rng.note(note_id) for note_id in range(150)]
    return {
        "program_export": [
            rng.program(fila) for fila in rng.sample(range(-5, 500), 400)
        ],
        "program_updates": updates + updates[::7],
        "member_roster": [rng.member() for _ in range(500)],
        "prepared_features": [rng.features(fila) for fila in range(400)],
        "program_notes": notes + notes[::5],
        "export_workbooks": [
            {"file_name": f"{n}.ods", "file_bytes": bytes(n % 4)} for n in range(11)
        ],
        "roster_workbooks": [{"file_name": "0.xlsx", "file_bytes": b""}],
        "feature_files": [
            {"file_name": f"{n}.csv", "file_text": "ñ" * (n % 3)} for n in range(4)
        ],
        "stop_words": [{"palabra": word} for word in sorted(STOP_WORDS)],
    }


class _RandomRowGenerator(random.Random):
    def mostly(self, typical, *edge_cases, share: float = 0.15):
        return self.choice(edge_cases) if self.random() < share else typical

    def code(self) -> int | None:
        return self.mostly(self.randrange(220), 7, 7, 7, 7, None, share=0.4)

    def name(self) -> str | None:
        typical = f"{self.choice(['Ana Ríos', 'ANA  RIOS', ' Íñigo Paz'])} {self.randrange(40)}"
        return self.mostly(
            typical, *["Cooperativa"] * 6, None, "", " ", "𝒜na", "7", share=0.4
        )

    def time(self) -> datetime:
        # The last edge-case timestamp doesn't exist in Santiago: it falls in a DST gap.
        typical = datetime(2021, 1, 1) + timedelta(
            days=20 * self.randrange(40), hours=self.randrange(3)
        )
        return self.mostly(
            typical, datetime(2020, 2, 29, 23, 59, 59), datetime(2021, 9, 5, 0, 30)
        )

    def number(self, limit: int) -> float | None:
        return self.mostly(self.randrange(limit) / 2, None, math.nan, -1.0, 0.0)

    def text(self, *typical_values: str) -> str | None:
        edge_cases = (
            None,
            "",
            "  ",
            "Otro",
            "_de_ 3ro",
            "hijo(a)",
            "Mé́s\tÑu\nü\xa0x",
            "dé MÁS",
            "nan",
        )
        return self.mostly(self.choice(typical_values), *edge_cases, share=0.25)

    def status(self) -> str | None:
        typical = self.choice(
            ["Activo - Vigente", "Inactivo - Costo", "Inactivo-Admin - x"]
        )
        return self.mostly(
            typical, None, "", "-", " Inactivo ", "Inactivo -", "ACTIVO - Vigente"
        )

    def payload(self, make_element) -> str | None:
        valid = json.dumps([make_element() for _ in range(self.randrange(1, 7))])
        malformed = (
            valid[:-1],
            valid + "]",
            valid + " x",
            valid[1:-1],
            valid[:-1] + ",null]",
        )
        edge_cases = (
            None,
            "",
            "[]",
            " [ ] ",
            "null",
            "[{}]",
            "[1]",
            "[[]]",
            "[{'a': 1}]",
            *malformed,
        )
        return self.mostly(valid, *edge_cases, share=0.25)

    def without_some(self, record: dict) -> dict:
        keys = self.sample(list(record), len(record))
        return {key: record[key] for key in keys if self.random() > 0.04}

    def invoice(self) -> dict:
        def sample_amount(typical):
            return self.mostly(
                typical, None, "12,5", " 7 ", "1e2", "nan", ".5", -3, 1.5, True
            )

        start = self.time().date()
        end = start + timedelta(days=self.choice([19, 19, 18, 70, 0, -5]))
        edge_case_periods = (
            None,
            "",
            "1/2/2021-9/3/2021",
            "31/02/2021 - 01\\/04\\/2021",
            "01/02/21 - x",
        )
        return self.without_some(
            {
                "factura": self.mostly("F-1", None, 17, 'a, "b"'),
                "valorTotalFacturaSinDescuento": sample_amount(200),
                "valorTotalFacturaConDescuento": sample_amount(190),
                "cuota": self.mostly(
                    f"Contrato# 7-Cuota# {self.randrange(6)}", None, "7", "1-2-B", "-"
                ),
                "valorCuotaSinDescuento": sample_amount(self.choice([100, 101, 200])),
                "valorCuotaConDescuento": sample_amount(95),
                "porcentajeDescuento": sample_amount(self.choice([0, 5])),
                "valorDescuento": sample_amount(self.choice([0, 5])),
                "periodoCuota": self.mostly(
                    f"{start:%d/%m/%Y} - {end:%d/%m/%Y}", *edge_case_periods
                ),
            }
        )

    def attempt(self) -> dict:
        def sample_date():
            return self.mostly(
                self.time().isoformat(), None, "2021-02-30", "2021-2-3T1", "aplazada"
            )

        comment = self.choice(
            [*COMMENT_COLUMNS, "Visita aplazada", "VISITA aplazada", "otros"]
        )
        edge_cases = (
            None,
            "",
            "Pendiente",
            "Cerrada -",
            f"a - rara {self.randrange(9)} - c",
        )
        return self.without_some(
            {
                "Estado": self.mostly(f"Cerrada - {comment}", *edge_cases),
                "FechaEnvio": sample_date(),
                "fechaidealpago": sample_date(),
                "Mensaje": self.choice([None, "", 'dice "ya}, pagué"\n[sic]']),
                "estado": "a key in another case",
            }
        )

    def program(self, fila: int) -> dict:
        cancellation = self.choice([None, str(self.time()), str(self.time().date())])
        edge_cases = (
            "",
            " ",
            "20000",
            "2021-02-30",
            "2021-03-01T10:00:00",
            "2021-03-01 24:00:00",
        )
        return {
            "fila": fila,
            "codigo_programa": self.code(),
            "estado_actual": self.status(),
            "fecha_solicitud": self.mostly(self.time(), None, share=0.05),
            "fecha_rescindido": self.mostly(
                cancellation, *edge_cases, "2021-03-01\n", share=0.08
            ),
            "tipo_programa": self.mostly(
                "Familiar", None, "Empresarial", "Empresarial ", ""
            ),
            "documento_cliente": self.mostly(
                str(self.randrange(300)),
                *["7"] * 6,
                None,
                "",
                "C7",
                "c7",
                "7M",
                share=0.5,
            ),
            "tomador": self.name(),
            "edad": self.number(160),
            "inscritos_activos": self.mostly(
                self.randrange(3), None, 10 + self.randrange(9)
            ),
            "mascotas_activas": self.mostly(0, None, 1, 1),
            "valor_cuota_1": self.mostly(
                str(self.randrange(900)),
                None,
                "",
                "sin factura",
                "nan",
                " 1e2 ",
                "5.",
                "12,5",
            ),
            "valor_ultima_cuota": self.mostly(
                self.number(900), 1_200_000.0, 1_199_999.0, share=0.05
            ),
            "fecha_ideal_pago": self.mostly(self.time(), None),
            "localidad_venta": self.text("El Peñón", "el peñon.", "Río Alto"),
            "cuotas": self.payload(self.invoice),
            "gestiones_recaudo": self.payload(self.attempt),
            "observaciones": self.text("largo " * 40, "largo " * 40 + "🙂"),
            "unnamed_21": self.mostly(None, "", "x", share=0.03),
        }

    def member(self) -> dict:
        return {
            "nombre_tomador": self.name(),
            "edad_inscrito": self.number(180),
            "plan_exequial": self.mostly(
                "Plan de Oro", self.text("No identificada 2"), None
            ),
            "profesion_tomador": self.mostly(
                "Ama de casa", self.text("Plan de Oro"), None
            ),
            "profesion_inscrito": self.text(
                "Ama de Casa", "Oficios varios", "Ninguna", "Tomador"
            ),
            "parentesco": self.text(
                "Titular", "HIJO.", "hija", "Madre", "Esposa", "Tía", "Docente"
            ),
            "sucursal_venta": self.mostly("Sede", None, ""),
        }

    def features(self, fila: int) -> dict:
        status = self.choice(["Activo", "Activo", "Inactivo"])
        edge_cases = (
            None,
            "",
            "nan",
            "Otros",
            "～",
            "𝒜",
            ' a,"b"\nc ',
            "d\r\ne\\",
            f"r{fila}",
        )
        return {
            "fila": fila,
            "codigo_programa": self.code(),
            "estado": self.mostly(
                status, None, " Activo ", "Inactivo ", "ACTIVO", "Activo\t"
            ),
            **{
                name: self.mostly(self.choice(["10", "2"]), *edge_cases, share=0.1)
                for name in CATEGORICAL_FEATURES
            },
            **{name: self.number(30) for name in NUMERIC_FEATURES},
            "madre": "0",
            "edad": self.choice([None, math.nan]),
            "dia_pago_cuota": self.mostly(0.5, None),
        }

    def note(self, note_id: int) -> dict:
        words = [
            self.text("Cobro", "¡doble!", "cobro,", "está") or "" for _ in range(6)
        ]
        return {
            "nota_id": note_id,
            "codigo_programa": self.code(),
            "fecha": self.mostly(self.time(), None),
            "texto": self.mostly(" ".join(words), None, ""),
            "neg": self.number(3),
            "pos": self.number(3),
        }
