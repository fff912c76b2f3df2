"""Entity resolution checked against all-pairs connected components. Inline rows are synthetic."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from lapsewatch.model.linkage import link_holders
from lapsewatch.model.resolution import resolve_holders
from tests import made_up
from tests.made_up import STOP_WORDS
from tests.support import collect_sorted_tuples


def assert_matches_all_pairs_components(export, stop_words, threshold: float) -> None:
    pairs, expected_weights = link_holders(export, stop_words)
    customers, weights = resolve_holders(export, stop_words, threshold)
    assert np.hstack(weights) == pytest.approx(np.hstack(expected_weights), rel=1e-9)

    actual = collect_sorted_tuples(customers, "fila", "cliente", "perfiles")
    roots = {row_id: row_id for row_id, *_ in actual}
    for a, b in collect_sorted_tuples(
        pairs.filter(col("probability") >= threshold), "fila_a", "fila_b"
    ):
        new_root, old_root = sorted((roots[a], roots[b]))
        if new_root != old_root:
            roots = {
                row_id: new_root if root == old_root else root
                for row_id, root in roots.items()
            }
    component_sizes = Counter(roots.values())
    assert 1 < len(component_sizes) < len(roots)
    assert actual == [
        (row_id, root, component_sizes[root]) for row_id, root in roots.items()
    ]


def test_resolution_matches_all_pairs_on_sample_data(small):
    assert_matches_all_pairs_components(
        small.read("program_export"), small.stop_words(), 0.9
    )


def test_resolution_matches_all_pairs_with_skewed_names_and_nulls(
    spark, as_on_a_cluster
):
    rng, rows = random.Random(2), []

    def generate_person() -> dict:
        return {
            "tomador": (
                "maria paz" if rng.random() < 0.3 else f"name {rng.randrange(200)}"
            ),
            "documento_cliente": str(rng.randrange(900)),
            "edad": float(rng.randrange(20, 50)),
            "localidad_venta": rng.choice("bcdfghjk"),
        }

    for person in [generate_person() for _ in range(150)]:
        for _ in range(3):
            other = generate_person()
            fields = {
                k: rng.choices([v, None, other[k]], [7, 2, 1])[0]
                for k, v in person.items()
            }
            rows.append({"fila": len(rows), **fields})
    export = made_up.table(spark, "program_export", rows)
    assert_matches_all_pairs_components(export, STOP_WORDS, 0.5)


def test_empty_export_returns_no_customers(spark):
    export = made_up.table(spark, "program_export", [])
    assert resolve_holders(export, STOP_WORDS).customers.isEmpty()
