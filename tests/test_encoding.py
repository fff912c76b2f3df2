"""Tests for categorical and numeric feature encoding, and the code Spark generates for it."""

import re

from lapsewatch.model.encoding import FeatureEncoder, OrdinalCodes
from tests.support import configured, collect_sorted_tuples


def test_codegen_methods_stay_within_jit_size_limit(tiny, capsys):
    features_df = tiny.read("prepared_features")
    encoder = FeatureEncoder.fit(features_df)
    with configured(tiny.spark, {"spark.sql.codegen.hugeMethodLimit": "65535"}):
        encoder.with_array(features_df).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) <= 8_000


def test_ordinal_encoding_is_consistent_for_low_and_high_cardinality(spark):
    df = spark.range(151).selectExpr(
        "id", "if(id < 150, string(id % 3), NULL) AS few", "lpad(id, 3, '0') AS many"
    )
    codes = OrdinalCodes.fit(df.filter("id < 150"), ["few", "many"])
    assert collect_sorted_tuples(codes.encode(df)) == [
        *[(n, n % 3, n) for n in range(150)],
        (150, None, None),
    ]
    empty_codes = OrdinalCodes.fit(df.limit(0), ["few"])
    assert collect_sorted_tuples(empty_codes.encode(df), "few") == [(None,)] * 151


def test_only_numeric_features_get_missing_indicator(spark):
    df = spark.sql(
        "VALUES (1, 'a', 2D), (2, 'b', 4D), (3, 'c', NULL) AS rows(fila, plan, fee)"
    )

    def encode_vectors(*features: str) -> list[list[float]]:
        encoded_df = FeatureEncoder.fit(df.filter("fila < 3"), features).with_array(df)
        return [
            vector for _, vector in collect_sorted_tuples(encoded_df, "fila", "vector")
        ]

    assert encode_vectors("fee", "plan") == [[-1, -1, 0], [1, 1, 0], [0, 0, 1]]
    assert encode_vectors("plan") == [[-1], [1], [0]]
