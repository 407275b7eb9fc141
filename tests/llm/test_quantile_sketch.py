"""Test quantile sketches against exact quantiles."""

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import collect_sorted_rows
from zonelake.llm.quantile_sketch import RELATIVE_ERROR, merge, quantiles, sketch

QUANTILES = [0.0, 0.01, 0.25, 0.5, 0.75, 1.0]
RNG = np.random.default_rng(7)
DISTRIBUTIONS = {
    "wide": RNG.lognormal(0, 4, 20_000).tolist(),
    "signed": RNG.normal(0, 1, 5_000).tolist(),
    "tied": [0.0] * 700 + [1.0] * 300,
    None: [3.5],
}


@pytest.fixture(scope="module")
def numbers(spark):
    rows = [
        (key, value)
        for key, values in DISTRIBUTIONS.items()
        for value in [*values, None]
    ]
    return spark.createDataFrame(
        pa.table([*zip(*rows, ("blank", None))], ["key", "value"])
    )


def test_quantiles_are_within_relative_error(numbers):
    actual = quantiles(sketch(numbers, ["key"], "value"), ["key"], QUANTILES).collect()
    assert {key: count for key, count, _ in actual} == {
        key: len(values) for key, values in DISTRIBUTIONS.items()
    }
    for key, _, estimates in actual:
        exact = np.quantile(DISTRIBUTIONS[key], QUANTILES, method="inverted_cdf")
        assert estimates == pytest.approx(exact, rel=RELATIVE_ERROR + 1e-12)


def test_merged_sketches_equal_global_sketch(numbers):
    merged_df = merge(sketch(numbers.repartition(7), ["key"], "value"), [])
    assert collect_sorted_rows(merged_df) == collect_sorted_rows(
        sketch(numbers.coalesce(1), [], "value")
    )


def test_sketch_size_depends_on_value_range_not_row_count(spark):
    one_order_of_magnitude_df = spark.range(100_001, 1_000_001)
    assert sketch(one_order_of_magnitude_df, [], "id").count() <= 231
