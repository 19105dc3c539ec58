"""Which landing lines count as one whole JSON object, and which texts as a date-time."""

from fractions import Fraction

import pytest

from meshpulse.operators.gold import exact_mean, int_mean

GOOD = ['{"event_id":"a"}', ' {"event_id":"a"} ', '{"event_timestamp":"2026-03-10T10:30:00Z"}', '{"event_timestamp":"2026-03-10 10:30"}', "{}"]
BAD = [
    '{"event_id":"a"} trailing', '{"event_id":"a"}{"event_id":"b"}', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}]', '{"event_id":"a"', "[]", "1", "x",
    '{"event_timestamp":"2026"}', '{"event_timestamp":"2026-03-10"}', '{"event_timestamp":"10:30"}',
]


def test_means_are_rounded_once(spark):
    groups = {g: [((g * 7919 + i * 104729) % 99991) / 1000 for i in range(1 + g % 13)] for g in range(300)}
    rows = [(g, value, int(value)) for g, values in groups.items() for value in values]
    df = spark.createDataFrame(rows, "g int, x double, n int").groupBy("g").agg(exact_mean("x").alias("x"), int_mean("n").alias("n"))
    for row in df.collect():
        values = groups[row["g"]]
        assert row["x"] == float(sum(Fraction(str(v)) for v in values) / len(values))
        assert row["n"] == float(Fraction(sum(int(v) for v in values), len(values)))
