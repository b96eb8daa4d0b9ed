"""Connected components over long chains of shared values."""

from tidewater.operators.graph import connected_components


def test_components_of_a_long_chain(spark):
    chain = [(f"c{i:03d}", f"v{j}") for i in range(120) for j in (i, i + 1)]
    other = [("a", "x"), ("b", "x"), ("b", "x"), ("v5", "alone")]
    found = {r.id: r.label for r in connected_components(spark.createDataFrame(chain + other, "id string, link string")).collect()}
    assert found == {f"c{i:03d}": "c000" for i in range(120)} | {"a": "a", "b": "a", "v5": "v5"}
