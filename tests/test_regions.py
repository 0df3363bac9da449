import random
from itertools import pairwise, product

from roadgrade.operators.regions import connected_components, label_regions
from tests.support import rows


def flood_fill(cells):
    region_by_cell = {}
    for start in sorted(cells):
        frontier = [start]
        while frontier:
            row, column = cell = frontier.pop()
            if cell in cells and cell not in region_by_cell:
                region_by_cell[cell] = start
                frontier += product(
                    range(row - 1, row + 2), range(column - 1, column + 2)
                )
    return region_by_cell


def test_region_labels_match_flood_fill_on_random_grid(spark, many_partitions):
    # At this density regions are long and winding.
    rng = random.Random(5)
    cells = {cell for cell in product(range(-30, 30), repeat=2) if rng.random() < 0.41}
    labelled = label_regions(
        spark.createDataFrame(list(cells), "y int, x int"), "y", "x"
    ).collect()
    assert {(cell.y, cell.x): tuple(cell.region) for cell in labelled} == flood_fill(
        cells
    )


def test_long_chain_and_large_star_each_form_one_component(spark):
    chain = random.Random(1).sample(range(300), 300)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 2000)),
        (7000, 7000),
    ]
    expected = [(node, 0) for node in range(1, 300)] + [
        (node, 1000) for node in (*range(1001, 2000), 5000)
    ]
    assert (
        rows(connected_components(spark.createDataFrame(edges, "u int, v int")))
        == expected
    )
