from pathweave.operators.routing import routing_graph

SCHEMA = "way_id long, piece int, geometry array<struct<x:double,y:double>>, length double, subclass string, curbramps int"


def _rows(graph):
    columns = ["way_id", "piece", "forward", "u_x", "v_x", "island", "island_length", "step_free", "step_free_length"]
    return sorted(tuple(r) for r in graph.select(*columns).collect())


def test_pieces_with_equal_keys_give_two_rows_each(spark):
    rows = [(1, 0, [(x, 0.0), (x + 1.0, 0.0)], 2.0, "footway", None) for x in (0.0, 5.0)]
    assert [r[3:] for r in _rows(routing_graph(spark.createDataFrame(rows, SCHEMA)))] == [
        (1.0, 0.0, 1, 2.0, True, 2.0),
        (6.0, 5.0, 1, 2.0, True, 2.0),
        (0.0, 1.0, 1, 2.0, True, 2.0),
        (5.0, 6.0, 1, 2.0, True, 2.0),
    ]


def test_steps_and_raised_kerbs_cut_the_step_free_reach(spark):
    rows = [
        (1, 0, [(0.0, 0.0), (1.0, 0.0)], 10.0, "footway", None),
        (2, 0, [(1.0, 0.0), (2.0, 0.0)], 5.5, "steps", None),
        (3, 0, [(3.0, 0.0), (2.0, 0.0)], 7.0, "footway", 1),
        (4, 0, [(9.0, 0.0), (9.5, 0.0), (9.0, -0.0)], 3.0, "footway", 0),
        (5, 0, [(0.0, 0.0)], 0.0, "footway", None),
        (6, 0, [(0.0, 0.0), (None, 1.0)], 1.0, "footway", None),
    ]
    assert _rows(routing_graph(spark.createDataFrame(rows, SCHEMA))) == [
        (1, 0, False, 1.0, 0.0, 1, 22.5, True, 10.0),
        (1, 0, True, 0.0, 1.0, 1, 22.5, True, 10.0),
        (2, 0, False, 2.0, 1.0, 1, 22.5, False, None),
        (2, 0, True, 1.0, 2.0, 1, 22.5, False, None),
        (3, 0, False, 2.0, 3.0, 1, 22.5, True, 7.0),
        (3, 0, True, 3.0, 2.0, 1, 22.5, True, 7.0),
        (4, 0, False, 9.0, 9.0, 4, 3.0, False, None),
        (4, 0, True, 9.0, 9.0, 4, 3.0, False, None),
    ]
