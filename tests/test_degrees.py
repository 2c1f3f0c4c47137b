from tests.checking import check_quantiles
from tripleshard.functions.terms import RDF_TYPE
from tripleshard.operators.degrees import (
    SKETCH_SIZE,
    merge_sketches,
    estimate_quantiles,
    sketch_degrees,
)
from tripleshard.operators.instance_graph import InstanceGraph

N_ENTITIES = 30_000


def out_degree(entity):
    return int(60 * (entity * 7919 % 1009 / 1009) ** 3)


def test_persisted_sketches_of_large_classes_stay_within_rank_error_after_merge(
    spark, tmp_path
):
    entities = spark.range(N_ENTITIES).selectExpr("id", "'<e' || id || '>' AS s")
    types = entities.selectExpr("s", f"'{RDF_TYPE}' AS p", "'<c' || id % 2 || '>' AS o")
    links = entities.selectExpr(
        "s", "posexplode(array_repeat(0, int(60 * pow(id * 7919 % 1009 / 1009, 3))))"
    )
    graph = InstanceGraph(
        types.union(links.selectExpr("s", "'<p>'", "'<e' || pos || '>'"))
    )
    sketch_degrees(graph).write.parquet(f"{tmp_path}/sketches")
    sketches_df = spark.read.parquet(f"{tmp_path}/sketches").where("direction = 'out'")

    assert N_ENTITIES / 2 > 3 * SKETCH_SIZE
    assert all(len(row.sketch) < 8 * 3.1 * SKETCH_SIZE for row in sketches_df.collect())
    degrees_by_class = {
        (f"<c{n}>", "out"): sorted(map(out_degree, range(n, N_ENTITIES, 2)))
        for n in range(2)
    }
    check_quantiles(estimate_quantiles(sketches_df), degrees_by_class)
    check_quantiles(
        estimate_quantiles(merge_sketches(sketches_df)),
        {("out",): sorted(map(out_degree, range(N_ENTITIES)))},
    )
