import random
from itertools import pairwise

from tabfit.llm.components import connected_components
from tabfit.tables.bounded import create_local_df
from tabfit.tables.workspace import ScratchDirectory
from tests.llm.corpus import SMALL_BATCH_CONF, min_component_ids
from tests.support import assert_same_rows, settings


def test_root_is_min_node_for_paths_stars_and_random_graphs(spark):
    rng = random.Random(0)
    edges = [
        *pairwise(rng.sample(range(60), 60)),
        *((leaf, 199) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    edges_df = create_local_df(
        spark, [*edges, *edges[:9], (5, None)], "one bigint, other bigint"
    )
    with settings(spark, SMALL_BATCH_CONF), ScratchDirectory(spark) as scratch:
        roots = connected_components(
            edges_df.repartition(8), scratch, links_per_task=30
        ).collect()
    expected = enumerate(min_component_ids(range(400), edges))
    assert_same_rows(roots, [(node, root) for node, root in expected if node != root])
