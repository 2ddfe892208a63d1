"""Connected components of an edge list, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from txnrisk.operators.lookup import join_lookup
from txnrisk.session import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each edge must satisfy ``low`` < ``high``. In each iteration, a node takes its smallest
    neighbour as its parent and reconnects its other smaller neighbours to that parent, and each
    edge's lower endpoint is replaced by its own parent. This halves path lengths until every
    component is a star. The centre of a large star is a hot key; the lookup join handles this skew.
    """
    low = col("low")
    high = col("high")
    parent = col("parent")
    edges = checkpoint(edges.select(low, high))
    while True:
        parents = checkpoint(edges.groupBy(high).agg(F.min(low).alias("parent")))
        joined_df = join_lookup(edges, parents, ["high"])
        joined_df = join_lookup(joined_df, parents.toDF("low", "jump"), ["low"], "left")
        endpoints = when(low == parent, high).otherwise(parent), coalesce("jump", low)
        has_changed = bool_or((low != parent) | col("jump").isNotNull()).alias("moved")
        updated_edges = checkpoint(
            joined_df.groupBy(
                least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
            ).agg(has_changed)
        )
        if updated_edges.filter("moved").count() == 0:
            return parents.toDF("node", "root")
        edges = updated_edges.filter(low < high).drop("moved")
