"""The depth-first order of trees of any size and depth, with built-in operations only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull

from playlens.operators.frames import union_all
from playlens.operators.ordered import with_position
from playlens.sources.scratch import Materializer

NO_PARENT = -1


def _euler_tour(nodes: DataFrame) -> DataFrame:
    """A walk around each tree, as steps that each enter or leave one node and name the next step.

    A step is named after the node that it starts from and the number of its children done by then.
    """

    def name(node: str, children_done: Column) -> Column:
        return struct(col(node).alias("at"), children_done.cast("bigint").alias("done"))

    def step(own: Column, following: Column, enters: bool) -> Column:
        return struct(
            own.alias("step"), following.alias("next"), lit(enters).alias("enters")
        )

    children = nodes.groupBy("tree", col("parent").alias("node")).count()
    onwards = when(col("parent") != NO_PARENT, name("parent", col("position") + 1))
    entering = step(name("parent", col("position")), name("node", lit(0)), enters=True)
    leaving = step(name("node", zeroifnull("count")), onwards, enters=False)
    entered = col("enters").cast("bigint")
    return (
        with_position(nodes, ["tree", "parent"], ["node"])
        .join(children, ["tree", "node"], "left")
        .select("tree", "size", "node", inline(array(entering, leaving)))
        .withColumns({"entered": entered, "left": 1 - entered})
    )


def _pointer_jump(steps: DataFrame) -> DataFrame:
    """Each stretch of the walk, lengthened by the stretch that follows it."""
    ahead = struct("next", "entered", "left").alias("ahead")
    following = steps.select("tree", col("step").alias("next"), ahead)
    sums = {
        name: col(name) + zeroifnull(f"ahead.{name}") for name in ("entered", "left")
    }
    joined = steps.join(following, ["tree", "next"], "left")
    return joined.withColumns({**sums, "next": col("ahead.next")}).drop("ahead")


def depth_first_order(nodes: DataFrame, store: Materializer) -> DataFrame:
    """The `position` and `depth`, both from 0, of each `node` of each `tree`.

    `nodes` also has the node's `parent` and the `size` of its tree. Children are visited in the
    order of their numbers. The rest of the walk from each step is summed by pointer doubling, so a
    tree takes part in as many joins as its size has binary digits.
    """
    steps = store(_euler_tour(nodes))
    reach = 1
    finished = []
    longest_walk = 2 * (steps.agg(F.max("size")).first()[0] or 0)
    while reach < longest_walk:
        is_done = 2 * col("size") <= reach
        finished.append(steps.filter(is_done))
        steps = store(_pointer_jump(steps.filter(~is_done)))
        reach = reach * 2
    return (
        union_all([*finished, steps])
        .filter("enters")
        .select(
            "tree",
            "node",
            (col("size") - col("entered")).alias("position"),
            (col("left") - col("entered")).alias("depth"),
        )
    )
