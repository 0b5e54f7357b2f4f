"""Let-bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, transform


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, regardless of how many times `body` references it.

    Spark's common subexpression elimination does not apply across lambdas or conditional branches,
    so a direct reference there would be re-evaluated on each use.
    """
    return transform(array(value), body)[0]
