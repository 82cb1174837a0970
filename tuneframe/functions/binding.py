"""Let bindings for reusing a value within a single expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(body: str, **bindings: Column) -> Column:
    """Build a column from the SQL `body`, with each binding available as `v.<name>`.

    The bindings are wrapped in a single-element array and the body is applied with `transform`, so each
    binding is evaluated once no matter how often it is referenced.
    """
    bindings_struct = F.named_struct(
        *(arg for name, value in bindings.items() for arg in (F.lit(name), value))
    )
    return F.get(
        F.call_function("transform", F.array(bindings_struct), F.expr(f"v -> {body}")),
        0,
    )


def let_sql(body: str, **bindings: str) -> str:
    """Like `let`, but return a SQL string. The body and later bindings reference each binding by its bare name."""
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body
