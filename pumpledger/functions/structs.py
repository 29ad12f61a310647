"""Pack columns into structs, which compare field by field with nulls first."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr


def struct_of(names: Iterable[str], within: str | None = None) -> Column:
    """Build a struct from the named columns, or from those fields of the struct column ``within``.

    This takes a single JVM call, whereas ``F.struct`` makes several per column.
    """
    prefix = f"`{within}`." if within else ""
    fields = ", ".join(f"{prefix}`{name}`" for name in names)
    return expr(f"struct({fields})")
