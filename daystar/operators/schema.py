"""Schema evolution: bring rows of one layout into another, by column name."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def align_to(df: DataFrame, target: T.StructType) -> DataFrame:
    """``df`` in the columns of ``target``, matched by name.

    Shared columns keep their values (cast to the target type); target
    columns ``df`` lacks are NULL; columns only ``df`` has are dropped.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for f in target.fields:
        if f.name not in have:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
        elif have[f.name] == f.dataType:
            cols.append(F.col(f.name))
        else:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def unfit_columns(stored: DataFrame, target: T.StructType) -> list[str]:
    """Columns of ``stored`` holding a value that the type in ``target`` cannot.

    Text fits if it can be read as the new type, any other value if it comes
    back unchanged.  One pass reads the columns whose types differ; without
    any, nothing is read.
    """
    lost = {}
    for f in target.fields:
        old = stored.schema[f.name].dataType if f.name in stored.columns else f.dataType
        if old != f.dataType:
            value = F.col(f.name)
            new = value.try_cast(f.dataType)
            fits = new.isNotNull() if isinstance(old, T.StringType) else new.try_cast(old).eqNullSafe(value)
            lost[f"{f.name} ({f.dataType.simpleString()})"] = F.count_if(value.isNotNull() & ~fits)
    if not lost:
        return []
    counts = stored.agg(*lost.values()).first()
    return [name for name, count in zip(lost, counts) if count]
