"""Generic reshaping: flatten nested structs, rename many columns at once, stack columns.

These are plain projections and generators, so they stay inside whole-stage code
generation and never shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def leaf_paths(dtype: T.StructType, prefix: str = "", skip: Iterable[str] = ()) -> list[str]:
    """Dotted paths of every non-struct leaf of a struct type; arrays stay whole."""
    skip = set(skip)
    paths: list[str] = []
    for field in dtype.fields:
        path = f"{prefix}{field.name}"
        if path in skip:
            continue
        if isinstance(field.dataType, T.StructType):
            paths.extend(leaf_paths(field.dataType, f"{path}.", skip))
        else:
            paths.append(path)
    return paths


def flatten_struct(
    struct_col: str,
    dtype: T.StructType,
    rename: Mapping[str, str] | None = None,
    skip: Iterable[str] = (),
) -> list[Column]:
    """One aliased column per leaf of `struct_col`, named by its dotted path or by the
    rename map. Renaming happens in one projection, so names swapped by the map (such as
    the two approach dates) can never collide."""
    rename = rename or {}
    return [
        _get(struct_col, path).alias(rename.get(path, path))
        for path in leaf_paths(dtype, skip=skip)
    ]


def _get(struct_col: str, path: str) -> Column:
    c = F.col(struct_col)
    for part in path.split("."):
        c = c.getField(part)
    return c


def rename_all(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename any number of columns in one step, ignoring names that are absent."""
    return df.toDF(*[mapping.get(c, c) for c in df.columns])


def stack_tagged(
    df: DataFrame, keep: list[str], columns: list[str], tag: str, value: str
) -> DataFrame:
    """Stack `columns` into (tag, value) rows, one per input column and row, keeping
    nulls and repeats."""
    return df.unpivot(keep, columns, tag, value)
