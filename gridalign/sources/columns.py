"""Header resolution: map messy source headers onto canonical field names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normalise_header(name: str) -> str:
    return name.strip().lower()


def resolve_header_names(columns: Sequence[str], aliases: Mapping[str, Sequence[str]]) -> tuple[list[str], list[str]]:
    """New names by position and the canonical fields left unresolved.

    For each field the first alias present wins; among headers that normalise to
    that alias, the last one wins. Other headers keep their names, with a suffix
    when they would clash with a resolved name (Spark names ignore case).
    """
    norm = [normalise_header(c) for c in columns]
    chosen: dict[int, str] = {}
    unresolved: list[str] = []
    for field, field_aliases in aliases.items():
        hit = None
        for alias in field_aliases:
            positions = [i for i, n in enumerate(norm) if n == alias and i not in chosen]
            if positions:
                hit = positions[-1]
                break
        if hit is None:
            unresolved.append(field)
        else:
            chosen[hit] = field
    taken = {v.lower() for v in chosen.values()}
    names: list[str] = []
    for i, c in enumerate(columns):
        if i in chosen:
            names.append(chosen[i])
        elif c.lower() in taken or c.lower() in {n.lower() for n in names}:
            names.append(f"{c}__{i}")
        else:
            names.append(c)
    return names, unresolved


def resolve_columns(df: DataFrame, aliases: Mapping[str, Sequence[str]]) -> tuple[DataFrame, list[str]]:
    """Rename ``df``'s columns to canonical fields; return it and the unresolved fields."""
    names, unresolved = resolve_header_names(df.columns, aliases)
    return df.toDF(*names), unresolved


def column_place(names: Column, aliases: Sequence[str]) -> Column:
    """Place, from 0, of the header that feeds a field: the last one of the first alias among ``names``, else NULL."""
    from_end = F.coalesce(*(F.nullif(F.array_position(F.reverse(names), a), F.lit(0)) for a in aliases))
    return (F.size(names) - from_end).cast("int")
