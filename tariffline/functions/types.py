"""Compressor type consolidation and overrides."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from tariffline import rules


def consolidated_type(catalog_type: Column, keyword_type: Column,
                      recoding: Mapping[str, str] = rules.TYPE_RECODING) -> Column:
    """One compressor type from the catalog type followed by the keyword type.

    A null catalog type absorbs the concatenation and gives ``Unknown Type``;
    known pairs are recoded; any other concatenation is kept as it is.
    """
    joined = F.concat(catalog_type, keyword_type)
    table = F.create_map(*[F.lit(x) for x in chain.from_iterable(recoding.items())])
    return F.coalesce(F.try_element_at(table, joined), joined, F.lit(rules.UNKNOWN_TYPE))


def overridden_type(competitor: Column, comp_type: Column,
                    overrides: Sequence[tuple[str, str]] = rules.TYPE_OVERRIDES) -> Column:
    """``Unknown Type`` for the listed (competitor, type) pairs; otherwise the type."""
    cond = F.lit(False)
    for comp, typ in overrides:
        cond = cond | ((competitor == comp) & (comp_type == typ))
    return F.when(F.coalesce(cond, F.lit(False)), F.lit(rules.UNKNOWN_TYPE)).otherwise(comp_type)
