"""Schema-driven cleaning of nested packet arrays, as native expressions.

The game sends fixed-size arrays (20 car slots, 21 marshal zones) whose unused
entries hold only zeros.  These helpers build expressions from whatever
``StructType`` the array has, so they work on wider schemas too:

* :func:`index_and_prune` numbers each slot (``car_idx``) and drops empty ones;
* :func:`null_non_finite` turns NaN and infinities into null at any depth;
* :func:`wheels_struct` names four-element wheel lists ``rl, rr, fl, fr``;
* :func:`first_slot_when` keeps only the first remaining slot.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def is_blank_value(x: Column, dtype: T.DataType) -> Column:
    """True when a value counts as empty: 0, '', null, or a list/struct of those.

    NaN and infinities are content, and so is a string of blanks.
    """
    if isinstance(dtype, _NUMERIC):
        return F.coalesce(x == 0, F.lit(True))
    if isinstance(dtype, T.StringType):
        return F.coalesce(x == "", F.lit(True))
    if isinstance(dtype, T.BooleanType):
        return F.coalesce(~x, F.lit(True))
    if isinstance(dtype, T.ArrayType):
        return F.coalesce(
            F.forall(x, lambda e: is_blank_value(e, dtype.elementType)), F.lit(True)
        )
    if isinstance(dtype, T.StructType):
        return F.coalesce(is_blank_struct(x, dtype), F.lit(True))
    return x.isNull()


def is_blank_struct(x: Column, dtype: T.StructType, ignore: Iterable[str] = ()) -> Column:
    """True when every field of a struct is blank (see :func:`is_blank_value`)."""
    skip = set(ignore)
    conds = [is_blank_value(x[f.name], f.dataType) for f in dtype.fields if f.name not in skip]
    if not conds:
        return F.lit(True)
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def index_and_prune(arr: Column, element: T.StructType, index_name: str = "car_idx") -> Column:
    """Prefix each element with its 0-based position, then drop blank elements."""
    indexed = F.transform(
        arr,
        lambda x, i: F.struct(
            i.alias(index_name), *[x[f.name].alias(f.name) for f in element.fields]
        ),
    )
    return F.filter(indexed, lambda x: ~is_blank_struct(x, element))


def _finite(x: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)
    if isinstance(dtype, T.StructType):
        return F.when(
            x.isNotNull(),
            F.struct(*[_finite(x[f.name], f.dataType).alias(f.name) for f in dtype.fields]),
        )
    if isinstance(dtype, T.ArrayType) and _has_floats(dtype.elementType):
        return F.transform(x, lambda e: _finite(e, dtype.elementType))
    return x


def _has_floats(dtype: T.DataType) -> bool:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return True
    if isinstance(dtype, T.StructType):
        return any(_has_floats(f.dataType) for f in dtype.fields)
    if isinstance(dtype, T.ArrayType):
        return _has_floats(dtype.elementType)
    return False


def null_non_finite(x: Column, dtype: T.DataType) -> Column:
    """NaN, +inf and -inf become null at any depth of ``x``."""
    return _finite(x, dtype)


def wheels_struct(arr: Column, names: Iterable[str] = ("rl", "rr", "fl", "fr")) -> Column:
    """A four-element list as a struct of named wheels; other lengths give null."""
    names = list(names)
    return F.when(
        F.size(arr) == len(names),
        F.struct(*[F.get(arr, i).alias(n) for i, n in enumerate(names)]),
    )


def first_slot_when(arr: Column, condition: Column) -> Column:
    """Keep only the first element of ``arr`` where ``condition`` holds."""
    return F.when(F.coalesce(condition, F.lit(False)), F.slice(arr, 1, 1)).otherwise(arr)
