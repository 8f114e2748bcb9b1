"""Generic document operators: pull chosen nested fields, explode embedded arrays, type fields
by role."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _variant_field(v: Column, path: str, type_: str, strict: bool = False) -> Column:
    return F.call_function("variant_get" if strict else "try_variant_get", v, F.lit(f"$.{path}"), F.lit(type_))


def flatten_documents(df: DataFrame, body_col: str, paths: dict[str, str], keep: Sequence[str] = ()) -> DataFrame:
    """Pull only the chosen nested fields out of JSON text: ``paths`` maps an output column to
    ``"dotted.path:type"`` (type defaults to string). Values that do not fit the type are NULL."""
    v = F.try_parse_json(F.col(body_col))
    cols = []
    for name, spec in paths.items():
        path, _, type_ = spec.partition(":")
        cols.append(_variant_field(v, path, type_ or "string").alias(name))
    return df.select(*keep, *cols)


def explode_items(df: DataFrame, array_col: str, keys: Sequence[str], position_col: str = "position",
                  item_col: str = "item") -> DataFrame:
    """Turn an embedded array into a child table: parent keys, 0-based position and the item.
    Rows whose array is NULL or empty give no child rows."""
    return df.select(*keys, F.posexplode(array_col).alias(position_col, item_col))


def cast_by_role(df: DataFrame, roles: dict[str, tuple[str, str]]) -> DataFrame:
    """Type text fields by role. ``roles`` maps a column to ``(role, type)``:

    * ``key``     - cast strictly: a present value that does not fit fails the job
    * ``measure`` - cast leniently through decimal, NULL on failure ("100.0" reads as 100)
    * ``status``  - lower-cased text
    * ``time``    - parsed as a timestamp, NULL when unparsable
    Columns not named keep their values; absent fields stay NULL."""
    out = []
    for c in df.columns:
        if c not in roles:
            out.append(F.col(c))
            continue
        role, type_ = roles[c]
        x = F.col(c)
        if role == "key":
            expr = x.cast(type_)
        elif role == "measure":
            expr = x.cast("string").try_cast("decimal(38,10)").try_cast(type_)
        elif role == "status":
            expr = F.lower(x.cast("string"))
        elif role == "time":
            expr = x.cast("string").try_cast(type_ or "timestamp_ntz")
        else:
            raise ValueError(f"unknown role {role}")
        out.append(expr.alias(c))
    return df.select(*out)
